"""Each job with expected-result SQL returns exactly what the SQL returns in DuckDB."""

import pytest

from flowetl.plans import checks, feed, jobs, positions, reports
from flowetl.plans.sql import result_sql
from tests.compare import diff, duck, duck_rows, spark_rows

MODULES = [feed, reports, positions, checks, jobs]
SQL = result_sql()


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    return None


NAMES = sorted(n for n in SQL if job(n) is not None)


@pytest.fixture(scope="module")
def con(small):
    return duck(small)


@pytest.mark.parametrize("name", NAMES)
def test_matches_result_sql(spark, small, con, name):
    df = job(name)(spark, small)
    got = spark_rows(df)
    want = duck_rows(con, SQL[name])
    cols = [c[0] for c in con.execute(SQL[name]).description]
    assert df.columns == cols
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark[:2], only_duck[:2])


TIME_SENSITIVE = ["batch_row_count", "count_by_load_date", "late_arrival_report", "rejection_reasons_by_day",
                  "offsets_at_time", "start_from_latest", "render_offset_text", "epoch_to_timestamp"]
