"""Batch folders, date-range reads and table backfills."""

import os
import re
import tempfile

from pyspark.sql import functions as F

from flowetl.layout import FLOW
from flowetl.operators import parse as P
from flowetl.sinks.files import read_batch_folders, read_flows_by_date_range, write_batch_folders
from flowetl.sinks.tables import replace_dates
from flowetl.sources.messages import ENVELOPE
from tests.test_streaming import message, payload


def records(spark, dates):
    rows = [message(0, i, payload(date=d)) for i, d in enumerate(dates)]
    return P.parse_lenient(spark.createDataFrame(rows, ENVELOPE), FLOW)


def test_replayed_batch_replaces_its_folders(spark):
    path = tempfile.mkdtemp(prefix="folders-")
    recs = records(spark, ["2026-02-05", "2026-02-06"])
    write_batch_folders(recs, path, "run1-0000000001")
    write_batch_folders(recs, path, "run1-0000000001")
    write_batch_folders(recs.limit(1), path, "run1-0000000002")
    assert read_batch_folders(spark, path).count() == 3


def test_date_range_reads_only_those_folders(spark):
    path = tempfile.mkdtemp(prefix="folders-")
    write_batch_folders(records(spark, ["2026-02-04", "2026-02-05", "2026-02-07", "2026/02/05", "2026-02-08"]), path, "b1")
    df = read_flows_by_date_range(spark, path, "2026-02-05", "2026-02-07")
    assert sorted(r.load_date for r in df.collect()) == ["2026-02-05", "2026-02-07"]
    df.write.format("noop").mode("overwrite").save()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[load_date#\d+ IN \(2026-02-05,2026-02-06,2026-02-07\)\]", plan)


def test_backfill_twice_gives_the_same_table(spark):
    run = tempfile.mkdtemp(prefix="backfill-")
    db = "backfill_" + os.path.basename(run).replace("-", "_")
    spark.sql(f"CREATE DATABASE {db} LOCATION '{run}'")
    table = f"{db}.flow_records"
    recs = records(spark, ["2026-02-05", "2026-02-06", "2026-02-06"])
    replace_dates(spark, recs, table)
    replace_dates(spark, recs, table)
    assert spark.table(table).count() == 3
    replace_dates(spark, recs.where(F.col("load_date") == "2026-02-06").limit(1), table)
    counts = {r.load_date: r["count"] for r in spark.table(table).groupBy("load_date").count().collect()}
    assert counts == {"2026-02-05": 1, "2026-02-06": 1}
