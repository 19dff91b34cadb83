"""Settings resolution of the command-line jobs."""

import datetime as dt

import pytest

from flowetl.cli import build_job, resolve_settings
from tests.conftest import data_dir

T = dt.datetime(2026, 1, 30)


def frame(spark, pairs, run="r"):
    rows = [(run, f"spark.flowapp.{k}", v, T + dt.timedelta(seconds=i)) for i, (k, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, "run_name string, setting string, value string, set_at timestamp")


GOOD = [("sourceTopic", "mobile-flows"), ("groupId", "flow-etl"), ("duration", "5"), ("isAnonymize", "Y"),
        ("parquetFilePath", "/data/flows"), ("broker_list", "b1:9092")]


def test_good_settings_resolve(spark):
    run = resolve_settings(spark, frame(spark, GOOD), "r")
    assert (run.topic, run.interval_seconds, run.anonymize, run.width, run.brokers) == ("mobile-flows", 5, True, 45, "b1:9092")
    job = build_job("routed", run, "/ckpt", "fixture-key-0001", None)
    assert job.output == "flow_records_anon" and job.parse == "strict" and job.anonymize == "y"


@pytest.mark.parametrize("bad, problem", [(("isAnonymize", "yes"), "bad_flag"), (("duration", " 10 "), "bad_duration"),
                                          (("columnNumber", "44"), "bad_width"), (("parquetFilePath", ""), "empty_path")])
def test_bad_settings_stop(spark, bad, problem):
    with pytest.raises(SystemExit, match=problem):
        resolve_settings(spark, frame(spark, GOOD + [bad]), "r")


def test_runs_of_the_settings_table(spark):
    settings = spark.read.parquet(data_dir("sf0.001") + "/job_settings.parquet")
    run = resolve_settings(spark, settings, "files-clear-prod")
    assert run.anonymize is False and run.interval_seconds == 5
    with pytest.raises(SystemExit, match="bad_flag"):
        resolve_settings(spark, settings, "routed-misflag")


def test_start_time_in_millis():
    from flowetl.cli import start_millis

    assert start_millis("2026-02-09T00:00:00") == 1770595200000
