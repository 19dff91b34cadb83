"""Settings validation on hand-made runs."""

import datetime as dt

from flowetl.operators.settings import validate_settings

T = dt.datetime(2026, 1, 30)


def settings(spark, rows):
    data = [(run, f"spark.flowapp.{k}", v, T + dt.timedelta(seconds=s)) for run, k, v, s in rows]
    return spark.createDataFrame(data, "run_name string, setting string, value string, set_at timestamp")


BASE = [("sourceTopic", "mobile-flows"), ("groupId", "g"), ("duration", "5"), ("isAnonymize", "n"),
        ("parquetFilePath", "/p"), ("broker_list", "b:9092")]


def run_rows(run, pairs, start=0):
    return [(run, k, v, start + i) for i, (k, v) in enumerate(pairs)]


def test_latest_value_wins_and_values_are_exact(spark):
    rows = run_rows("r", BASE) + [("r", "duration", " 10 ", 100), ("r", "isAnonymize", "Y", 101)]
    r = validate_settings(settings(spark, rows)).first()
    assert (r.interval_seconds, r.anonymize, r.width) == (None, True, 45)
    assert r.problems == ["bad_duration"]


def test_every_problem_is_listed(spark):
    pairs = [(k, v) for k, v in BASE if k not in ("groupId", "broker_list")]
    pairs = [(k, {"isAnonymize": "yes", "parquetFilePath": "", "duration": "0"}.get(k, v)) for k, v in pairs]
    rows = run_rows("r", pairs + [("columnNumber", "44")])
    r = validate_settings(settings(spark, rows)).first()
    assert r.group_id is None and r.width == 44 and r.anonymize is None and r.path == ""
    assert r.problems == ["bad_duration", "bad_flag", "bad_width", "empty_path", "missing:broker_list", "missing:groupId"]


def test_clean_run(spark):
    r = validate_settings(settings(spark, run_rows("r", BASE + [("columnNumber", "45")]))).first()
    assert (r.topic, r.group_id, r.interval_seconds, r.anonymize, r.width, r.path, r.problems) == (
        "mobile-flows", "g", 5, False, 45, "/p", [])
