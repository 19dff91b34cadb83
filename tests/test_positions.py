"""Position text parsing and the resume rules on small hand-made saves."""

import datetime as dt

from pyspark.sql import functions as F

from flowetl.operators import positions as O

T0 = dt.datetime(2026, 2, 1)


def saves(spark, rows):
    return spark.createDataFrame(
        [(i + 1, f"/consumers/g/offsets/{topic}", data, T0 + dt.timedelta(minutes=i)) for i, (topic, data) in enumerate(rows)],
        "mzxid bigint, znode_path string, data string, mtime timestamp",
    )


def test_parse_offset_text(spark):
    df = saves(spark, [("t", "0:100,1:250"), ("t", "0:1,0:9"), ("t", None), ("t", ""), ("t", "0"), ("t", "0:x"), ("t", "0:1, 1:2")])
    got = sorted((r.mzxid, r.partition, r.offset) for r in O.parse_offset_text(df).collect())
    assert got == [(1, 0, 100), (1, 1, 250), (2, 0, 9)]


def test_stored_offsets_keeps_older_partitions(spark):
    df = saves(spark, [("t", "0:10,1:20"), ("t", "0:30")])
    got = {r.partition: r.from_offset for r in O.stored_offsets(df).collect()}
    assert got == {0: 30, 1: 20}


def test_anomalies(spark):
    df = saves(spark, [("t", None), ("t", ""), ("t", "0:x,0:1"), ("t", "0:1,0:11"), ("t", "5:1"), ("t", "0:0"), ("t", "0:99")])
    msgs = spark.createDataFrame([("t", 0, 10), ("t", 0, 11)], "topic string, partition int, offset bigint")
    got = {r.mzxid: r.problems for r in O.offset_save_anomalies(df, msgs).collect()}
    assert got == {
        1: ["null_data"], 2: ["empty_data"], 3: ["malformed_entry"], 4: ["repeated_partition"],
        5: ["unknown_partition"], 6: ["before_log_start"], 7: ["beyond_log_end"],
    }


def test_resume_inclusive_and_unlisted_from_start(spark):
    msgs = spark.createDataFrame([("t", 0, o) for o in range(5)] + [("t", 1, o) for o in range(3)],
                                 "topic string, partition int, offset bigint")
    pos = spark.createDataFrame([(0, 3)], "partition int, from_offset bigint")
    got = sorted((r.partition, r.offset) for r in O.resume_from_offsets(msgs, pos).collect())
    assert got == [(0, 3), (0, 4), (1, 0), (1, 1), (1, 2)]


def test_offsets_at_time_unordered(spark):
    ts = [T0 + dt.timedelta(hours=h) for h in (5, 1, 6, 2)]
    msgs = spark.createDataFrame([("t", 0, o, t) for o, t in zip(range(10, 14), ts)],
                                 "topic string, partition int, offset bigint, timestamp timestamp")
    r = O.offsets_at_time(msgs, F.lit(T0 + dt.timedelta(hours=3))).first()
    assert (r.earliest_offset, r.latest_offset, r.offset_at_time) == (10, 14, 10)
    r = O.offsets_at_time(msgs, F.lit(T0 + dt.timedelta(hours=9))).first()
    assert r.offset_at_time == 14


def test_render_offset_text(spark):
    ledger = spark.createDataFrame([(1, 10, 100), (1, 2, 7), (2, 0, 5)], "b int, partition int, from_offset bigint")
    got = {r.b: r.offsets_text for r in O.render_offset_text(ledger, ["b"]).collect()}
    assert got == {1: "2:7,10:100", 2: "0:5"}


def test_gap_report_across_blocks(spark):
    from flowetl.operators.profiles import offset_gap_report

    offsets = [0, 1, 2, 5, 6, 9, 17, 18, 40]
    msgs = spark.createDataFrame([("t", 0, o) for o in offsets], "topic string, partition int, offset bigint")
    got = sorted((r.gap_from, r.gap_until, r.missing) for r in offset_gap_report(msgs, block=4).collect())
    assert got == [(3, 5, 2), (7, 9, 2), (10, 17, 7), (19, 40, 21)]


def test_kafka_starting_offsets(spark):
    import json

    from flowetl.sources.messages import kafka_stream_options, starting_offsets

    pos = spark.createDataFrame([(0, 10), (3, 7)], "partition int, from_offset bigint")
    assert json.loads(starting_offsets("flows", pos)) == {"flows": {"0": 10, "1": -2, "2": -2, "3": 7}}
    assert json.loads(starting_offsets("flows", pos, 6))["flows"]["5"] == -2
    assert starting_offsets("flows", pos.limit(0)) == "latest"
    opts = kafka_stream_options("b:9092", "flows", starting_timestamp=1770595200000)
    assert opts["subscribe"] == "flows" and opts["startingTimestamp"] == "1770595200000"


def test_join_small_falls_back_to_shuffle_join(spark):
    from flowetl.operators.joins import join_small

    big = spark.createDataFrame([(p, o) for p in range(3) for o in range(5)], "partition int, offset bigint")
    small = spark.createDataFrame([(0, 2), (1, 4)], "partition int, from_offset bigint")
    broadcast = join_small(big, small, ["partition"], "left")
    shuffled = join_small(big, small, ["partition"], "left", max_rows=1)
    plan = shuffled._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" not in plan.lower()
    assert sorted(broadcast.collect()) == sorted(shuffled.collect())


def test_consumer_lag_rules(spark):
    msgs = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in range(10, 15)],
                                 "topic string, partition int, offset bigint")
    stored = spark.createDataFrame(
        [("g1", "t", 0, 12), ("g1", "t", 1, 20), ("g2", "t", 0, 15)],
        "group_id string, topic string, partition int, from_offset bigint",
    )
    got = {(r.group_id, r.partition): (r.latest_offset, r.from_offset, r.lag_offsets, r.pending)
           for r in O.consumer_lag(msgs, stored).collect()}
    assert got == {
        ("g1", 0): (15, 12, 3, 3),
        ("g1", 1): (15, 20, -5, 0),
        ("g2", 0): (15, 15, 0, 0),
        ("g2", 1): (15, None, None, 5),
    }
