"""Duplicate, retry, skew and hot-key profiles on hand-made messages."""

import datetime as dt

from flowetl.operators import profiles as R
from flowetl.sources.messages import ENVELOPE

T = dt.datetime(2026, 2, 3)


def msgs(spark, rows):
    return spark.createDataFrame([(k, v, t, p, o, T) for k, v, t, p, o in rows], ENVELOPE)


ROWS = [
    (b"a", b"x", "t", 0, 1), (b"a", b"x", "t", 0, 1),   # an archive copy of offset 1
    (b"a", b"x", "t", 0, 5),                             # a retry of offset 1
    (None, b"x", "t", 0, 6), (None, b"x", "t", 0, 9),    # null keys match each other only
    (b"b", None, "t", 0, 7), (b"b", None, "t", 0, 8),    # null values are not retries
    (b"a", b"x", "t", 1, 2),                             # other partition
    (b"a", b"X", "t", 0, 10),                            # other bytes
]


def test_duplicates_and_retries(spark):
    df = msgs(spark, ROWS)
    dups = [(r.partition, r.offset, r.copies) for r in R.duplicate_message_report(df).collect()]
    assert dups == [(0, 1, 2)]
    retries = sorted((r.partition, r.first_offset, r.last_offset, r.copies) for r in R.producer_retry_report(df).collect())
    assert retries == [(0, 1, 5, 2), (0, 6, 9, 2)]


def test_skew_and_hot_keys(spark):
    df = msgs(spark, ROWS)
    shares = {r.partition: (r.messages, r.share) for r in R.partition_skew_report(df).collect()}
    assert shares == {0: (7, 7 / 8), 1: (1, 1 / 8)}
    hot = [(r.rank, r.key_text, r.messages, r.share) for r in R.hot_key_report(df, top=2).orderBy("rank").collect()]
    assert hot == [(1, "a", 4, 4 / 8), (2, "b", 2, 2 / 8)]
