"""Parsing over the odd tables (nulls, copies, odd layouts) against a row-at-a-time rule."""

import datetime as dt
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowetl.plans import feed
from tests import rules


def layout_rows(tables_dir, name="flow"):
    rows = pq.read_table(f"{tables_dir}/record_layouts.parquet").to_pylist()
    seen = {}
    for r in rows:
        if r["layout"] == name:
            seen[r["ordinal"]] = (r["column_name"], r["field_index"], r["data_type"])
    return [seen[k] for k in sorted(seen)]


def messages(tables_dir):
    rows = pq.read_table(f"{tables_dir}/flow_messages.parquet").to_pylist()
    out = {}
    for r in rows:
        out[(r["topic"], r["partition"], r["offset"])] = r
    return out


def norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return int(v.replace(tzinfo=dt.timezone.utc).timestamp())
    return v


@pytest.fixture(scope="module")
def expected(odd):
    lay = layout_rows(odd)
    msgs = messages(odd)
    lenient, strict, rejected = {}, {}, {}
    for coord, r in msgs.items():
        fields = rules.fields_of(r["value"])
        if fields is not None and len(fields) == 45:
            lenient[coord] = rules.typed(fields, lay)
        if rules.strict_ok(fields, lay):
            strict[coord] = rules.typed(fields, lay)
        else:
            reason = "null_payload" if fields is None else ("too_few_fields" if len(fields) < 45 else "bad_number")
            rejected[coord] = reason
    return lay, msgs, lenient, strict, rejected


def as_dicts(df, names):
    out = {}
    for r in df.collect():
        d = r.asDict()
        out[(d["topic"], d["partition"], d["offset"])] = {n: norm(d[n]) for n in names}
    return out


def test_lenient_equals_rule(spark, odd, expected):
    lay, _, lenient, _, _ = expected
    names = [n for n, _, _ in lay]
    got = as_dicts(feed.parse_lenient(spark, odd), names)
    want = {k: {n: norm(v) for n, v in rec.items()} for k, rec in lenient.items()}
    assert got.keys() == want.keys()
    bad = [k for k in want if got[k] != want[k]]
    assert not bad, (bad[:3], [got[k] for k in bad[:1]], [want[k] for k in bad[:1]])


def test_strict_equals_rule(spark, odd, expected):
    lay, _, _, strict, _ = expected
    names = [n for n, _, _ in lay]
    got = as_dicts(feed.parse_strict(spark, odd), names)
    want = {k: {n: norm(v) for n, v in rec.items()} for k, rec in strict.items()}
    assert got == want


def test_rejections_partition_the_messages(spark, odd, expected):
    _, msgs, _, strict, rejected = expected
    got = {(r.topic, r.partition, r.offset): r.reason for r in feed.rejected_records(spark, odd).collect()}
    assert got == rejected
    assert set(got).isdisjoint(strict) and set(got) | set(strict) == set(msgs)


def test_null_and_copies(spark, odd):
    raw = spark.read.parquet(f"{odd}/flow_messages.parquet")
    assert raw.count() > raw.select("topic", "partition", "offset").distinct().count()
    texts = feed.payload_text(spark, odd)
    assert texts.count() == raw.select("topic", "partition", "offset").distinct().count()
    assert texts.where(F.col("payload").isNull()).count() == (
        raw.where(F.col("value").isNull()).select("topic", "partition", "offset").distinct().count()
    )


def test_field_counts_match_rule(spark, odd, expected):
    _, msgs, _, _, _ = expected
    want = Counter()
    for (topic, _, _), r in msgs.items():
        f = rules.fields_of(r["value"])
        want[(topic, None if f is None else len(f))] += 1
    from flowetl.plans import reports

    got = {(r.topic, r.field_count): r.messages for r in reports.field_count_profile(spark, odd).collect()}
    assert got == dict(want)
