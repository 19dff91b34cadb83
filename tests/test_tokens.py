"""Jobs whose output holds tokens: checked by round trip and brute force."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from flowetl.functions.crypto import decrypt_column
from flowetl.plans import feed, reports
from tests import rules

# Public key made up for the tests.
KEY = "fixture-key-0001"


@pytest.fixture(scope="module")
def accepted(small):
    rows = pq.read_table(f"{small}/flow_messages.parquet").to_pylist()
    out = {}
    for r in rows:
        if r["topic"] != "mobile-flows":
            continue
        f = rules.fields_of(r["value"])
        if f is not None and len(f) == 45:
            out[(r["partition"], r["offset"])] = (r["timestamp"], f)
    return out


def test_encrypt_column_round_trips(spark, small):
    df = feed.encrypt_column(spark, small, KEY)
    back = df.select("msisdn", "token", decrypt_column(F.col("token"), KEY).alias("plain")).collect()
    assert back and all(r.plain == str(r.msisdn) for r in back)
    assert len({r.token for r in back}) == len(back) and all(len(r.token) == 24 for r in back)


def test_anonymize_table_round_trips(spark, small):
    anon = feed.anonymize_table(spark, small, "y", KEY)
    assert anon.columns[-1] == "msisdn" and dict(anon.dtypes)["msisdn"] == "string"
    clear = feed.parse_lenient(spark, small).where(F.col("topic") == "mobile-flows")
    joined = anon.select("partition", "offset", decrypt_column(F.col("msisdn"), KEY).alias("plain")).join(
        clear.select("partition", "offset", F.col("msisdn").cast("string").alias("num")), ["partition", "offset"])
    assert joined.count() == clear.count() == anon.count()
    assert joined.where(F.col("plain") != F.col("num")).count() == 0
    same = feed.anonymize_table(spark, small, "n", KEY)
    assert same.columns == clear.columns
    with pytest.raises(ValueError):
        feed.anonymize_table(spark, small, "yes", KEY)


def test_batch_preview_first_twenty(spark, small, accepted):
    got = reports.batch_preview(spark, small, KEY)
    assert got.columns[:3] == ["batch_start", "partition", "offset"] and got.columns[-1] == "msisdn"
    batches = defaultdict(list)
    for (p, o), (ts, _) in accepted.items():
        start = int(ts.timestamp()) // 3600 * 3600
        batches[start].append((p, o))
    want = {(s, p, o) for s, members in batches.items() for p, o in sorted(members)[:20]}
    rows = got.select(F.unix_seconds("batch_start").alias("s"), "partition", "offset", "msisdn").collect()
    assert {(r.s, r.partition, r.offset) for r in rows} == want
    plain = got.select(decrypt_column(F.col("msisdn"), KEY).alias("p")).collect()
    assert all(r.p is not None for r in plain)


def test_distinct_subscribers(spark, small, accepted):
    per_date = defaultdict(set)
    for _, (_, f) in accepted.items():
        per_date[f[44].replace("\0", "")].add(rules.long_or_zero(f[27]))
    got = {r.load_date: (r.subscribers, r.tokens) for r in reports.distinct_subscribers_per_date(spark, small, KEY).collect()}
    assert got == {d: (len(s), len(s)) for d, s in per_date.items()}
    approx = {r.load_date: r.subscribers_estimate for r in reports.approx_distinct_subscribers_per_date(spark, small).collect()}
    assert approx.keys() == got.keys()
    assert all(abs(approx[d] - got[d][0]) <= 0.05 * got[d][0] for d in got)


def test_shared_tokens(spark, small, accepted):
    texts, counts = defaultdict(set), defaultdict(int)
    for _, (_, f) in accepted.items():
        n = rules.long_or_zero(f[27])
        texts[n].add(f[27])
        counts[n] += 1
    want = {n: (len(t), counts[n]) for n, t in texts.items() if len(t) >= 2}
    df = reports.shared_token_report(spark, small, KEY)
    got = {r.msisdn: (r.raw_texts, r.messages) for r in df.collect()}
    assert got == want
    assert df.where(decrypt_column(F.col("token"), KEY) != F.col("msisdn").cast("string")).count() == 0


def test_key_exposure_check_finds_nothing(spark, small):
    from flowetl.plans import jobs

    rows = jobs.key_exposure_check(spark, small, KEY).collect()
    assert {r.place for r in rows} >= {"plan:extended", "plan:formatted", "settings", "error_message"}
    assert not any(r.exposed for r in rows)
