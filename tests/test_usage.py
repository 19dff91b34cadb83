"""Connection quality and usage sessions: hand-made flows, and a plain recount of the test feed."""

from collections import defaultdict
from math import ceil

from pyspark.sql import functions as F

from flowetl.functions.crypto import decrypt_column
from flowetl.operators import usage as U
from flowetl.operators.parse import parse_strict
from flowetl.sources.messages import ENVELOPE, read_messages
from tests.test_streaming import message, payload

KEY = "made-up-test-key"
START = 1_770_076_800


def flow(offset, **fields):
    """A made-up flow record whose fields f<number> are replaced."""
    values = payload().decode().split(",")
    for name, value in fields.items():
        values[int(name[1:])] = str(value)
    return message(0, offset, ",".join(values).encode())


def test_quality_counts_only_real_measurements(spark):
    times = [10, 20, 30, 40, 4294967295, "n/a", "", -1]
    scores = ["0.5", "1.5", "NaN", "x", "", "Infinity", "1e60", "1.0E0"]
    rows = [flow(i, f12=t, f30=s, f43="A") for i, (t, s) in enumerate(zip(times, scores))]
    rows += [rows[0], flow(90, f12="-", f30="", f43=""), message(0, 91, None), message(0, 92, b"a,b")]
    got = {r.site_name: r for r in U.network_quality_by_site(spark.createDataFrame(rows, ENVELOPE)).collect()}
    assert set(got) == {"A", ""}
    a, blank = got["A"], got[""]
    assert (a.flows, a.rtt_flows, a.rtt_median, a.rtt_p95, a.qoe_in_external) == (8, 4, 20, 40, 1.0)
    assert (blank.flows, blank.rtt_flows, blank.rtt_median, blank.rtt_p95, blank.qoe_in_external) == (1, 0, None, None, None)


def test_session_borders(spark):
    def at(offset, start, end, octets=1):
        return flow(offset, f5=START + start, f4=START + end, f7=octets, f27=42)

    rows = [at(1, 0, 5000), at(2, 100, 50), at(3, 6800, 6800), at(4, 8601, 8000, 2**63 - 1), at(5, 8602, 8602, 2**63 - 1)]
    sessions = U.subscriber_sessions(spark.createDataFrame([*rows, rows[0]], ENVELOPE), KEY).orderBy("session_start")
    got = [(r.s - START, r.e - START, r.flows, int(r.total_octets)) for r in sessions.selectExpr(
        "unix_seconds(session_start) s", "unix_seconds(session_end) e", "flows", "total_octets").collect()]
    assert got == [(0, 6800, 3, 3), (8601, 8602, 2, 2**64 - 2)]


def test_sessions_of_the_feed(spark, small):
    messages = read_messages(spark, small, "mobile-flows")
    flows = defaultdict(list)
    for r in parse_strict(messages, only=["msisdn", "flow_start", "flow_end", "total_octets"]).distinct().selectExpr(
            "msisdn", "unix_seconds(flow_start) s", "unix_seconds(flow_end) e", "total_octets o").collect():
        flows[str(r.msisdn)].append((r.s, max(r.s, r.e), r.o))
    expected = []
    for msisdn, own in flows.items():
        session = None
        for start, end, octets in sorted(own):
            if session is None or start > session[2] + U.SESSION_GAP:
                session = [msisdn, start, end, 0, 0]
                expected.append(session)
            session[2:] = max(session[2], end), session[3] + 1, session[4] + octets
    got = U.subscriber_sessions(messages, KEY).withColumn("msisdn", decrypt_column(F.col("token"), KEY))
    rows = got.selectExpr("msisdn", "unix_seconds(session_start)", "unix_seconds(session_end)", "flows", "total_octets").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, expected))


def test_quality_of_the_feed(spark, small):
    messages = read_messages(spark, small, "mobile-flows")
    groups = defaultdict(list)
    typed = U.network_quality_by_site(messages).collect()
    assert len({(r.load_date, r.site_name, r.radio_access_type) for r in typed}) == len(typed)
    seen = set()
    for m in messages.collect():
        fields = (m.value or b"").decode("utf-8", "replace").replace("\r", "\0").replace("\n", "\0").split(",")
        while fields and not fields[-1]:
            fields.pop()
        if len(fields) == 45 and (m.partition, m.offset) not in seen:
            seen.add((m.partition, m.offset))
            time = fields[12].removeprefix("+")
            groups[fields[44].strip("\0"), fields[43], fields[34]].append(
                int(time) if time.isascii() and time.isdigit() and int(time) < 2**32 - 1 else None)
    assert len(groups) == len(typed)
    for r in typed:
        own = groups[r.load_date, r.site_name, r.radio_access_type]
        times = sorted(t for t in own if t is not None)
        rank = [times[ceil(len(times) * p / 100) - 1] if times else None for p in (50, 95)]
        assert (r.flows, r.rtt_flows, r.rtt_median, r.rtt_p95) == (len(own), len(times), *rank)
