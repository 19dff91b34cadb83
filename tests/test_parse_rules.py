"""Parse rules on hand-made messages: dates with line breaks, fail mode, strict vs lenient."""

import pytest

from flowetl.layout import FLOW, LEGACY
from flowetl.operators import parse as P
from flowetl.sources.messages import ENVELOPE
from tests.test_streaming import message, payload


def frame(spark, values):
    return spark.createDataFrame([message(0, i, v) for i, v in enumerate(values)], ENVELOPE)


def test_trailing_newline_is_stripped_from_the_date_only(spark):
    value = payload(date="2026-02-03").replace(b"UA", b"U\r\nA") + b"\n"
    row = P.parse_lenient(frame(spark, [value]), FLOW).first()
    assert row.load_date == "2026-02-03"
    assert row.http_user_agent == "U\0\0A"


def test_strict_fail_mode_stops_the_job(spark):
    bad = payload().replace(b",55566,", b",n/a,")
    df = P.parse_strict(frame(spark, [payload(), bad]), FLOW, on_error="fail")
    with pytest.raises(Exception, match="malformed flow record"):
        df.collect()
    assert P.parse_strict(frame(spark, [payload(), bad]), FLOW).count() == 1


def test_strict_ignores_extra_fields_and_equals_lenient_on_clean_rows(spark):
    clean = [payload(msisdn=str(15550100000 + i)) for i in range(5)]
    extra = payload() + b",newer-probe-field"
    df = frame(spark, clean + [extra])
    strict = {r.offset: r for r in P.parse_strict(df, FLOW).collect()}
    lenient = {r.offset: r for r in P.parse_lenient(df, FLOW).collect()}
    assert set(strict) == set(range(6)) and set(lenient) == set(range(5))
    assert all(strict[o] == lenient[o] for o in lenient)


def test_rejection_reasons_and_bad_columns(spark):
    values = [None, b"a,b", payload().replace(b",55566,", b",n/a,").replace(b",0.5,", b",,"), b""]
    got = {r.offset: (r.reason, r.field_count, r.bad_columns) for r in P.rejected_records(frame(spark, values), FLOW).collect()}
    assert got == {
        0: ("null_payload", None, []),
        1: ("too_few_fields", 2, []),
        2: ("bad_number", 45, ["total_octets", "qoe_in_external"]),
        3: ("too_few_fields", 1, []),
    }


def test_legacy_layout_repeats_destination(spark):
    row = P.parse_lenient(frame(spark, [payload()]), LEGACY, only=["dst_ip", "content_category"]).first()
    assert row.dst_ip == row.content_category == "198.51.100.1"


def test_sentinel_option_in_typed_parse(spark):
    sent = payload().replace(b",7,203.0.113.1,", b",4294967295,203.0.113.1,")
    df = frame(spark, [sent])
    assert P.parse_lenient(df, FLOW).first().external_rtt == -1
    split = P.with_fields(df)
    assert P.lenient_records(split, FLOW, sentinel=4294967295).first().external_rtt == 0
    assert P.strict_records(split, FLOW, sentinel=4294967295).first().external_rtt == 0
