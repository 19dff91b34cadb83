"""Edge vectors of the column functions."""

import math

import pytest
from pyspark.sql import functions as F

from flowetl.functions import crypto, numbers, text
from flowetl.operators.parse import with_fields


def one(spark, expr, value, dtype="string"):
    df = spark.createDataFrame([(value,)], f"v {dtype}")
    return df.select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "payload, expected",
    [
        ("a,b,,", ["a", "b"]),
        ("a,,b", ["a", "", "b"]),
        (",a", ["", "a"]),
        ('a,"b,c"', ["a", '"b', 'c"']),
        ("a,\0", ["a", "\0"]),
        ("", [""]),
        (",,,", []),
        ("a", ["a"]),
    ],
)
def test_split_fields(spark, payload, expected):
    assert one(spark, text.split_fields, payload) == expected


def test_scrub_newlines_keeps_length(spark):
    assert one(spark, text.scrub_newlines, "a\r\nb\n") == "a\0\0b\0"


def test_payload_text_replaces_bad_bytes(spark):
    raw = bytearray(b"ok\xff\xfeab\xe0\x80z")
    assert one(spark, text.payload_text, raw, "binary") == bytes(raw).decode("utf-8", "replace")
    assert one(spark, text.payload_text, None, "binary") is None


@pytest.mark.parametrize(
    "raw, expected",
    [("42", 42), ("+7", 7), ("-7", -7), ("007", 7), ("9223372036854775807", 9223372036854775807),
     ("-9223372036854775808", -9223372036854775808), ("", 0), (" 7", 0), ("7\0", 0), ("1.5", 0),
     ("1e3", 0), ("n/a", 0), ("-", 0), ("9223372036854775808", 0), (None, 0)],
)
def test_long_or_zero(spark, raw, expected):
    assert one(spark, numbers.long_or_zero, raw) == expected


@pytest.mark.parametrize(
    "raw, expected",
    [("1.5", 1.5), (" 1.5 ", 1.5), ("1.5\0", 1.5), ("1.5f", 1.5), ("1e3", 1000.0), ("0x1p3", 8.0),
     ("1e50", math.inf), ("Infinity", math.inf), ("-Infinity", -math.inf), ("1.0E-1", 0.10000000149011612),
     ("", 0.0), ("x", 0.0), ("nan", 0.0), ("inf", 0.0), ("infinity", 0.0), (".", 0.0), ("1e", 0.0)],
)
def test_float_or_zero(spark, raw, expected):
    assert one(spark, numbers.float_or_zero, raw) == expected


def test_float_nan(spark):
    assert math.isnan(one(spark, numbers.float_or_zero, "NaN"))


@pytest.mark.parametrize(
    "value, expected",
    [(2147483647, 2147483647), (2147483648, -2147483648), (4294967295, -1), (4294967296, 0),
     (-2147483649, 2147483647), (0, 0)],
)
def test_narrow_to_int(spark, value, expected):
    assert one(spark, numbers.narrow_to_int, value, "bigint") == expected


@pytest.mark.parametrize(
    "seconds, expected",
    [(0, 0), (-1, -1), (1704067200, 1704067200), (4294967295, 4294967295)],
)
def test_epoch_to_timestamp(spark, seconds, expected):
    df = spark.createDataFrame([(seconds,)], "v bigint")
    got = df.select(F.unix_seconds(numbers.epoch_to_timestamp(F.col("v")))).first()[0]
    assert got == expected


def test_replace_sentinel(spark):
    df = spark.createDataFrame([(4294967295,), (7,)], "v bigint")
    got = [r[0] for r in df.select(numbers.narrow_to_int(numbers.replace_sentinel(F.col("v")))).collect()]
    assert got == [0, 7]
    off = [r[0] for r in df.select(numbers.narrow_to_int(numbers.replace_sentinel(F.col("v"), enabled=False))).collect()]
    assert off == [-1, 7]


def test_stamp_load_date_is_fixed(spark):
    assert spark.range(1).select(numbers.stamp_load_date("2026-02-16")).first()[0] == "2026-02-16"


# The key and vectors below are a public test key, made up for the tests.
KEY = "fixture-key-0001"
VECTORS = [("15550100001", "mbtBmsaenHxDUwzdSGg+EA=="), ("0", "m2iF/DH31p+9gTJvOMvzkg=="), ("7", "B9g9JaGT4bFOUbyRtUj5vA==")]


@pytest.mark.parametrize("plain, token", VECTORS)
def test_encrypt_vectors(spark, plain, token):
    assert one(spark, lambda c: crypto.encrypt_column(c, KEY), plain) == token
    assert one(spark, lambda c: crypto.decrypt_column(c, KEY), token) == plain


def test_encrypt_number_uses_decimal_text(spark):
    assert one(spark, lambda c: crypto.encrypt_column(c, KEY), 15550100001, "bigint") == VECTORS[0][1]


@pytest.mark.parametrize("junk", ["not base64!", "AAAA", "", "15550100001", "nbtBmsaenHxDUwzdSGg+EA=="])
def test_decrypt_junk_is_null(spark, junk):
    assert one(spark, lambda c: crypto.decrypt_column(c, KEY), junk) is None


def test_bad_key_refused():
    with pytest.raises(ValueError):
        crypto.encrypt_column(F.col("x"), "short")


def test_key_hidden_from_plans(spark):
    import contextlib
    import io

    key = "another-key-0002"  # made up for the test
    df = spark.range(2).select(crypto.encrypt_column(F.col("id"), key).alias("t"))
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("extended")
        df.explain("formatted")
    assert key not in buf.getvalue() and key.encode().hex() not in buf.getvalue().lower()
    assert key not in str(spark.sparkContext.getConf().getAll()) + str(spark.conf.getAll)


def test_payload_is_decoded_once(spark):
    split = with_fields(spark.createDataFrame([("t", 0, 0, b"a,b,,")], "topic string, partition int, offset long, value binary"))
    assert split.first()["fields"] == ["a", "b"]
    assert split._jdf.queryExecution().optimizedPlan().toString().lower().count("makevalid") == 1
