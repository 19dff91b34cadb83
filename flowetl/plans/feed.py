"""Jobs that decode, split and type the feed message by message."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.functions import numbers as N
from flowetl.functions import crypto as C
from flowetl.functions.text import payload_text as decode, scrub_newlines as scrub
from flowetl.operators import parse as P
from flowetl.operators.privacy import anonymize_table as anonymize
from flowetl.plans import common
from flowetl.sources.messages import distinct_messages

ALL_TOPICS = None


def _all(spark, tables_dir):
    return common.messages(spark, tables_dir, ALL_TOPICS)


def daily_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid flow records per load date over the whole feed."""
    lay = common.layout(spark, tables_dir)
    df = distinct_messages(P.parse_lenient(common.messages(spark, tables_dir), lay, only=[lay.date_column]))
    return df.groupBy(F.col(lay.date_column).alias("load_date")).agg(F.count(F.lit(1)).alias("count"))


def payload_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each message's value as UTF-8 text, key dropped."""
    df = _all(spark, tables_dir).select(*P.COORDS, decode(F.col("value")).alias("payload"))
    return distinct_messages(df)


def scrub_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payloads with every CR and LF replaced by NUL."""
    df = _all(spark, tables_dir).where(F.col("value").isNotNull())
    return distinct_messages(df.select(*P.COORDS, scrub(decode(F.col("value"))).alias("scrubbed")))


def split_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload fields and their count, for messages with a value."""
    df = P.with_fields(_all(spark, tables_dir)).where(F.col("fields").isNotNull())
    return distinct_messages(df)


def width_filter(spark: SparkSession, tables_dir: str, width: int = 45) -> DataFrame:
    """Messages with exactly ``width`` fields."""
    return distinct_messages(P.width_filter(P.with_fields(_all(spark, tables_dir)), width).drop("field_count"))


def _distinct_raw(spark, tables_dir, topic=ALL_TOPICS, extra=()) -> DataFrame:
    """One row per message with its raw value, de-duplicated before any parsing.

    Parsing after the exchange parses each message once and keeps the
    shuffle to the raw payload rather than 46 typed columns.
    """
    msgs = common.messages(spark, tables_dir, topic)
    return distinct_messages(msgs.select(*P.COORDS, "value", *extra))


def parse_lenient(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flow records of 45-field messages, bad numbers as 0."""
    return P.parse_lenient(_distinct_raw(spark, tables_dir), common.layout(spark, tables_dir))


def parse_strict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed flow records of messages whose numbers are all well formed."""
    return P.parse_strict(_distinct_raw(spark, tables_dir), common.layout(spark, tables_dir))


def rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the strict parse refuses, with reason and offending columns.

    Refusals are decided on the scan side and only the refused messages'
    narrow rows are de-duplicated, so payloads never cross a shuffle.
    """
    return distinct_messages(P.rejected_records(_all(spark, tables_dir), common.layout(spark, tables_dir)))


def parse_legacy_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records parsed with the legacy layout: content category repeats the destination IP."""
    lay = common.layout(spark, tables_dir, "legacy")
    df = P.parse_lenient(_all(spark, tables_dir), lay, only=["dst_ip", "content_category"])
    return distinct_messages(df)


def _field(spark, tables_dir, index: int) -> DataFrame:
    df = P.with_fields(_all(spark, tables_dir)).where(F.size("fields") > F.lit(index))
    return df.select(*P.COORDS, F.get(F.col("fields"), index).alias("field_text"), "fields")


def long_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 7 (total octets) read as a 64-bit integer, 0 when malformed."""
    df = _field(spark, tables_dir, 7)
    return distinct_messages(df.select(*P.COORDS, "field_text", N.long_or_zero(F.col("field_text")).alias("value")))


def float_or_zero(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field 30 read as a 32-bit float, 0.0 when malformed."""
    df = _field(spark, tables_dir, 30)
    return distinct_messages(df.select(*P.COORDS, "field_text", N.float_or_zero(F.col("field_text")).alias("value")))


def epoch_to_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flow end and start (fields 4 and 5) as timestamps."""
    df = _field(spark, tables_dir, 5)
    return distinct_messages(df.select(
        *P.COORDS,
        N.epoch_to_timestamp(N.long_or_zero(F.get(F.col("fields"), 4))).alias("flow_end"),
        N.epoch_to_timestamp(N.long_or_zero(F.get(F.col("fields"), 5))).alias("flow_start"),
    ))


def narrow_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round-trip times (fields 12 and 26) as 64-bit values and narrowed to 32 bits."""
    df = _field(spark, tables_dir, 26).select(
        *P.COORDS,
        N.long_or_zero(F.get(F.col("fields"), 12)).alias("external_rtt_long"),
        N.long_or_zero(F.get(F.col("fields"), 26)).alias("internal_rtt_long"),
    )
    return distinct_messages(df.select(
        "*", N.narrow_to_int(F.col("external_rtt_long")).alias("external_rtt"),
        N.narrow_to_int(F.col("internal_rtt_long")).alias("internal_rtt"),
    ))


def stamp_load_date(spark: SparkSession, tables_dir: str, as_of: str = "2026-02-16") -> DataFrame:
    """Accepted records stamped with a fixed processing date."""
    lay = common.layout(spark, tables_dir)
    df = P.parse_lenient(_all(spark, tables_dir), lay, only=[lay.date_column])
    return distinct_messages(df.select(*P.COORDS, F.col(lay.date_column).alias("load_date"),
                                       N.stamp_load_date(as_of).alias("stamped_date")))


def replace_sentinel(spark: SparkSession, tables_dir: str, sentinel: int = N.SENTINEL) -> DataFrame:
    """Round-trip times with the sentinel turned into 0 before narrowing."""
    lay = common.layout(spark, tables_dir)
    df = P.width_filter(P.with_fields(_all(spark, tables_dir)), lay.width)
    ext = next(c for c in lay.columns if c.name == "external_rtt").field
    inn = next(c for c in lay.columns if c.name == "internal_rtt").field
    return distinct_messages(df.select(
        *P.COORDS,
        N.narrow_to_int(N.replace_sentinel(N.long_or_zero(F.get(F.col("fields"), ext)), sentinel)).alias("external_rtt"),
        N.narrow_to_int(N.replace_sentinel(N.long_or_zero(F.get(F.col("fields"), inn)), sentinel)).alias("internal_rtt"),
    ))


def encrypt_column(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """Token of every distinct subscriber number of accepted records.

    Numbers are de-duplicated before encryption (partial aggregation on each
    task), so each distinct number is encrypted once per task at most.
    """
    k = common.key(spark, key)
    lay = common.layout(spark, tables_dir)
    df = P.parse_lenient(common.messages(spark, tables_dir), lay, only=[lay.key_column])
    nums = df.select(F.col(lay.key_column).alias("msisdn")).distinct()
    return nums.select("msisdn", C.encrypt_column(F.col("msisdn"), k).alias("token"))


def decrypt_tokens(tokens: DataFrame, key: str) -> DataFrame:
    """Plain text of each distinct input text (``token`` column); null when not a token."""
    return tokens.select("token").distinct().select("token", C.decrypt_column(F.col("token"), key).alias("plaintext"))


def anonymize_table(spark: SparkSession, tables_dir: str, flag: str = "y", key: str | None = None) -> DataFrame:
    """Accepted records with the subscriber number tokenised and moved last."""
    k = common.key(spark, key)
    lay = common.layout(spark, tables_dir)
    records = P.parse_lenient(_distinct_raw(spark, tables_dir, common.MAIN_TOPIC), lay)
    return anonymize(records, flag, k, lay.key_column)
