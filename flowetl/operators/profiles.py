"""Feed profiles: how much input is lost, duplicated, late, skewed or hot.

Each profile is a grouped aggregation. Messages are first reduced to the
few columns the profile needs and de-duplicated on their coordinates, so
shuffles carry keys and small values, never payloads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowetl.functions.crypto import encrypt_column
from flowetl.functions.numbers import SENTINEL, long_or_zero
from flowetl.functions.timing import utc_date
from flowetl.layout import FLOW, Layout
from flowetl.operators.parse import COORDS, field_value, parse_lenient, strict_ok, with_fields
from flowetl.sources.messages import distinct_messages


def field_count_profile(messages: DataFrame) -> DataFrame:
    """Messages per topic and field count (null for null payloads)."""
    df = distinct_messages(with_fields(messages).select(*COORDS, "field_count"))
    return df.groupBy("topic", "field_count").agg(F.count(F.lit(1)).alias("messages"))


def reconciliation(messages: DataFrame, layout: Layout = FLOW) -> DataFrame:
    """Per (topic, partition): raw rows, messages, lenient and strict acceptance, rejections.

    Raw rows are counted map-side in the same pass; acceptance flags are
    computed before the de-duplication so the payload never crosses a shuffle.
    """
    df = with_fields(messages).select(
        *COORDS,
        F.coalesce(F.size("fields") == F.lit(layout.width), F.lit(False)).alias("lenient"),
        strict_ok(layout).alias("strict"),
    )
    per_message = df.groupBy(*COORDS).agg(
        F.count(F.lit(1)).alias("rows"), F.max("lenient").alias("lenient"), F.max("strict").alias("strict")
    )
    return per_message.groupBy("topic", "partition").agg(
        F.sum("rows").alias("raw_rows"),
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("lenient"), F.lit(1))).alias("accepted_lenient"),
        F.count(F.when(F.col("strict"), F.lit(1))).alias("accepted_strict"),
        F.count(F.when(~F.col("strict"), F.lit(1))).alias("rejected_strict"),
    )


def duplicate_message_report(messages: DataFrame) -> DataFrame:
    """Coordinates held by two or more rows, with the number of copies."""
    return (
        messages.groupBy(*COORDS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
    )


def producer_retry_report(messages: DataFrame) -> DataFrame:
    """Groups of distinct messages with equal topic, partition, key bytes and value bytes.

    Payloads are compared through SHA-256 digests plus their lengths, so the
    shuffles move 70 bytes per message instead of the payload.
    """
    df = messages.where(F.col("value").isNotNull()).select(
        *COORDS,
        F.sha2(F.col("value"), 256).alias("_vd"), F.length("value").alias("_vl"),
        F.sha2(F.col("key"), 256).alias("_kd"), F.length("key").alias("_kl"),
    )
    df = distinct_messages(df)
    return (
        df.groupBy("topic", "partition", "_vd", "_vl", "_kd", "_kl")
        .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
             F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
        .select("topic", "partition", "first_offset", "last_offset", "copies")
    )


GAP_BLOCK = 1 << 20


def offset_gap_report(messages: DataFrame, block: int = GAP_BLOCK) -> DataFrame:
    """Maximal runs of absent offsets between each partition's smallest and largest.

    Offsets are cut into blocks of ``block`` consecutive values. Gaps inside
    a block come from a window over that block alone (at most ``block``
    rows, since offsets are unique in a partition); gaps between blocks come
    from a window over per-block minima and maxima. A hot partition is thus
    spread over many tasks instead of being sorted whole by one.
    """
    df = distinct_messages(messages.select(*COORDS)).withColumn(
        "_blk", F.floor(F.col("offset") / F.lit(block))
    )
    inner = Window.partitionBy("topic", "partition", "_blk").orderBy("offset")
    within = df.withColumn("_next", F.lead("offset").over(inner)).where(
        F.col("_next") > F.col("offset") + F.lit(1)
    ).select("topic", "partition", F.col("offset").alias("_last"), "_next")
    blocks = df.groupBy("topic", "partition", "_blk").agg(F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    outer = Window.partitionBy("topic", "partition").orderBy("_blk")
    between = blocks.withColumn("_next", F.lead("_lo").over(outer)).where(
        F.col("_next") > F.col("_hi") + F.lit(1)
    ).select("topic", "partition", F.col("_hi").alias("_last"), "_next")
    gaps = within.unionByName(between)
    return gaps.select(
        "topic", "partition",
        (F.col("_last") + F.lit(1)).alias("gap_from"),
        F.col("_next").alias("gap_until"),
        (F.col("_next") - F.col("_last") - F.lit(1)).alias("missing"),
    )


def late_arrival_report(messages: DataFrame, layout: Layout = FLOW) -> DataFrame:
    """Accepted flows whose load date differs from their UTC arrival date."""
    df = parse_lenient(messages, layout, keep=["timestamp"], only=[layout.date_column])
    df = distinct_messages(df.select(
        *COORDS, F.col(layout.date_column).alias("load_date"),
        F.date_format(utc_date(F.col("timestamp")), "yyyy-MM-dd").alias("arrival_date"),
    ))
    return (
        df.where(F.col("load_date") != F.col("arrival_date"))
        .groupBy("load_date", "arrival_date").agg(F.count(F.lit(1)).alias("messages"))
    )


def partition_skew_report(messages: DataFrame) -> DataFrame:
    """Messages per partition and their share of the topic's messages."""
    per = distinct_messages(messages.select(*COORDS)).groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages")
    )
    total = Window.partitionBy("topic")
    return per.withColumn("share", F.col("messages") / F.sum("messages").over(total))


def hot_key_report(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys with most messages per topic, ties by key text; share of all messages.

    Counting per key is a partial-then-final aggregation, so the hottest key
    is pre-counted on every task and never lands whole on one reducer.
    """
    df = distinct_messages(messages.select(*COORDS, "key"))
    per_key = df.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    totals = df.groupBy("topic").agg(F.count(F.lit(1)).alias("_total"))
    key_text = F.make_valid_utf8(F.col("key").cast("string"))
    w = Window.partitionBy("topic").orderBy(F.col("messages").desc(), key_text.asc(), F.col("key").asc())
    ranked = per_key.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.join(totals, "topic").select(
        "topic", F.col("rank").cast("int").alias("rank"), key_text.alias("key_text"), "messages",
        (F.col("messages") / F.col("_total")).alias("share"),
    )


def rejection_reasons_by_day(rejected: DataFrame) -> DataFrame:
    """Refused messages per UTC arrival date and reason (``rejected`` keeps ``timestamp``)."""
    df = distinct_messages(rejected.select(*COORDS, "timestamp", "reason"))
    return df.groupBy(utc_date(F.col("timestamp")).alias("arrival_date"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )


def daily_volume_by_site(messages: DataFrame, layout: Layout = FLOW) -> DataFrame:
    """Flows, octets and distinct subscribers per load date, site and business unit.

    A sum of octets beyond 64 bits is null.
    """
    cols = ["load_date", "site_name", "business_unit", "total_octets", "in_octets", "out_octets", "msisdn"]
    df = distinct_messages(parse_lenient(messages, layout, only=cols))
    return df.groupBy("load_date", "site_name", "business_unit").agg(
        F.count(F.lit(1)).alias("flows"),
        F.sum(F.col("total_octets").cast("decimal(20,0)")).try_cast("bigint").alias("total_octets"),
        F.sum(F.col("in_octets").cast("decimal(20,0)")).try_cast("bigint").alias("in_octets"),
        F.sum(F.col("out_octets").cast("decimal(20,0)")).try_cast("bigint").alias("out_octets"),
        F.count_distinct("msisdn").alias("subscribers"),
    )


def sentinel_rtt_report(messages: DataFrame, layout: Layout = FLOW, sentinel: int = SENTINEL) -> DataFrame:
    """Accepted flows per probe and how many carry the round-trip-time sentinel."""
    probe = next(c for c in layout.columns if c.name == "probe_id")
    ext = next(c for c in layout.columns if c.name == "external_rtt")
    inn = next(c for c in layout.columns if c.name == "internal_rtt")
    df = with_fields(messages).where(F.size("fields") == F.lit(layout.width)).select(
        *COORDS,
        field_value(F.col("fields"), probe.field, probe.dtype).alias("probe_id"),
        (long_or_zero(F.get(F.col("fields"), ext.field)) == F.lit(sentinel)).alias("ext"),
        (long_or_zero(F.get(F.col("fields"), inn.field)) == F.lit(sentinel)).alias("inn"),
    )
    return distinct_messages(df).groupBy("probe_id").agg(
        F.count(F.lit(1)).alias("flows"),
        F.count(F.when(F.col("ext"), F.lit(1))).alias("external_sentinel"),
        F.count(F.when(F.col("inn"), F.lit(1))).alias("internal_sentinel"),
    )


def subscriber_counts(messages: DataFrame, key: str, layout: Layout = FLOW) -> DataFrame:
    """Distinct subscribers per load date, by clear number and by token.

    Copies of a message cannot change a distinct count, so no
    de-duplication on coordinates is needed. The token is computed once per
    distinct (date, number) pair rather than once per message.
    """
    df = parse_lenient(messages, layout, only=[layout.date_column, layout.key_column])
    pairs = df.select(F.col(layout.date_column).alias("load_date"), F.col(layout.key_column).alias("m")).distinct()
    return pairs.withColumn("t", encrypt_column(F.col("m"), key)).groupBy("load_date").agg(
        F.count_distinct("m").alias("subscribers"), F.count_distinct("t").alias("tokens")
    )


def approx_subscribers(messages: DataFrame, layout: Layout = FLOW, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct subscribers per load date.

    Copies of a message do not change a distinct count, so no
    de-duplication shuffle is needed; each task ships one sketch per date.
    """
    df = parse_lenient(messages, layout, only=[layout.date_column, layout.key_column])
    return df.groupBy(F.col(layout.date_column).alias("load_date")).agg(
        F.approx_count_distinct(layout.key_column, rsd).cast("double").alias("subscribers_estimate")
    )


def shared_token_report(messages: DataFrame, key: str, layout: Layout = FLOW) -> DataFrame:
    """Numbers reached from two or more distinct raw texts of the subscriber field."""
    kcol = next(c for c in layout.columns if c.name == layout.key_column)
    df = with_fields(messages).where(F.size("fields") == F.lit(layout.width)).select(
        *COORDS, F.get(F.col("fields"), kcol.field).alias("raw")
    )
    df = distinct_messages(df).withColumn("msisdn", long_or_zero(F.col("raw")))
    out = df.groupBy("msisdn").agg(
        F.count_distinct("raw").alias("raw_texts"), F.count(F.lit(1)).alias("messages")
    ).where(F.col("raw_texts") >= 2)
    return out.select("msisdn", encrypt_column(F.col("msisdn"), key).alias("token"), "raw_texts", "messages")


def rejections_by_probe(messages: DataFrame, layout: Layout = FLOW) -> DataFrame:
    """Per probe and UTC arrival date: messages, strict acceptances and refusals by reason.

    The probe is the first payload field read as the typed record reads it
    (0 when unreadable, null for a null payload), so a probe that starts
    sending broken records shows up on the day it starts.
    """
    probe = next(c for c in layout.columns if c.name == "probe_id")
    split = with_fields(messages, ["timestamp"])
    ok = strict_ok(layout)
    reason = (
        F.when(F.col("fields").isNull(), F.lit("null_payload"))
        .when(F.size("fields") < F.lit(layout.width), F.lit("too_few_fields"))
        .when(~ok, F.lit("bad_number"))
    )
    rows = distinct_messages(split.select(
        *COORDS,
        F.when(F.col("fields").isNotNull(), field_value(F.col("fields"), probe.field, probe.dtype)).alias("probe_id"),
        utc_date(F.col("timestamp")).alias("arrival_date"),
        reason.alias("reason"),
    ))
    return rows.groupBy("probe_id", "arrival_date").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("reason").isNull(), F.lit(1))).alias("accepted"),
        F.count(F.when(F.col("reason") == "null_payload", F.lit(1))).alias("null_payload"),
        F.count(F.when(F.col("reason") == "too_few_fields", F.lit(1))).alias("too_few_fields"),
        F.count(F.when(F.col("reason") == "bad_number", F.lit(1))).alias("bad_number"),
    )
