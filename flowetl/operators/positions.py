"""Read positions: where each partition starts, ends and where consumers stand.

The position store keeps, per consumer group and topic, text of the form
``partition:offset,partition:offset`` naming where each partition's last
batch started. These operators parse that text, pick the position a restart
resumes from, and relate positions to the log itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowetl.functions.timing import batch_start
from flowetl.operators.joins import join_small
from flowetl.sources.messages import distinct_messages

ENTRY_TEXT = r"\A[+-]?[0-9]+:[+-]?[0-9]+\z"


def log_bounds(messages: DataFrame, at=None) -> DataFrame:
    """Per (topic, partition): earliest offset, latest offset (largest + 1), and
    when ``at`` is given, the first offset whose timestamp is at or after it.

    Min, max and a conditional min are algebraic, so each task reduces its
    share before the shuffle and a hot partition costs nothing extra. Copies
    of a message do not change any of them, so no de-duplication is needed.
    """
    aggs = [
        F.min("offset").alias("earliest_offset"),
        (F.max("offset") + F.lit(1)).alias("latest_offset"),
    ]
    if at is not None:
        t = F.lit(at).cast("timestamp") if not isinstance(at, Column) else at
        aggs.append(F.min(F.when(F.col("timestamp") >= t, F.col("offset"))).alias("_first_at"))
    df = messages.groupBy("topic", "partition").agg(*aggs)
    if at is not None:
        df = df.withColumn("offset_at_time", F.coalesce(F.col("_first_at"), F.col("latest_offset"))).drop("_first_at")
    return df


def offsets_at_time(messages: DataFrame, at) -> DataFrame:
    """Per partition: earliest, latest and the first offset at or after ``at``."""
    return log_bounds(messages, at)


def offset_ledger(messages: DataFrame, seconds: int = 3600) -> DataFrame:
    """Per batch and partition: first offset, offset after the last, distinct messages.

    Counted before any parsing or filtering, so rejected and null messages
    still advance the ledger.
    """
    df = messages.select("topic", "partition", "offset", batch_start(F.col("timestamp"), seconds).alias("batch_start"))
    return df.groupBy("topic", "partition", "batch_start").agg(
        F.min("offset").alias("from_offset"),
        (F.max("offset") + F.lit(1)).alias("until_offset"),
        F.count_distinct("offset").alias("messages"),
    )


def render_offset_text(ledger: DataFrame, by: list[str]) -> DataFrame:
    """The store's text form of a ledger: ``partition:from_offset`` in partition order, joined by commas."""
    entry = F.struct(F.col("partition").alias("p"), F.col("from_offset").alias("o"))
    return ledger.groupBy(*by).agg(F.sort_array(F.collect_list(entry)).alias("_e")).select(
        *by,
        F.array_join(
            F.transform("_e", lambda e: F.concat(e["p"].cast("string"), F.lit(":"), e["o"].cast("string"))), ","
        ).alias("offsets_text"),
    )


def save_coordinates(saves: DataFrame) -> DataFrame:
    """Add ``group_id`` and ``topic`` from ``/consumers/<group>/offsets/<topic>``."""
    parts = F.split(F.col("znode_path"), "/", -1)
    return saves.withColumn("group_id", F.get(parts, 2)).withColumn("topic", F.get(parts, 4))


def save_entries(saves: DataFrame) -> DataFrame:
    """One row per comma-separated entry of each save, with its position in the text."""
    return saves.select(
        "*", F.posexplode(F.split(F.col("data"), ",", -1)).alias("entry_pos", "entry")
    )


def save_validity(saves: DataFrame) -> DataFrame:
    """Per save: ``valid`` (all entries well formed) and the problems of its text."""
    entries = F.split(F.col("data"), ",", -1)
    malformed = F.exists(entries, lambda e: ~e.rlike(ENTRY_TEXT) | F.split(e, ":", 2)[0].try_cast("int").isNull())
    parts = F.transform(entries, lambda e: F.when(e.rlike(ENTRY_TEXT), F.split(e, ":", 2)[0].try_cast("bigint")))
    well_parts = F.filter(parts, lambda p: p.isNotNull())
    repeated = F.size(well_parts) > F.size(F.array_distinct(well_parts))
    state = (
        F.when(F.col("data").isNull(), F.array(F.lit("null_data")))
        .when(F.col("data") == F.lit(""), F.array(F.lit("empty_data")))
        .otherwise(
            F.filter(
                F.array(
                    F.when(malformed, F.lit("malformed_entry")),
                    F.when(repeated, F.lit("repeated_partition")),
                ),
                lambda x: x.isNotNull(),
            )
        )
    )
    valid = F.col("data").isNotNull() & (F.col("data") != F.lit("")) & ~malformed
    return saves.withColumn("text_problems", state).withColumn("valid", F.coalesce(valid, F.lit(False)))


def parse_offset_text(saves: DataFrame) -> DataFrame:
    """One row per valid save and partition it lists; a later entry for a partition wins."""
    df = save_entries(save_validity(save_coordinates(saves)).where(F.col("valid")))
    df = df.select(
        "mzxid", "group_id", "topic", "mtime", "entry_pos",
        F.split(F.col("entry"), ":", 2)[0].try_cast("bigint").alias("_p"),
        F.split(F.col("entry"), ":", 2)[1].try_cast("bigint").alias("offset"),
    )
    return (
        df.groupBy("mzxid", "group_id", "topic", "mtime", "_p")
        .agg(F.max_by("offset", "entry_pos").alias("offset"))
        .select("mzxid", "group_id", "topic", "mtime", F.col("_p").try_cast("int").alias("partition"), "offset")
    )


def stored_offsets(saves: DataFrame) -> DataFrame:
    """Per (group, topic, partition): the position of the latest valid save listing it.

    Latest by ``mtime``, ties by larger ``mzxid``. A partition missing from
    the newest save keeps its older position.
    """
    entries = parse_offset_text(saves)
    return entries.groupBy("group_id", "topic", "partition").agg(
        F.max_by(F.struct(F.col("offset").alias("from_offset"), F.col("mtime").alias("saved_at"), "mzxid"),
                 F.struct("mtime", "mzxid")).alias("_s")
    ).select("group_id", "topic", "partition", "_s.from_offset", "_s.saved_at", "_s.mzxid")


def resume_from_offsets(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """Messages at or after each partition's stored position (inclusive).

    ``positions`` holds ``partition, from_offset`` for one topic; a partition
    without a position is read from its start. Positions are one row per
    partition, so they are broadcast once their size is checked.
    """
    pos = positions.select(F.col("partition"), F.col("from_offset").alias("_from"))
    joined = join_small(messages, pos, ["partition"], "left")
    kept = joined.where(F.col("offset") >= F.coalesce(F.col("_from"), F.lit(-(2**63))))
    return kept.select(*messages.columns)


def ledger_positions(ledger: DataFrame) -> DataFrame:
    """Per (topic, partition), the offset after the last message that an ingest's own ledger records as taken."""
    return ledger.groupBy("topic", "partition").agg(F.max("until_offset").alias("from_offset"))


def start_positions_at(messages: DataFrame, at) -> DataFrame:
    """Per partition, the start offset of a run beginning at time ``at``."""
    return log_bounds(messages, at).select("topic", "partition", F.col("offset_at_time").alias("from_offset"))


def consumer_lag(messages: DataFrame, stored: DataFrame) -> DataFrame:
    """Per group and partition: end of log, stored position, lag and pending messages.

    ``messages`` are one topic's; ``stored`` is :func:`stored_offsets` for
    that topic. Every message is counted once, under the highest stored
    position of its partition that it has reached; each group then adds up
    the counts from its own position on. The work on the log does not grow
    with the number of groups.
    """
    distinct = distinct_messages(messages.select("topic", "partition", "offset"))
    positions = stored.select("group_id", "topic", "partition", "from_offset")
    groups = stored.select("group_id", "topic").distinct()
    marks = positions.groupBy("topic", "partition").agg(F.collect_set("from_offset").alias("_marks"))
    reached = F.array_max(F.filter("_marks", lambda mark: mark <= F.col("offset")))
    counts = join_small(distinct, marks, ["topic", "partition"], "left").groupBy(
        "topic", "partition", reached.alias("_reached")).agg(F.count("*").alias("_n"), F.max("offset").alias("_last"))
    bounds = counts.groupBy("topic", "partition").agg(
        (F.max("_last") + F.lit(1)).alias("latest_offset"), F.sum("_n").alias("_all")
    )
    grid = bounds.join(groups, "topic").join(positions, ["group_id", "topic", "partition"], "left")
    pending = (
        positions.join(counts, ["topic", "partition"])
        .where(F.col("_reached") >= F.col("from_offset"))
        .groupBy("group_id", "topic", "partition").agg(F.sum("_n").alias("_pending"))
    )
    out = grid.join(pending, ["group_id", "topic", "partition"], "left")
    return out.select(
        "group_id", "partition", "latest_offset", "from_offset",
        (F.col("latest_offset") - F.col("from_offset")).alias("lag_offsets"),
        F.when(F.col("from_offset").isNull(), F.col("_all"))
        .otherwise(F.coalesce(F.col("_pending"), F.lit(0))).alias("pending"),
    )


def offset_save_anomalies(saves: DataFrame, messages: DataFrame) -> DataFrame:
    """Saves a restart could not use or that point outside the log, with every problem."""
    checked = save_validity(save_coordinates(saves))
    bounds = log_bounds(messages)
    entries = parse_offset_text(saves).join(bounds, ["topic", "partition"], "left")
    entry_problems = entries.select(
        "mzxid",
        F.when(F.col("earliest_offset").isNull(), F.lit("unknown_partition")).alias("a"),
        F.when(F.col("offset") < F.col("earliest_offset"), F.lit("before_log_start")).alias("b"),
        F.when(F.col("offset") > F.col("latest_offset"), F.lit("beyond_log_end")).alias("c"),
    ).groupBy("mzxid").agg(
        F.array_compact(F.array_distinct(F.flatten(F.collect_list(F.array("a", "b", "c"))))).alias("_ep")
    )
    out = checked.join(entry_problems, "mzxid", "left").select(
        "mzxid", "znode_path",
        F.array_sort(F.array_distinct(F.concat(F.col("text_problems"),
                                               F.coalesce(F.col("_ep"), F.array().cast("array<string>"))))).alias("problems"),
    )
    return out.where(F.size("problems") > 0)
