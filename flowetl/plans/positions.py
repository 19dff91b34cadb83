"""Jobs over read positions: the log's bounds, the position store, lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.operators import positions as O
from flowetl.plans import common
from flowetl.sources.messages import distinct_messages, read_table

START_TIME = "2026-02-09 00:00:00"


def utc_instant(text: str):
    """A UTC wall-clock time ``yyyy-MM-dd HH:mm:ss`` as an instant, whatever the session time zone."""
    return F.timestamp_seconds(F.unix_seconds(F.to_timestamp(F.lit(text + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")))


def offsets_at_time(spark: SparkSession, tables_dir: str, at: str = START_TIME) -> DataFrame:
    """Per partition: earliest, latest and first offset at or after ``at`` (UTC)."""
    return O.offsets_at_time(common.messages(spark, tables_dir, None), utc_instant(at))


def render_offset_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hourly batch's start positions as ``partition:offset`` text."""
    return O.render_offset_text(O.offset_ledger(common.messages(spark, tables_dir)), ["batch_start"])


def _saves(spark, tables_dir) -> DataFrame:
    return read_table(spark, tables_dir, "offset_saves")


def parse_offset_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per valid position save and partition it lists."""
    return O.parse_offset_text(_saves(spark, tables_dir)).drop("mtime")


def stored_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The position each group would resume from, per topic and partition."""
    return O.stored_offsets(_saves(spark, tables_dir))


def _positions(spark, tables_dir, group: str, topic: str) -> DataFrame:
    stored = O.stored_offsets(_saves(spark, tables_dir))
    return stored.where((F.col("group_id") == group) & (F.col("topic") == topic)).select("partition", "from_offset")


def resume_from_offsets(spark: SparkSession, tables_dir: str, group: str = "flow-etl",
                        topic: str = common.MAIN_TOPIC) -> DataFrame:
    """Messages a restarted group reads: from each stored position on, inclusive.

    With no stored position at all the group starts from the latest offset,
    which reads nothing of the existing log.
    """
    positions = _positions(spark, tables_dir, group, topic).cache()
    msgs = distinct_messages(common.messages(spark, tables_dir, topic).select("topic", "partition", "offset"))
    if positions.isEmpty():
        return msgs.limit(0)
    return O.resume_from_offsets(msgs, positions)


def consumer_lag(spark: SparkSession, tables_dir: str, topic: str = common.MAIN_TOPIC) -> DataFrame:
    """Per group and partition: how far the stored position trails the log end."""
    stored = O.stored_offsets(_saves(spark, tables_dir)).where(F.col("topic") == topic)
    return O.consumer_lag(common.messages(spark, tables_dir, topic), stored)


def offset_save_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position saves a restart could not use or that point outside the log."""
    return O.offset_save_anomalies(_saves(spark, tables_dir), common.messages(spark, tables_dir, None))
