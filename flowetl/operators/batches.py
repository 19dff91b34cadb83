"""Per-batch reports over an archived topic.

On a live stream these run inside ``foreachBatch`` on the batch DataFrame.
Over an archive, a batch is a fixed interval of the message timestamp
(``batch_start``), so every report is one grouped aggregation that Spark
combines map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowetl.functions.timing import batch_start
from flowetl.layout import FLOW, Layout
from flowetl.operators.parse import COORDS, parse_lenient, parse_strict, typed_columns, width_filter, with_fields
from flowetl.operators.privacy import anonymize_table
from flowetl.sources.messages import distinct_messages


def with_batch(messages: DataFrame, seconds: int = 3600) -> DataFrame:
    """Add ``batch_start``, the start of the message's ``seconds``-long interval."""
    return messages.withColumn("batch_start", batch_start(F.col("timestamp"), seconds))


def batch_row_count(messages: DataFrame, layout: Layout = FLOW, seconds: int = 3600) -> DataFrame:
    """Per batch: all messages and those the lenient parse accepts."""
    df = with_fields(with_batch(messages, seconds), ["batch_start"])
    accepted = (F.size("fields") == F.lit(layout.width))
    df = distinct_messages(df.select(*COORDS, "batch_start", F.coalesce(accepted, F.lit(False)).alias("ok")))
    return df.groupBy("batch_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("ok"), F.lit(1))).alias("accepted"),
    )


def count_by_load_date(messages: DataFrame, layout: Layout = FLOW, seconds: int = 3600) -> DataFrame:
    """Per batch and load date: records the strict parse accepts (not running totals)."""
    df = parse_strict(with_batch(messages, seconds), layout, keep=["batch_start"], only=[layout.date_column])
    return (
        distinct_messages(df)
        .groupBy("batch_start", F.col(layout.date_column).alias("load_date"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def batch_first_date(messages: DataFrame, layout: Layout = FLOW, seconds: int = 3600) -> DataFrame:
    """Per batch: the load date of its first accepted record (smallest partition, then offset)."""
    df = parse_lenient(with_batch(messages, seconds), layout, keep=["batch_start"], only=[layout.date_column])
    return df.groupBy("batch_start").agg(
        F.min_by(F.col(layout.date_column), F.struct("partition", "offset")).alias("first_load_date")
    )


def batch_preview(messages: DataFrame, key: str, layout: Layout = FLOW, seconds: int = 3600,
                  rows: int = 20) -> DataFrame:
    """The first ``rows`` anonymised records of each batch, by partition then offset.

    Messages are ranked by their coordinates before they are typed; copies
    share a rank. Spark's window group limit keeps only the first ranks of
    each task, so the shuffle carries those payloads and no others. The
    subscriber number is tokenised before anything is shown.
    """
    accepted = width_filter(with_fields(with_batch(messages, seconds), ["batch_start"]), layout.width)
    w = Window.partitionBy("batch_start").orderBy("partition", "offset")
    ranked = accepted.withColumn("_rank", F.dense_rank().over(w)).where(F.col("_rank") <= rows)
    first = distinct_messages(ranked.select("batch_start", "partition", "offset", "fields")).select(
        "batch_start", "partition", "offset", *typed_columns(layout))
    shown = anonymize_table(first, "y", key, layout.key_column)
    rest = [c for c in shown.columns if c not in ("batch_start", "partition", "offset")]
    return shown.select("batch_start", "partition", "offset", *rest)

