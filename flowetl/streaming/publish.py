"""The feed published for other teams: the same messages with tokens in place of subscriber identifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.functions.crypto import encrypt_column
from flowetl.functions.numbers import long_or_zero
from flowetl.layout import FLOW, Layout
from flowetl.operators.parse import width_filter, with_fields
from flowetl.streaming.ingest import new_messages

IDENTIFIERS = ("msisdn", "imsi", "device_id")


def anonymized_messages(messages: DataFrame, key: str, topic: str, layout: Layout = FLOW,
                        identifiers: tuple[str, ...] = IDENTIFIERS) -> DataFrame:
    """Messages for ``topic``: (topic, key, value, source_partition, source_offset).

    Messages with exactly the layout's width are put together again field by
    field, each identifier as the token of the number read from it. The key
    is the token of the layout's key column, never the original key.
    """
    hidden = {c.field: c.name for c in layout.columns if c.name in identifiers or c.name == layout.key_column}
    tokens = {name: encrypt_column(long_or_zero(F.get(F.col("fields"), at)), key) for at, name in hidden.items()}
    split = width_filter(with_fields(messages), layout.width).select("partition", "offset", "fields", *[t.alias(f"_{n}") for n, t in tokens.items()])
    fields = [F.col(f"_{hidden[i]}") if hidden.get(i) in identifiers else F.get(F.col("fields"), i) for i in range(layout.width)]
    return split.select(F.lit(topic).alias("topic"), F.col(f"_{layout.key_column}").alias("key"), F.concat_ws(",", *fields).alias("value"),
                        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"))


def publish(spark: SparkSession, stream: DataFrame, path: str, checkpoint: str, key: str, topic: str, layout: Layout = FLOW):
    """Start publishing a message stream into Parquet files under ``path``; return the streaming query.

    Each batch has a folder of its own that a second delivery replaces, and
    copies of a message in later batches are left out, so a stop loses and
    repeats nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        new, _, _ = new_messages(spark, batch, f"{path}_seen", "published", batch_id)
        (anonymized_messages(new, key, topic, layout).withColumn("batch", F.lit(batch_id)).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(path))

    return stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("topic string, key string, value string, source_partition int, source_offset long").parquet(path)
