"""Message bus envelope, archived dumps and topic streams.

A message carries ``key, value, topic, partition, offset, timestamp`` as the
Kafka source delivers them. Archived dumps keep the same columns; archive
replays can hold one message several times, always as identical rows, so a
message is identified by its coordinates ``(topic, partition, offset)``.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from flowetl.operators.joins import BROADCAST_ROWS

COORDINATES = ["topic", "partition", "offset"]

ENVELOPE = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder holding one ``<name>.parquet`` per table."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame) -> DataFrame:
    """Give a message DataFrame the envelope's column types (text key/value become binary)."""
    cols = []
    for field in ENVELOPE.fields:
        c = F.col(field.name)
        if field.name in ("key", "value") and dict(df.dtypes)[field.name] == "string":
            c = F.encode(c, "UTF-8")
        cols.append(c.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def read_messages(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Archived messages of ``flow_messages``, optionally of one topic (filter pushed to the scan)."""
    df = conform(read_table(spark, tables_dir, "flow_messages"))
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message coordinate.

    Copies of a message are identical rows, and so is anything derived from
    them, so de-duplicating on all projected columns keeps exactly one row
    per coordinate. Grouping on all columns (rather than keeping ``first``
    of the others) lets Spark use a hash aggregate even for text and binary
    columns, with map-side partial de-duplication before the exchange. Apply
    it after projecting to the columns a job needs, so the shuffle moves only
    those. The key includes the offset, so a hot partition still spreads
    over all reducers.
    """
    return df.distinct()


def distinct_payloads(df: DataFrame) -> DataFrame:
    """:func:`distinct_messages` for whole messages: they are dealt by coordinate before copies are looked for.

    Few payloads have a copy in the same part of a file, and a task that looked
    for those while it reads would hold all payloads of that part in memory.
    """
    return distinct_messages(df.repartition(*COORDINATES))


def drop_copies(df: DataFrame, repeated: DataFrame) -> DataFrame:
    """:func:`distinct_payloads` where the coordinates that occur more than once are known.

    Only the messages at ``repeated`` coordinates are shuffled, unless those
    are very many. ``repeated`` should be cheap to read, as it is counted first.
    """
    copied = repeated.count()
    if not copied:
        return df
    if copied > BROADCAST_ROWS:
        return distinct_payloads(df)
    few = F.broadcast(repeated.select(*COORDINATES))
    single = df.join(few, COORDINATES, "left_anti").select(df.columns)
    return single.union(distinct_payloads(df.join(few, COORDINATES, "left_semi").select(df.columns)))


def starting_offsets(topic: str, positions: DataFrame, partitions: int = 0) -> str:
    """Kafka ``startingOffsets`` JSON from stored positions (``partition, from_offset``).

    Positions are one row per partition of one topic, a list bounded by the
    topic's partition count, so they are collected to configure the source.
    Kafka needs every partition listed: those without a position, up to the
    topic's number of ``partitions`` or the highest one stored, start at
    their earliest offset (-2).
    With no position at all the source starts at the latest offset.
    """
    rows = positions.select("partition", "from_offset").collect()
    if not rows:
        return "latest"
    stored = {int(r["partition"]): int(r["from_offset"]) for r in rows}
    return json.dumps({topic: {str(p): stored.get(p, -2) for p in range(max(partitions, *(p + 1 for p in stored)))}})


def kafka_stream_options(brokers: str, topic: str, starting_offsets: str | None = None,
                         max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None,
                         starting_timestamp: int | None = None) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscribed topic.

    ``starting_timestamp`` (epoch milliseconds) starts every partition at
    its first offset at or after that time.
    """
    opts = {"kafka.bootstrap.servers": brokers, "subscribe": topic, "failOnDataLoss": "true"}
    if starting_offsets is not None:
        opts["startingOffsets"] = starting_offsets
    if starting_timestamp is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    if max_offsets_per_trigger is not None:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions is not None:
        opts["minPartitions"] = str(min_partitions)
    return opts


def stream_messages(spark: SparkSession, topic: str, *, path: str | None = None,
                    brokers: str | None = None, starting_offsets: str | None = None,
                    starting_timestamp: int | None = None,
                    max_files_per_trigger: int | None = None,
                    max_offsets_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of one topic's messages in the envelope schema.

    With ``brokers`` it subscribes to the topic through Spark's Kafka source,
    starting at ``starting_offsets`` (JSON, ``earliest`` or ``latest``) or at
    ``starting_timestamp`` (epoch milliseconds) when the checkpoint is new.
    With ``path`` it streams archived Parquet dumps of the envelope (a folder
    that new files are added to) and keeps only the topic's rows; the fixed
    schema is given, never inferred.
    """
    if brokers is not None:
        raw = (
            spark.readStream.format("kafka")
            .options(**kafka_stream_options(brokers, topic, starting_offsets, max_offsets_per_trigger,
                                            starting_timestamp=starting_timestamp))
            .load()
        )
        return raw.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE.fields])
    if path is None:
        raise ValueError("give either brokers or path")
    reader = spark.readStream.schema(ENVELOPE)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path).where(F.col("topic") == F.lit(topic))
