"""Parquet folders per load date and batch.

A batch is written under ``<path>/load_date=<d>/batch=<id>/`` with dynamic
partition overwrite: writing the same batch again replaces exactly its own
folders, so a replayed batch leaves the same rows, and a batch id that is
unique across runs means a new run never touches an older run's folders.
Each row is filed under its own load date. The write is a plain projection
of the batch: no shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flowetl.layout import FLOW, Layout
from flowetl.sources.messages import COORDINATES

BATCH_COLUMN = "batch"


def write_batch_folders(records: DataFrame, path: str, batch_id, date_column: str = "load_date",
                        date_from: str = "row", rebalance: bool = False) -> None:
    """Write records as Snappy Parquet, replacing only the folders of their batches.

    ``batch_id`` is the batch's id text, or a Column giving each row's batch
    (so many batches of an archive are written by one distributed job).
    ``date_from="first_row"`` files a whole batch under the load date of its
    first record (smallest partition, then offset) instead of each row's.
    Coordinates, when present, are used for that choice and not written.
    ``rebalance`` redistributes rows by folder first, so that adaptive
    execution writes a few files of the advisory size per folder (use it
    when one job writes many batches of an archive).
    """
    df = records.withColumn(BATCH_COLUMN, batch_id if isinstance(batch_id, Column) else F.lit(batch_id))
    if date_from == "first_row":
        first = df.groupBy(BATCH_COLUMN).agg(
            F.min_by(F.col(date_column), F.struct("partition", "offset")).alias("_first")
        )
        df = df.join(first, BATCH_COLUMN).withColumn(date_column, F.col("_first")).drop("_first")
    elif date_from != "row":
        raise ValueError("date_from must be 'row' or 'first_row'")
    data_cols = [c for c in df.columns if c not in COORDINATES]
    df = df.select(*data_cols)
    if rebalance:
        df = df.hint("rebalance", date_column, BATCH_COLUMN)
    (
        df
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "snappy")
        .partitionBy(date_column, BATCH_COLUMN)
        .parquet(path)
    )


def folder_schema(layout: Layout = FLOW, anonymized: bool = False) -> StructType:
    """Schema of records written by :func:`write_batch_folders`, with the batch column."""
    from pyspark.sql.types import _parse_datatype_string

    fields = [StructField(c.name, _parse_datatype_string(c.dtype)) for c in layout.columns]
    if anonymized:
        key = next(f for f in fields if f.name == layout.key_column)
        fields = [f for f in fields if f.name != layout.key_column] + [StructField(key.name, StringType())]
    return StructType(fields + [StructField(BATCH_COLUMN, StringType())])


def read_batch_folders(spark: SparkSession, path: str, layout: Layout = FLOW, anonymized: bool = False,
                       dates: list[str] | None = None) -> DataFrame:
    """Read written records back, optionally only the folders of some load dates.

    The schema is given, so the load date stays text (no date inference) and
    a filter on it prunes folders before any file is opened.
    """
    schema = folder_schema(layout, anonymized)
    df = spark.read.schema(schema).parquet(path)
    if dates is not None:
        df = df.where(F.col(layout.date_column).isin(list(dates)))
    return df.select(*[f.name for f in schema.fields if f.name != BATCH_COLUMN])


def read_flows_by_date_range(spark: SparkSession, path: str, first: str, last: str,
                             layout: Layout = FLOW, anonymized: bool = False) -> DataFrame:
    """Records of the load dates ``first`` to ``last`` (inclusive, ``yyyy-MM-dd``).

    Only folders named by those exact dates are read; other spellings of the
    same days are different values and are left out.
    """
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    dates = [(start + dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]
    return read_batch_folders(spark, path, layout, anonymized, dates)

