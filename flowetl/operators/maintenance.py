"""Upkeep of flow tables: merging small files, moving tokens to a new key and erasing a subscriber.

Each rewrites only the load dates it has to, can be stopped at any moment and
run again (see :mod:`flowetl.sinks.rewrite`), and leaves none of the old data
files. Stop the ingest first; it can go on afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.functions.crypto import decrypt_column, encrypt_column
from flowetl.sinks.rewrite import finish_rewrite, of_dates, rewrite_dates

FILE_BYTES = 128 << 20


def files_by_date(spark: SparkSession, table: str, date_column: str = "load_date") -> DataFrame:
    """(date, files, bytes): the data files that hold each load date's records. Reads no record."""
    spark.catalog.refreshTable(table)
    # Each file with records has one first row, so that no paths have to be compared.
    held = spark.table(table).where(F.col("_metadata.row_index") == 0).select(F.col(date_column).alias("date"), F.col("_metadata.file_size").alias("size"))
    return held.groupBy("date").agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def compact_table(spark: SparkSession, table: str, date_column: str = "load_date", file_bytes: int = FILE_BYTES) -> None:
    """Merge the files of every load date that has more of them than ``file_bytes`` each would need."""
    finish_rewrite(spark, table, date_column)
    needed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / file_bytes))
    crowded = files_by_date(spark, table, date_column).withColumn("needed", needed).where(F.col("files") > F.col("needed"))
    parts = {r.date: r.needed for r in crowded.collect()}
    if not parts:
        return
    rows = spark.table(table)
    wanted = spark.createDataFrame([(d or "", n) for d, n in parts.items()], "_date string, _parts long")
    dealt = rows.where(of_dates(date_column, list(parts))).join(F.broadcast(wanted), F.coalesce(date_column, F.lit("")) == F.col("_date"))
    dealt = dealt.repartition("_date", F.pmod(F.xxhash64(*rows.columns), F.col("_parts")))
    rewrite_dates(table, list(parts), dealt, date_column)


def rotate_token_key(spark: SparkSession, table: str, old_key: str, new_key: str, column: str = "msisdn",
                     date_column: str = "load_date") -> None:
    """Replace every token under ``old_key`` by the same number's token under ``new_key``.

    Numbers are clear only inside the expression that re-encrypts them. Text
    that is no number's token under the old key stays as it is, so tokens
    that an earlier run converted are left alone.
    """
    finish_rewrite(spark, table, date_column)
    rows = spark.table(table).withColumn("_number", decrypt_column(F.col(column), old_key))
    old = F.coalesce(F.col("_number").rlike(r"\A-?[0-9]+\z"), F.lit(False))
    dates = [r[0] for r in rows.where(old).select(date_column).distinct().collect()]
    changed = F.when(old, encrypt_column(F.col("_number"), new_key)).otherwise(F.col(column))
    rewrite_dates(table, dates, rows.where(of_dates(date_column, dates)).withColumn(column, changed).hint("rebalance", date_column), date_column)


def erase_subscriber(spark: SparkSession, table: str, number: int, key: str | None = None, column: str = "msisdn",
                     date_column: str = "load_date") -> dict[str, int]:
    """Erase the records of one subscriber; return how many each load date lost.

    In an anonymised table they are found by the number's token, for which
    ``key`` is needed.
    """
    finish_rewrite(spark, table, date_column)
    rows, subject = spark.table(table), number
    if dict(rows.dtypes)[column] == "string":
        if key is None:
            raise ValueError("erasing from an anonymised table needs its key")
        subject = spark.range(1).select(encrypt_column(F.lit(number), key)).first()[0]
    erased = {r[0]: r[1] for r in rows.where(F.col(column) == subject).groupBy(date_column).count().collect()}
    dates = list(erased)
    kept = rows.where(of_dates(date_column, dates) & ~F.col(column).eqNullSafe(subject)).hint("rebalance", date_column)
    rewrite_dates(table, dates, kept, date_column)
    return {d or "": n for d, n in erased.items()}
