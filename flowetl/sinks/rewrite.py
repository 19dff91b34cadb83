"""Rewriting whole load dates of a catalog table so that a stop at any moment loses and repeats nothing.

New contents are first written to a second table. Once that is complete it
is marked ready, and only then are the dates in the real table overwritten
from it. A rewrite that stopped before the mark has changed nothing; one
that stopped after it is finished by whoever touches the table next. Spark's
overwrite removes the old data files.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowetl.sinks.tables import session_settings, table_exists

READY = "flowetl.ready"
TASK_BYTES = 16 << 20  # of small files that one task copies together
OPEN_WRITERS = 16  # load dates that a task writes side by side before it sorts its rows


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def whole_files(spark: SparkSession, table: str, largest: int | None = None) -> dict[str, str]:
    """Settings under which a scan of ``table`` splits no file and no task takes more than the largest file's size or ``TASK_BYTES``.

    The table is looked through for the size of its ``largest`` file where that isn't given.
    """
    if largest is None:
        largest = spark.table(table).agg(F.max("_metadata.file_size")).first()[0] or 0
    return {
        "spark.sql.files.maxPartitionBytes": str(max(largest, TASK_BYTES)), "spark.sql.files.minPartitionNum": "1",
        "spark.sql.files.openCostInBytes": str(1 << 20), "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_WRITERS),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
    }


def of_dates(date_column: str, dates: list[str | None]) -> Column:
    """A filter on some load dates, null being the empty one, that lets the scan skip all other folders."""
    named = [d for d in dates if d is not None]
    found = F.col(date_column).isin(named) if named else F.lit(False)
    return found | F.col(date_column).isNull() if None in dates else found


def rewrite_dates(table: str, dates: list[str | None], rows: DataFrame, date_column: str = "load_date") -> None:
    """Replace all records of ``dates`` by ``rows``, which are made from the table's own records of those dates.

    A date without rows leaves the table. Other dates are not touched.
    """
    if not dates:
        return
    spark = rows.sparkSession
    finish_rewrite(spark, table, date_column)
    waiting = f"{table}_rewrite"
    spark.sql(f"CREATE TABLE {waiting} LIKE {table}")
    # Rows that come grouped by date are written as they come: sorting would hold a whole file's records in memory.
    with session_settings(spark, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_WRITERS)}):
        rows.select(*spark.table(table).columns).write.insertInto(waiting)
    largest = {r[0]: r[1] for r in spark.table(waiting).groupBy(date_column).agg(F.max("_metadata.file_size")).collect()}
    emptied = json.dumps([d for d in dates if d not in largest]).replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"ALTER TABLE {waiting} SET TBLPROPERTIES ('{READY}' = '{emptied}')")
    finish_rewrite(spark, table, date_column, max(largest.values(), default=0))


def finish_rewrite(spark: SparkSession, table: str, date_column: str = "load_date", largest: int | None = None) -> None:
    """Finish or forget a rewrite of ``table`` that was stopped; without one, do nothing.

    ``largest`` is the size of the largest new file, where the caller knows it.
    """
    waiting = f"{table}_rewrite"
    if not table_exists(spark, waiting):
        return
    emptied = table_properties(spark, waiting).get(READY)
    if emptied is not None:
        spark.catalog.refreshTable(waiting)
        with session_settings(spark, whole_files(spark, waiting, largest)):
            spark.table(waiting).write.insertInto(table, overwrite=True)
        for date in json.loads(emptied):
            value = "null" if date is None else "'" + date.replace("\\", "\\\\").replace("'", "\\'") + "'"
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION (`{date_column}` = {value}) PURGE")
        spark.catalog.refreshTable(table)
    spark.sql(f"DROP TABLE {waiting}")
