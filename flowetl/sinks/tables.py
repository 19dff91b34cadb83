"""Catalog tables partitioned by load date whose dates are replaced as a whole, and ledgers of batches."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"

# Typing a wide record makes a method that the JVM runs without compiling it, as it does with all of more than
# 8,000 bytes. Under this limit Spark generates several short ones instead.
SHORT_METHODS = {"spark.sql.codegen.hugeMethodLimit": "8000"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]):
    """Settings that hold for the duration of a write and are restored afterwards.

    ``insertInto`` takes them from the session, not from writer options. Pass
    the written DataFrame's own session: a streaming batch runs in a clone of
    the session that started the query.
    """
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def replace_dates(spark: SparkSession, records: DataFrame, table: str, date_column: str = "load_date",
                  rebalance: bool = True) -> None:
    """Write records into ``table``, replacing only the load-date partitions they hold.

    Running the same load twice leaves the same table. With ``rebalance``
    the rows are redistributed by load date first, and adaptive execution
    sizes the write tasks: small days are merged into one task and a day
    holding most rows is split over many, so each day gets a few files of
    the advisory size instead of one small file per upstream task. Records
    that carry their messages' coordinates keep them, so that a live ingest
    can go on with the table.
    """
    if rebalance:
        records = records.hint("rebalance", date_column)
    if not table_exists(spark, table):
        (
            records.write.format("parquet").option("compression", "snappy")
            .partitionBy(date_column).saveAsTable(table)
        )
        return
    cols = spark.table(table).columns
    with session_settings(records.sparkSession, {OVERWRITE_MODE: "dynamic"}):
        records.select(*cols).write.insertInto(table, overwrite=True)


def write_ledger(records: DataFrame, path: str) -> None:
    """Write ledger rows of one batch under ``run``/``batch`` partitions, replacing a replay."""
    (
        records.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("run", "batch").parquet(path)
    )
