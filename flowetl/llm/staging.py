"""Intermediate tables in the shared folder, so that a lost executor costs no recomputation."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowetl.workspace import new_run_dir


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's shared folder and read it back.

    This cuts the lineage: whatever reads the result survives the loss of
    executors that computed it. Every call takes a new folder.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
