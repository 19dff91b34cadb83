"""Checks before a job starts: run settings and record layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowetl.operators import settings as S
from flowetl.sources.messages import read_table


def validate_settings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each run's settings resolved into typed parameters, with every problem."""
    return S.validate_settings(read_table(spark, tables_dir, "job_settings"))


def validate_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record layout's column count, width and problems."""
    return S.validate_layout(read_table(spark, tables_dir, "record_layouts"))
