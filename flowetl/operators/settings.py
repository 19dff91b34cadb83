"""Checks run before a job starts: run settings and record layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowetl.layout import TYPES

SETTING_PREFIX = "spark.flowapp."
REQUIRED_SETTINGS = ["sourceTopic", "groupId", "duration", "isAnonymize", "parquetFilePath", "broker_list"]
DEFAULT_WIDTH = 45


def latest_settings(settings: DataFrame) -> DataFrame:
    """Per run and key, the value set last."""
    return settings.groupBy("run_name", "setting").agg(F.max_by("value", "set_at").alias("value"))


def validate_settings(settings: DataFrame, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Resolve each run's settings into typed parameters and list every problem.

    Values are used exactly as typed (no trimming). Problems: ``missing:<name>``
    for absent required keys, ``bad_duration``, ``bad_flag``, ``bad_width``
    (a field count other than the layout's) and ``empty_path``.
    """
    latest = latest_settings(settings)

    def value(name):
        return F.max(F.when(F.col("setting") == F.lit(SETTING_PREFIX + name), F.col("value")))

    wide = latest.groupBy("run_name").agg(
        *[value(n).alias(n) for n in REQUIRED_SETTINGS + ["columnNumber"]]
    )
    duration = F.when(F.col("duration").rlike(r"\A[0-9]+\z"), F.col("duration").try_cast("int"))
    duration = F.when(duration > 0, duration)
    flag = F.when(F.col("isAnonymize").isin("y", "Y"), F.lit(True)).when(
        F.col("isAnonymize").isin("n", "N"), F.lit(False)
    )
    width_col = F.when(F.col("columnNumber").isNull(), F.lit(width)).when(
        F.col("columnNumber").rlike(r"\A[0-9]+\z"), F.col("columnNumber").try_cast("int")
    )
    problems = [F.when(F.col(n).isNull(), F.lit(f"missing:{n}")) for n in REQUIRED_SETTINGS] + [
        F.when(F.col("duration").isNotNull() & duration.isNull(), F.lit("bad_duration")),
        F.when(F.col("isAnonymize").isNotNull() & flag.isNull(), F.lit("bad_flag")),
        F.when(F.col("columnNumber").isNotNull() & ~F.coalesce(width_col == F.lit(width), F.lit(False)),
               F.lit("bad_width")),
        F.when(F.col("parquetFilePath") == F.lit(""), F.lit("empty_path")),
    ]
    return wide.select(
        "run_name",
        F.col("sourceTopic").alias("topic"),
        F.col("groupId").alias("group_id"),
        duration.alias("interval_seconds"),
        flag.alias("anonymize"),
        width_col.alias("width"),
        F.col("parquetFilePath").alias("path"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*problems)))).alias("problems"),
    )


def validate_layout(record_layouts: DataFrame) -> DataFrame:
    """Per layout: column count, width read from the payload, and problems.

    A layout is a few dozen rows, so each is checked as one array with
    higher-order functions.
    """
    rows = record_layouts.dropDuplicates(["layout", "ordinal"])
    per = rows.groupBy("layout").agg(
        F.collect_list(F.struct("ordinal", "column_name", "field_index", "data_type")).alias("r")
    )
    names = F.transform("r", lambda x: x["column_name"])
    fields = F.filter(F.transform("r", lambda x: x["field_index"]), lambda i: i.isNotNull())
    ordinals = F.array_sort(F.transform("r", lambda x: x["ordinal"]))
    width = F.coalesce(F.array_max(fields) + F.lit(1), F.lit(0))
    dup_names = F.transform(
        F.array_distinct(F.filter(names, lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)),
        lambda n: F.concat(F.lit("duplicate_name:"), n),
    )
    bad_types = F.transform(
        F.filter("r", lambda x: ~F.coalesce(x["data_type"].isin(*TYPES), F.lit(False))),
        lambda x: F.concat(F.lit("bad_type:"), x["column_name"]),
    )
    gap = F.when(ordinals != F.sequence(F.lit(1), F.size("r")), F.array(F.lit("ordinal_gap"))).otherwise(
        F.array().cast("array<string>")
    )
    twice = F.transform(
        F.array_distinct(F.filter(fields, lambda i: F.size(F.filter(fields, lambda j: j == i)) > 1)),
        lambda i: F.concat(F.lit("field_read_twice:"), i.cast("string")),
    )
    unread = F.transform(
        F.filter(F.sequence(F.lit(0), width - F.lit(1)), lambda i: ~F.array_contains(fields, i)),
        lambda i: F.concat(F.lit("field_unread:"), i.cast("string")),
    )
    unread = F.when(width > 0, unread).otherwise(F.array().cast("array<string>"))
    return per.select(
        "layout",
        F.size("r").cast("int").alias("columns"),
        width.cast("int").alias("width"),
        F.array_sort(F.array_distinct(F.concat(dup_names, bad_types, gap, twice, unread))).alias("problems"),
    )
