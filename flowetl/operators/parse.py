"""From messages to typed flow records.

The steps are pure Column expressions, so Catalyst fuses decoding, splitting,
the width test and all number parsing into one generated stage, pushes the
width test below the projection and prunes columns a caller never reads.

* lenient parse: records with exactly the layout's width; unreadable numbers
  become 0.
* strict parse: records with at least the layout's width whose numeric fields
  are all well formed; extra fields are ignored.
* rejections: every message the strict parse refuses, with a reason and the
  offending columns, instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowetl.functions.numbers import (
    epoch_to_timestamp,
    float_or_zero,
    is_float_text,
    is_long_text,
    long_or_zero,
    narrow_to_int,
    replace_sentinel,
)
from flowetl.functions.text import payload_text, scrub_newlines, split_fields, strip_nul
from flowetl.layout import FLOW, NUMERIC_TYPES, Layout

COORDS = ["topic", "partition", "offset"]


def with_fields(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Project messages to coordinates (plus ``keep``), ``fields`` and ``field_count``.

    ``fields`` is null for a null payload. The split is produced by a
    one-element ``explode``: Catalyst may push a filter through a projection
    by copying the projected expression into it, which would split the
    payload once per field test (and overflow generated code). A filter on a
    generator's output stays above it, so every row is split exactly once.
    The text is decoded in a step of its own, since the split reads it several times.
    """
    keep = [c for c in (keep or []) if c not in COORDS]
    texts = messages.select(*COORDS, *keep, F.explode(F.array(scrub_newlines(payload_text(F.col("value"))))).alias("_text"))
    return texts.select(*COORDS, *keep, F.explode(F.array(split_fields(F.col("_text")))).alias("fields")).withColumn(
        "field_count", F.when(F.col("fields").isNotNull(), F.size("fields")).cast("int")
    )


def width_filter(with_fields_df: DataFrame, width: int = FLOW.width) -> DataFrame:
    """Keep messages whose payload has exactly ``width`` fields; drop the rest silently."""
    return with_fields_df.where(F.size("fields") == F.lit(width))


def field_value(fields: Column, index: int | None, dtype: str, is_date: bool = False,
                sentinel: int | None = None) -> Column:
    """Typed value of one payload field under the lenient rules.

    A column that reads no field (``index`` None) is a constant: the empty
    text, or the value of empty text for numbers (0, the epoch, 0.0).
    """
    raw = F.lit("") if index is None else F.get(fields, index)
    if dtype == "string":
        return strip_nul(raw) if is_date else raw
    if dtype == "bigint":
        return long_or_zero(raw)
    if dtype == "int":
        value = long_or_zero(raw)
        if sentinel is not None:
            value = replace_sentinel(value, sentinel)
        return narrow_to_int(value)
    if dtype == "timestamp":
        return epoch_to_timestamp(long_or_zero(raw))
    if dtype == "float":
        return float_or_zero(raw)
    raise ValueError(f"unknown type {dtype!r}")


# Round-trip-time columns whose sentinel 4294967295 can be read as 0.
RTT_COLUMNS = ("external_rtt", "internal_rtt")


def typed_columns(layout: Layout = FLOW, fields: Column | None = None, only: list[str] | None = None,
                  sentinel: int | None = None) -> list[Column]:
    """The layout's typed columns, in layout order (or only those named).

    With ``sentinel``, the round-trip-time columns turn that value into 0
    before narrowing instead of letting it wrap.
    """
    fields = F.col("fields") if fields is None else fields
    cols = []
    for c in layout.columns:
        if only is not None and c.name not in only:
            continue
        s = sentinel if c.name in RTT_COLUMNS else None
        cols.append(field_value(fields, c.field, c.dtype, c.name == layout.date_column, s).alias(c.name))
    return cols


def well_formed(fields: Column, index: int, dtype: str) -> Column:
    """Strict test of one numeric field."""
    raw = F.get(fields, index)
    if dtype == "float":
        return F.coalesce(is_float_text(raw), F.lit(False))
    return F.coalesce(is_long_text(raw), F.lit(False))


def bad_columns(layout: Layout = FLOW, fields: Column | None = None) -> Column:
    """Names of the numeric columns whose field is not well formed, in layout order."""
    fields = F.col("fields") if fields is None else fields
    flags = [
        F.when(~well_formed(fields, c.field, c.dtype), F.lit(c.name))
        for c in layout.columns
        if c.dtype in NUMERIC_TYPES and c.field is not None
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def strict_ok(layout: Layout = FLOW, fields: Column | None = None) -> Column:
    """True when a record has at least the layout's width and all numbers are well formed."""
    fields = F.col("fields") if fields is None else fields
    ok = F.size(fields) >= F.lit(layout.width)
    for c in layout.columns:
        if c.dtype in NUMERIC_TYPES and c.field is not None:
            ok = ok & well_formed(fields, c.field, c.dtype)
    return F.coalesce(ok, F.lit(False))


def lenient_records(split: DataFrame, layout: Layout = FLOW, keep: list[str] | None = None,
                    only: list[str] | None = None, sentinel: int | None = None) -> DataFrame:
    """Typed records from the output of :func:`with_fields` (exact width, bad numbers as 0)."""
    keep = [c for c in (keep or []) if c not in COORDS]
    return width_filter(split, layout.width).select(*COORDS, *keep, *typed_columns(layout, only=only, sentinel=sentinel))


def strict_records(split: DataFrame, layout: Layout = FLOW, keep: list[str] | None = None,
                   on_error: str = "reject", only: list[str] | None = None,
                   sentinel: int | None = None) -> DataFrame:
    """Typed records from the output of :func:`with_fields` whose numbers are all well formed."""
    keep = [c for c in (keep or []) if c not in COORDS]
    ok = strict_ok(layout)
    if on_error == "fail":
        df = split.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.concat(
            F.lit("malformed flow record at "), F.col("topic"), F.lit("/"),
            F.col("partition").cast("string"), F.lit("@"), F.col("offset").cast("string")))))
    elif on_error == "reject":
        df = split.where(ok)
    else:
        raise ValueError("on_error must be 'reject' or 'fail'")
    return df.select(*COORDS, *keep, *typed_columns(layout, only=only, sentinel=sentinel))


def rejections(split: DataFrame, layout: Layout = FLOW, keep: list[str] | None = None) -> DataFrame:
    """Refusals of the strict parse from the output of :func:`with_fields`."""
    keep = [c for c in (keep or []) if c not in COORDS]
    reason = (
        F.when(F.col("fields").isNull(), F.lit("null_payload"))
        .when(F.size("fields") < F.lit(layout.width), F.lit("too_few_fields"))
        .otherwise(F.lit("bad_number"))
    )
    bad = F.when(reason == F.lit("bad_number"), bad_columns(layout)).otherwise(
        F.array().cast("array<string>")
    )
    return split.where(~strict_ok(layout)).select(
        *COORDS, *keep, reason.alias("reason"), F.col("field_count"), bad.alias("bad_columns")
    )


def realigned(split: DataFrame, width: int = FLOW.width, text_field: int = 22) -> DataFrame:
    """Messages with more than ``width`` fields, their surplus joined to ``text_field`` again.

    Commas inside that field (by default the user agent) are not quoted, so
    each of them splits it and pushes all later fields one place on.
    """
    surplus = F.size("fields") - F.lit(width)
    text = F.array_join(F.slice("fields", F.lit(text_field + 1), surplus + 1), ",")
    fields = F.concat(F.slice("fields", 1, text_field), F.array(text),
                      F.slice("fields", surplus + F.lit(text_field + 2), F.lit(width - text_field - 1)))
    others = [c for c in split.columns if c not in ("fields", "field_count")]
    return split.where(surplus > 0).select(*others, F.explode(F.array(fields)).alias("fields")).withColumn("field_count", F.size("fields"))


def width_reason(width: int = FLOW.width) -> Column:
    """Why the lenient parse drops a message (null when it keeps it)."""
    return (
        F.when(F.col("fields").isNull(), F.lit("null_payload"))
        .when(F.size("fields") < F.lit(width), F.lit("too_few_fields"))
        .when(F.size("fields") > F.lit(width), F.lit("too_many_fields"))
    )


def width_refusals(split: DataFrame, width: int = FLOW.width, keep: list[str] | None = None) -> DataFrame:
    """Refusals of the lenient parse from the output of :func:`with_fields` (no payload)."""
    keep = [c for c in (keep or []) if c not in COORDS]
    reason = width_reason(width)
    return split.where(reason.isNotNull()).select(
        *COORDS, *keep, reason.alias("reason"), F.col("field_count"),
        F.array().cast("array<string>").alias("bad_columns"),
    )


def parse_lenient(messages: DataFrame, layout: Layout = FLOW, keep: list[str] | None = None,
                  only: list[str] | None = None) -> DataFrame:
    """Typed records of messages with exactly the layout's width; bad numbers become 0.

    Returns the coordinates, the ``keep`` columns and the layout's typed
    columns (or the ``only`` subset).
    """
    return lenient_records(with_fields(messages, keep), layout, keep, only)


def parse_strict(messages: DataFrame, layout: Layout = FLOW, keep: list[str] | None = None,
                 on_error: str = "reject", only: list[str] | None = None) -> DataFrame:
    """Typed records of messages whose numeric fields are all well formed.

    ``on_error="reject"`` drops refused messages (see :func:`rejected_records`);
    ``on_error="fail"`` stops the job at the first refused message.
    """
    return strict_records(with_fields(messages, keep), layout, keep, on_error, only)


def rejected_records(messages: DataFrame, layout: Layout = FLOW, keep: list[str] | None = None) -> DataFrame:
    """Messages the strict parse refuses: reason, field count and offending columns.

    Reasons are ``null_payload``, ``too_few_fields`` and ``bad_number``. No
    payload text is reported.
    """
    return rejections(with_fields(messages, keep), layout, keep)


def quarantine(messages: DataFrame, width: int = FLOW.width, keep: list[str] | None = None) -> DataFrame:
    """Messages the lenient parse drops, with reason and field count (no payload)."""
    return width_refusals(with_fields(messages, keep), width, keep)
