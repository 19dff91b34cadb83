"""Number parsing and narrowing with the lenient and strict rules of the feed.

Spark's casts are looser than the rules the records were written for: a cast
to bigint accepts padded text, and a cast to float accepts ``inf`` or
``nan``. Each parser therefore checks the text with a regular expression
first and casts only well-formed text, so malformed input never raises.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole text is an optional sign and ASCII digits.
LONG_TEXT = r"\A[+-]?[0-9]+\z"

# Accepted float text: optional characters up to U+0020 at both ends around a
# decimal number (optional sign, fraction, exponent and f/F/d/D suffix), a
# hexadecimal float with a binary exponent, or exactly NaN or Infinity with an
# optional sign. Spark's cast to float reads all of these spellings once the
# text has passed this test; the test keeps out the looser ones it also reads
# (``nan``, ``inf``, ``infinity``).
FLOAT_TEXT = (
    r"\A[\x00-\x20]*[+-]?(?:NaN|Infinity"
    r"|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[fFdD]?"
    r"|0[xX](?:[0-9a-fA-F]+\.?[0-9a-fA-F]*|\.[0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)[\x00-\x20]*\z"
)

SENTINEL = 4294967295


def is_long_text(text: Column) -> Column:
    """True when the text is a sign and digits that fit a signed 64-bit integer."""
    return text.rlike(LONG_TEXT) & text.try_cast("bigint").isNotNull()


def long_or_null(text: Column) -> Column:
    """The 64-bit value of well-formed text, else null."""
    return F.when(text.rlike(LONG_TEXT), text.try_cast("bigint"))


def long_or_zero(text: Column) -> Column:
    """The 64-bit value of well-formed text, else 0 (empty, padded, decimal, out of range)."""
    return F.coalesce(long_or_null(text), F.lit(0).cast("bigint"))


def float_or_null(text: Column) -> Column:
    """The 32-bit float of accepted text (rounded to nearest, overflow to infinity), else null."""
    return F.when(text.rlike(FLOAT_TEXT), text.try_cast("float"))


def is_float_text(text: Column) -> Column:
    """True when the text is an accepted float spelling (empty text is not)."""
    return text.rlike(FLOAT_TEXT)


def float_or_zero(text: Column) -> Column:
    """The 32-bit float of accepted text, else 0.0 (empty, ``nan``, ``inf``, ``x``)."""
    return F.coalesce(float_or_null(text), F.lit(0.0).cast("float"))


def narrow_to_int(value: Column) -> Column:
    """Keep the low 32 bits of a 64-bit value as a signed int: 4294967295 gives -1.

    A plain cast would raise on overflow under ANSI mode; the shift pair
    sign-extends bit 31 instead and never fails.
    """
    return F.shiftright(F.shiftleft(value.cast("bigint"), 32), 32).cast("int")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 UTC as a timestamp; huge values saturate."""
    return seconds.cast("bigint").try_cast("timestamp")


def replace_sentinel(value: Column, sentinel: int = SENTINEL, enabled: bool = True) -> Column:
    """Turn the round-trip-time sentinel into 0 before narrowing, when enabled."""
    if not enabled:
        return value
    return F.when(value == F.lit(sentinel), F.lit(0).cast("bigint")).otherwise(value)


def stamp_load_date(as_of: str | None = None) -> Column:
    """A processing date written ``yyyy-MM-dd``: ``as_of`` when given, else today.

    Pass ``as_of`` for replays and tests so that reruns repeat.
    """
    if as_of is not None:
        return F.date_format(F.lit(as_of).cast("date"), "yyyy-MM-dd")
    return F.date_format(F.current_date(), "yyyy-MM-dd")
