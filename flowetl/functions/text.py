"""Payload text functions: decode, scrub line breaks, split into fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUL = "\u0000"


def payload_text(value: Column) -> Column:
    """Decode a binary (or string) message value as UTF-8 text.

    Each invalid byte sequence becomes U+FFFD; valid text is kept byte for
    byte. A null value stays null.
    """
    return F.make_valid_utf8(value.cast("string"))


def scrub_newlines(text: Column) -> Column:
    """Replace every CR and every LF with one NUL, so a record stays on one line.

    ``translate`` cannot be used here: Spark treats NUL in its replacement
    string as "delete". Most texts hold no line break, which two plain
    searches find out sooner than a regular expression.
    """
    return F.replace(F.replace(text, F.lit("\r"), F.lit(NUL)), F.lit("\n"), F.lit(NUL))


def split_fields(text: Column) -> Column:
    """Split text at every comma, without quoting, dropping trailing empty fields.

    This is the classic ``String.split(",")`` behaviour: ``a,b,,`` gives
    ``[a, b]``, ``,a`` gives ``["", a]``, an empty text gives one empty field
    and a text of only commas gives no field at all. Quotes are ordinary
    characters. Spark's own ``split`` keeps trailing empty fields, so
    trailing commas are trimmed first, where there are any.
    """
    trimmed = F.when(text.endswith(","), F.rtrim(text, F.lit(","))).otherwise(text)
    return F.when((trimmed == F.lit("")) & (text != F.lit("")), F.array_remove(F.array(F.lit("")), "")).otherwise(
        F.split(trimmed, ",", -1))


def strip_nul(text: Column) -> Column:
    """Remove NUL characters, used on the load date that names a folder."""
    return F.regexp_replace(text, NUL, "")
