"""Column functions: text decoding, field splitting, number parsing, tokens."""

from flowetl.functions.text import payload_text, scrub_newlines, split_fields, strip_nul
from flowetl.functions.numbers import (
    epoch_to_timestamp,
    float_or_zero,
    is_float_text,
    is_long_text,
    long_or_null,
    long_or_zero,
    narrow_to_int,
    replace_sentinel,
    stamp_load_date,
)
from flowetl.functions.crypto import decrypt_column, encrypt_column
from flowetl.functions.timing import batch_start, utc_date

__all__ = [
    "payload_text",
    "scrub_newlines",
    "split_fields",
    "strip_nul",
    "epoch_to_timestamp",
    "float_or_zero",
    "is_float_text",
    "is_long_text",
    "long_or_null",
    "long_or_zero",
    "narrow_to_int",
    "replace_sentinel",
    "stamp_load_date",
    "decrypt_column",
    "encrypt_column",
    "batch_start",
    "utc_date",
]
