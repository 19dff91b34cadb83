"""Anonymisation of typed flow records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from flowetl.functions.crypto import encrypt_column

ANONYMIZE_FLAGS = {"y": True, "Y": True, "n": False, "N": False}


def parse_flag(flag: str) -> bool:
    """``y``/``Y`` anonymise, ``n``/``N`` keep clear; any other value is an error.

    Checked when the plan is built, so a job with a mistyped flag stops
    before reading anything rather than writing clear data.
    """
    if flag not in ANONYMIZE_FLAGS:
        raise ValueError(f"anonymise flag must be y, Y, n or N, not {flag!r}")
    return ANONYMIZE_FLAGS[flag]


def anonymize_table(records: DataFrame, flag: str, key: str | None, column: str = "msisdn") -> DataFrame:
    """Swap ``column`` for its token and move it last, when the flag says so.

    With ``n``/``N`` the records pass through unchanged. Other identifiers
    (IMSI, device, addresses) are left as they are.
    """
    if not parse_flag(flag):
        return records
    if key is None:
        raise ValueError("anonymising needs a key")
    others = [c for c in records.columns if c != column]
    return records.select(*others, encrypt_column(records[column], key).alias(column))
