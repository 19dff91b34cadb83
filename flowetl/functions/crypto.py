"""Reversible subscriber tokens: AES-128 in ECB mode with PKCS#5 padding, Base64 text.

ECB is deterministic, so equal numbers give equal tokens and the tokens can
be joined and counted like the numbers they replace. That also means a
token reveals equality: this is pseudonymisation, not secrecy of who is who.
The key is always supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

KEY_CONF = "spark.flowetl.anonymize.secret"


def check_key(key: str) -> str:
    if not isinstance(key, str) or len(key.encode("utf-8")) not in (16, 24, 32):
        raise ValueError("the anonymisation key must be 16, 24 or 32 bytes of UTF-8 text")
    return key


def hidden_key(key: str) -> Column:
    """The key as the value of a one-row table, so that no plan, setting or event log holds its text."""
    return SparkSession.active().createDataFrame([(check_key(key),)], "k string").scalar()


def encrypt_column(value: Column, key: str) -> Column:
    """Token of the value's text: Base64 of AES/ECB/PKCS5 under ``key``.

    Numbers are encrypted as their decimal text (``0`` gives ``"0"``). The
    Base64 text has ``=`` padding and no line breaks.
    """
    cipher = F.aes_encrypt(value.cast("string"), hidden_key(key), F.lit("ECB"), F.lit("PKCS"))
    return F.regexp_replace(F.base64(cipher), "[\r\n]", "")


def decrypt_column(token: Column, key: str) -> Column:
    """Plain text of a token, or null when the text is not a token under ``key``.

    Text that is not Base64, not a whole number of blocks or badly padded
    gives null instead of an error.
    """
    raw = F.try_to_binary(token, F.lit("base64"))
    whole_blocks = (F.length(raw) > 0) & (F.length(raw) % 16 == 0)
    plain = F.try_aes_decrypt(raw, hidden_key(key), F.lit("ECB"), F.lit("PKCS")).cast("string")
    return F.when(whole_blocks, plain)


def resolve_key(spark: SparkSession, key: str | None) -> str:
    """The key passed in, else the one set in ``spark.flowetl.anonymize.secret``."""
    if key is None:
        key = spark.conf.get(KEY_CONF, None)
    if key is None:
        raise ValueError(f"no anonymisation key: pass one or set {KEY_CONF}")
    return check_key(key)
