"""Time bucketing that does not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def batch_start(ts: Column, seconds: int = 3600) -> Column:
    """Start of the fixed ``seconds``-long interval (aligned to the epoch) holding ``ts``."""
    epoch = F.unix_seconds(ts.cast("timestamp"))
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    epoch = F.unix_seconds(ts.cast("timestamp"))
    return F.date_from_unix_date(F.floor(epoch / F.lit(86400)).cast("int"))
