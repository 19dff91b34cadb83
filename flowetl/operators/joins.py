"""Joins against small, bounded tables (positions per partition, layouts)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Join ``big`` with ``small``, broadcasting ``small`` only after checking its size.

    ``small`` should be cheap to compute (it is counted first): positions
    per partition, consumer groups and the like. When it holds more than
    ``max_rows`` rows the join falls back to a shuffle join, where adaptive
    execution can still split skewed keys.
    """
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
