"""Join helpers: null-safe key conditions and size-checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Largest row count of a dimension side that may be broadcast. Station
#: metadata (tens of thousands of rows, a few hundred bytes each) is far
#: below it; anything larger falls back to a shuffled join.
DEFAULT_BROADCAST_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows.

    The count reads only the (small) side itself. Larger inputs are returned
    unchanged, so Spark plans a shuffled join, and adaptive execution may
    still pick a broadcast from runtime sizes.
    """
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, keys: list[str]) -> Column:
    """Equality on every key where NULL equals NULL (planned as a hash/sort key)."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[k])
        cond = c if cond is None else (cond & c)
    return cond
