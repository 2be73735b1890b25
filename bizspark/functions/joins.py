"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension side, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven small, else ``df`` for a shuffle join.

    The check counts at most ``max_rows + 1`` rows of the (already projected)
    side, so it stays cheap even when the side turns out to be large; a large
    side falls back to a sort-merge join that adaptive execution can still
    convert or split at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key, so joining the result can never multiply rows of the other side."""
    return df.dropDuplicates([key])
