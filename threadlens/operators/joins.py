"""Join helpers: broadcast a side only after proving it is small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that is ever broadcast by these helpers.
MAX_BROADCAST_ROWS = 100_000


def row_count_at_most(df: DataFrame, limit: int) -> int | None:
    """Row count of ``df`` if it is at most ``limit``, else None.

    Reads at most ``limit + 1`` rows, so the check stays cheap on big tables.
    """
    n = df.limit(limit + 1).count()
    return n if n <= limit else None


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned unchanged and Spark plans a
    shuffle join, with adaptive execution splitting skewed partitions.
    """
    return F.broadcast(df) if row_count_at_most(df, max_rows) is not None else df
