"""Rank-limited windows: top-k per group with an explicit total order.

``top_k`` filters ``row_number() <= k`` over a partitioned window.  Spark
plans such filters with a partial ``WindowGroupLimit`` before the shuffle,
so each map task forwards at most k rows per group: a community holding a
third of all posts still sends only k rows per task to its reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, keys: list[str], order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group of ``keys`` under ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_small(df: DataFrame, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Rank every row of an already aggregated, small frame (one group per row).

    Uses a window without partitioning, so only call it on aggregates whose
    size is bounded by the number of groups (communities, categories).
    """
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
