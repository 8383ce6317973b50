"""Listing samples rebuilt from stored posts: newest and top-scored per community.

A live site ranks listings on request; here the same samples are rank-limited
windows over the post table, so they scale with it and are reproducible.
Periods are half-open ``(as_of - d, as_of]``; month is 30 days, year 365.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.prepare import union_snapshots
from threadlens.operators.ranking import top_k

DAY = 86400.0
PERIOD_DAYS = {"hour": 1 / 24, "day": 1, "week": 7, "month": 30, "year": 365, "all": None}


def latest(posts: DataFrame, limit: int = 500, key: str = "subreddit") -> DataFrame:
    """The ``limit`` newest posts per ``key``; ``rank`` 1 is the newest."""
    return top_k(posts, [key], [F.col("created_utc").desc(), F.col("id").asc()], limit)


def top(posts: DataFrame, period: str, as_of: float, limit: int = 166, key: str = "subreddit") -> DataFrame:
    """The ``limit`` best-scored posts per ``key`` created in ``period`` before ``as_of``.

    Posts with NULL score are not candidates.  Ties go to the smaller id.
    """
    days = PERIOD_DAYS[period]
    cond = F.col("score").isNotNull() & (F.col("created_utc") <= F.lit(float(as_of)))
    if days is not None:
        cond = cond & (F.col("created_utc") > F.lit(float(as_of) - days * DAY))
    return top_k(posts.where(cond), [key], [F.col("score").desc(), F.col("id").asc()], limit)


TOP_LISTINGS = (("this_week", "week"), ("this_month", "month"), ("all_time", "all"))


def build_listings(posts: DataFrame, as_of: float, quota: int = 1000, key: str = "subreddit") -> DataFrame:
    """Four overlapping samples per community, each tagged with its ``listing``.

    ``latest`` holds ``quota // 2`` newest posts; each top listing holds
    ``quota // 6`` best-scored posts of its period.  A post may appear in
    several listings.
    """
    parts = [latest(posts, quota // 2, key).withColumn("listing", F.lit("latest"))]
    for listing, period in TOP_LISTINGS:
        parts.append(top(posts, period, as_of, quota // (2 * 3), key).withColumn("listing", F.lit(listing)))
    return union_snapshots(parts)
