"""Load-time preparation: usable times, snapshot union and deduplication.

A post or comment is collected once per listing snapshot, so the same id
appears several times with different engagement figures.  Deduplication
keeps one *preferred* snapshot per id under a total order, so the result
never depends on file or partition order:

* posts: smallest listing name, then earliest ``collection_time``;
* comments: smallest listing name, then highest ``score`` (NULL last).

Rows equal in ``(id, listing)`` are exact copies, so those orders are total.
Both are rank-limited windows partitioned by ``id``; Spark plans them with a
partial ``WindowGroupLimit`` before the shuffle, so duplicates are thinned
map-side.  Ids are near-unique, so the shuffle is not skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import epoch_to_timestamp, usable_epoch


def coerce_timestamps(df: DataFrame, col: str = "created_utc") -> DataFrame:
    """Drop rows whose creation time is unusable; add ``created_datetime``."""
    return df.where(usable_epoch(col)).withColumn("created_datetime", epoch_to_timestamp(col))


def union_snapshots(dfs: list[DataFrame]) -> DataFrame:
    """Union by column name; columns absent from a frame become NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def keep_first(df: DataFrame, key: str, order: list) -> DataFrame:
    """One row per ``key``: the first under ``order`` (a total order)."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def post_preference() -> list:
    """Preferred post snapshot first: smallest listing, then earliest collection."""
    return [F.col("listing").asc(), F.col("collection_time").asc()]


def comment_preference() -> list:
    """Preferred comment snapshot first: smallest listing, then highest score."""
    return [F.col("listing").asc(), F.col("score").desc_nulls_last()]


def dedup_posts(posts: DataFrame) -> DataFrame:
    """One post per id after dropping unusable times; adds ``created_datetime``.

    Idempotent: running it on its own output changes nothing.
    """
    return keep_first(coerce_timestamps(posts), "id", post_preference())


def dedup_comments(comments: DataFrame) -> DataFrame:
    """One comment per id after dropping unusable times; adds ``created_datetime``."""
    return keep_first(coerce_timestamps(comments), "id", comment_preference())


def load_audit(sources: dict[str, DataFrame], col: str = "created_utc") -> DataFrame:
    """Rows loaded and rows dropped for unusable creation times, per source and listing."""
    parts = [
        df.groupBy("listing").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(~usable_epoch(col)).alias("bad_time"),
        ).select(F.lit(name).alias("source"), "listing", "rows", "bad_time")
        for name, df in sources.items()
    ]
    return union_snapshots(parts).withColumn("kept", F.col("rows") - F.col("bad_time"))
