"""Analysis datasets that stay current as snapshot batches arrive.

A batch adds posts and outdoes some that are stored.  Only these are scored, and only
the days on which they lie or lay are counted again.  The days are noted before the
posts are stored: if the job stops in between, giving it the same batch again
finishes them.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas
from threadlens.functions.time import utc_date
from threadlens.operators import prepare, stats
from threadlens.operators.sentiment import score_posts
from threadlens.operators.taxonomy import assign_category
from threadlens.plans.activity import DAILY_ACTIVITY_BY_CATEGORY_SQL, DAILY_ACTIVITY_BY_SUBREDDIT_SQL
from threadlens.plans.inputs import Inputs
from threadlens.session import new_work_dir
from threadlens.sources.datasets import read_or_empty, stored

LEVELS = ("subreddit", "category")
KEPT = ("id", "listing", "collection_time", "created_utc", "subreddit", "category", "score", "num_comments")
POSTS = T.StructType([schemas.POST_SNAPSHOTS[name] for name in KEPT]).add("sentiment_compound", "double").add("sentiment_category", "string")
DAILY = "name string, post_count long, score double, sentiment_compound double, num_comments double, date date"


@dataclass(frozen=True)
class CurrentAnalysis:
    """Scored posts and daily activity under ``path``; ``inputs`` gives the taxonomy and the word lists."""

    inputs: Inputs
    path: str

    def _read(self, part: str, schema: T.StructType | str) -> DataFrame:
        return read_or_empty(self.inputs.spark, os.path.join(self.path, part), schema)

    def posts(self) -> DataFrame:
        """The preferred snapshot of each post, with its sentiment."""
        return prepare.keep_first(self._read("posts", POSTS), "id", prepare.post_preference())

    def daily(self, level: str) -> DataFrame:
        """Daily activity per ``subreddit`` or ``category``."""
        return self._read(f"daily_{level}", DAILY).where("post_count > 0")

    def _store_changes(self, name: str, batch: DataFrame) -> None:
        """Score and store the posts that a batch adds or changes, after noting the days they touch."""
        rank = F.struct("listing", "collection_time")  # the order of ``post_preference``
        before = self.posts().select("id", rank.alias("old_rank"), utc_date("created_utc").alias("old_date"))
        changed = prepare.dedup_posts(batch).join(before, "id", "left").where(F.col("old_rank").isNull() | (rank < F.col("old_rank")))
        changed = stored(changed, "changed-posts")
        days = changed.select(F.explode(F.array_compact(F.array("old_date", utc_date("created_utc")))).alias("date")).distinct()
        days.withColumn("batch", F.lit(name)).write.mode("append").parquet(os.path.join(self.path, "touched"))
        scored = score_posts(assign_category(changed, self.inputs.taxonomy), self.inputs.sentiment_lists)
        scored.select(*POSTS.fieldNames()).write.mode("append").parquet(os.path.join(self.path, "posts"))

    def _count_days(self, name: str) -> None:
        """Count the days anew that a batch touched; a row without name stands for each, should no post be left there."""
        days = stored(self._read("touched", "date date, batch string").where(F.col("batch") == name).select("date").distinct(), "days")
        posts = stored(self.posts().withColumn("date", utc_date("created_utc")).join(days, "date", "left_semi"), "posts-of-days")
        for level in LEVELS:
            counts = stats.daily_activity(posts, level).withColumnRenamed(level, "name")
            counts.unionByName(days.withColumn("post_count", F.lit(0).cast("long")), allowMissingColumns=True) \
                .repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy("date").parquet(os.path.join(self.path, f"daily_{level}"))

    def refresh(self, name: str, batch: DataFrame) -> None:
        """Take in the snapshots of ``batch``.  A batch given again under its ``name`` changes nothing."""
        self._store_changes(name, batch)
        self._count_days(name)


def refresh_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily activity per community and category after each listing's snapshots arrived as a batch of their own."""
    inp = Inputs(spark, data_dir)
    snapshots = inp.table("post_snapshots")
    current = CurrentAnalysis(inp, new_work_dir(spark, "current-analysis"))
    for (listing,) in sorted(snapshots.select("listing").distinct().collect(), reverse=True):
        current.refresh(listing, snapshots.where(F.col("listing") == listing))
    both = [current.daily(level).select(F.lit(level).alias("level"), "name", "date", "post_count", "score", "sentiment_compound", "num_comments")
            for level in LEVELS]
    return both[0].unionByName(both[1])


# DuckDB reference SQL for the job above, over the input tables as views.
REFRESH_ANALYSIS_SQL = f"""
SELECT 'subreddit' AS level, subreddit AS name, * EXCLUDE (subreddit) FROM ({DAILY_ACTIVITY_BY_SUBREDDIT_SQL})
UNION ALL BY NAME
SELECT 'category' AS level, category AS name, * EXCLUDE (category) FROM ({DAILY_ACTIVITY_BY_CATEGORY_SQL})
"""
