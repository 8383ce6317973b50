"""Community taxonomy: categories and configured positions.

The taxonomy maps each configured community to a category.  Stored
community names may differ in case from the configured spelling, so names
are compared after full Unicode lower-casing (no trimming).  The taxonomy is
a small dimension table: joins broadcast it after a size check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.operators.joins import broadcast_if_small
from threadlens.operators.prepare import keep_first

UNKNOWN = "Unknown"


def taxonomy_keys(taxonomy: DataFrame) -> DataFrame:
    """Taxonomy with ``subreddit_key = lower(subreddit)``, one row per key.

    Should two configured names collide ignoring case, the first in
    configured order wins.
    """
    keyed = taxonomy.withColumn("subreddit_key", F.lower("subreddit"))
    return keep_first(keyed, "subreddit_key", [F.col("category_pos"), F.col("subreddit_pos"), F.col("subreddit")])


def assign_category(df: DataFrame, taxonomy: DataFrame, stored_col: str = "category") -> DataFrame:
    """Replace ``category`` by the taxonomy's category of the community.

    Falls back to the row's own category, then to ``"Unknown"``; never NULL.
    """
    tax = broadcast_if_small(
        taxonomy_keys(taxonomy).select("subreddit_key", F.col("category").alias("_tax_category"))
    )
    own = F.col(stored_col) if stored_col in df.columns else F.lit(None).cast("string")
    joined = df.join(tax, F.lower(df["subreddit"]) == tax["subreddit_key"], "left")
    return joined.withColumn(
        "category", F.coalesce(F.col("_tax_category"), own, F.lit(UNKNOWN))
    ).drop("_tax_category", "subreddit_key")


def configured_posts(df: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Rows of configured communities, with the taxonomy's spelling and positions.

    Adds ``stored_subreddit`` (the name as stored) and replaces ``subreddit``
    by the configured spelling; adds ``tax_category``, ``category_pos`` and
    ``subreddit_pos``.  Rows of other communities are dropped.
    """
    tax = broadcast_if_small(taxonomy_keys(taxonomy).select(
        "subreddit_key",
        F.col("subreddit").alias("_tax_subreddit"),
        F.col("category").alias("tax_category"),
        "category_pos",
        "subreddit_pos",
    ))
    joined = df.join(tax, F.lower(df["subreddit"]) == tax["subreddit_key"], "inner")
    return (
        joined.withColumnRenamed("subreddit", "stored_subreddit")
        .withColumnRenamed("_tax_subreddit", "subreddit")
        .drop("subreddit_key")
    )


def attach_post_context(comments: DataFrame, posts: DataFrame) -> DataFrame:
    """Give each comment its post's community and category.

    ``posts`` must hold one row per id with ``subreddit`` and ``category``.
    Comments whose post is missing are dropped.  A few megathread posts draw
    a large share of comments; adaptive execution splits those skewed join
    partitions, and the post side is broadcast when it is small.
    """
    ctx = posts.select(
        F.col("id").alias("_post_id"),
        F.col("subreddit").alias("_post_subreddit"),
        F.col("category").alias("_post_category"),
    )
    joined = comments.join(ctx, comments["post_id"] == ctx["_post_id"], "inner")
    return (
        joined.drop("_post_id")
        .withColumn("subreddit", F.col("_post_subreddit"))
        .withColumn("category", F.col("_post_category"))
        .drop("_post_subreddit", "_post_category")
    )
