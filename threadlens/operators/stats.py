"""Aggregate statistics over deduplicated posts and comments.

Inputs are posts as kept by ``dedup_posts`` (optionally with ``category``
assigned and sentiment scored) and comments as kept by ``dedup_comments``.
Every statistic aggregates first and joins the small taxonomy afterwards, so
the heavy side is reduced by partial (map-side) aggregation before any
shuffle, and a hot community or category costs one partial row per task.
Means skip NULLs; NULL grouping keys are excluded where the statistic is
about configured groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import WEEKDAYS, utc_date, utc_hour, weekday_pos
from threadlens.operators.joins import broadcast_if_small
from threadlens.operators.ranking import rank_small, top_k
from threadlens.operators.taxonomy import taxonomy_keys


def taxonomy_categories(taxonomy: DataFrame) -> DataFrame:
    """One row per configured category with its position."""
    return taxonomy.groupBy("category").agg(F.min("category_pos").alias("category_pos"))


def daily_activity(posts: DataFrame, by: str) -> DataFrame:
    """Per UTC day and ``by``: post count and means of score, sentiment, comments."""
    return (
        posts.withColumn("date", utc_date("created_utc"))
        .groupBy("date", by)
        .agg(
            F.count(F.lit(1)).alias("post_count"),
            F.avg("score").alias("score"),
            F.avg("sentiment_compound").alias("sentiment_compound"),
            F.avg("num_comments").alias("num_comments"),
        )
    )


def overall_stats(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """One row: posts, comments, sorted distinct communities, first and last date.

    Posts and comments are unioned and reduced in a single aggregate.
    """
    p = posts.select(F.lit(True).alias("_is_post"), "subreddit", utc_date("created_utc").alias("date"))
    c = comments.select(F.lit(False).alias("_is_post"), F.lit(None).cast("string").alias("subreddit"),
                        F.lit(None).cast("date").alias("date"))
    return p.unionByName(c).agg(
        F.count_if("_is_post").alias("total_posts"),
        F.count_if(~F.col("_is_post")).alias("total_comments"),
        F.sort_array(F.collect_set("subreddit")).alias("subreddits"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _engagement(df: DataFrame, keys: list) -> DataFrame:
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("score").alias("avg_score"),
        F.avg("num_comments").alias("avg_comments"),
    )


def category_stats(posts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per configured category (``posts.category`` assigned): posts and means."""
    agg = _engagement(posts, ["category"])
    cats = broadcast_if_small(taxonomy_categories(taxonomy))
    return agg.join(cats, "category", "inner").select(
        "category", "category_pos", "posts", "avg_score", "avg_comments"
    )


def subreddit_stats(posts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Per configured community (names matched ignoring case): posts and means."""
    agg = _engagement(posts.withColumn("subreddit_key", F.lower("subreddit")), ["subreddit_key"])
    tax = broadcast_if_small(taxonomy_keys(taxonomy).select("subreddit_key", "subreddit", "category"))
    return agg.join(tax, "subreddit_key", "inner").select(
        "subreddit", "category", "posts", "avg_score", "avg_comments"
    )


def category_subreddit_stats(posts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """As ``subreddit_stats`` but the post's own stored category must match too."""
    agg = _engagement(
        posts.where(F.col("category").isNotNull()).withColumn("subreddit_key", F.lower("subreddit")),
        ["subreddit_key", "category"],
    )
    tax = broadcast_if_small(taxonomy_keys(taxonomy).select("subreddit_key", "subreddit", "category"))
    return agg.join(tax, ["subreddit_key", "category"], "inner").select(
        "category", "subreddit", "posts", "avg_score", "avg_comments"
    )


def hourly_volume(posts: DataFrame, by: str | None = "category") -> DataFrame:
    """Posts per UTC hour, per ``by`` group (or overall when ``by`` is None)."""
    keys = ([by] if by else []) + ["hour_of_day"]
    return posts.withColumn("hour_of_day", utc_hour("created_utc")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts")
    )


def weekday_volume(posts: DataFrame, by: str | None = None) -> DataFrame:
    """Posts per UTC weekday (1 = Monday), per ``by`` group or overall."""
    keys = ([by] if by else []) + ["weekday_pos"]
    agg = posts.withColumn("weekday_pos", weekday_pos("created_utc")).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("posts")
    )
    names = F.array(*[F.lit(d) for d in WEEKDAYS])
    return agg.withColumn("day_of_week", F.element_at(names, F.col("weekday_pos")))


def category_weekday_volume(posts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Posts per configured category and weekday, Monday to Sunday."""
    cats = broadcast_if_small(taxonomy_categories(taxonomy).select("category"))
    return weekday_volume(posts, "category").join(cats, "category", "left_semi").select(
        "category", "day_of_week", "weekday_pos", "posts"
    )


def category_counts(posts: DataFrame) -> DataFrame:
    """Posts per assigned category, ranked largest first (ties by name)."""
    agg = posts.groupBy("category").agg(F.count(F.lit(1)).alias("posts"))
    return rank_small(agg, [F.col("posts").desc(), F.col("category").asc()])


def peak_hour(posts: DataFrame) -> DataFrame:
    """The busiest UTC hour and its count; the earliest hour wins ties."""
    return hourly_volume(posts, None).orderBy(F.col("posts").desc(), F.col("hour_of_day").asc()).limit(1)


def peak_hour_by_category(posts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Busiest UTC hour per configured category; hour 0 and 0 posts if it has none."""
    best = top_k(hourly_volume(posts, "category"), ["category"],
                 [F.col("posts").desc(), F.col("hour_of_day").asc()], 1)
    cats = broadcast_if_small(taxonomy_categories(taxonomy).select("category"))
    return cats.join(best, "category", "left").select(
        "category",
        F.coalesce("hour_of_day", F.lit(0)).alias("hour_of_day"),
        F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts"),
    )


def most_active_day(posts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Busiest weekday per configured category; ``N/A`` and 0 if it has no posts."""
    best = top_k(weekday_volume(posts, "category"), ["category"],
                 [F.col("posts").desc(), F.col("weekday_pos").asc()], 1)
    cats = broadcast_if_small(taxonomy_categories(taxonomy).select("category"))
    return cats.join(best, "category", "left").select(
        "category",
        F.coalesce("day_of_week", F.lit("N/A")).alias("day_of_week"),
        F.coalesce("posts", F.lit(0).cast("bigint")).alias("posts"),
    )


def subreddit_score_ranking(posts: DataFrame) -> DataFrame:
    """Mean score of every stored community, highest first, NULL means last."""
    agg = posts.groupBy("subreddit").agg(F.avg("score").alias("avg_score"))
    return rank_small(agg, [F.col("avg_score").desc_nulls_last(), F.col("subreddit").asc()])


def sentiment_distribution(posts: DataFrame) -> DataFrame:
    """Posts per label and share (percent) of all posts, labelled or not.

    Computed as one grouped aggregate; the total comes from a window over the
    handful of label groups, not over posts.
    """
    agg = posts.groupBy("sentiment_category").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    return (
        agg.withColumn("percentage", F.col("posts") * F.lit(100.0) / total)
        .where(F.col("sentiment_category").isNotNull())
    )


def category_sentiment(posts: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Within each configured category: posts per label and percent of the category."""
    cats = broadcast_if_small(taxonomy_categories(taxonomy).select("category"))
    agg = posts.groupBy("category", "sentiment_category").agg(F.count(F.lit(1)).alias("posts"))
    agg = agg.join(cats, "category", "left_semi")
    total = F.sum("posts").over(Window.partitionBy("category"))
    return (
        agg.withColumn("percentage", F.col("posts") * F.lit(100.0) / total)
        .where(F.col("sentiment_category").isNotNull())
        .select("category", "sentiment_category", "posts", "percentage")
    )


def sentiment_crosstab(posts: DataFrame, labels=("negative", "neutral", "positive")) -> DataFrame:
    """Category by label shares of labelled posts; each row sums to 1."""
    counts = (
        posts.where(F.col("sentiment_category").isNotNull())
        .groupBy("category")
        .pivot("sentiment_category", list(labels))
        .count()
        .fillna(0, subset=list(labels))
    )
    total = sum((F.col(label) for label in labels), F.lit(0))
    return counts.select(
        "category", *[F.try_divide(F.col(label).cast("double"), total).alias(label) for label in labels]
    )


def comment_sentiment_rollup(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per post: its comments, mean compound (NULL as 0) and label percentages.

    Comments are reduced per ``post_id`` first (partial aggregation absorbs
    the megathread hot keys), then left-joined to posts; posts without
    comments get zeros.
    """
    per_post = comments.groupBy("post_id").agg(
        F.count(F.lit(1)).alias("comments"),
        F.avg(F.coalesce("sentiment_compound", F.lit(0.0))).alias("avg_sentiment"),
        F.count_if(F.col("sentiment_category") == "positive").alias("_pos"),
        F.count_if(F.col("sentiment_category") == "negative").alias("_neg"),
    )
    joined = posts.select("id").join(per_post, posts["id"] == per_post["post_id"], "left")
    n = F.col("comments")

    def pct(c):
        return F.when(n > 0, F.col(c) * F.lit(100.0) / n).otherwise(F.lit(0.0))

    return joined.select(
        "id",
        F.coalesce(n, F.lit(0).cast("bigint")).alias("comments"),
        F.coalesce("avg_sentiment", F.lit(0.0)).alias("avg_sentiment"),
        pct("_pos").alias("pos_percentage"),
        pct("_neg").alias("neg_percentage"),
        F.when(n > 0, (n - F.col("_pos") - F.col("_neg")) * F.lit(100.0) / n).otherwise(F.lit(0.0)).alias(
            "neu_percentage"
        ),
    )
