"""Derived metrics: correlations, engagement, ages, snapshot changes, authors.

Each metric is one grouped aggregate (partial aggregation absorbs hot
communities and the bot author); where a metric needs per-group values and
a total, the per-group rows are unioned with the raw rows and reduced in a
single final aggregate, so nothing is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import utc_date

CORRELATION_FEATURES = (
    "score", "num_comments", "upvote_ratio", "title_length", "selftext_length", "total_length",
    "sentiment_compound",
)


def _number(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-NULL; NULL if undefined."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def correlation_matrix(df: DataFrame, features=CORRELATION_FEATURES) -> DataFrame:
    """Every ordered pair of ``features``: pairwise-complete ``n`` and Pearson ``r``.

    Each row is unpivoted into one ``(col_x, col_y, x, y)`` row per unordered
    pair and reduced per pair with partial aggregation, so the aggregate stays
    small whatever the number of features.  NaN counts as missing.  ``r`` is
    NULL when fewer than two rows remain or either side has zero variance.
    """
    nums = df.select(*[_number(c).alias(c) for c in features])
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    long = nums.select(F.inline(F.array(*[
        F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"), F.col(a).alias("x"), F.col(b).alias("y"))
        for a, b in pairs
    ]))).where(F.col("x").isNotNull() & F.col("y").isNotNull())
    stats = long.groupBy("col_x", "col_y").agg(
        F.count(F.lit(1)).alias("n"), pearson(F.col("x"), F.col("y")).alias("r"))
    upper = [F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y")) for a, b in pairs]
    grid = nums.sparkSession.range(1).select(F.inline(F.array(*upper)))
    full = grid.join(stats, ["col_x", "col_y"], "left").select(
        "col_x", "col_y", F.coalesce("n", F.lit(0).cast("bigint")).alias("n"),
        F.when(F.col("n") >= 2, F.when(F.col("col_x") == F.col("col_y"), F.when(F.col("r").isNotNull(), F.lit(1.0)))
               .otherwise(F.col("r"))).alias("r"))
    mirrored = full.where(F.col("col_x") != F.col("col_y")).select(
        F.col("col_y").alias("col_x"), F.col("col_x").alias("col_y"), "n", "r")
    return full.unionByName(mirrored)


def headline_metrics(posts: DataFrame) -> DataFrame:
    """One row: mean sentiment and comments, negative share, length-comments
    correlation, and the sample variance of community mean sentiment.

    ``posts`` needs ``sentiment_compound``, ``sentiment_category``,
    ``num_comments``, ``total_length`` and ``subreddit``.
    """
    comments, length = F.col("num_comments").cast("double"), F.col("total_length").cast("double")
    # One aggregate gives a row for each community and one for all posts.
    levels = posts.rollup("subreddit").agg(
        F.grouping("subreddit").alias("_all"), F.avg("sentiment_compound").alias("mean_sentiment"), F.avg(comments).alias("mean_comments"),
        F.try_divide(F.count_if(F.col("sentiment_category") == "negative").cast("double"),
                     F.count("sentiment_category").cast("double")).alias("negative_share"),
        pearson(length, comments).alias("length_comment_corr"))
    overall = [F.max(F.when(F.col("_all") == 1, F.col(c))).alias(c)
               for c in ("mean_sentiment", "mean_comments", "negative_share", "length_comment_corr")]
    return levels.agg(*overall, F.var_samp(F.when(F.col("_all") == 0, F.col("mean_sentiment"))).alias("subreddit_sentiment_var"))


def engagement_ratios(posts: DataFrame, key: str = "subreddit") -> DataFrame:
    """Per community: posts, total comments, comments per post and per upvote."""
    both = F.col("num_comments").isNotNull() & F.col("score").isNotNull() & (F.col("score") > 0)
    return posts.groupBy(key).agg(
        F.count(F.lit(1)).alias("posts"),
        F.coalesce(F.sum("num_comments"), F.lit(0).cast("bigint")).alias("total_comments"),
        F.try_divide(F.sum("num_comments").cast("double"), F.count("num_comments").cast("double")).alias(
            "comments_per_post"),
        F.try_divide(
            F.sum(F.when(both, F.col("num_comments"))).cast("double"),
            F.sum(F.when(both, F.col("score"))).cast("double"),
        ).alias("comments_per_upvote"),
    )


def post_age(posts: DataFrame, key: str = "subreddit") -> DataFrame:
    """Seconds from creation to collection, min-max scaled within ``key``.

    The per-community range is a small aggregate joined back, so a community
    holding most posts is never one window partition.
    """
    aged = posts.withColumn("age_seconds", F.col("collection_time") - F.col("created_utc"))
    ranges = aged.groupBy(key).agg(F.min("age_seconds").alias("_lo"), F.max("age_seconds").alias("_hi"))
    joined = aged.join(ranges, key, "left")
    span = F.col("_hi") - F.col("_lo")
    return joined.withColumn(
        "age_scaled", F.when(span > 0, (F.col("age_seconds") - F.col("_lo")) / span)
    ).drop("_lo", "_hi")


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """For ids seen in two or more snapshots: change between first and last.

    First and last are the snapshots with the smallest and largest
    ``collection_time`` (the smaller listing on ties).  One partial aggregate.
    """
    distinct = snapshots.dropDuplicates(["id", "listing"])
    value = F.struct("score", "num_comments", "collection_time")
    agg = distinct.groupBy("id").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min_by(value, F.struct(F.col("collection_time"), F.col("listing"))).alias("_first"),
        F.min_by(value, F.struct(-F.col("collection_time"), F.col("listing"))).alias("_last"),
    ).where(F.col("snapshots") >= 2)
    return agg.select(
        "id",
        "snapshots",
        F.col("_first.score").alias("first_score"),
        F.col("_last.score").alias("last_score"),
        (F.col("_last.score") - F.col("_first.score")).alias("score_change"),
        (F.col("_last.num_comments") - F.col("_first.num_comments")).alias("comments_change"),
        ((F.col("_last.collection_time") - F.col("_first.collection_time")) / F.lit(3600.0)).alias("hours_elapsed"),
    )


def author_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per author: posts, comments, mean scores and communities written in.

    NULL and ``[deleted]`` authors are left out; authors compare exactly.
    """
    rows = posts.select("author", "subreddit", "score", F.lit(True).alias("_post")).unionByName(
        comments.select("author", "subreddit", "score", F.lit(False).alias("_post"))
    ).where(F.col("author").isNotNull() & (F.col("author") != "[deleted]"))
    is_post = F.col("_post")
    return rows.groupBy("author").agg(
        F.count_if(is_post).alias("posts"),
        F.count_if(~is_post).alias("comments"),
        F.avg(F.when(is_post, F.col("score"))).alias("avg_post_score"),
        F.avg(F.when(~is_post, F.col("score"))).alias("avg_comment_score"),
        F.countDistinct("subreddit").alias("subreddits"),
    )


def community_daily_activity(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per UTC day and lower-cased community: posts and comments side by side.

    Both inputs need ``subreddit``, ``created_utc`` and ``sentiment_compound``;
    they are unioned and reduced in one aggregate.
    """
    def rows(df, is_post):
        return df.select(
            utc_date("created_utc").alias("date"),
            F.lower("subreddit").alias("community"),
            F.col("sentiment_compound").alias("compound"),
            F.lit(is_post).alias("_post"),
        )

    is_post = F.col("_post")
    return rows(posts, True).unionByName(rows(comments, False)).groupBy("date", "community").agg(
        F.count_if(is_post).alias("posts"),
        F.count_if(~is_post).alias("comments"),
        F.avg(F.when(is_post, F.col("compound"))).alias("avg_post_sentiment"),
        F.avg(F.when(~is_post, F.col("compound"))).alias("avg_comment_sentiment"),
    )


def rolling_sentiment(posts: DataFrame, key: str = "category", days: int = 7) -> DataFrame:
    """Per ``key`` and posting day: posts and mean compound over ``days`` days ending then.

    Posts are reduced to daily sums first; the range window then runs over
    one row per group and day, never over raw posts.
    """
    daily = posts.groupBy(key, utc_date("created_utc").alias("date")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("sentiment_compound").alias("_sum"),
        F.count("sentiment_compound").alias("_scored"),
    ).withColumn("_day", F.unix_date("date"))
    w = Window.partitionBy(key).orderBy("_day").rangeBetween(-(days - 1), 0)
    return daily.select(
        key, "date",
        F.sum("_n").over(w).alias("posts_7d"),
        F.try_divide(F.sum("_sum").over(w), F.sum("_scored").over(w).cast("double")).alias("rolling_sentiment"),
    )


def response_times(posts: DataFrame, comments: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per community of the post: seconds from a post's creation to its comments.

    Comments join their post on ``post_id`` (megathreads are split by adaptive
    skew handling), then one partial aggregate per community gives the count,
    the share of comments dated before their post (clock or import errors,
    left out of the quantiles) and approximate median and 90th percentile
    delays (rank error 1 / ``accuracy``).
    """
    p = posts.select(F.col("id").alias("_pid"), F.col("subreddit").alias("_post_subreddit"),
                     F.col("created_utc").alias("_post_utc"))
    joined = comments.join(p, comments["post_id"] == p["_pid"], "inner")
    delay = F.col("created_utc") - F.col("_post_utc")
    staged = joined.select(F.col("_post_subreddit").alias("subreddit"), delay.alias("delay"))
    on_time = F.when(F.col("delay") >= 0, F.col("delay"))
    return staged.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_if(F.col("delay") < 0).alias("early_comments"),
        F.percentile_approx(on_time, 0.5, accuracy).alias("median_seconds"),
        F.percentile_approx(on_time, 0.9, accuracy).alias("p90_seconds"),
    )
