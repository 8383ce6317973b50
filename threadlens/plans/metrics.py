"""Metric jobs: correlations, headline figures, engagement, ages and activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import features, metrics, prepare
from threadlens.operators.regression import fit_within_groups
from threadlens.plans.inputs import Inputs
from threadlens.plans.reference_views import (
    POSTS_COMMENTS_WITH,
    POSTS_WITH,
    SCORED_WITH,
    USABLE_TIME_SQL,
    UTC_DATE_SQL,
    clean_sql,
    word_count_sql,
)
from threadlens.plans.sentiment import comment_features_of


def _scored_counted_posts(inp: Inputs, categorized: bool = False) -> DataFrame:
    return features.with_word_counts(inp.scored_posts(categorized))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between every pair of seven numeric post features."""
    return metrics.correlation_matrix(_scored_counted_posts(Inputs(spark, data_dir)))


def headline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures over all posts."""
    return metrics.headline_metrics(_scored_counted_posts(Inputs(spark, data_dir)))


def engagement_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What goes with more comments when all else and the community stay equal: length, mood, kind and time of a post.

    Coefficients of a least-squares fit of ``ln(1 + num_comments)`` with one constant
    per community.  Posts without a usable number of comments are left out.
    """
    posts = features.with_time_features(_scored_counted_posts(Inputs(spark, data_dir)).where("num_comments >= 0"))
    evening = (F.col("hour_of_day") >= 18) & (F.col("hour_of_day") < 22)
    told = posts.select(F.lower("subreddit").alias("community"), F.log1p("num_comments").alias("comments"), "sentiment_compound",
                        *[F.col(c).cast("double").alias(c) for c in ("title_length", "selftext_length", "is_self", "is_weekend")],
                        evening.cast("double").alias("evening"))
    terms = ["title_length", "selftext_length", "sentiment_compound", "is_self", "is_weekend", "evening"]
    return fit_within_groups(told, "community", "comments", terms).withColumnRenamed("rows", "posts")


def engagement_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored community: posts, total comments, comments per post and per upvote."""
    return metrics.engagement_ratios(Inputs(spark, data_dir).posts)


def post_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: age at collection and that age scaled within its community."""
    return metrics.post_age(Inputs(spark, data_dir).posts).select("id", "subreddit", "age_seconds", "age_scaled")


def snapshot_score_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For posts collected more than once, score and comment change first to last."""
    snaps = prepare.coerce_timestamps(Inputs(spark, data_dir).table("post_snapshots"))
    return metrics.snapshot_changes(snaps)


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: posts, comments, mean scores and communities written in."""
    inp = Inputs(spark, data_dir)
    return metrics.author_activity(inp.posts, inp.comments)


def community_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day and lower-cased community: posts, comments and their mean sentiment."""
    inp = Inputs(spark, data_dir)
    return metrics.community_daily_activity(inp.scored_posts(categorized=False), comment_features_of(inp))


def comment_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post community: comments, comments dated before their post, median and p90 delay."""
    inp = Inputs(spark, data_dir)
    return metrics.response_times(inp.posts, inp.comments)


def rolling_category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and posting day: posts and mean sentiment over the last seven days."""
    return metrics.rolling_sentiment(Inputs(spark, data_dir).scored_posts(), "category", 7).select(
        "category", "date", "posts_7d", "rolling_sentiment"
    )


# DuckDB reference SQL for the jobs above, over the input tables as views.
ENGAGEMENT_RATIOS_SQL = POSTS_WITH + """
SELECT subreddit, count(*) AS posts, coalesce(sum(num_comments), 0) AS total_comments,
       CAST(sum(num_comments) AS DOUBLE) / nullif(count(num_comments), 0) AS comments_per_post,
       CAST(sum(num_comments) FILTER (WHERE num_comments IS NOT NULL AND score > 0) AS DOUBLE)
         / nullif(sum(score) FILTER (WHERE num_comments IS NOT NULL AND score > 0), 0) AS comments_per_upvote
FROM dedup_posts GROUP BY subreddit
"""

POST_AGE_SQL = POSTS_WITH + """
SELECT id, subreddit, age_seconds,
       CASE WHEN hi > lo THEN (age_seconds - lo) / (hi - lo) END AS age_scaled
FROM (
  SELECT id, subreddit, collection_time - created_utc AS age_seconds,
         min(collection_time - created_utc) OVER (PARTITION BY subreddit) AS lo,
         max(collection_time - created_utc) OVER (PARTITION BY subreddit) AS hi
  FROM dedup_posts)
"""

SNAPSHOT_SCORE_CHANGES_SQL = f"""
WITH s AS (
  SELECT * FROM post_snapshots WHERE {USABLE_TIME_SQL}
  QUALIFY row_number() OVER (PARTITION BY id, listing) = 1
), ranked AS (
  SELECT *, count(*) OVER (PARTITION BY id) AS n,
         row_number() OVER (PARTITION BY id ORDER BY collection_time, listing) AS f,
         row_number() OVER (PARTITION BY id ORDER BY collection_time DESC, listing) AS l
  FROM s
)
SELECT a.id, a.n AS snapshots, a.score AS first_score, b.score AS last_score,
       b.score - a.score AS score_change, b.num_comments - a.num_comments AS comments_change,
       (b.collection_time - a.collection_time) / 3600 AS hours_elapsed
FROM ranked a JOIN ranked b ON a.id = b.id AND a.f = 1 AND b.l = 1
WHERE a.n >= 2
"""

AUTHOR_ACTIVITY_SQL = POSTS_COMMENTS_WITH + """
, rows AS (
  SELECT author, subreddit, score, true AS is_post FROM dedup_posts
  UNION ALL SELECT author, subreddit, score, false FROM dedup_comments
)
SELECT author, count(*) FILTER (WHERE is_post) AS posts, count(*) FILTER (WHERE NOT is_post) AS comments,
       avg(score) FILTER (WHERE is_post) AS avg_post_score, avg(score) FILTER (WHERE NOT is_post) AS avg_comment_score,
       count(DISTINCT subreddit) AS subreddits
FROM rows WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY author
"""

COMMUNITY_DAILY_ACTIVITY_SQL = SCORED_WITH + f"""
, rows AS (
  SELECT {UTC_DATE_SQL} AS date, lower(subreddit) AS community, sentiment_compound AS c, true AS is_post
  FROM scored_posts
  UNION ALL
  SELECT {UTC_DATE_SQL}, lower(subreddit), sentiment_compound, false FROM scored_comments
)
SELECT date, community, count(*) FILTER (WHERE is_post) AS posts, count(*) FILTER (WHERE NOT is_post) AS comments,
       avg(c) FILTER (WHERE is_post) AS avg_post_sentiment, avg(c) FILTER (WHERE NOT is_post) AS avg_comment_sentiment
FROM rows GROUP BY date, community
"""

ROLLING_CATEGORY_SENTIMENT_SQL = SCORED_WITH + f"""
, daily AS (
  SELECT category, {UTC_DATE_SQL} AS date, count(*) AS n, sum(sentiment_compound) AS s
  FROM scored_posts GROUP BY ALL
)
SELECT a.category, a.date, sum(b.n) AS posts_7d, sum(b.s) / sum(b.n) AS rolling_sentiment
FROM daily a JOIN daily b ON a.category = b.category AND b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.category, a.date
"""

_FEATURE_SQL = {
    "score": "CAST(score AS DOUBLE)",
    "num_comments": "CAST(num_comments AS DOUBLE)",
    "upvote_ratio": "CASE WHEN isnan(upvote_ratio) THEN NULL ELSE upvote_ratio END",
    "title_length": f"CAST({word_count_sql('title')} AS DOUBLE)",
    "selftext_length": f"CAST({word_count_sql('selftext')} AS DOUBLE)",
    "total_length": "CAST(" + word_count_sql(clean_sql("title") + " || ' ' || " + clean_sql("selftext")) + " AS DOUBLE)",
    "sentiment_compound": "sentiment_compound",
}

FEATURED_POSTS_SQL = SCORED_WITH + ", featured AS (SELECT " + ", ".join(
    f"{expr} AS {name}" for name, expr in _FEATURE_SQL.items()) + ", sentiment_category, subreddit FROM scored_posts)\n"

HEADLINE_METRICS_SQL = FEATURED_POSTS_SQL + """
, per_community AS (SELECT avg(sentiment_compound) AS m FROM featured GROUP BY subreddit)
SELECT (SELECT avg(sentiment_compound) FROM featured) AS mean_sentiment,
       (SELECT avg(num_comments) FROM featured) AS mean_comments,
       (SELECT count(*) FILTER (WHERE sentiment_category = 'negative') / count(sentiment_category) FROM featured)
         AS negative_share,
       (SELECT CASE WHEN isnan(corr(total_length, num_comments)) THEN NULL
                    ELSE corr(total_length, num_comments) END FROM featured) AS length_comment_corr,
       (SELECT var_samp(m) FROM per_community) AS subreddit_sentiment_var
"""

CORRELATION_MATRIX_SQL = FEATURED_POSTS_SQL + ", pairs AS (\n" + "\n  UNION ALL\n".join(
    f"  SELECT '{a}' AS col_x, '{b}' AS col_y, count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n, "
    f"CASE WHEN '{a}' = '{b}' THEN CASE WHEN var_pop({a}) > 0 THEN 1.0 END "
    f"WHEN isnan(corr({a}, {b})) THEN NULL ELSE corr({a}, {b}) END AS r FROM featured"
    for a in _FEATURE_SQL for b in _FEATURE_SQL
) + "\n)\nSELECT col_x, col_y, n, CASE WHEN n >= 2 THEN r END AS r FROM pairs\n"
