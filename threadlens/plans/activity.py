"""Activity and community statistics jobs.

Posts are those kept by deduplication; categories come from the taxonomy
(names matched ignoring case), falling back to the stored category or
``Unknown``; all dates, hours and weekdays are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import prepare, stats, taxonomy
from threadlens.plans.inputs import Inputs
from threadlens.plans.reference_views import (
    POSTS_COMMENTS_WITH,
    POSTS_WITH,
    SCORED_WITH,
    TIMESTAMP_SQL,
    USABLE_TIME_SQL,
    UTC_DATE_SQL,
    UTC_HOUR_SQL,
    WEEKDAY_NAME_SQL,
    WEEKDAY_POS_SQL,
)


def daily_activity_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and stored community: posts and mean score, sentiment, comments."""
    posts = Inputs(spark, data_dir).scored_posts(categorized=False)
    return stats.daily_activity(posts, "subreddit").select(
        "date", "subreddit", "post_count", "score", "sentiment_compound", "num_comments"
    )


def daily_activity_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day and category (``Unknown`` included): posts and means."""
    posts = Inputs(spark, data_dir).scored_posts()
    return stats.daily_activity(posts, "category").select(
        "date", "category", "post_count", "score", "sentiment_compound", "num_comments"
    )


def overall_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of totals: posts, comments, communities, first and last date."""
    inp = Inputs(spark, data_dir)
    return stats.overall_stats(inp.posts, inp.comments)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured category: posts, mean score and mean comment count."""
    inp = Inputs(spark, data_dir)
    return stats.category_stats(inp.categorized_posts, inp.taxonomy)


def subreddit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured community, whatever the post's category: posts and means."""
    inp = Inputs(spark, data_dir)
    return stats.subreddit_stats(inp.posts, inp.taxonomy)


def category_subreddit_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured category and community, stored category matching: posts and means."""
    inp = Inputs(spark, data_dir)
    return stats.category_subreddit_stats(inp.posts, inp.taxonomy)


def hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per category and UTC hour, for the hourly activity chart."""
    return stats.hourly_volume(Inputs(spark, data_dir).categorized_posts, "category")


def weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per UTC weekday over all posts."""
    return stats.weekday_volume(Inputs(spark, data_dir).posts).select("day_of_week", "weekday_pos", "posts")


def category_weekday_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per configured category and weekday, Monday to Sunday."""
    inp = Inputs(spark, data_dir)
    return stats.category_weekday_volume(inp.categorized_posts, inp.taxonomy)


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per category, ``Unknown`` included, ranked largest first."""
    return stats.category_counts(Inputs(spark, data_dir).categorized_posts)


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows loaded and dropped for unusable times, per snapshot table and listing."""
    inp = Inputs(spark, data_dir)
    return prepare.load_audit({
        "post_snapshots": inp.table("post_snapshots"),
        "comment_snapshots": inp.table("comment_snapshots"),
    })


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest UTC hour over all posts and its post count."""
    return stats.peak_hour(Inputs(spark, data_dir).posts)


def peak_hour_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest UTC hour of each configured category (0 and 0 when empty)."""
    inp = Inputs(spark, data_dir)
    return stats.peak_hour_by_category(inp.categorized_posts, inp.taxonomy)


def most_active_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest weekday of each configured category (``N/A`` when empty)."""
    inp = Inputs(spark, data_dir)
    return stats.most_active_day(inp.categorized_posts, inp.taxonomy)


def subreddit_score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean post score of every stored community, ranked from highest."""
    return stats.subreddit_score_ranking(Inputs(spark, data_dir).posts)


def coerce_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Post snapshot rows with usable creation times and their UTC timestamp."""
    snaps = Inputs(spark, data_dir).table("post_snapshots")
    return prepare.coerce_timestamps(snaps).select("id", "listing", "created_utc", "created_datetime")


def dedup_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preferred snapshot per post id, with ``created_datetime``."""
    return Inputs(spark, data_dir).posts


def dedup_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One preferred snapshot per comment id, with ``created_datetime``."""
    return Inputs(spark, data_dir).comments


def assign_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every post's category: taxonomy first, then stored, then ``Unknown``."""
    return Inputs(spark, data_dir).categorized_posts.select("id", "subreddit", "category")


def configured_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of configured communities, with taxonomy spelling and positions."""
    inp = Inputs(spark, data_dir)
    return taxonomy.configured_posts(inp.posts, inp.taxonomy).select(
        "id", "subreddit", F.col("tax_category").alias("category"), "category_pos", "subreddit_pos"
    )


def attach_post_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each comment with the community and category of the post it answers."""
    inp = Inputs(spark, data_dir)
    return taxonomy.attach_post_context(inp.comments, inp.categorized_posts).select("id", "post_id", "subreddit", "category")


# DuckDB reference SQL for the jobs above, over the input tables as views.
OVERALL_STATS_SQL = POSTS_COMMENTS_WITH + f"""
SELECT (SELECT count(*) FROM dedup_posts) AS total_posts,
       (SELECT count(*) FROM dedup_comments) AS total_comments,
       (SELECT list_sort(list(DISTINCT subreddit)) FROM dedup_posts) AS subreddits,
       (SELECT min({UTC_DATE_SQL}) FROM dedup_posts) AS first_date,
       (SELECT max({UTC_DATE_SQL}) FROM dedup_posts) AS last_date
"""

CATEGORY_STATS_SQL = POSTS_WITH + """
SELECT c.category, t.category_pos, count(*) AS posts, avg(c.score) AS avg_score, avg(c.num_comments) AS avg_comments
FROM categorized c JOIN tax_categories t ON c.category = t.category
GROUP BY c.category, t.category_pos
"""

SUBREDDIT_STATS_SQL = POSTS_WITH + """
SELECT subreddit, tax_category AS category, count(*) AS posts, avg(score) AS avg_score,
       avg(num_comments) AS avg_comments
FROM configured GROUP BY subreddit, tax_category
"""

CATEGORY_SUBREDDIT_STATS_SQL = POSTS_WITH + """
SELECT tax_category AS category, subreddit, count(*) AS posts, avg(score) AS avg_score,
       avg(num_comments) AS avg_comments
FROM configured WHERE category = tax_category GROUP BY tax_category, subreddit
"""

HOURLY_VOLUME_SQL = POSTS_WITH + f"""
SELECT category, {UTC_HOUR_SQL} AS hour_of_day, count(*) AS posts FROM categorized GROUP BY ALL
"""

WEEKDAY_VOLUME_SQL = POSTS_WITH + f"""
SELECT {WEEKDAY_NAME_SQL} AS day_of_week, {WEEKDAY_POS_SQL} AS weekday_pos, count(*) AS posts
FROM dedup_posts GROUP BY ALL
"""

CATEGORY_WEEKDAY_VOLUME_SQL = POSTS_WITH + f"""
SELECT category, {WEEKDAY_NAME_SQL} AS day_of_week, {WEEKDAY_POS_SQL} AS weekday_pos, count(*) AS posts
FROM categorized WHERE category IN (SELECT category FROM taxonomy) GROUP BY ALL
"""

CATEGORY_COUNTS_SQL = POSTS_WITH + """
SELECT category, count(*) AS posts,
       CAST(row_number() OVER (ORDER BY count(*) DESC, category) AS INTEGER) AS rank
FROM categorized GROUP BY category
"""

LOAD_AUDIT_SQL = f"""
SELECT 'post_snapshots' AS source, listing, count(*) AS rows,
       count(*) FILTER (WHERE NOT ({USABLE_TIME_SQL})) AS bad_time,
       count(*) FILTER (WHERE {USABLE_TIME_SQL}) AS kept
FROM post_snapshots GROUP BY listing
UNION ALL
SELECT 'comment_snapshots', listing, count(*),
       count(*) FILTER (WHERE NOT ({USABLE_TIME_SQL})),
       count(*) FILTER (WHERE {USABLE_TIME_SQL})
FROM comment_snapshots GROUP BY listing
"""

PEAK_HOUR_SQL = POSTS_WITH + f"""
SELECT {UTC_HOUR_SQL} AS hour_of_day, count(*) AS posts FROM dedup_posts
GROUP BY 1 ORDER BY posts DESC, hour_of_day LIMIT 1
"""

PEAK_HOUR_BY_CATEGORY_SQL = POSTS_WITH + f"""
, hours AS (
  SELECT category, {UTC_HOUR_SQL} AS hour_of_day, count(*) AS posts FROM categorized GROUP BY ALL
), best AS (
  SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY category ORDER BY posts DESC, hour_of_day) = 1
)
SELECT t.category, coalesce(b.hour_of_day, 0) AS hour_of_day, coalesce(b.posts, 0) AS posts
FROM tax_categories t LEFT JOIN best b ON t.category = b.category
"""

MOST_ACTIVE_DAY_SQL = POSTS_WITH + f"""
, days AS (
  SELECT category, {WEEKDAY_POS_SQL} AS weekday_pos, {WEEKDAY_NAME_SQL} AS day_of_week, count(*) AS posts
  FROM categorized GROUP BY ALL
), best AS (
  SELECT * FROM days QUALIFY row_number() OVER (PARTITION BY category ORDER BY posts DESC, weekday_pos) = 1
)
SELECT t.category, coalesce(b.day_of_week, 'N/A') AS day_of_week, coalesce(b.posts, 0) AS posts
FROM tax_categories t LEFT JOIN best b ON t.category = b.category
"""

SUBREDDIT_SCORE_RANKING_SQL = POSTS_WITH + """
SELECT subreddit, avg(score) AS avg_score,
       CAST(row_number() OVER (ORDER BY avg(score) DESC NULLS LAST, subreddit) AS INTEGER) AS rank
FROM dedup_posts GROUP BY subreddit
"""

COERCE_TIMESTAMPS_SQL = f"""
SELECT id, listing, created_utc, {TIMESTAMP_SQL} AS created_datetime FROM post_snapshots WHERE {USABLE_TIME_SQL}
"""

DEDUP_POSTS_SQL = POSTS_WITH + "SELECT * FROM dedup_posts"

DEDUP_COMMENTS_SQL = POSTS_COMMENTS_WITH + "SELECT * FROM dedup_comments"

ASSIGN_CATEGORY_SQL = POSTS_WITH + "SELECT id, subreddit, category FROM categorized"

CONFIGURED_POSTS_SQL = POSTS_WITH + """
SELECT id, subreddit, tax_category AS category, category_pos, subreddit_pos FROM configured
"""

ATTACH_POST_CONTEXT_SQL = POSTS_COMMENTS_WITH + """
SELECT c.id, c.post_id, p.subreddit, p.category FROM dedup_comments c JOIN categorized p ON c.post_id = p.id
"""

DAILY_ACTIVITY_BY_SUBREDDIT_SQL = SCORED_WITH + f"""
SELECT {UTC_DATE_SQL} AS date, subreddit, count(*) AS post_count, avg(score) AS score,
       avg(sentiment_compound) AS sentiment_compound, avg(num_comments) AS num_comments
FROM scored_posts GROUP BY ALL
"""

DAILY_ACTIVITY_BY_CATEGORY_SQL = SCORED_WITH + f"""
SELECT {UTC_DATE_SQL} AS date, category, count(*) AS post_count, avg(score) AS score,
       avg(sentiment_compound) AS sentiment_compound, avg(num_comments) AS num_comments
FROM scored_posts GROUP BY ALL
"""
