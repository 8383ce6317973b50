"""Jobs about change over time: topics by week, surges of comments, and how fast discussions fade."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from threadlens.functions.time import utc_day_number
from threadlens.operators import keywords, words
from threadlens.operators.ranking import top_k
from threadlens.plans.inputs import Inputs
from threadlens.plans.reference_views import (
    POSTS_COMMENTS_WITH,
    POSTS_WITH,
    TOKEN_LIST_CTE,
    UTC_DATE_SQL,
    clean_sql,
    keywords_sql,
    processed_sql,
)

USUAL_DAYS = 28


def category_keyword_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category and week (from Monday): the ten keywords in the most posts' top-five lists, and their share of all posts.

    Each post adds a row without keyword, so one aggregate counts keywords and posts.
    """
    inp = Inputs(spark, data_dir)
    posts = keywords.with_top_keywords(words.preprocess_posts(inp.categorized_posts, inp.token_lists))
    listed = F.coalesce(F.split("top_keywords", ", "), F.array().cast("array<string>"))
    monday = F.date_from_unix_date((utc_day_number("created_utc") - F.pmod(utc_day_number("created_utc") + 3, F.lit(7))).cast("int"))
    counts = posts.select("category", monday.alias("week"), F.explode(F.array_append(listed, F.lit(None).cast("string"))).alias("keyword")) \
        .groupBy("category", "week", "keyword").agg(F.count("*").alias("posts"))
    everything = F.max(F.when(F.col("keyword").isNull(), F.col("posts"))).over(Window.partitionBy("category", "week"))
    shares = counts.withColumn("share", F.col("posts") / everything).where("keyword is not null")
    return top_k(shares, ["category", "week"], [F.col("posts").desc(), F.col("keyword").asc()], 10)


def activity_surges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and day with comments: their number against the daily mean of the four weeks before."""
    days = Inputs(spark, data_dir).comments \
        .groupBy(F.lower("subreddit").alias("community"), utc_day_number("created_utc").cast("int").alias("day")).agg(F.count("*").alias("comments"))
    by_day = Window.partitionBy("community").orderBy("day")
    before = F.coalesce(F.sum("comments").over(by_day.rangeBetween(-USUAL_DAYS, -1)), F.lit(0)) / F.lit(USUAL_DAYS)
    known = F.col("day") - F.min("day").over(by_day) >= USUAL_DAYS
    return days.withColumn("usual", F.when(known, before)).select(
        "community", F.date_from_unix_date("day").alias("date"), "comments", "usual", F.try_divide(F.col("comments").cast("double"), "usual").alias("surge"))


def discussion_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post and hour since posting: comments, and the share of all its comments that came by then."""
    inp = Inputs(spark, data_dir)
    posts = inp.posts.select(F.col("id").alias("post_id"), "subreddit", F.col("created_utc").alias("posted"))
    after = F.col("created_utc") - F.col("posted")
    hours = inp.comments.select("post_id", "created_utc").join(posts, "post_id").where(after >= 0) \
        .groupBy("post_id", F.floor(after / 3600).alias("hour"), "subreddit").agg(F.count("*").alias("comments"))
    post = Window.partitionBy("post_id")
    return hours.withColumn("share_so_far", F.sum("comments").over(post.orderBy("hour")) / F.sum("comments").over(post))


# DuckDB reference SQL for the jobs above, over the input tables as views.
CATEGORY_KEYWORD_TRENDS_SQL = POSTS_WITH + f""", {TOKEN_LIST_CTE.strip()},
prepared AS (
  SELECT category, CAST(date_trunc('week', {UTC_DATE_SQL}) AS DATE) AS week,
         {processed_sql(clean_sql(clean_sql('title') + " || ' ' || " + clean_sql('selftext')))} AS toks FROM categorized, tl
), keyed AS (SELECT category, week, {keywords_sql('toks')} AS top_keywords FROM prepared),
totals AS (SELECT category, week, count(*) AS n FROM keyed GROUP BY ALL),
counts AS (
  SELECT category, week, keyword, count(*) AS posts FROM (
    SELECT category, week, unnest(string_split(top_keywords, ', ')) AS keyword FROM keyed WHERE top_keywords IS NOT NULL) GROUP BY ALL
)
SELECT category, week, keyword, posts, posts / n AS share, CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY category, week ORDER BY posts DESC, keyword) AS rank FROM counts JOIN totals USING (category, week))
WHERE rank <= 10
"""

ACTIVITY_SURGES_SQL = POSTS_COMMENTS_WITH + f""",
days AS (SELECT lower(subreddit) AS community, {UTC_DATE_SQL} AS date, count(*) AS comments FROM dedup_comments GROUP BY ALL),
told AS (
  SELECT d.community, d.date, d.comments,
         CASE WHEN d.date - (SELECT min(date) FROM days f WHERE f.community = d.community) >= 28
              THEN coalesce((SELECT sum(comments) FROM days p WHERE p.community = d.community AND p.date < d.date
                             AND p.date >= d.date - 28), 0) / 28 END AS usual FROM days d
)
SELECT *, comments / nullif(usual, 0) AS surge FROM told
"""

DISCUSSION_DECAY_SQL = POSTS_COMMENTS_WITH + """,
hours AS (
  SELECT p.id AS post_id, CAST(floor((c.created_utc - p.created_utc) / 3600) AS BIGINT) AS hour, p.subreddit, count(*) AS comments
  FROM dedup_comments c JOIN dedup_posts p ON c.post_id = p.id WHERE c.created_utc >= p.created_utc GROUP BY ALL
)
SELECT *, sum(comments) OVER (PARTITION BY post_id ORDER BY hour) / sum(comments) OVER (PARTITION BY post_id) AS share_so_far FROM hours
"""
