"""Ranking jobs: listing samples, top comments, top posts and keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import sanitize_text
from threadlens.operators import keywords, listings, stats, taxonomy, words
from threadlens.operators.joins import broadcast_if_small
from threadlens.operators.ranking import top_k
from threadlens.plans.inputs import Inputs
from threadlens.plans.reference_views import (
    POSTS_COMMENTS_WITH,
    POSTS_WITH,
    TOKEN_LIST_CTE,
    ascii_sql,
    clean_sql,
    keywords_sql,
    processed_sql,
)
from threadlens.session import new_work_dir
from threadlens.sources.datasets import read_dataset, write_dataset

# Instant the listing samples are taken at: 2024-04-01 00:00:00 UTC.
LISTING_AS_OF = 1711929600.0


def latest_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 500 newest posts of each stored community, newest first."""
    return listings.latest(Inputs(spark, data_dir).posts, 500).select("subreddit", "id", "created_utc", "rank")


def top_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 166 best-scored posts of each stored community in the week before the instant."""
    return listings.top(Inputs(spark, data_dir).posts, "week", LISTING_AS_OF, 166).select(
        "subreddit", "id", "score", "rank"
    )


def build_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four listing samples per configured community, written one folder per listing."""
    inp = Inputs(spark, data_dir)
    configured = taxonomy.configured_posts(inp.posts, inp.taxonomy)
    sample = listings.build_listings(configured, LISTING_AS_OF, 1000).select("listing", "subreddit", "id", "rank")
    out = new_work_dir(spark, "listings")
    write_dataset(sample, out, "parquet", partition_by=["listing"])
    return read_dataset(spark, out, sample.schema).select("listing", "subreddit", "id", "rank")


def top_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten highest-scored comments of each post (NULL scores last, then id)."""
    comments = Inputs(spark, data_dir).comments
    return top_k(comments, ["post_id"], [F.col("score").desc_nulls_last(), F.col("id").asc()], 10).select(
        "post_id", "id", "score", "rank"
    )


def top_post_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-scored post of each configured category, with its ASCII-safe title."""
    inp = Inputs(spark, data_dir)
    cats = broadcast_if_small(stats.taxonomy_categories(inp.taxonomy).select("category"))
    posts = inp.categorized_posts.where(F.col("score").isNotNull()).join(cats, "category", "left_semi")
    best = top_k(posts, ["category"], [F.col("score").desc(), F.col("id").asc()], 1)
    return best.select("category", "id", sanitize_text("title").alias("title_ascii"), "subreddit", "score")


def top_post_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-scored post of each configured community, with its ASCII-safe title."""
    inp = Inputs(spark, data_dir)
    posts = taxonomy.configured_posts(inp.posts.where(F.col("score").isNotNull()), inp.taxonomy)
    best = top_k(posts, ["subreddit"], [F.col("score").desc(), F.col("id").asc()], 1)
    return best.select("subreddit", "id", sanitize_text("title").alias("title_ascii"), "score")


def top_posts_per_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three best posts of each configured community, NULL scores last."""
    inp = Inputs(spark, data_dir)
    posts = taxonomy.configured_posts(inp.posts, inp.taxonomy)
    best = top_k(posts, ["subreddit"], [F.col("score").desc_nulls_last(), F.col("id").asc()], 3)
    return best.select(
        F.col("tax_category").alias("category"), "subreddit", "id",
        sanitize_text("title").alias("title_ascii"), "score", "num_comments", "rank",
    )


def top_keywords_by_subreddit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per configured community, the ten keywords in the most posts' top-five lists."""
    inp = Inputs(spark, data_dir)
    configured = taxonomy.configured_posts(inp.posts.drop("category"), inp.taxonomy).withColumnRenamed("tax_category", "category")
    with_kw = keywords.with_top_keywords(words.preprocess_posts(configured, inp.token_lists))
    ranked = keywords.keyword_post_counts(with_kw, ["category", "subreddit"], 10)
    return ranked.select("category", "subreddit", "keyword", "posts", "rank")


# DuckDB reference SQL for the jobs above, over the input tables as views.
LATEST_LISTING_SQL = POSTS_WITH + """
SELECT subreddit, id, created_utc, CAST(rank AS INTEGER) AS rank FROM (
  SELECT subreddit, id, created_utc,
         row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id) AS rank
  FROM dedup_posts) WHERE rank <= 500
"""

TOP_LISTING_SQL = POSTS_WITH + """
SELECT subreddit, id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT subreddit, id, score, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id) AS rank
  FROM dedup_posts
  WHERE score IS NOT NULL AND created_utc > 1711929600 - 7 * 86400 AND created_utc <= 1711929600
) WHERE rank <= 166
"""

BUILD_LISTINGS_SQL = POSTS_WITH + """
, ranked AS (
  SELECT 'latest' AS listing, subreddit, id,
         row_number() OVER (PARTITION BY subreddit ORDER BY created_utc DESC, id) AS rank, 500 AS quota
  FROM configured
  UNION ALL
  SELECT l.listing, c.subreddit, c.id,
         row_number() OVER (PARTITION BY l.listing, c.subreddit ORDER BY c.score DESC, c.id), 166
  FROM configured c JOIN (VALUES ('this_week', 7), ('this_month', 30), ('all_time', NULL)) l(listing, days)
    ON c.score IS NOT NULL AND c.created_utc <= 1711929600
   AND (l.days IS NULL OR c.created_utc > 1711929600 - l.days * 86400)
)
SELECT listing, subreddit, id, CAST(rank AS INTEGER) AS rank FROM ranked WHERE rank <= quota
"""

TOP_COMMENTS_SQL = POSTS_COMMENTS_WITH + """
SELECT post_id, id, score, CAST(rank AS INTEGER) AS rank FROM (
  SELECT post_id, id, score,
         row_number() OVER (PARTITION BY post_id ORDER BY score DESC NULLS LAST, id) AS rank
  FROM dedup_comments) WHERE rank <= 10
"""

TOP_POST_BY_CATEGORY_SQL = POSTS_WITH + f"""
SELECT category, id, {ascii_sql('title')} AS title_ascii, subreddit, score FROM categorized
WHERE score IS NOT NULL AND category IN (SELECT category FROM taxonomy)
QUALIFY row_number() OVER (PARTITION BY category ORDER BY score DESC, id) = 1
"""

TOP_POST_BY_SUBREDDIT_SQL = POSTS_WITH + f"""
SELECT subreddit, id, {ascii_sql('title')} AS title_ascii, score FROM configured
WHERE score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, id) = 1
"""

TOP_POSTS_PER_SUBREDDIT_SQL = POSTS_WITH + f"""
SELECT tax_category AS category, subreddit, id, {ascii_sql('title')} AS title_ascii, score, num_comments,
       CAST(rank AS INTEGER) AS rank FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC NULLS LAST, id) AS rank
  FROM configured) WHERE rank <= 3
"""

TOP_KEYWORDS_BY_SUBREDDIT_SQL = POSTS_WITH + f""", {TOKEN_LIST_CTE.strip()},
prepared AS (
  SELECT c.tax_category AS category, c.subreddit,
         {processed_sql(clean_sql(clean_sql('title') + " || ' ' || " + clean_sql('selftext')))} AS toks
  FROM configured c, tl
), keyed AS (
  SELECT category, subreddit, {keywords_sql('toks')} AS top_keywords FROM prepared
), counts AS (
  SELECT category, subreddit, unnest(string_split(top_keywords, ', ')) AS keyword
  FROM keyed WHERE top_keywords IS NOT NULL
)
SELECT category, subreddit, keyword, posts, CAST(rank AS INTEGER) AS rank FROM (
  SELECT category, subreddit, keyword, count(*) AS posts,
         row_number() OVER (PARTITION BY category, subreddit ORDER BY count(*) DESC, keyword) AS rank
  FROM counts GROUP BY category, subreddit, keyword
) WHERE rank <= 10
"""
