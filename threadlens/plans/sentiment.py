"""Sentiment jobs: scores, labels, distributions, roll-ups and feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import text as T
from threadlens.operators import features, stats
from threadlens.operators.sentiment import SENTIMENT_COLUMNS, with_lexicon_hits
from threadlens.plans.reference_views import DEDUP_COMMENTS_CTE, SCORED_WITH, clean_sql, word_count_sql
from threadlens.plans.inputs import Inputs


def score_comment_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of every comment; an empty cleaned body gives NULLs."""
    return Inputs(spark, data_dir).scored_comments().select("id", *SENTIMENT_COLUMNS)


def score_post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon sentiment of every post from its combined cleaned text."""
    return Inputs(spark, data_dir).scored_posts(categorized=False).select("id", *SENTIMENT_COLUMNS)


def comment_features_of(inp: Inputs) -> DataFrame:
    scored = inp.scored_comments()
    empty = F.col("clean_body") == ""
    return scored.withColumn(
        "comment_length", F.when(empty, F.lit(None).cast("int")).otherwise(T.word_count("body"))
    )


def comment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment: cleaned body, raw word count and sentiment (NULL when empty)."""
    return comment_features_of(Inputs(spark, data_dir)).select(
        "id", "post_id", "clean_body", "comment_length", *SENTIMENT_COLUMNS
    )


def post_features_of(inp: Inputs) -> DataFrame:
    """Posts with every derived feature of the collection step."""
    return features.enrich_posts(inp.posts, inp.taxonomy, inp.all_lists)


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: word counts, time parts, sentiment, cleaned text, keywords, category."""
    return post_features_of(Inputs(spark, data_dir)).select(
        "id", "subreddit", "category", "title_length", "selftext_length", "total_length",
        "day_of_week", "hour_of_day", "month", "year", "is_weekend", *SENTIMENT_COLUMNS,
        "clean_title", "clean_selftext", "combined_text", "full_clean_text", "top_keywords",
    )


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per sentiment label and each label's share of all posts."""
    return stats.sentiment_distribution(Inputs(spark, data_dir).scored_posts(categorized=False)).select(
        "sentiment_category", "posts", "percentage"
    )


def category_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within each configured category, posts per label and share of the category."""
    inp = Inputs(spark, data_dir)
    return stats.category_sentiment(inp.scored_posts(), inp.taxonomy)


def sentiment_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category by label shares of labelled posts, each row summing to one."""
    return stats.sentiment_crosstab(Inputs(spark, data_dir).scored_posts())


def comment_sentiment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: comment count, mean comment sentiment and label percentages."""
    inp = Inputs(spark, data_dir)
    return stats.comment_sentiment_rollup(inp.posts, comment_features_of(inp))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored community: comments, scored tokens and the share found in the lexicon.

    A low share means the lexicon misses much of a community's vocabulary, so
    its sentiment labels lean neutral and deserve less trust.  Comments are
    reduced to two counts within the row, then summed per community.
    """
    inp = Inputs(spark, data_dir)
    counted = with_lexicon_hits(inp.comments.withColumn("clean_body", T.clean_text("body")), "clean_body",
                                inp.sentiment_lists)
    return counted.groupBy("subreddit").agg(
        F.count(F.lit(1)).alias("comments"),
        F.sum("scored_tokens").alias("tokens"),
        F.sum("lexicon_tokens").alias("lexicon_tokens"),
    ).withColumn("coverage", F.try_divide(F.col("lexicon_tokens").cast("double"), F.col("tokens").cast("double")))


def sentiment_dataset_of(inp: Inputs) -> DataFrame:
    scored = inp.scored_posts()
    return scored.select(
        "id", "subreddit", "score", "num_comments", "created_datetime", "title", "selftext", "category",
        T.clean_text("title").alias("clean_title"), T.clean_text("selftext").alias("clean_selftext"),
        "full_clean_text", F.col("full_clean_text").alias("combined_text"), *SENTIMENT_COLUMNS,
    )


def clean_posts_of(inp: Inputs) -> DataFrame:
    return inp.categorized_posts.select(
        "id", "subreddit", "created_datetime",
        T.combine_text("title", "selftext").alias("full_clean_text"), "category",
    )


def clean_comments_of(inp: Inputs) -> DataFrame:
    return inp.comments.select("id", "subreddit", "created_datetime", T.clean_text("body").alias("clean_body"))


# DuckDB reference SQL for lexicon coverage, over the input tables as views.
LEXICON_COVERAGE_SQL = f"""
WITH {DEDUP_COMMENTS_CTE.strip()},
c AS (SELECT id, subreddit, {clean_sql('body')} AS clean_body FROM dedup_comments),
t AS (SELECT id, subreddit, unnest(string_split(clean_body, ' ')) AS tok FROM c),
scored AS (SELECT t.subreddit, count(*) AS tokens, count(l.word) AS lexicon_tokens
           FROM t LEFT JOIN lexicon l ON t.tok = l.word WHERE length(t.tok) > 1 GROUP BY t.subreddit),
per AS (SELECT subreddit, count(*) AS comments FROM c GROUP BY subreddit)
SELECT per.subreddit, per.comments, coalesce(scored.tokens, 0) AS tokens,
       coalesce(scored.lexicon_tokens, 0) AS lexicon_tokens,
       CAST(scored.lexicon_tokens AS DOUBLE) / nullif(scored.tokens, 0) AS coverage
FROM per LEFT JOIN scored ON per.subreddit = scored.subreddit
"""

SCORE_POST_SENTIMENT_SQL = SCORED_WITH + """
SELECT id, sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, sentiment_category FROM scored_posts
"""

SCORE_COMMENT_SENTIMENT_SQL = SCORED_WITH + """
SELECT id, sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, sentiment_category FROM scored_comments
"""

SENTIMENT_DISTRIBUTION_SQL = SCORED_WITH + """
SELECT sentiment_category, count(*) AS posts, 100.0 * count(*) / (SELECT count(*) FROM scored_posts) AS percentage
FROM scored_posts WHERE sentiment_category IS NOT NULL GROUP BY sentiment_category
"""

CATEGORY_SENTIMENT_SQL = SCORED_WITH + """
SELECT category, sentiment_category, count(*) AS posts,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY category) AS percentage
FROM scored_posts WHERE category IN (SELECT category FROM taxonomy)
GROUP BY category, sentiment_category
"""

SENTIMENT_CROSSTAB_SQL = SCORED_WITH + """
SELECT category,
       count(*) FILTER (WHERE sentiment_category = 'negative') / count(*) AS negative,
       count(*) FILTER (WHERE sentiment_category = 'neutral') / count(*) AS neutral,
       count(*) FILTER (WHERE sentiment_category = 'positive') / count(*) AS positive
FROM scored_posts WHERE sentiment_category IS NOT NULL GROUP BY category
"""

COMMENT_SENTIMENT_ROLLUP_SQL = SCORED_WITH + """
, per_post AS (
  SELECT post_id, count(*) AS n, avg(coalesce(sentiment_compound, 0)) AS avg_sentiment,
         count(*) FILTER (WHERE sentiment_category = 'positive') AS pos,
         count(*) FILTER (WHERE sentiment_category = 'negative') AS neg
  FROM scored_comments GROUP BY post_id
)
SELECT p.id, coalesce(c.n, 0) AS comments, coalesce(c.avg_sentiment, 0.0) AS avg_sentiment,
       coalesce(100.0 * c.pos / c.n, 0.0) AS pos_percentage, coalesce(100.0 * c.neg / c.n, 0.0) AS neg_percentage,
       coalesce(100.0 * (c.n - c.pos - c.neg) / c.n, 0.0) AS neu_percentage
FROM dedup_posts p LEFT JOIN per_post c ON p.id = c.post_id
"""

COMMENT_FEATURES_SQL = SCORED_WITH + f"""
SELECT id, post_id, clean_body,
       CASE WHEN clean_body = '' THEN NULL ELSE {word_count_sql('body')} END AS comment_length,
       sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, sentiment_category
FROM scored_comments
"""

SENTIMENT_DATASET_SQL = SCORED_WITH + f"""
SELECT id, subreddit, score, num_comments, created_datetime, title, selftext, category,
       {clean_sql('title')} AS clean_title, {clean_sql('selftext')} AS clean_selftext,
       {clean_sql('title')} || ' ' || {clean_sql('selftext')} AS full_clean_text,
       {clean_sql('title')} || ' ' || {clean_sql('selftext')} AS combined_text,
       sentiment_compound, sentiment_pos, sentiment_neg, sentiment_neu, sentiment_category
FROM scored_posts
"""
