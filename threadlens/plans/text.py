"""Text preparation jobs: cleaning, tokens, lemmas, keywords, counts, time parts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions import text as T
from threadlens.operators import features, keywords, wordjoin, words
from threadlens.operators.wordjoin import WordTables
from threadlens.plans.inputs import Inputs
from threadlens.plans.reference_views import (
    POSTS_COMMENTS_WITH,
    POSTS_WITH,
    TOKEN_LIST_CTE,
    UTC_DATE_SQL,
    UTC_HOUR_SQL,
    WEEKDAY_NAME_SQL,
    WEEKDAY_POS_SQL,
    ascii_sql,
    clean_sql,
    keywords_sql,
    lemma_sql,
    processed_sql,
    tokens_sql,
    word_count_sql,
)


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comment snapshot's cleaned body, one row per (id, listing)."""
    snaps = Inputs(spark, data_dir).table("comment_snapshots").dropDuplicates(["id", "listing"])
    return snaps.select("id", "listing", T.clean_text("body").alias("clean_body"))


def tokenize_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each cleaned comment snapshot without stop words and short words."""
    inp = Inputs(spark, data_dir)
    snaps = inp.table("comment_snapshots").dropDuplicates(["id", "listing"])
    lists = inp.token_lists
    if isinstance(lists, WordTables):
        keys = ("id", "listing")
        toks = wordjoin.processed_tokens(snaps, keys, T.clean_text("body"), lists, "_t", lemmatize=False)
        joined = snaps.select(*keys).join(toks, list(keys), "left")
        return joined.select(*keys, F.coalesce("_t", F.array().cast("array<string>")).alias("tokens"))
    return snaps.select("id", "listing", words.tokens(T.clean_text("body"), lists).alias("tokens"))


def lemmatize_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct comment word and its singular noun form.

    The vocabulary is reduced to distinct words (partial aggregation) before
    the lemma rules run, so each word is processed once.
    """
    inp = Inputs(spark, data_dir)
    lists = inp.token_lists
    comments = inp.table("comment_snapshots")
    if isinstance(lists, WordTables):
        pieces = comments.select(F.explode(T.split_words(T.clean_text("body"))).alias("word"))
        return wordjoin.lemma_table(wordjoin.kept_vocabulary(pieces, lists), lists)
    vocab = comments.select(F.explode(words.tokens(T.clean_text("body"), lists)).alias("word")).distinct()
    return vocab.select("word", words.lemma(F.col("word"), lists).alias("lemma"))


def preprocess_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per comment: cleaned body and processed word list."""
    inp = Inputs(spark, data_dir)
    return words.preprocess_comments(inp.comments, inp.token_lists).select("id", "clean_body", "processed_tokens")


def preprocess_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: cleaned title and body, combined text and processed word list."""
    inp = Inputs(spark, data_dir)
    return words.preprocess_posts(inp.posts, inp.token_lists).select(
        "id", "clean_title", "clean_selftext", "full_clean_text", "processed_tokens"
    )


def word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: words in the raw title, raw body and combined cleaned text."""
    return features.with_word_counts(Inputs(spark, data_dir).posts).select("id", "title_length", "selftext_length", "total_length")


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: UTC weekday name, hour, month name, year and weekend flag."""
    return features.with_time_features(Inputs(spark, data_dir).posts).select(
        "id", "day_of_week", "hour_of_day", "month", "year", "is_weekend"
    )


def post_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: its five most frequent processed words, joined by ', '."""
    inp = Inputs(spark, data_dir)
    prepared = words.preprocess_posts(inp.posts, inp.token_lists)
    return keywords.with_top_keywords(prepared).select("id", "top_keywords")


def sanitize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: its title with each non-ASCII code point replaced by '?'."""
    return Inputs(spark, data_dir).posts.select("id", T.sanitize_text("title").alias("title_ascii"))


def text_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per post: words, letters and digits, sentences, mean sentence length, ARI."""
    posts = Inputs(spark, data_dir).posts
    body = F.coalesce(F.col("selftext"), F.lit(""))
    staged = posts.select(
        "id",
        T.word_count(body).alias("words"),
        T.letter_digit_count(body).alias("chars"),
        T.sentence_count(body).alias("_runs"),
    )
    sentences = F.when(F.col("words") > 0, F.greatest(F.col("_runs"), F.lit(1))).otherwise(F.lit(0))
    staged = staged.withColumn("sentences", sentences.cast("int"))
    has_words = F.col("words") > 0
    return staged.select(
        "id",
        "words",
        F.when(has_words, F.col("chars")).otherwise(F.lit(0)).alias("chars"),
        "sentences",
        F.when(has_words, F.col("words") / F.col("sentences")).alias("avg_sentence_length"),
        F.when(
            has_words,
            F.lit(4.71) * F.col("chars") / F.col("words") + F.lit(0.5) * F.col("words") / F.col("sentences")
            - F.lit(21.43),
        ).alias("ari"),
    )


# DuckDB reference SQL for the jobs above, over the input tables as views.
CLEAN_TEXT_SQL = f"""
SELECT id, listing, {clean_sql('body')} AS clean_body FROM comment_snapshots
QUALIFY row_number() OVER (PARTITION BY id, listing) = 1
"""

WORD_COUNTS_SQL = POSTS_WITH + f"""
SELECT id, {word_count_sql('title')} AS title_length, {word_count_sql('selftext')} AS selftext_length,
       {word_count_sql(clean_sql('title') + " || ' ' || " + clean_sql('selftext'))} AS total_length
FROM dedup_posts
"""

TIME_FEATURES_SQL = POSTS_WITH + f"""
SELECT id, {WEEKDAY_NAME_SQL} AS day_of_week, {UTC_HOUR_SQL} AS hour_of_day, monthname({UTC_DATE_SQL}) AS month,
       CAST(year({UTC_DATE_SQL}) AS INTEGER) AS year, {WEEKDAY_POS_SQL} >= 6 AS is_weekend
FROM dedup_posts
"""

SANITIZE_TITLES_SQL = POSTS_WITH + f"SELECT id, {ascii_sql('title')} AS title_ascii FROM dedup_posts"

TEXT_COMPLEXITY_SQL = POSTS_WITH + r"""
, m AS (
  SELECT id, """ + word_count_sql("selftext") + r""" AS words,
         CAST(len(regexp_extract_all(coalesce(selftext, ''), '[\p{L}\p{Nd}]')) AS INTEGER) AS chars,
         CAST(len(regexp_extract_all(coalesce(selftext, ''), '[.!?]+')) AS INTEGER) AS runs
  FROM dedup_posts
)
SELECT id, words, CASE WHEN words > 0 THEN chars ELSE 0 END AS chars,
       CAST(CASE WHEN words > 0 THEN greatest(runs, 1) ELSE 0 END AS INTEGER) AS sentences,
       CASE WHEN words > 0 THEN words / greatest(runs, 1) END AS avg_sentence_length,
       CASE WHEN words > 0 THEN 4.71 * chars / words + 0.5 * words / greatest(runs, 1) - 21.43 END AS ari
FROM m
"""

TOKENIZE_COMMENTS_SQL = f"""
WITH {TOKEN_LIST_CTE.strip()}
SELECT id, listing, {tokens_sql(clean_sql('body'))} AS tokens FROM comment_snapshots, tl
QUALIFY row_number() OVER (PARTITION BY id, listing) = 1
"""

LEMMATIZE_VOCABULARY_SQL = f"""
WITH {TOKEN_LIST_CTE.strip()},
vocab AS (SELECT DISTINCT unnest({tokens_sql(clean_sql('body'))}) AS word FROM comment_snapshots, tl)
SELECT word, {lemma_sql('word')} AS lemma FROM vocab, tl
"""

PREPROCESS_COMMENTS_SQL = POSTS_COMMENTS_WITH + f""", {TOKEN_LIST_CTE.strip()}
SELECT id, {clean_sql('body')} AS clean_body, {processed_sql(clean_sql('body'))} AS processed_tokens
FROM dedup_comments, tl
"""

_FULL_CLEAN = clean_sql("title") + " || ' ' || " + clean_sql("selftext")

PREPROCESS_POSTS_SQL = POSTS_WITH + f""", {TOKEN_LIST_CTE.strip()}
SELECT id, {clean_sql('title')} AS clean_title, {clean_sql('selftext')} AS clean_selftext,
       {_FULL_CLEAN} AS full_clean_text, {processed_sql(clean_sql(_FULL_CLEAN))} AS processed_tokens
FROM dedup_posts, tl
"""

POST_KEYWORDS_SQL = POSTS_WITH + f""", {TOKEN_LIST_CTE.strip()},
prepared AS (SELECT id, subreddit, {processed_sql(clean_sql(_FULL_CLEAN))} AS toks FROM dedup_posts, tl)
SELECT id, {keywords_sql('toks')} AS top_keywords FROM prepared
"""
