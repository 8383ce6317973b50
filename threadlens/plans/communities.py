"""Jobs about people and subjects: who draws discussion, where authors meet, and what communities talk about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import authors, influence, keywords, overlap, topics, words
from threadlens.operators.pseudonyms import pseudonym, without_mentions
from threadlens.plans.inputs import Inputs
from threadlens.plans.reference_views import POSTS_COMMENTS_WITH, SCORED_WITH, TOKEN_LIST_CTE, UTC_DATE_SQL, clean_sql, processed_sql
from threadlens.sources.datasets import stored


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: comments drawn from others, and influence, where comments by influential authors weigh more."""
    inp = Inputs(spark, data_dir)
    return influence.author_influence(influence.reply_links(inp.posts, inp.comments))


def community_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two communities with shared authors: how many write in both, and in each."""
    inp = Inputs(spark, data_dir)
    return overlap.community_overlap(overlap.memberships(inp.posts, inp.comments))


def author_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and month of first activity: how many of its new authors write there again in later months."""
    inp = Inputs(spark, data_dir)
    return authors.author_retention(inp.posts, inp.comments)


def bot_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that seem to write by themselves, with the reasons, to leave them out of other figures."""
    inp = Inputs(spark, data_dir)
    return authors.bot_accounts(inp.posts, inp.comments)


def subject_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and subject (a noun of the word list): the mood of the posts and comments that mention it."""
    inp = Inputs(spark, data_dir)
    told = [F.lower("subreddit").alias("community"), F.col("processed_tokens").alias("words"), "sentiment_compound", "sentiment_category"]
    posts = words.preprocess_posts(inp.scored_posts(categorized=False), inp.token_lists).select(*told)
    comments = words.preprocess_comments(inp.scored_comments(), inp.token_lists).select(*told)
    # Stored first: exploding the words would make Spark work them out once more for a filter.
    return keywords.subject_sentiment(stored(posts.unionByName(comments), "moods"), inp.table("nouns").select(F.col("word").alias("subject")))


def _comment_words(inp: Inputs) -> DataFrame:
    prepared = words.preprocess_comments(inp.comments, inp.token_lists)
    return prepared.select(F.lower("subreddit").alias("community"), "processed_tokens")


def distinctive_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty words that most set each community's comments apart from all others."""
    return keywords.distinctive_terms(_comment_words(Inputs(spark, data_dir)))


def discussion_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per community and topic: the topic's typical words, and its share of the community's posts and comments.

    ``category`` is that of the community in the taxonomy, if it has one.
    """
    inp = Inputs(spark, data_dir)
    posts = words.preprocess_posts(inp.posts, inp.token_lists).select(F.lower("subreddit").alias("community"), "processed_tokens")
    terms, mixed = topics.learn_topics(posts.unionByName(_comment_words(inp)).withColumnRenamed("processed_tokens", "words"))
    categories = inp.taxonomy.groupBy(F.lower("subreddit").alias("community")).agg(F.min("category").alias("category"))
    return topics.topic_shares(mixed, "community").join(terms, "topic").join(categories, "community", "left") \
        .select("community", "category", "topic", "terms", "texts", "share")


def anonymized_release(spark: SparkSession, data_dir: str, secret: bytes) -> DataFrame:
    """Posts and comments for sharing, written and read back: authors as lasting pseudonyms, mentions of users blanked.

    Keep ``secret`` to yourself and use it again for later releases: equal authors
    then have equal pseudonyms in all of them.
    """
    inp = Inputs(spark, data_dir)
    nothing = F.lit(None).cast("string")

    def shared(df: DataFrame, kind: str, post: str, title, body: str) -> DataFrame:
        return df.select(F.lit(kind).alias("kind"), "id", F.col(post).alias("post_id"), "subreddit", "score", "created_datetime",
                         pseudonym("author", secret).alias("author_key"), title.alias("title"), without_mentions(body).alias("body"))

    return stored(shared(inp.posts, "post", "id", without_mentions("title"), "selftext")
                  .unionByName(shared(inp.comments, "comment", "post_id", nothing, "body")), "release")


# DuckDB reference SQL for the jobs above, over the input tables as views.
COMMUNITY_OVERLAP_SQL = POSTS_COMMENTS_WITH + """,
members AS (
  SELECT author, lower(subreddit) AS community FROM dedup_posts WHERE author <> '[deleted]'
  UNION
  SELECT author, lower(subreddit) FROM dedup_comments WHERE author <> '[deleted]'
), sizes AS (SELECT community, count(*) AS authors FROM members GROUP BY community)
SELECT community_a, community_b, shared_authors, a.authors AS authors_a, b.authors AS authors_b,
       shared_authors / (a.authors + b.authors - shared_authors) AS jaccard
FROM (SELECT x.community AS community_a, y.community AS community_b, count(*) AS shared_authors
      FROM members x JOIN members y ON x.author = y.author AND x.community < y.community GROUP BY ALL)
JOIN sizes a ON a.community = community_a JOIN sizes b ON b.community = community_b
"""

DISTINCTIVE_TERMS_SQL = POSTS_COMMENTS_WITH + f""", {TOKEN_LIST_CTE.strip()},
terms AS (SELECT lower(subreddit) AS community, unnest({processed_sql(clean_sql('body'))}) AS term FROM dedup_comments, tl),
counts AS (SELECT community, term, CAST(count(*) AS DOUBLE) AS a FROM terms GROUP BY ALL),
told AS (
  SELECT community, term, a, sum(a) OVER (PARTITION BY term) - a AS b, sum(a) OVER (PARTITION BY community) AS s,
         (SELECT sum(a) FROM counts) AS t FROM counts
), scored AS (
  SELECT *, 2 * (a * ln(a / (s * (a + b) / t)) + CASE WHEN b > 0 THEN b * ln(b / ((t - s) * (a + b) / t)) ELSE 0 END) AS keyness
  FROM told WHERE a * t > s * (a + b)
)
SELECT community, term, CAST(a AS BIGINT) AS occurrences, CAST(b AS BIGINT) AS elsewhere, keyness, CAST(rank AS INTEGER) AS rank
FROM (SELECT *, row_number() OVER (PARTITION BY community ORDER BY round(keyness, 9) DESC, term) AS rank FROM scored) WHERE rank <= 20
"""

AUTHOR_RETENTION_SQL = POSTS_COMMENTS_WITH + f""",
months AS (
  SELECT DISTINCT lower(subreddit) AS community, author, CAST(date_trunc('month', {UTC_DATE_SQL}) AS DATE) AS month FROM (
    SELECT subreddit, author, created_utc FROM dedup_posts UNION ALL SELECT subreddit, author, created_utc FROM dedup_comments)
  WHERE author <> '[deleted]'
), firsts AS (SELECT community, author, min(month) AS cohort FROM months GROUP BY community, author),
sizes AS (SELECT community, cohort, count(*) AS authors FROM firsts GROUP BY ALL)
SELECT community, cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, authors, count(*) AS active, count(*) / authors AS share
FROM months JOIN firsts USING (community, author) JOIN sizes USING (community, cohort) GROUP BY community, cohort, month, authors
"""

SUBJECT_SENTIMENT_SQL = SCORED_WITH + f""", {TOKEN_LIST_CTE.strip()},
texts AS (
  SELECT lower(subreddit) AS community, sentiment_compound AS mood, sentiment_category AS label,
         {processed_sql(clean_sql(clean_sql('title') + " || ' ' || " + clean_sql('selftext')))} AS toks FROM scored_posts, tl
  UNION ALL
  SELECT lower(subreddit), sentiment_compound, sentiment_category, {processed_sql('clean_body')} FROM scored_comments, tl
), means AS (SELECT community, avg(mood) AS community_avg FROM texts GROUP BY community)
SELECT community, subject, count(*) AS mentions, avg(mood) AS avg_sentiment, avg(CAST(label = 'positive' AS INTEGER)) AS positive_share,
       avg(CAST(label = 'negative' AS INTEGER)) AS negative_share, any_value(community_avg) AS community_avg
FROM (SELECT community, mood, label, unnest(list_distinct(toks)) AS subject FROM texts) JOIN means USING (community)
WHERE subject IN (SELECT word FROM nouns) GROUP BY community, subject
"""
