"""Jobs that read raw inputs or write datasets, returning what storage holds.

Every writing job writes into a fresh folder under the session's shared
checkpoint folder (see ``threadlens.session``) and returns a DataFrame read
back from storage, so its result is what a downstream user would read.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens import schemas
from threadlens.functions.text import category_slug, combine_text
from threadlens.operators import features, prepare, stats
from threadlens.operators.joins import broadcast_if_small
from threadlens.operators.sentiment import backfill_sentiment
from threadlens.plans import sentiment as sentiment_plans
from threadlens.plans.activity import DEDUP_COMMENTS_SQL, DEDUP_POSTS_SQL
from threadlens.plans.inputs import Inputs
from threadlens.plans.reference_views import POSTS_COMMENTS_WITH, POSTS_WITH, UTC_DATE_SQL, clean_sql
from threadlens.session import new_work_dir
from threadlens.sources import dumps
from threadlens.sources.datasets import read_dataset, write_dataset
from threadlens.sources.erasable import ErasableTable
from threadlens.sources.keyed import KeyedTable
from threadlens.sources.tables import table_path


def _write_and_read(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    write_dataset(df, path, partition_by=partition_by)
    return read_dataset(spark, path, df.schema).select(*df.columns)


def ingest_post_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base post rows of the raw dumps, one per fetch, written and read back."""
    raw = dumps.read_dumps(spark, table_path(data_dir, "post_dumps"))
    out = new_work_dir(spark, "base_posts")
    return _write_and_read(spark, dumps.ingest_posts(raw), out)


def flatten_dump_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per nested comment of the raw dumps, written and read back."""
    raw = dumps.read_dumps(spark, table_path(data_dir, "post_dumps"))
    out = new_work_dir(spark, "dump_comments")
    return _write_and_read(spark, dumps.flatten_comments(raw), out)


def write_snapshots(spark: SparkSession, posts: DataFrame, comments: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write post and comment snapshots with all their columns, one folder per listing; return them read back."""
    return {kind: _write_and_read(spark, df, os.path.join(out_dir, kind), ["listing"])
            for kind, df in (("posts", posts), ("comments", comments))}


def count_by_listing(snapshots: dict[str, DataFrame]) -> DataFrame:
    """``(kind, listing, rows)`` of stored snapshots."""
    return prepare.union_snapshots([
        df.groupBy("listing").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(kind).alias("kind"), "listing", "rows")
        for kind, df in snapshots.items()])


def write_listing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every snapshot row split by listing; count what reads back."""
    inp = Inputs(spark, data_dir)
    return count_by_listing(write_snapshots(spark, inp.table("post_snapshots"), inp.table("comment_snapshots"),
                                            new_work_dir(spark, "snapshots")))


def enriched_posts(inp: Inputs) -> DataFrame:
    """Deduplicated posts with every derived feature and processed tokens.

    Snapshots that the collection wrote hold them already; of these only posts
    without complete sentiment are scored.
    """
    if set(features.POST_FEATURES) <= set(inp.posts.columns):
        return backfill_sentiment(inp.categorized_posts.drop("stored_category"), inp.all_lists)
    return sentiment_plans.post_features_of(inp)


def enriched_comments(inp: Inputs) -> DataFrame:
    """Deduplicated comments with features, sentiment and processed tokens, reused where the snapshots hold them."""
    if set(features.COMMENT_FEATURES) <= set(inp.comments.columns):
        return inp.comments
    return features.enrich_comments(inp.comments, inp.all_lists)


CLEAN_POST_COLUMNS = ["id", "subreddit", "created_datetime", "full_clean_text", "category"]
CLEAN_COMMENT_COLUMNS = ["id", "subreddit", "created_datetime", "clean_body"]
SENTIMENT_DATASET_COLUMNS = [
    "id", "subreddit", "score", "num_comments", "created_datetime", "title", "selftext", "category",
    "clean_title", "clean_selftext", "full_clean_text", "combined_text", "sentiment_compound",
    "sentiment_pos", "sentiment_neg", "sentiment_neu", "sentiment_category",
]


def write_analysis_datasets(spark: SparkSession, inp: Inputs, out_dir: str) -> dict[str, DataFrame]:
    """Store the combined, clean, sentiment and daily datasets, and export each as CSV with a header.

    The combined tables are stored first and every other dataset is derived from
    them, so the text and sentiment work runs once.  Later steps read the Parquet
    copies under ``tables``; those under ``csv`` are for use elsewhere.
    """
    tables = os.path.join(out_dir, "tables")
    combined_posts = _write_and_read(spark, enriched_posts(inp), os.path.join(tables, "combined_posts"))
    combined_comments = _write_and_read(spark, enriched_comments(inp), os.path.join(tables, "combined_comments"))
    derived = {
        "clean_posts": combined_posts.select(*CLEAN_POST_COLUMNS),
        "clean_comments": combined_comments.select(*CLEAN_COMMENT_COLUMNS),
        "sentiment": combined_posts.select(*SENTIMENT_DATASET_COLUMNS),
        "daily_subreddit": stats.daily_activity(combined_posts, "subreddit").select(
            "date", "subreddit", "post_count", "score", "sentiment_compound", "num_comments"),
        "daily_category": stats.daily_activity(combined_posts, "category").select(
            "date", "category", "post_count", "score", "sentiment_compound", "num_comments"),
    }
    out = {"combined_posts": combined_posts, "combined_comments": combined_comments}
    out |= {name: _write_and_read(spark, df, os.path.join(tables, name)) for name, df in derived.items()}
    for name, df in out.items():
        write_dataset(df, os.path.join(out_dir, "csv", name), "csv")
    return out


def export_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and export the seven analysis datasets; rows per dataset."""
    written = write_analysis_datasets(spark, Inputs(spark, data_dir), new_work_dir(spark, "datasets"))
    counts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("dataset"), "rows")
              for name, df in written.items()]
    return prepare.union_snapshots(counts)


def export_categories(spark: SparkSession, posts: DataFrame, taxonomy: DataFrame, out_dir: str) -> DataFrame:
    """Full and clean CSV exports per configured category, in folders named by slug.

    ``posts`` carries assigned ``category`` and ``full_clean_text``.  Returns
    ``(category, category_slug, rows)`` of what was exported.
    """
    cats = broadcast_if_small(stats.taxonomy_categories(taxonomy).select("category"))
    exported = posts.join(cats, "category", "left_semi").withColumn("category_slug", category_slug("category"))
    stored = _write_and_read(spark, exported, os.path.join(out_dir, "tables"), ["category_slug"])
    clean = stored.select("id", "subreddit", "created_datetime", "full_clean_text", "category_slug")
    for name, df in (("full", stored), ("clean", clean)):
        write_dataset(df, os.path.join(out_dir, name), "csv", partition_by=["category_slug"])
    return stored.groupBy("category", "category_slug").agg(F.count(F.lit(1)).alias("rows"))


def export_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each configured category with posts, a full and a clean export."""
    inp = Inputs(spark, data_dir)
    posts = inp.categorized_posts.drop("stored_category").withColumn(
        "full_clean_text", combine_text("title", "selftext"))
    return export_categories(spark, posts, inp.taxonomy, new_work_dir(spark, "categories"))


def clean_posts_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean post dataset, written and read back."""
    df = sentiment_plans.clean_posts_of(Inputs(spark, data_dir))
    return _write_and_read(spark, df, new_work_dir(spark, "clean_posts"))


def clean_comments_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean comment dataset, written and read back."""
    df = sentiment_plans.clean_comments_of(Inputs(spark, data_dir))
    return _write_and_read(spark, df, new_work_dir(spark, "clean_comments"))


def sentiment_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sentiment dataset, written and read back."""
    df = sentiment_plans.sentiment_dataset_of(Inputs(spark, data_dir))
    return _write_and_read(spark, df, new_work_dir(spark, "sentiment"))


POSTS_TABLE_SCHEMA = T.StructType(schemas.POST_SNAPSHOTS.fields + [T.StructField("created_datetime", T.TimestampType())])
COMMENTS_TABLE_SCHEMA = T.StructType(
    schemas.COMMENT_SNAPSHOTS.fields + [T.StructField("created_datetime", T.TimestampType())]
)


def combined_posts_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored combined post table: one preferred snapshot per id."""
    return KeyedTable(spark, path, POSTS_TABLE_SCHEMA, prepare.post_preference())


def combined_comments_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored combined comment table: one preferred snapshot per id."""
    return KeyedTable(spark, path, COMMENTS_TABLE_SCHEMA, prepare.comment_preference())


def merge_listing_batches(table: KeyedTable, snapshots: DataFrame, listings: list[str]) -> DataFrame:
    """Append one batch per listing, in the given order, to ``table``; return what it then holds."""
    for listing in listings:
        table.append(prepare.coerce_timestamps(snapshots.where(F.col("listing") == listing)))
    return table.read()


def _listings(df: DataFrame) -> list[str]:
    return [r.listing for r in df.select("listing").distinct().collect()]


def upsert_combined_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge post snapshots, one listing batch at a time, into a stored table."""
    snaps = Inputs(spark, data_dir).table("post_snapshots")
    table = combined_posts_table(spark, new_work_dir(spark, "combined_posts"))
    return merge_listing_batches(table, snaps, sorted(_listings(snaps), reverse=True))


def upsert_combined_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge comment snapshots, one listing batch at a time, into a stored table."""
    snaps = Inputs(spark, data_dir).table("comment_snapshots")
    table = combined_comments_table(spark, new_work_dir(spark, "combined_comments"))
    return merge_listing_batches(table, snaps, sorted(_listings(snaps), reverse=True))


ARCHIVE_SCHEMA = T.StructType([
    T.StructField(name, T.LongType() if name == "score" else T.StringType())
    for name in ("kind", "id", "listing", "author", "subreddit", "score", "title", "body")])


def discussion_archive(spark: SparkSession, path: str) -> ErasableTable:
    """Stored posts and comments from which authors can be erased, together with all snapshots of what they wrote."""
    return ErasableTable(spark, path, ARCHIVE_SCHEMA, ("kind", "id"))


def archive_rows(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Post and comment snapshots as rows of the archive, exact copies once."""
    return posts.withColumn("kind", F.lit("post")).withColumn("body", F.col("selftext")).select(*ARCHIVE_SCHEMA.fieldNames()) \
        .unionByName(comments.withColumns({"kind": F.lit("comment"), "title": F.lit(None).cast("string")}).select(*ARCHIVE_SCHEMA.fieldNames())) \
        .dropDuplicates(["kind", "id", "listing"])


# DuckDB reference SQL for the jobs above whose stored result is fully determined.
UPSERT_COMBINED_POSTS_SQL = DEDUP_POSTS_SQL

UPSERT_COMBINED_COMMENTS_SQL = DEDUP_COMMENTS_SQL

INGEST_POST_DUMPS_SQL = "SELECT * EXCLUDE (top_comments) FROM post_dumps"

FLATTEN_DUMP_COMMENTS_SQL = """
SELECT listing, id AS post_id, CAST(pos AS INTEGER) AS position, c.id AS id, c.body AS body, c.score AS score,
       c.created_utc AS created_utc, c.author AS author, subreddit, category
FROM (SELECT listing, id, subreddit, category, unnest(top_comments) AS c,
             unnest(generate_series(1, len(top_comments))) AS pos
      FROM post_dumps WHERE top_comments IS NOT NULL AND len(top_comments) > 0)
WHERE c IS NOT NULL
"""

WRITE_LISTING_SNAPSHOTS_SQL = """
SELECT 'posts' AS kind, listing, count(*) AS rows FROM post_snapshots GROUP BY listing
UNION ALL
SELECT 'comments', listing, count(*) FROM comment_snapshots GROUP BY listing
"""

CLEAN_POSTS_DATASET_SQL = POSTS_WITH + f"""
SELECT id, subreddit, created_datetime, {clean_sql('title')} || ' ' || {clean_sql('selftext')} AS full_clean_text,
       category FROM categorized
"""

CLEAN_COMMENTS_DATASET_SQL = POSTS_COMMENTS_WITH + f"""
SELECT id, subreddit, created_datetime, {clean_sql('body')} AS clean_body FROM dedup_comments
"""

EXPORT_BY_CATEGORY_SQL = POSTS_WITH + """
SELECT category, replace(replace(lower(category), ' & ', '_'), ' ', '_') AS category_slug, count(*) AS rows
FROM categorized WHERE category IN (SELECT category FROM taxonomy) GROUP BY category
"""

EXPORT_DATASETS_SQL = POSTS_COMMENTS_WITH + f"""
SELECT 'combined_posts' AS dataset, (SELECT count(*) FROM dedup_posts) AS rows
UNION ALL SELECT 'combined_comments', (SELECT count(*) FROM dedup_comments)
UNION ALL SELECT 'clean_posts', (SELECT count(*) FROM dedup_posts)
UNION ALL SELECT 'clean_comments', (SELECT count(*) FROM dedup_comments)
UNION ALL SELECT 'sentiment', (SELECT count(*) FROM dedup_posts)
UNION ALL SELECT 'daily_subreddit', (SELECT count(*) FROM (SELECT DISTINCT {UTC_DATE_SQL}, subreddit FROM dedup_posts))
UNION ALL SELECT 'daily_category', (SELECT count(*) FROM (SELECT DISTINCT {UTC_DATE_SQL}, category FROM categorized))
"""
