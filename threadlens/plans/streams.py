"""Streaming jobs run to completion over the files present now.

Both use ``availableNow`` triggers: they process everything available and
stop, and a later run with the same checkpoint continues where the last one
ended.  State, checkpoints and outputs live under the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadlens.plans.reference_views import USABLE_TIME_SQL, UTC_DATE_SQL
from threadlens.session import new_work_dir
from threadlens.sources.tables import stream_source
from threadlens.streaming import activity, ingest


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw dumps into a post table keyed by id; return the table."""
    work = new_work_dir(spark, "dump_stream")
    table_root, checkpoint = os.path.join(work, "table"), os.path.join(work, "checkpoint")
    source, files = stream_source(spark, data_dir, "post_dumps")
    query = ingest.start_dump_ingest(spark, source, table_root, checkpoint, files)
    query.awaitTermination()
    return ingest.read_ingested(spark, table_root)


def stream_comment_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream comment snapshots into distinct activity keys; count per day and community."""
    work = new_work_dir(spark, "comment_stream")
    sink, checkpoint = os.path.join(work, "keys"), os.path.join(work, "checkpoint")
    source, files = stream_source(spark, data_dir, "comment_snapshots")
    query = activity.start_comment_activity(spark, source, sink, checkpoint, files)
    query.awaitTermination()
    return activity.activity_counts(spark.read.schema(activity.KEYS_SCHEMA).parquet(sink))


# DuckDB reference SQL for the final results of the streams above.
STREAM_DUMP_INGEST_SQL = """
SELECT id, listing, title, selftext, created_utc, score, num_comments, subreddit, author, collection_time, category,
       CAST(CASE WHEN top_comments IS NULL THEN 0 ELSE len(list_filter(top_comments, lambda c: c IS NOT NULL)) END
            AS INTEGER) AS comments
FROM post_dumps QUALIFY row_number() OVER (PARTITION BY id ORDER BY listing, collection_time) = 1
"""

STREAM_COMMENT_ACTIVITY_SQL = f"""
SELECT {UTC_DATE_SQL} AS date, subreddit, count(DISTINCT id) AS comments, count(DISTINCT author) AS authors
FROM comment_snapshots WHERE {USABLE_TIME_SQL} GROUP BY ALL
"""
