"""Raw fetch dumps: posts with up to ten nested top-level comments.

A dump row is one fetch of a post in one listing, with ``top_comments`` as
an array of structs in the site's order.  Reading always uses the declared
nested schema; projecting and flattening are narrow operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.schemas import BASE_POST_FIELDS, POST_DUMPS

BASE_POST_COLUMNS = [name for name, _ in BASE_POST_FIELDS]


def read_dumps(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read raw dumps (Parquet or JSON lines) with the declared nested schema."""
    reader = spark.read.schema(POST_DUMPS)
    return reader.parquet(path) if fmt == "parquet" else reader.json(path)


def ingest_posts(dumps: DataFrame) -> DataFrame:
    """Base post rows, one per fetch, without the nested comments; values unchanged."""
    return dumps.select(*BASE_POST_COLUMNS)


def flatten_comments(dumps: DataFrame) -> DataFrame:
    """One row per non-NULL nested comment with its 1-based position.

    The comment carries its post's id (as ``post_id``), listing, community
    and category.  A NULL or empty array gives no rows.
    """
    exploded = dumps.select(
        "id", "listing", "subreddit", "category", F.posexplode("top_comments").alias("pos", "c")
    ).where(F.col("c").isNotNull())
    return exploded.select(
        "listing",
        F.col("id").alias("post_id"),
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("c.id").alias("id"),
        F.col("c.body").alias("body"),
        F.col("c.score").alias("score"),
        F.col("c.created_utc").alias("created_utc"),
        F.col("c.author").alias("author"),
        "subreddit",
        "category",
    )


def comment_count(col: str = "top_comments"):
    """Number of non-NULL elements of a nested comment array (0 when NULL)."""
    arr = F.col(col)
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(F.filter(arr, lambda c: c.isNotNull()))).cast("int")
