"""Ingest raw fetch dumps as a stream into a post table keyed by id.

Each micro-batch keeps the preferred fetch per id (smallest listing, then
earliest ``collection_time``) and is appended to a ``KeyedTable``.  After a
restart Spark replays an unfinished micro-batch; the table gives the same result
when a batch arrives twice, and takes whatever a new checkpoint reads, so nothing
is lost.  The preference order is a total order, so arrival order does not change
the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from threadlens.operators.prepare import post_preference
from threadlens.schemas import POST_DUMPS
from threadlens.sources.dumps import comment_count
from threadlens.sources.keyed import KeyedTable

INGESTED_COLUMNS = [
    "id", "listing", "title", "selftext", "created_utc", "score", "num_comments", "subreddit", "author",
    "collection_time", "category",
]
INGESTED_SCHEMA = T.StructType(
    [POST_DUMPS[c] for c in INGESTED_COLUMNS] + [T.StructField("comments", T.IntegerType(), True)]
)


def project_fetch(dumps: DataFrame) -> DataFrame:
    """Columns kept per fetch, with the number of non-NULL nested comments."""
    return dumps.select(*INGESTED_COLUMNS, comment_count("top_comments").alias("comments"))


def dump_table(spark: SparkSession, path: str) -> KeyedTable:
    """The stored post table fed by the dump stream."""
    return KeyedTable(spark, path, INGESTED_SCHEMA, post_preference())


def start_dump_ingest(spark: SparkSession, source_dir: str, table_root: str, checkpoint: str,
                      file_glob: str = "*.parquet", max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream from Parquet dump files in ``source_dir`` into the table.

    ``file_glob`` selects the files of the folder that hold dumps; files
    added later are picked up by later triggers.
    """
    table = dump_table(spark, table_root)
    stream = (
        spark.readStream.schema(POST_DUMPS)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .option("pathGlobFilter", file_glob)
        .parquet(source_dir)
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.append(project_fetch(batch))

    writer = stream.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_ingested(spark: SparkSession, table_root: str) -> DataFrame:
    return dump_table(spark, table_root).read()
