"""Comment activity per day and community from the comment table as a stream.

Distinct counts cannot be kept as streaming aggregates, so the stream keeps
the distinct ``(date, community, kind, value)`` keys instead, where kind is
``comment`` (value = comment id) or ``author``.  Streaming deduplication
holds those keys in the state store, hash-partitioned on the whole key, so a
hot community or bot author is one key among many, and appends each new key
once to a Parquet sink (exactly once through the sink's commit log).  A row
arriving days late simply adds its keys to its own day.  Counting the sink
gives the exact result at any time.

Every key is retained, so rows of any lateness count, and count once.  The keys
lie in RocksDB on disk, and a batch takes files by their size: neither memory
nor the number of batches grows with the number of files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import usable_epoch, utc_date
from threadlens.schemas import COMMENT_SNAPSHOTS

KEYS_SCHEMA = "date date, subreddit string, kind string, value string"
# State on disk, of which a batch saves only its changes.
STATE_STORE = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def activity_keys(comments: DataFrame) -> DataFrame:
    """Distinct-count keys of usable comment rows."""
    valid = comments.where(usable_epoch("created_utc"))
    keyed = valid.select(
        utc_date("created_utc").alias("date"),
        "subreddit",
        F.explode(F.array(
            F.struct(F.lit("comment").alias("kind"), F.col("id").alias("value")),
            F.struct(F.lit("author").alias("kind"), F.col("author").alias("value")),
        )).alias("k"),
    )
    return keyed.select("date", "subreddit", "k.kind", "k.value").where(F.col("value").isNotNull())


def start_comment_activity(spark: SparkSession, source_dir: str, sink: str, checkpoint: str,
                           file_glob: str = "*.parquet", max_bytes_per_trigger: int = 2**30):
    """Start the key stream from Parquet comment files in ``source_dir`` into ``sink``."""
    stream = (
        spark.readStream.schema(COMMENT_SNAPSHOTS)
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("pathGlobFilter", file_glob)
    )
    keys = activity_keys(stream.parquet(source_dir)).dropDuplicates(["date", "subreddit", "kind", "value"])
    writer = (
        keys.select("date", "subreddit", "kind", "value")
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    before = {name: spark.conf.get(name, None) for name in STATE_STORE}
    try:
        for name, value in STATE_STORE.items():
            spark.conf.set(name, value)
        return writer.start()  # the query keeps the settings it starts with
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def activity_counts(keys: DataFrame) -> DataFrame:
    """Comments and authors per day and community from the distinct keys."""
    return keys.groupBy("date", "subreddit").agg(
        F.count_if(F.col("kind") == "comment").alias("comments"),
        F.count_if(F.col("kind") == "author").alias("authors"),
    )
