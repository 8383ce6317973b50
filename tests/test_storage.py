"""Storage jobs: lossless round trips, idempotent merges and restartable streams."""

import os
import tempfile

from pyspark.sql import functions as F

from threadlens import schemas
from threadlens.operators.prepare import coerce_timestamps, dedup_comments, dedup_posts, keep_first, post_preference
from threadlens.plans import storage, streams
from threadlens.sources.datasets import read_dataset, write_dataset
from threadlens.sources.tables import read_table
from threadlens.streaming import activity, ingest


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _scratch():
    return tempfile.mkdtemp(prefix="threadlens-test-")


def test_csv_round_trip_keeps_text_and_nulls(spark):
    # made-up rows with awkward text for the test
    rows = [("a", 'comma, "quotes"\nline break \\', None, 3), ("b", "", "  spaces  ", None), ("c", "NA", "é😀", 0), ("d", "\x01", "\r\n", 1)]
    df = spark.createDataFrame(rows, "id string, title string, body string, score bigint")
    path = os.path.join(_scratch(), "x")
    write_dataset(df, path, "csv")
    _same(df, read_dataset(spark, path, df.schema, "csv"))


def test_listing_snapshots_read_back_unchanged(spark, data_root):
    d = f"{data_root}/odd"
    posts, comments = read_table(spark, d, "post_snapshots"), read_table(spark, d, "comment_snapshots")
    back = storage.write_snapshots(spark, posts, comments, _scratch())
    _same(posts.select(*schemas.POST_COLUMNS), back["posts"])
    _same(comments.select(*schemas.COMMENT_COLUMNS), back["comments"])


def test_upsert_is_order_independent_idempotent_and_restartable(spark, data_root):
    snaps = read_table(spark, f"{data_root}/odd", "post_snapshots")
    listings = sorted(r.listing for r in snaps.select("listing").distinct().collect())
    expected = dedup_posts(snaps)
    forward = storage.combined_posts_table(spark, _scratch())
    _same(storage.merge_listing_batches(forward, snaps, listings), expected)
    backward = storage.combined_posts_table(spark, _scratch())
    _same(storage.merge_listing_batches(backward, snaps, list(reversed(listings))), expected)
    # a rerun of every batch changes nothing
    _same(storage.merge_listing_batches(forward, snaps, listings), expected)
    # a stop within a batch leaves files that no reader sees; the batch is then added again
    stopped = storage.combined_posts_table(spark, _scratch())
    stopped.append(coerce_timestamps(snaps.where(F.col("listing") == listings[0])))
    coerce_timestamps(snaps).write.parquet(os.path.join(stopped.path, "_temporary", "0", "task"))
    _same(stopped.read(), dedup_posts(snaps.where(F.col("listing") == listings[0])))
    _same(storage.merge_listing_batches(stopped, snaps, listings), expected)


def test_later_collection_of_the_same_listing_is_added(spark, data_root):
    snaps = read_table(spark, f"{data_root}/odd", "post_snapshots").where("listing = 'latest'")
    early, late = snaps.where(F.crc32("id") % 2 == 0), snaps.where(F.crc32("id") % 2 == 1)
    table = storage.combined_posts_table(spark, _scratch())
    storage.merge_listing_batches(table, early, ["latest"])
    _same(storage.merge_listing_batches(table, late, ["latest"]), dedup_posts(snaps))


def test_streams_read_tables_of_several_part_files(spark, data_root):
    d, parts = f"{data_root}/odd", _scratch()
    for name in ("post_dumps", "comment_snapshots"):
        read_table(spark, d, name).repartition(3).write.parquet(os.path.join(parts, f"{name}.parquet"))
    _same(streams.stream_dump_ingest(spark, parts), streams.stream_dump_ingest(spark, d))
    _same(streams.stream_comment_activity(spark, parts), streams.stream_comment_activity(spark, d))


def test_new_stream_adds_to_a_table_that_another_began(spark, data_root):
    raw, work = read_table(spark, f"{data_root}/odd", "post_dumps"), _scratch()
    for i in range(2):
        source = os.path.join(work, f"source{i}")
        raw.where(F.crc32("id") % 2 == i).coalesce(1).write.parquet(source)
        ingest.start_dump_ingest(spark, source, os.path.join(work, "table"), os.path.join(work, f"ckpt{i}")).awaitTermination()
    assert ingest.read_ingested(spark, os.path.join(work, "table")).count() == raw.select("id").distinct().count()


def test_comment_upsert_matches_dedup(spark, data_root):
    snaps = read_table(spark, f"{data_root}/odd", "comment_snapshots")
    listings = sorted(r.listing for r in snaps.select("listing").distinct().collect())
    table = storage.combined_comments_table(spark, _scratch())
    _same(storage.merge_listing_batches(table, snaps, listings[::-1]), dedup_comments(snaps))


def test_dump_stream_survives_restart(spark, data_root):
    d = f"{data_root}/odd"
    work = _scratch()
    table, ckpt = os.path.join(work, "table"), os.path.join(work, "ckpt")
    for _ in range(2):
        ingest.start_dump_ingest(spark, d, table, ckpt, "post_dumps.parquet").awaitTermination()
    got = ingest.read_ingested(spark, table)
    raw = read_table(spark, d, "post_dumps")
    expected = keep_first(ingest.project_fetch(raw), "id", post_preference())
    _same(got, expected.select(*got.columns))


def test_comment_activity_stream_counts_every_late_row_once(spark, data_root):
    d = f"{data_root}/odd"
    work = _scratch()
    sink, ckpt = os.path.join(work, "keys"), os.path.join(work, "ckpt")
    for _ in range(2):
        activity.start_comment_activity(spark, d, sink, ckpt, "comment_snapshots.parquet").awaitTermination()
    got = activity.activity_counts(spark.read.parquet(sink))
    rows = read_table(spark, d, "comment_snapshots")
    keys = activity.activity_keys(rows)
    expected = keys.groupBy("date", "subreddit").agg(
        F.countDistinct(F.when(F.col("kind") == "comment", F.col("value"))).alias("comments"),
        F.countDistinct(F.when(F.col("kind") == "author", F.col("value"))).alias("authors"),
    )
    _same(got, expected.select(*got.columns))


def test_comment_stream_takes_small_files_together(spark):
    work = _scratch()
    source, provider = os.path.join(work, "comments"), "spark.sql.streaming.stateStore.providerClass"
    spark.range(50).selectExpr("string(id) AS id", "'ann' AS author", "'cats' AS subreddit", "1.7e9D AS created_utc") \
        .repartition(5).write.parquet(source)
    before = spark.conf.get(provider)
    query = activity.start_comment_activity(spark, source, os.path.join(work, "keys"), os.path.join(work, "ckpt"))
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 1
    assert spark.conf.get(provider) == before


def test_written_datasets_equal_their_source(spark, data_root):
    from threadlens.plans import sentiment as sentiment_plans
    from threadlens.plans.inputs import Inputs

    inp = Inputs(spark, f"{data_root}/odd")
    for build in (sentiment_plans.clean_posts_of, sentiment_plans.clean_comments_of,
                  sentiment_plans.sentiment_dataset_of):
        df = build(inp)
        path = os.path.join(_scratch(), "d")
        write_dataset(df, path, "csv")
        _same(df, read_dataset(spark, path, df.schema, "csv"))
