"""Import of snapshots that were made elsewhere."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadlens.functions.time import utc_date
from threadlens.operators.prepare import keep_first, load_audit, post_preference
from threadlens.sources.csv_snapshots import read_csv_snapshots
from threadlens.sources.datasets import read_dataset, write_dataset

IMPORTED = ["id", "listing", "title", "selftext", "score", "num_comments", "author", "subreddit", "upvote_ratio", "category",
            "created_datetime"]


def import_posts(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Import the CSV snapshots of ``csv_dir`` into one post table under ``out_dir/posts``; return it.

    Of each id the snapshot with the smallest listing stays.  Rows without a usable
    time are dropped; ``out_dir/report`` tells for each listing how many were read,
    dropped and kept.  The files are read once: CSV whose texts span lines can't be
    split among tasks, so all later work starts from a stored copy.
    """
    snapshots = read_csv_snapshots(spark, csv_dir)
    write_dataset(snapshots, os.path.join(out_dir, "snapshots"))
    snapshots = read_dataset(spark, os.path.join(out_dir, "snapshots"), snapshots.schema)
    write_dataset(load_audit({"csv": snapshots}), os.path.join(out_dir, "report"))
    posts = keep_first(snapshots.where("created_datetime is not null"), "id", post_preference()) \
        .select(*IMPORTED, utc_date("created_utc").alias("date"))
    write_dataset(posts, os.path.join(out_dir, "posts"))
    return read_dataset(spark, os.path.join(out_dir, "posts"), posts.schema)
