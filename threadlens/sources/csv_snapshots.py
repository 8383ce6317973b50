"""Post snapshots from CSV files made elsewhere.

Files of one listing share a header, which may differ from that of other listings:
columns can be missing or in another order, and creation times can be epoch seconds
(``created_utc``) or text (``created_datetime``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.functions.time import epoch_to_timestamp, usable_epoch
from threadlens.operators.prepare import union_snapshots
from threadlens.schemas import POST_SNAPSHOTS

OPTIONS = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true", "mode": "FAILFAST", "enforceSchema": "false",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
ZONE = r"(?i):\d.*(z|[+-]\d\d(:?\d\d)?)$"  # a time that ends in its zone


def listing_paths(spark: SparkSession, folder: str) -> dict[str, str]:
    """Path of each listing in ``folder``, told by the name of its file or folder."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = [f.getPath().getName() for f in found]
    return {name.split(".")[0]: os.path.join(folder, name) for name in sorted(names) if not name.startswith(("_", "."))}


def read_time(text: str) -> Column:
    """A time as text, in UTC unless it names a zone; NULL if it can't be read."""
    time = F.trim(text)
    zoned = F.when(time.rlike(ZONE), time).otherwise(F.concat(time, F.lit("Z")))
    # Only texts with a date and a time are times: Spark would also read "2024".
    return F.when(time.rlike(r"^\d{4}-\d\d?-\d\d?[T ]\d\d?:\d"), zoned.try_cast("timestamp"))


def read_listing(spark: SparkSession, path: str, listing: str) -> DataFrame:
    """Posts of one listing with the declared types and ``created_datetime``; empty fields and missing columns are NULL.

    Either time is derived from the other, and both are NULL where it is unusable.
    Numbers that can't be read are NULL.  All other text stays as it is.
    """
    raw = spark.read.options(**OPTIONS).csv(path)
    have = set(raw.columns)

    def column(field: T.StructField) -> Column:
        value = F.nullif(F.col(field.name), F.lit("")) if field.name in have else F.lit(None)
        return (value.cast("string") if field.dataType == T.StringType() else value.try_cast(field.dataType)).alias(field.name)

    fields = [f for f in POST_SNAPSHOTS.fields if f.name != "listing"]
    time = read_time("created_datetime") if "created_datetime" in have else F.lit(None).cast("timestamp")
    typed = raw.select(F.lit(listing).alias("listing"), *[column(f) for f in fields], time.alias("created_datetime")) \
        .withColumn("created_utc", F.coalesce("created_utc", F.unix_micros("created_datetime") / 1e6))
    usable = usable_epoch("created_utc")
    return typed.withColumns({
        "created_utc": F.when(usable, F.col("created_utc")),
        "created_datetime": F.when(usable, F.coalesce("created_datetime", epoch_to_timestamp("created_utc")))})


def read_csv_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """All listings of ``folder`` in one table."""
    tables = [read_listing(spark, path, listing) for listing, path in listing_paths(spark, folder).items()]
    if not tables:
        raise FileNotFoundError(f"no CSV files in {folder}")
    return union_snapshots(tables)
