"""Read the input tables of a data folder with their declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from threadlens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the declared schema of ``name``.

    Filters and projections applied later are pushed into the Parquet scan.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    """Folder and file pattern from which a stream reads table ``name``.

    A table is a folder of part files, or a single file, which a stream can only
    pick out of the folder that holds it.
    """
    path = table_path(data_dir, name)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return (path, "*") if files.getFileStatus(hadoop_path).isDirectory() else (data_dir, f"{name}.parquet")
