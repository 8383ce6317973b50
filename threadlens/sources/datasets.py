"""Write and read datasets in Parquet or CSV without losing anything.

Parquet is the working format: it keeps types, arrays, NULL and text
exactly and splits across tasks.  CSV is offered for exchange; its options
below keep quotes, commas, line breaks, leading and trailing spaces, NULL
versus empty string and token arrays (as JSON text) intact: NULL is written
as an unquoted empty field and the empty string as ``""``; the reader maps
only the unquoted form to NULL.  A file whose texts span lines can't be split
among tasks, so no job reads its own CSV back.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.session import new_work_dir

CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "mode": "FAILFAST",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def _nested_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]


def write_dataset(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    """Write ``df`` to ``path``; nested columns become JSON text in CSV."""
    writer_df = df
    if fmt == "csv":
        writer_df = df.withColumns({c: F.to_json(c) for c in _nested_columns(df.schema)})
    writer = writer_df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt == "csv":
        writer.options(**CSV_WRITE_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unsupported format {fmt!r}")


def read_dataset(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a dataset written by ``write_dataset`` back with its schema."""
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported format {fmt!r}")
    nested = _nested_columns(schema)
    flat = T.StructType([
        T.StructField(f.name, T.StringType() if f.name in nested else f.dataType, True) for f in schema.fields
    ])
    # Spark marks unquoted empty fields by the null value, so it must be one that no text equals.
    df = spark.read.schema(flat).options(**CSV_READ_OPTIONS, nullValue=uuid.uuid4().hex).csv(path)
    return df.withColumns({c: F.from_json(c, schema[c].dataType) for c in nested})


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``; without rows as long as nothing was written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the session's shared folder and read back.

    Cuts lineage, so that lost executors cost no recomputation, and lets Spark see
    the size of what follows.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
