"""A stored table that takes batches in any order and shows one preferred row per key.

Batches are appended as Parquet files.  Spark moves a batch's files into the table
only when the whole batch is written, so a stop in between leaves nothing that
readers see, and the batch is simply appended again.  Reading keeps one row per
key under a total order; neither the order of batches nor a batch that arrives
twice changes the result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from threadlens.operators.prepare import keep_first


@dataclass(frozen=True)
class KeyedTable:
    """Rows of ``schema`` under ``path``, of which the first by ``preference`` counts for each ``key``."""

    spark: SparkSession
    path: str
    schema: T.StructType
    preference: list[Column]
    key: str = "id"

    def append(self, batch: DataFrame) -> None:
        """Add a batch; rows of the batch that others of it outdo are left out."""
        rows = keep_first(batch.select(*self.schema.fieldNames()), self.key, self.preference)
        rows.write.mode("append").parquet(self.path)

    def read(self) -> DataFrame:
        """One preferred row per key of all batches."""
        return keep_first(self.spark.read.schema(self.schema).parquet(self.path), self.key, self.preference)
