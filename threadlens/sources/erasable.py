"""A stored table from which everything that given authors wrote can be erased for good.

Rows lie in folders by a hash of their id.  Erasing rewrites only the folders that
hold an erased id, and leaves a marker in place of its rows: the id without author
or text.  Markers and the list of requests keep later batches from bringing erased
rows back.  Every step can be repeated after a stop: requests are stored first, and
what is already erased is passed over.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.sources.datasets import read_or_empty, stored

REQUESTS = "author string"


@dataclass(frozen=True)
class ErasableTable:
    """Rows of ``schema`` under ``path``; all rows of a ``key`` go when one of them names an erased author.

    ``folders`` stays the same for the life of a table: more of them make an erasure rewrite less.
    """

    spark: SparkSession
    path: str
    schema: T.StructType
    key: tuple[str, ...]
    folders: int = 64

    def _read(self, part: str, schema: T.StructType | str) -> DataFrame:
        return read_or_empty(self.spark, os.path.join(self.path, part), schema)

    def _rows(self) -> DataFrame:
        return self._read("rows", T.StructType([*self.schema.fields, T.StructField("erased", T.BooleanType()), T.StructField("folder", T.IntegerType())]))

    def _write(self, rows: DataFrame, mode: str) -> None:
        placed = rows.withColumn("folder", F.pmod(F.xxhash64(*self.key), F.lit(self.folders)).cast("int"))
        # Spark reads the old files to the end before it puts the new ones in their place.
        placed.hint("rebalance", F.col("folder")).write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy("folder") \
            .parquet(os.path.join(self.path, "rows"))

    def _named(self, rows: DataFrame) -> DataFrame:
        """Keys of ``rows`` that name an author who asked to be erased."""
        return rows.join(self._read("requests", REQUESTS).distinct(), "author", "left_semi").select(*self.key).distinct()

    def _replace_by_markers(self, keys: DataFrame) -> None:
        place = F.pmod(F.xxhash64(*self.key), F.lit(self.folders)).cast("int")
        touched = [r.folder for r in keys.select(place.alias("folder")).distinct().collect()]  # at most ``folders``
        if touched:
            kept = self._rows().where(F.col("folder").isin(touched)).drop("folder").join(keys, list(self.key), "left_anti")
            markers = keys.withColumn("erased", F.lit(True))
            self._write(kept.unionByName(markers, allowMissingColumns=True), "overwrite")

    def add(self, batch: DataFrame) -> None:
        """Store a batch without what was erased; ids that it shows to be an erased author's go from the table too."""
        batch = batch.select(*self.schema.fieldNames())
        named = stored(self._named(batch), "named")
        self._replace_by_markers(named)
        gone = self._rows().where("erased").select(*self.key).distinct()
        self._write(batch.join(gone, list(self.key), "left_anti").withColumn("erased", F.lit(False)), "append")

    def erase(self, authors: DataFrame) -> None:
        """Erase every id with a row by one of ``authors(author)``, now and in later batches."""
        authors.select("author").where("author is not null").distinct().write.mode("append").parquet(os.path.join(self.path, "requests"))
        self._replace_by_markers(stored(self._named(self._rows().where("not erased")), "named"))

    def read(self) -> DataFrame:
        """All rows that are left."""
        return self._rows().where("not erased").select(*self.schema.fieldNames())
