"""A stored word index of posts and comments, and ranked answers to searches (BM25)."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators.joins import broadcast_if_small
from threadlens.operators.ranking import top_k
from threadlens.sources.datasets import stored

SATURATION = 1.2  # how soon further occurrences of a word stop counting
LENGTH_WEIGHT = 0.75  # how much long texts are held back


@dataclass(frozen=True)
class SearchIndex:
    """Index tables under ``path``: which words each text holds, and in how many texts each word occurs."""

    spark: SparkSession
    path: str

    def build(self, texts: DataFrame) -> None:
        """Index ``texts(kind, id, words)``.

        Entries are sorted by word across files, so that a search reads only the parts
        of the index that hold its words.  The texts are stored first, because several steps read their words.
        """
        texts = stored(texts.select("kind", "id", "words"), "search-texts")
        entries = texts.select("kind", "id", F.size("words").alias("length"), F.explode("words").alias("word")) \
            .groupBy("word", "kind", "id", "length").agg(F.count("*").alias("times"))
        # The id spreads words of very many texts over files.
        entries.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(os.path.join(self.path, "entries"))
        self._entries().groupBy("word").agg(F.count("*").alias("texts")).write.parquet(os.path.join(self.path, "words"))
        texts.agg(F.count("*").alias("all_texts"), F.avg(F.size("words")).alias("mean_length")).write.parquet(os.path.join(self.path, "totals"))

    def _entries(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.path, "entries"))

    def search(self, searches: DataFrame, best: int = 20) -> DataFrame:
        """``(search, kind, id, score, rank)``: the best texts for each of ``searches(search, words)``.

        A text matches if it holds one of the words; repeated words of a search count once.
        """
        wanted = searches.select("search", F.explode(F.array_distinct("words")).alias("word")).distinct()
        all_texts, mean_length = self.spark.read.parquet(os.path.join(self.path, "totals")).first()
        n = F.col("texts")
        weighted = wanted.join(self.spark.read.parquet(os.path.join(self.path, "words")), "word") \
            .select("search", "word", F.log(1 + (all_texts - n + 0.5) / (n + 0.5)).alias("weight"))
        times, size = F.col("times"), F.col("length") / F.lit(mean_length)
        part = F.col("weight") * (SATURATION + 1) * times / (times + SATURATION * (1 - LENGTH_WEIGHT) + SATURATION * LENGTH_WEIGHT * size)
        scored = self._entries().join(broadcast_if_small(weighted), "word").groupBy("search", "kind", "id").agg(F.round(F.sum(part), 6).alias("score"))
        return top_k(scored, ["search"], [F.col("score").desc(), F.col("kind").asc(), F.col("id").asc()], best)
