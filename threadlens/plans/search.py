"""Search over all posts and comments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.operators import words
from threadlens.operators.search import SearchIndex
from threadlens.plans.inputs import Inputs
from threadlens.session import new_work_dir


def index_discussions(inp: Inputs) -> SearchIndex:
    """A new stored index of the processed words of all posts and comments."""
    texts = [prepared.select(F.lit(kind).alias("kind"), "id", F.col("processed_tokens").alias("words")) for kind, prepared in (
        ("post", words.preprocess_posts(inp.posts, inp.token_lists)), ("comment", words.preprocess_comments(inp.comments, inp.token_lists)))]
    index = SearchIndex(inp.spark, new_work_dir(inp.spark, "search-index"))
    index.build(texts[0].unionByName(texts[1]))
    return index


def search_discussions(spark: SparkSession, data_dir: str, searches: list[str]) -> DataFrame:
    """The twenty best posts and comments for each search, answered from a stored index of all of them.

    A search's text is prepared like a comment, so case, word order and plural forms don't matter.
    """
    inp = Inputs(spark, data_dir)
    asked = spark.createDataFrame([(s, s) for s in searches], "search string, body string")
    asked = words.preprocess_comments(asked, inp.token_lists).select("search", F.col("processed_tokens").alias("words"))
    return index_discussions(inp).search(asked)
