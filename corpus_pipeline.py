"""From raw documents to training tokens, in stages that are stored one by one.

Every stage takes the documents that the one before kept.  All but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm.byte_bpe import encode_documents
from threadlens.llm.curriculum import mix_sources
from threadlens.llm.language_id import UNKNOWN, identify_languages, network_from
from threadlens.llm.line_dedup import remove_repeated_lines
from threadlens.llm.ngram_join import near_duplicate_classes
from threadlens.llm.storage import stored
from threadlens.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language: those whose text is null or has no letter."""
    return identify_languages(docs, network_from(docs)).where(F.col("lang_pred") != UNKNOWN).select(docs.columns)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut later copies of passages, and drop documents of which nothing is left."""
    return remove_repeated_lines(docs).where("removed_lines = 0 or trim(text) != ''") \
        .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate class; rows without an id stay."""
    others = near_duplicate_classes(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def order_by_curriculum(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row for each time the mix takes a document, in training order."""
    mix = mix_sources(docs).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("__doc"), "positions")
    return docs.join(mix, F.col("doc_id").eqNullSafe(F.col("__doc"))) \
        .select(*docs.columns, F.explode("positions").alias("__position")) \
        .orderBy("__position", "doc_id").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each row, with their count and digests, and ``place``, by which rows sort into training order.

    Spark reads stored files in any order.  ``place`` is the name of a row's file, which
    are numbered in the order of the mix, and its number therein; null for rows that
    come from no file.
    """
    place = F.struct("_metadata.file_name", "_metadata.row_index")
    try:
        placed = docs.select(F.struct("doc_id", place.alias("place")).alias("doc_id"), "text")
    except AnalysisException:
        nowhere = F.lit(None).cast("struct<file_name:string,row_index:bigint>")
        placed = docs.select(F.struct("doc_id", nowhere.alias("place")).alias("doc_id"), "text")
    encoded = encode_documents(placed, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return encoded.select("doc_id.doc_id", "doc_id.place", *encoded.columns[1:])


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", cut_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mixing", order_by_curriculum),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a data folder, each stored before the next reads it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
