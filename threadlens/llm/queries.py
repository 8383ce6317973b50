"""The corpus operators applied to the tables of a data folder, each over all rows and whole texts."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.llm import language_id, toxicity
from threadlens.llm.byte_bpe import encode_documents
from threadlens.llm.curriculum import mix_sources
from threadlens.llm.embedding_dedup import link_embeddings
from threadlens.llm.inner_products import largest_products
from threadlens.llm.line_dedup import remove_repeated_lines
from threadlens.llm.ngram_join import near_duplicate_classes
from threadlens.llm.storage import stored
from threadlens.llm.surrogates import replace_personal_data
from threadlens.llm.vector_codes import compress_vectors
from threadlens.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """A document's fold, the same in every run."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def personal_data_replaced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with surrogates for personal data.  The key comes from ``SURROGATE_KEY``; without it, a public one is used."""
    key = os.environ.get("SURROGATE_KEY", "no secret").encode()
    return replace_personal_data(_table(spark, data_dir, "documents"), key).select("doc_id", "text", "replaced")


def repeated_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without later copies of passages of three lines or sentences."""
    return remove_repeated_lines(_table(spark, data_dir, "documents")).select("doc_id", "text", "removed_lines")


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shingle count and near-duplicate class."""
    return near_duplicate_classes(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted languages; a quarter of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    network = language_id.network_from(docs.where(_fold(4) != 2))
    return language_id.identify_languages(docs.select("doc_id", "text"), network) \
        .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores and spans; a third of the documents is held out from training."""
    docs = _table(spark, data_dir, "documents")
    sample = toxicity.labelled_sample(docs, _table(spark, data_dir, "labels").where(_fold(3) != 1))
    return toxicity.score_toxicity(docs, toxicity.train_toxic_field(*sample)) \
        .select("doc_id", (_fold(3) == 1).alias("held_out"), "score", "predicted", "spans")


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document, and when in training."""
    return mix_sources(_table(spark, data_dir, "documents"))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and near-duplicate class of each embedding."""
    return link_embeddings(_table(spark, data_dir, "embeddings"))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests under the multilingual byte-level vocabulary in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return encode_documents(_table(spark, data_dir, "documents"), ranks, with_ids=False)


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others."""
    vectors = _table(spark, data_dir, "embeddings")
    return largest_products(vectors, vectors.where("vec_id % 50 = 0"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of all embeddings with their errors, those errors summed by label, and a digest of the codebooks."""
    coded, books = compress_vectors(_table(spark, data_dir, "embeddings"))
    coded = stored(coded, "codes")
    sums = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    return coded.join(sums, F.col("label").eqNullSafe(F.col("of"))) \
        .select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
