"""Token and sentiment work with word lists too large to embed in a plan.

When a word list exceeds the bound of ``WordLists.from_tables``, the same
rules run as joins instead of literal lookups:

1. tokens of each distinct text are exploded with their position, ``(text, pos, word)``;
2. the distinct vocabulary (a partial aggregate, far smaller than the token
   stream) is joined with the word tables once per word;
3. tokens are joined with the per-word results (adaptive execution splits
   skewed partitions of very common words, or broadcasts a small result);
4. tokens are regrouped per text in position order, bounded by the length of
   that text, and joined back to its rows.

A text alone decides its tokens, so rows need no key, and rows that repeat an id
keep tokens of their own.  Results equal those of the embedded path.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import split_words
from threadlens.operators.words import NOUN_REWRITES


@dataclass(frozen=True)
class WordTables:
    """Word lists kept as DataFrames: ``word`` columns, plus ``lemma``, ``valence``, ``kind``."""

    stopwords: DataFrame | None = None
    nouns: DataFrame | None = None
    exceptions: DataFrame | None = None
    lexicon: DataFrame | None = None
    modifiers: DataFrame | None = None


def _positioned(texts: DataFrame, tokens: Column) -> DataFrame:
    return texts.select("_text", F.posexplode(tokens).alias("pos", "word"))


def _regroup(tokens: DataFrame, value: Column, name: str) -> DataFrame:
    """Per text: ``value`` of its tokens in position order."""
    grouped = tokens.groupBy("_text").agg(F.array_sort(F.collect_list(F.struct("pos", value.alias("x")))).alias("_a"))
    return grouped.select("_text", F.transform("_a", lambda s: s["x"]).alias(name))


def _per_text(df: DataFrame, cleaned: Column, build: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with the columns that ``build`` makes of its distinct texts, ``(_text, cleaned)``.

    Texts are told apart by a digest, which is what the token rows carry.
    """
    keyed = df.withColumn("_text", F.md5(cleaned.cast("binary")))
    texts = keyed.groupBy("_text").agg(F.first(cleaned).alias("cleaned"))
    return keyed.join(build(texts), "_text", "left").drop("_text")


def lemma_table(vocab: DataFrame, tables: WordTables) -> DataFrame:
    """``(word, lemma)`` for a vocabulary of distinct words, by joins with the noun tables."""
    if tables.nouns is None:
        return vocab.select("word", F.col("word").alias("lemma"))
    word = F.col("word")
    rewrites = [
        F.when(word.endswith(F.lit(s)), F.concat(F.left(word, F.length(word) - F.lit(len(s))), F.lit(r)))
        for s, r in NOUN_REWRITES
    ]
    with_exc = vocab
    if tables.exceptions is not None:
        exc = tables.exceptions.select(F.col("word").alias("_w"), F.col("lemma").alias("_irregular"))
        with_exc = vocab.join(exc, vocab["word"] == exc["_w"], "left").drop("_w")
    else:
        with_exc = vocab.withColumn("_irregular", F.lit(None).cast("string"))
    cands = F.when(F.col("_irregular").isNotNull(), F.array(word, F.col("_irregular"))).otherwise(
        F.array(word, *rewrites))
    exploded = with_exc.select("word", F.posexplode(cands).alias("ord", "cand")).where(F.col("cand").isNotNull())
    nouns = tables.nouns.select(F.col("word").alias("cand")).distinct()
    found = exploded.join(nouns, "cand", "left_semi")
    best = found.groupBy("word").agg(F.min_by("cand", F.struct(F.length("cand"), F.col("ord"))).alias("_best"))
    return vocab.join(best, "word", "left").select("word", F.coalesce("_best", "word").alias("lemma"))


def kept_vocabulary(tokens: DataFrame, tables: WordTables) -> DataFrame:
    """Distinct words of ``tokens(word)`` longer than two code points that are not stop words."""
    vocab = tokens.select("word").where(F.length("word") > 2).distinct()
    if tables.stopwords is not None:
        vocab = vocab.join(tables.stopwords.select("word").distinct(), "word", "left_anti")
    return vocab


def with_joined_tokens(df: DataFrame, cleaned: Column, tables: WordTables, name: str = "processed_tokens") -> DataFrame:
    """Add ``name``: words of ``cleaned`` text, stop words dropped, lemmatised; NULL without any."""
    def build(texts: DataFrame) -> DataFrame:
        toks = _positioned(texts, split_words("cleaned"))
        return _regroup(toks.join(lemma_table(kept_vocabulary(toks, tables), tables), "word"), F.col("lemma"), name)

    return _per_text(df, cleaned, build)


def with_annotated_tokens(df: DataFrame, text: Column, tokens: Callable[[Column], Column], tables: WordTables) -> DataFrame:
    """Add ``_ann``: per token of ``text`` ``t, v, kind, lex`` as in the embedded path; NULL without tokens."""
    return _per_text(df, text, lambda texts: _annotated(texts, tokens(F.col("cleaned")), tables))


def _annotated(texts: DataFrame, tokens: Column, tables: WordTables) -> DataFrame:
    toks = _positioned(texts, tokens)
    vocab = toks.select("word").distinct()
    info = vocab
    if tables.lexicon is not None:
        info = info.join(tables.lexicon.select("word", "valence"), "word", "left")
    else:
        info = info.withColumn("valence", F.lit(None).cast("double"))
    if tables.modifiers is not None:
        info = info.join(tables.modifiers.select("word", "kind"), "word", "left")
    else:
        info = info.withColumn("kind", F.lit(None).cast("string"))
    annotated = toks.join(info, "word", "left")
    value = F.struct(
        F.col("word").alias("t"),
        F.coalesce("valence", F.lit(0.0)).cast("double").alias("v"),
        F.col("kind").cast("string").alias("kind"),
        F.col("valence").isNotNull().alias("lex"),
    )
    return _regroup(annotated, value, "_ann")
