"""Removal of repeated passages, found as overlapping windows of three lines or sentences."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 3
LONG = 100  # characters above which a line is cut into sentences
# After a sentence of at least 20 characters; shorter ones, such as initials, stay with the next.  What ends a
# sentence depends on nothing before it, so copies are cut alike.  The first look back is quick and fails at most places.
SENTENCE_END = r"(?<=[.!?] )(?<=[^.!?]{20}[.!?]{1,3} )(?=\S)|(?<=[。！？])(?<=[^。！？]{8}[。！？])(?=\S)"


def _pieces(text: str) -> Column:
    """Lines of a text column, long ones cut into sentences: ``(line, piece)`` with the line's number."""
    def cut(line: Column, number: Column) -> Column:
        parts = F.when(F.length(line) > LONG, F.split(line, SENTENCE_END)).otherwise(F.array(line))
        return F.transform(parts, lambda part: F.struct(number.alias("line"), part.alias("piece")))

    return F.flatten(F.transform(F.split(text, "\n"), cut))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def remove_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with later occurrences of repeated passages cut from ``text``.

    A text's pieces are its lines, and the sentences of lines of over ``LONG``
    characters.  Every window of three consecutive pieces is hashed, without the
    spaces that end a piece.  Of each window found more than once in the corpus,
    the occurrence with the smallest ``doc_id`` and position stays; the pieces
    that any later occurrence covers go, and the others are joined unchanged.
    Windows of blank lines are no passages.  A text of fewer than three pieces
    has no window and stays as it is, as do null and empty texts and rows without
    ``doc_id``; rows that share a ``doc_id`` share their positions.  A text whose
    pieces all go becomes empty.  All columns are kept, and ``removed_lines``, the
    number of pieces cut, is added.
    """
    hashes = F.transform(_pieces("text"), lambda x: F.when(F.trim(x["piece"]) != "", F.xxhash64(F.rtrim(x["piece"]))))
    lined = docs.where("doc_id is not null").select(F.col("doc_id").alias("doc"), hashes.alias("h"))
    # Shifted copies of the hashes line up each window's lines in one element.
    n = F.size("h") - (WINDOW - 1)
    zipped = F.arrays_zip(*[F.slice("h", i + 1, F.greatest(n, F.lit(0))).alias(f"h{i}") for i in range(WINDOW)])
    windows = lined.where(n > 0).select("doc", F.posexplode(zipped).alias("line", "w")) \
        .where(" or ".join(f"w.h{i} is not null" for i in range(WINDOW))) \
        .select("doc", "line", F.xxhash64(*[F.coalesce(f"w.h{i}", F.lit(i)) for i in range(WINDOW)]).alias("window"))
    place = F.struct("doc", "line")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("times")).where("times > 1")
    covered = windows.join(first.select("window", "first"), "window").where(place != F.col("first")) \
        .groupBy(F.col("doc").alias("__doc")).agg(F.collect_set("line").alias("__starts"))

    joined = docs.join(covered, F.col("doc_id") == F.col("__doc"), "left")
    gone = F.flatten(F.transform("__starts", lambda s: F.sequence(s, s + (WINDOW - 1))))

    def rest(pieces: Column) -> Column:
        return _once(F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), gone), lambda stay: F.struct(
            F.array_join(F.transform(stay, lambda i, k: F.concat(
                F.when((k > 0) & (pieces[i]["line"] != pieces[F.get(stay, F.greatest(k - 1, F.lit(0)))]["line"]), "\n").otherwise(""),
                pieces[i]["piece"])), "").alias("text"),
            (F.size(pieces) - F.size(stay)).alias("removed")))

    return joined.withColumn("__rest", F.when(F.col("__starts").isNotNull(), _once(_pieces("text"), rest))) \
        .withColumn("removed_lines", F.coalesce("__rest.removed", F.lit(0))) \
        .withColumn("text", F.coalesce("__rest.text", "text")).drop("__doc", "__starts", "__rest")
