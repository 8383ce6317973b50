"""Spelling variants: words one edit apart, each led back to a much more frequent form.

One edit changes only one half of a word.  The longer word of a pair therefore
gives its two halves as chunks, and the other one the substrings that such a chunk
can equal, shifted by at most one place.  Words that meet on a chunk are compared.
Where very many words share a chunk, the other half is halved in turn: one edit
leaves one of its halves intact too, which divides the group further.  In the end
all but one letter is shared, and every pair of the group is near.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import stored

WORD = re.compile("[a-zÀ-ÿ]+")
BREAK = re.compile("[^a-zÀ-ÿ]")
PIECE = 1 << 20  # characters of a long text that are split into words at once
HELD = 500_000  # distinct words that a task counts before it passes them on
MOST = 40  # words on one chunk that are compared with each other directly


def _words(text: str) -> Iterator[list[str]]:
    """Words of a text with A-Z lower-cased, a piece at a time."""
    text = text.encode().lower().decode()  # bytes.lower changes A-Z alone
    start = 0
    while start < len(text):
        gap = BREAK.search(text, start + PIECE)
        stop = gap.start() if gap else len(text)
        yield WORD.findall(text, start, stop)
        start = stop


def count_words(docs: DataFrame) -> DataFrame:
    """``(word, n)``: occurrences of every run of the letters A-Z and U+00C0 to U+00FF in ``docs.text``.

    Only A-Z are lower-cased.  Null and empty texts have no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column(0):
                for some in _words(text.as_py() or ""):
                    counts.update(some)
                    if len(counts) > HELD:
                        yield flushed()
        yield flushed()

    return docs.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _meeting(words: DataFrame, most: int) -> Iterator[DataFrame]:
    """Pairs ``(a, na, b, nb)`` of words that meet on a chunk; ``a`` is the longer word, or the later of equally long ones.

    A row tells that the edit of a word of ``size`` letters lies within
    ``[low, high)``, and ``chunk`` what then stays.
    """
    length = F.length("word")
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.explode(F.array(F.struct(F.col("low").alias("low"), middle.alias("high")),
                               F.struct(middle.alias("low"), F.col("high").alias("high")))).alias("half")
    ranges = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size")) \
        .select("*", F.lit(0).alias("low"), F.col("size").alias("high"))
    while True:
        rows = ranges.select("word", "n", "size", halves).select("word", "n", "size", "half.low", "half.high")
        stays = F.xxhash64("size", "low", "high", F.expr("substring(word, 1, low)"),
                           F.expr("substring(word, high + length(word) - size + 1)"))
        rows = stored(rows.withColumn("chunk", stays), "chunks")
        groups = rows.groupBy("chunk").agg(F.count("*").alias("words"), F.max(length == F.col("size")).alias("any"),
                                           F.max(F.col("high") - F.col("low")).alias("open")).where("words > 1 and any")
        groups = stored(groups, "chunk-sizes")
        small = (F.col("words") <= most) | (F.col("open") <= 1)
        members = rows.join(groups.where(small).select("chunk"), "chunk")
        longer = members.where(length == F.col("size")).select("chunk", F.col("word").alias("a"), F.col("n").alias("na"))
        others = members.select("chunk", F.col("word").alias("b"), F.col("n").alias("nb"), (length < F.col("size")).alias("shorter"))
        yield longer.join(others, "chunk").where("shorter or b < a").select("a", "na", "b", "nb")
        large = groups.where(~small).select("chunk")
        if large.isEmpty():
            return
        ranges = rows.join(large, "chunk").drop("chunk")


def near_words(words: DataFrame, most: int = MOST) -> DataFrame:
    """Pairs ``(a, na, b, nb)`` of distinct ``words(word, n)`` that one inserted, deleted or replaced code point parts."""
    found = None
    for pairs in _meeting(words, most):
        near = pairs.where(F.levenshtein("a", "b", 1) == 1)
        found = near if found is None else found.unionByName(near)
    return found.distinct()  # "aab" and "ab" meet on both chunks


def _with_roots(forms: DataFrame) -> DataFrame:
    """``(word, root)`` from ``(word, form)``: the last word reached over forms.  Each pass doubles the way looked ahead."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("step"), F.col("root").alias("next"))
        further = roots.join(ahead, F.col("root") == F.col("step"), "left")
        moved = stored(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        roots = moved.select("word", "root")


def group_spellings(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2) -> DataFrame:
    """Words of ``docs.text`` with their likely correct forms: ``(word, n, n_near, form, form_n, root)``.

    Takes words of at least ``least_length`` letters that occur ``least_count``
    times or more.  ``n_near`` counts the words one edit away.  Of these the most
    frequent one, on ties the first in code-point order, is the ``form`` if it
    occurs at least ``ratio`` times as often as the word; else ``form`` and
    ``form_n`` are null.  ``root`` is the last word reached over forms, or the word
    itself.  Letters are A-Z, lower-cased, and U+00C0 to U+00FF, taken as they are.
    Null and empty texts add nothing; an empty table gives no rows; other columns
    are ignored.
    """
    if ratio <= 1:
        raise ValueError("a form has to be more frequent than its variants")
    words = stored(count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "words")
    pairs = stored(near_words(words), "near-words")
    both = pairs.select(F.col("a").alias("word"), F.struct((-F.col("nb")).alias("less"), F.col("b").alias("form")).alias("other")) \
        .unionByName(pairs.select(F.col("b").alias("word"), F.struct((-F.col("na")).alias("less"), F.col("a").alias("form")).alias("other")))
    best = both.groupBy("word").agg(F.count("*").alias("n_near"), F.min("other").alias("best"))
    leads = F.coalesce(-F.col("best.less") >= F.col("n") * ratio, F.lit(False))
    placed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(leads, F.col("best.form")).alias("form"),
        F.when(leads, -F.col("best.less")).alias("form_n")), "forms")
    roots = _with_roots(placed.where("form is not null"))
    return placed.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
