"""Vector compression: each part of a vector becomes the index of its nearest codebook entry.

Space is cut into grid cells.  When a part first falls into a cell, the entries
that can be nearest to any point of that cell are worked out and remembered: an
entry is out once its least distance to the cell exceeds another one's greatest.
Later parts in the same cell are compared exactly with the remaining entries only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.text_batches import GOLDEN, mix

SCALE = 256  # a component x counts as floor(SCALE * x)
LARGEST = 2 ** 24  # scaled components beyond this could overflow sums of squares
CELLS_ACROSS = 12  # grid cells over the range of a codebook's entries
REMEMBERED = 1 << 18  # cells after which a task starts its memory afresh
ROWS = 4096


class CellMemory:
    """Exact nearest entries of ``books[part, entry, position]``, remembered by grid cell."""

    def __init__(self, books: np.ndarray):
        self.books = books
        self.width = max(1, int(np.ptp(books, axis=(0, 1)).max(initial=0)) // CELLS_ACROSS)
        self._forget()

    def _forget(self) -> None:
        entries, size = self.books.shape[1:]
        self.keys = np.zeros(0, np.uint64)
        self.cells = np.zeros((0, size + 1), np.int64)
        self.likely = np.zeros((0, entries), np.int16)
        self.counts = np.zeros(0, np.int64)

    def _learn(self, keys: np.ndarray, cells: np.ndarray) -> None:
        """Remember the entries that can be nearest within each of some new cells."""
        likely, counts = [], []
        for start in range(0, len(keys), ROWS):
            some = cells[start: start + ROWS]
            low = some[:, None, 1:] * self.width
            high, entry = low + self.width - 1, self.books[some[:, 0]]
            least = (np.maximum(np.maximum(low - entry, entry - high), 0) ** 2).sum(axis=2)
            most = (np.maximum(entry - low, high - entry) ** 2).sum(axis=2)
            out = least > most.min(axis=1, keepdims=True)
            likely.append(np.argsort(out, axis=1, kind="stable").astype(np.int16))
            counts.append((~out).sum(axis=1))
        keys = np.concatenate((self.keys, keys))
        order = np.argsort(keys)
        self.keys, self.cells = keys[order], np.concatenate((self.cells, cells))[order]
        self.likely, self.counts = np.concatenate((self.likely, *likely))[order], np.concatenate((self.counts, *counts))[order]

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of each part of integer ``vectors``; the smaller index wins a tie."""
        parts, entries, size = self.books.shape
        points = vectors.reshape(-1, size)
        cells = np.column_stack((np.tile(np.arange(parts), len(vectors)), points // self.width))
        keys = np.zeros(len(cells), np.uint64)
        for column in cells.T:
            keys = mix(keys * GOLDEN + column.astype(np.uint64))
        fresh, first = np.unique(keys, return_index=True)
        fresh_only = ~np.isin(fresh, self.keys)
        if fresh_only.any():
            if len(self.keys) > REMEMBERED:
                self._forget()
                fresh_only[:] = True
            self._learn(fresh[fresh_only], cells[first[fresh_only]])
        place = np.searchsorted(self.keys, keys)
        counts = self.counts[place]
        # Should two cells share a key, the parts of the second are compared with all entries.
        strange = (self.cells[place] != cells).any(axis=1)
        counts[strange] = entries

        order = np.argsort(-counts, kind="stable")
        points, place, part, strange = points[order], place[order], cells[order, 0], strange[order]
        reach = np.searchsorted(-counts[order], -np.arange(entries), side="left")  # points with more than k entries left
        best = np.full(len(points), np.iinfo(np.int64).max)
        index = np.zeros(len(points), np.int64)
        for k in range(entries):
            n = reach[k]
            if not n:
                break
            entry = np.where(strange[:n], k, self.likely[place[:n], k])
            apart = points[:n] - self.books[part[:n], entry]
            distance = np.einsum("ij,ij->i", apart, apart)
            nearer = distance < best[:n]
            best[:n][nearer], index[:n][nearer] = distance[nearer], entry[nearer]
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        return index[back].reshape(-1, parts), best[back].reshape(-1, parts)


def _scaled(column: pa.Array) -> np.ndarray:
    return np.floor(np.asarray(column.flatten(), np.float64).reshape(len(column), -1) * SCALE).astype(np.int64)


def _part_sums(memory):
    """Per part and entry: the number and the sums of the parts nearest to it, of all rows of a task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = CellMemory(memory.value)
        parts, entries, size = near.books.shape
        sums, counts = np.zeros((parts * entries, size), np.int64), np.zeros(parts * entries, np.int64)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                vectors = _scaled(batch.column("embedding").slice(start, ROWS))
                slots = (near.nearest(vectors)[0] + np.arange(parts) * entries).ravel()
                counts += np.bincount(slots, minlength=len(counts))
                np.add.at(sums, slots, vectors.reshape(-1, size))
        used = np.flatnonzero(counts)
        columns = [used, counts[used], *sums[used].T]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                         ["slot", "n", *[f"s{i}" for i in range(size)]])

    return run


def _coded(memory):
    """Codes in hexadecimal and summed squared distances."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = CellMemory(memory.value)
        digits = 2 * near.books.shape[0]
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                some = batch.slice(start, ROWS)
                index, distance = near.nearest(_scaled(some.column("embedding")))
                text = index.astype(np.uint8).tobytes().hex()
                codes = [text[i: i + digits] for i in range(0, len(text), digits)]
                yield pa.RecordBatch.from_arrays(
                    [some.column("vec_id"), some.column("label"), pa.array(codes, pa.string()), pa.array(distance.sum(axis=1))],
                    ["vec_id", "label", "code", "error"])

    return run


def _first_entries(usable: DataFrame, parts: int, entries: int) -> np.ndarray | None:
    """The vectors with the smallest ids, cut into parts; ties go by content.  None without usable vectors."""
    order = [F.col("vec_id").asc_nulls_last(), F.col("embedding").asc()]
    first = usable.orderBy(*order).limit(entries).select("embedding").toArrow()["embedding"].combine_chunks()
    if not len(first):
        return None
    dim = len(first[0])
    if any(len(v) != dim for v in first):
        first = usable.where(F.size("embedding") == dim).orderBy(*order).limit(entries) \
            .select("embedding").toArrow()["embedding"].combine_chunks()
    return _scaled(first).reshape(len(first), parts, -1).transpose(1, 0, 2).copy()


def compress_vectors(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(vec_id, embedding, label)``, and the codebooks ``[part, entry, position]``.

    Components count as ``floor(256 * x)``.  Codebooks start from the ``entries``
    smallest ids and are refined in ``rounds`` passes over all rows, each of which
    moves an entry to the rounded-down mean of the parts nearest to it; only sums
    per entry leave the tasks.  The result has ``vec_id``, ``label``, ``code`` (two
    hexadecimal digits a part) and ``error`` (squared distance to what the code
    stands for), one row for each usable vector; repeated rows are coded each.

    Vectors that are null or hold null, NaN or infinite components are left out.
    ``code`` and ``error`` are null for vectors whose length differs from that of
    the smallest id, is zero or no multiple of ``parts``, or that hold a component
    of 65,536 or more in size.  With fewer rows than ``entries``, codebooks are
    shorter; without any, they are empty.  Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has room for 1 to 256 entries")
    spark = vectors.sparkSession
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.where(F.col("embedding").isNotNull() & finite) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    fits = (F.size("embedding") > 0) & (F.size("embedding") % parts == 0) & \
        ~F.exists("embedding", lambda x: F.abs(x) >= LARGEST // SCALE)
    books = _first_entries(kept.where(fits), parts, entries)
    size = 0 if books is None else books.shape[2]
    fits = fits & (F.size("embedding") == parts * size)
    uncoded = kept.where(~fits).select("vec_id", "label", F.lit(None).cast("string").alias("code"), F.lit(None).cast("long").alias("error"))
    if books is None:
        return uncoded, np.zeros((parts, 0, 0), np.int64)

    usable = kept.where(fits)
    sums = "slot long, n long, " + ", ".join(f"s{i} long" for i in range(size))
    for _ in range(rounds):
        found = usable.select("embedding").mapInArrow(_part_sums(spark.sparkContext.broadcast(books)), sums) \
            .groupBy("slot").agg(F.sum("n"), *[F.sum(f"s{i}") for i in range(size)]).toArrow()  # a row for each entry
        slot, n, *totals = [np.asarray(c, np.int64) for c in found.columns]
        books = books.copy()
        books.reshape(-1, size)[slot] = np.stack(totals, axis=1) // n[:, None]
    kind = vectors.schema["label"].dataType.simpleString()
    coded = usable.mapInArrow(_coded(spark.sparkContext.broadcast(books)), f"vec_id long, label {kind}, code string, error long")
    return coded.unionByName(uncoded), books
