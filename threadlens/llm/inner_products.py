"""Exact search for the largest inner products over vectors grouped by length.

An inner product is a cosine times two lengths.  For a bucket of vectors of
similar length, a query's best products so far therefore give a lowest useful
cosine.  Above 1 the bucket is skipped.  If it is high, only vectors whose
coordinate in the query's strongest dimension fits that cosine are multiplied;
if it is low, all that are long enough are.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BLOCK = 2048  # vectors that one task holds at once
QUERIES = 512
BUCKET = 256
SELECTIVE = 0.6  # cosine from which coordinates are worth looking at


def _usable(vectors: DataFrame) -> DataFrame:
    """Ids and integer components of vectors whose components are all finite, with dimension and length."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda total, x: total + x.cast("double") * x))
    return vectors.where(F.col("embedding").isNotNull() & finite & F.col("vec_id").isNotNull()) \
        .select(F.col("vec_id").cast("long").alias("id"), scaled.alias("v")).select("id", "v", F.size("v").alias("dim"), length.alias("length"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer products; doubles are exact, and faster, as long as sums stay below 2 ** 53."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    return np.rint(a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2 ** 53 else a @ b.T


def search_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best (score, id) of each query among ``rows``, larger scores and then smaller ids first.

    Places that no row fills have id -1.
    """
    lowest = np.iinfo(np.int64).min
    best, best_ids = np.full((len(queries), k), lowest), np.full((len(queries), k), -1, np.int64)
    lengths, query_lengths = np.linalg.norm(rows.astype(float), axis=1), np.linalg.norm(queries.astype(float), axis=1)
    order = np.argsort(-lengths)
    strongest = np.abs(queries).argmax(axis=1) if queries.shape[1] else np.zeros(len(queries), int)
    directions = queries / np.maximum(query_lengths, 1e-300)[:, None]

    def keep(which: np.ndarray, scores: np.ndarray, found: np.ndarray) -> None:
        own = found == query_ids[which][:, None]
        scores, found = np.hstack((best[which], np.where(own, lowest, scores))), np.hstack((best_ids[which], np.where(own, -1, found)))
        first = np.lexsort((found, ~scores), axis=-1)[:, :k]  # ~x falls as x rises, without overflow
        best[which], best_ids[which] = np.take_along_axis(scores, first, 1), np.take_along_axis(found, first, 1)

    for start in range(0, len(rows), BUCKET):
        part = order[start: start + BUCKET]
        bucket, names, longest = rows[part], ids[part], lengths[part[0]]
        full = best_ids[:, -1] >= 0
        need = np.where(full, best[:, -1] / np.maximum(query_lengths * longest, 1e-300), -np.inf) - 1e-9
        need[query_lengths * longest == 0] = -np.inf
        by_length = np.flatnonzero(need < SELECTIVE)
        if len(by_length):
            keep(by_length, _products(queries[by_length], bucket), np.broadcast_to(names, (len(by_length), len(part))))
        units = bucket / np.maximum(lengths[part], 1e-300)[:, None]
        for q in np.flatnonzero((need >= SELECTIVE) & (need <= 1)):
            at, cosine = directions[q, strongest[q]], need[q]
            reach = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - at ** 2))) + 1e-9
            # The feasible range ends at 1 when the coordinate axis itself is close enough to the query.
            low = -1.0 if -at >= cosine else at * cosine - reach
            high = 1.0 if at >= cosine else at * cosine + reach
            coordinate = units[:, strongest[q]]
            fit = np.flatnonzero((coordinate >= low - 1e-9) & (coordinate <= high + 1e-9))
            if len(fit):
                keep(np.array([q]), _products(queries[q: q + 1], bucket[fit]), names[fit][None])
    return best, best_ids


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` largest inner products of each query with ``vectors``.

    Components count as ``floor(256 * x)``; the score is their exact integer
    product.  Ties go to the smaller ``vec_id``, and a query never meets its own
    id.  Vectors that are null or hold null or non-finite components take no
    part, nor do rows without an id; vectors of different dimension are not
    compared.  Repeated rows are candidates each.  Queries with fewer than ``k``
    candidates return all.

    Both sides are dealt out in blocks, vectors of similar length together, and
    every block of queries meets every block of vectors.
    """
    rows, asked = _usable(vectors), _usable(queries)
    band = F.when(F.col("length") > 0, F.floor(F.log2("length") * 4)).otherwise(-1).cast("int")
    banded = rows.withColumn("band", band)
    # A few hundred length bands per dimension at most: doubles have no more powers of two.
    bands = sorted(banded.groupBy("dim", "band").count().collect())
    first, total = {}, {}
    for dim, name, n in bands:
        first[dim, name] = (total.get(dim, 0), -(-n // BLOCK))
        total[dim] = total.get(dim, 0) + -(-n // BLOCK)
    if not bands:
        return rows.selectExpr("id as query_id", "1 as rank", "id as vec_id", "id as score")
    table = F.create_map(*[F.lit(x) for (dim, name), (start, n) in first.items() for x in (f"{dim} {name}", start * 2 ** 32 + n)])
    place = table[F.concat_ws(" ", "dim", "band")]
    block = F.shiftright(place, 32) + F.pmod(F.xxhash64("id"), place.bitwiseAND(2 ** 32 - 1))
    blocks = banded.select("dim", block.alias("block"), F.struct("id", "v").alias("row")) \
        .groupBy("dim", "block").agg(F.collect_list("row").alias("rows"))
    groups = max(1, -(-asked.count() // QUERIES))
    counts = F.create_map(*[F.lit(x) for item in total.items() for x in item])
    packed = asked.select("dim", F.pmod(F.xxhash64("id"), F.lit(groups)).alias("group"), F.struct("id", "v").alias("row")) \
        .groupBy("dim", "group").agg(F.collect_list("row").alias("asked"))
    spread = packed.select("dim", "asked", F.explode(F.sequence(F.lit(0).cast("long"), counts[F.col("dim")] - F.lit(1).cast("long"))).alias("block"))

    def search(batches):
        for batch in batches:
            for i in range(len(batch)):
                (query_ids, wanted), (ids, held) = _matrix(batch.column(0)[i]), _matrix(batch.column(1)[i])
                scores, found = search_block(wanted, query_ids, held, ids, k)
                real = found >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(query_ids, k)[real.ravel()]), pa.array(found[real]), pa.array(scores[real])],
                    ["query_id", "vec_id", "score"])

    # A merge join: Spark measures the queries before they are repeated for each block, and would broadcast them all.
    best = spread.join(blocks.hint("merge"), ["dim", "block"]).select("asked", "rows") \
        .mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def _matrix(rows: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
    fields = rows.values
    ids, lists = np.asarray(fields.field("id")), fields.field("v")
    return ids, np.asarray(lists.flatten()).reshape(len(ids), -1)
