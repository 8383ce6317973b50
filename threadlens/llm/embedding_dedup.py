"""Near-duplicate embeddings by product quantisation.

Coarse centroids divide the vectors into cells.  Within a cell a vector is kept
as its residual's nearest codeword in each subspace.  A query probes the cells
near it, estimates cosines from small tables of codeword products, and computes
the exact cosine where the estimate, given the code's own error, leaves a link
possible.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.components import connected_components
from threadlens.llm.storage import stored

SAMPLE = 20_000  # vectors that centroids and codewords are fitted on
MOST_CELLS = 4096
SUBSPACES = 8
CODEWORDS = 64
PROBES = 12  # cells that each vector is compared with, at least; see _probes
BLOCK = 2048  # vectors of a cell that one task compares at once


def _nearest(rows: np.ndarray, centers: np.ndarray, k: int = 1) -> np.ndarray:
    """The ``k`` nearest centers of each row, nearest first."""
    distance = (centers ** 2).sum(axis=1) - 2 * rows @ centers.T
    if k == 1:
        return distance.argmin(axis=1)[:, None]
    k = min(k, len(centers))
    near = np.argpartition(distance, k - 1, axis=1)[:, :k]
    return np.take_along_axis(near, np.take_along_axis(distance, near, 1).argsort(axis=1), 1)


def _centers(rows: np.ndarray, n: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    """Centroids by Lloyd's rounds from a random start; empty ones keep their place."""
    centers = rows[np.random.default_rng(seed).permutation(len(rows))[:n]].copy()
    for _ in range(rounds):
        home = _nearest(rows, centers)[:, 0]
        counts = np.bincount(home, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, home, rows)
        centers[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centers


def _probes(cells: int) -> int:
    """Cells to probe of so many: finer cells put more of them within reach of a link."""
    return max(PROBES, round(cells ** 0.5 / 2))


@dataclass
class QuantisedIndex:
    """Coarse centroids and the codewords of residuals per subspace."""

    centers: np.ndarray
    words: list[np.ndarray]

    def encode(self, units: np.ndarray, home: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes of the vectors' residuals, and the distance between each vector and what its code stands for."""
        residual = units - self.centers[home]
        codes, left = [], []
        for part, words in zip(np.array_split(residual, len(self.words), axis=1), self.words):
            codes.append(_nearest(part, words)[:, 0])
            left.append(part - words[codes[-1]])
        return np.stack(codes, axis=1), np.linalg.norm(np.hstack(left), axis=1)

    def estimates(self, queries: np.ndarray, cell: int, codes: np.ndarray) -> np.ndarray:
        """Products of exact queries with coded members of a cell, from a table per subspace."""
        out = np.repeat((queries @ self.centers[cell])[:, None], len(codes), axis=1)
        for s, (part, words) in enumerate(zip(np.array_split(queries, len(self.words), axis=1), self.words)):
            out += (part @ words.T)[:, codes[:, s]]
        return out


def fit_index(units: np.ndarray, cells: int) -> QuantisedIndex:
    """Fit centroids and codewords on a sample of unit vectors."""
    centers = _centers(units, cells)
    residual = units - centers[_nearest(units, centers)[:, 0]]
    parts = np.array_split(residual, min(SUBSPACES, units.shape[1]), axis=1)
    return QuantisedIndex(centers, [_centers(part, CODEWORDS) for part in parts])


def _units(column: pa.Array) -> np.ndarray:
    flat = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    flat = flat / np.maximum(np.abs(flat).max(axis=1, keepdims=True), 1e-300)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _joined(nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node that each node reaches over the links ``a``-``b``."""
    low = np.arange(nodes)
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if (low == before).all():
            return low


def _compare(index, threshold: float):
    """Links between one block of probing vectors and one block of a cell's members."""

    def compare(key, table):
        cell, side = key[1].as_py(), np.asarray(table["member"])
        ids, copies = np.asarray(table["id"]), np.asarray(table["copies"])
        units = _units(table["embedding"].combine_chunks())
        members, probing = np.flatnonzero(side), np.flatnonzero(~side)
        near = table["near"].combine_chunks()
        homes, home = np.unique(np.asarray(near.filter(pa.array(~side)).flatten()), return_inverse=True)
        # Whether a member itself probes a home cell of the probing vectors, and so finds its links there.
        returns = np.zeros((len(members), len(homes)), bool)
        for probed in np.asarray(near.filter(pa.array(side)).flatten()).reshape(len(members), -1).T if len(members) and len(homes) else ():
            at = np.minimum(np.searchsorted(homes, probed), len(homes) - 1)
            returns[np.arange(len(members)), at] |= homes[at] == probed
        fitted = index.value
        codes, error = fitted.encode(units[members], np.full(len(members), cell))
        links, weights, unreturned = [], np.zeros(len(probing), np.int64), np.zeros(len(members), np.int64)
        for start in range(0, len(probing), 256):
            part = probing[start: start + 256]
            likely = fitted.estimates(units[part], cell, codes) + error >= threshold - 1e-9
            q, m = np.nonzero(likely)
            exact = np.concatenate([np.einsum("ij,ij->i", units[part[q[i:i + 65536]]], units[members[m[i:i + 65536]]])
                                    for i in range(0, max(len(q), 1), 65536)])
            close = (exact >= threshold) & (ids[part[q]] != ids[members[m]])
            q, m = q[close], m[close]
            weights[start: start + len(part)] = np.bincount(q, copies[members[m]], len(part))
            alone = ~returns[m, home[start + q]]
            unreturned += np.bincount(m[alone], copies[part[q[alone]]], len(members)).astype(np.int64)
            links.append(np.stack((part[q], members[m])))
        pairs = np.concatenate(links, axis=1) if links else np.zeros((2, 0), int)
        # Rows stand for links here: a chain to the smallest joined row links the same vectors with fewer pairs.
        low = _joined(len(ids), *pairs)
        other = np.concatenate((ids[low[probing]], ids[low[members]]))
        return pa.Table.from_arrays(
            [pa.array(np.concatenate((ids[probing], ids[members]))), pa.array(other),
             pa.array(np.concatenate((weights, unreturned)))], ["id", "other", "links"])

    return compare


def link_embeddings(vectors: DataFrame, threshold: float = 0.9, probes: int | None = None) -> DataFrame:
    """Per row of ``vectors(vec_id, embedding)``: ``n_links``, ``component_id`` and ``kept``.

    Two vectors link when their cosine in double precision is at least
    ``threshold``; ``component_id`` is the smallest id reachable over links, and
    ``kept`` marks the row that bears it.  Every pair found is exact; pairs whose
    cells are far apart can be missed.  Each vector is compared with ``probes``
    cells, by default more of them the more cells there are, and a pair that either
    finds counts for both.  Equal vectors are compared once and
    counted as often as they occur, so repeated rows link with each other.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, nor do rows without an id; vectors of different dimension
    are not compared.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    marks = [F.when(usable, F.xxhash64("embedding")).alias("mark1"), F.when(usable, F.hash("embedding")).alias("mark2")]
    marked = rows.select("*", *marks)
    distinct = stored(marked.where("mark1 is not null").groupBy("mark1", "mark2")
                      .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.min("embedding").alias("embedding")), "vectors")

    found = []
    for dim, n in sorted(distinct.groupBy(F.size("embedding")).count().collect()):
        same = distinct.where(F.size("embedding") == dim)
        sample = same.orderBy(F.xxhash64("mark1")).limit(SAMPLE).select("embedding").toArrow()["embedding"].combine_chunks()
        cells = min(MOST_CELLS, max(1, round(n ** 0.5)))
        index = spark.sparkContext.broadcast(fit_index(_units(sample), cells))
        found.append(_links_of(same, index, threshold, probes or _probes(cells)))
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionByName(more)
    links = stored(links, "links")
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    classes = connected_components(links.select(F.col("id").alias("u"), F.col("other").alias("v")))
    heads = distinct.select("mark1", "mark2", "id", "copies").join(counts, "id", "left") \
        .join(classes, F.col("id") == F.col("node"), "left") \
        .select("mark1", "mark2", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n"), F.coalesce("component", "id").alias("low"))
    component = F.coalesce("low", "vec_id")
    return marked.drop("embedding").join(heads, ["mark1", "mark2"], "left") \
        .select("vec_id", F.coalesce("n", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))


def _links_of(vectors: DataFrame, index, threshold: float, probes: int) -> DataFrame:
    """``(id, other, links)`` among distinct vectors of one dimension."""

    def place(batches):
        for batch in batches:
            if len(batch):
                near = _nearest(_units(batch.column(2)), index.value.centers, probes)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(near.tolist(), pa.list_(pa.int32()))],
                                                 [*batch.schema.names, "cells"])

    kind = vectors.schema["embedding"].dataType.simpleString()
    placed = stored(vectors.select("id", "copies", "embedding")
                    .mapInArrow(place, f"id long, copies long, embedding {kind}, cells array<int>"), "placed")
    # One row per cell, of which there are at most MOST_CELLS.
    sizes = placed.groupBy(F.get("cells", F.lit(0)).alias("cell")).agg(F.count("*").alias("members")) \
        .join(placed.select(F.explode("cells").alias("cell")).groupBy("cell").agg(F.count("*").alias("probing")), "cell")
    blocks = F.broadcast(sizes.select("cell", F.ceil(F.col("members") / BLOCK).alias("m"), F.ceil(F.col("probing") / BLOCK).alias("p")))
    chance = F.xxhash64("id")
    members = placed.select("id", "copies", "embedding", "cells", F.get("cells", F.lit(0)).alias("cell")).join(blocks, "cell") \
        .select("*", F.lit(True).alias("member"), F.col("cells").alias("near"), F.pmod(chance, "m").alias("mine"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("p") - 1)).alias("theirs"))
    probing = placed.select("id", "copies", "embedding", F.slice("cells", 1, 1).alias("near"), F.explode("cells").alias("cell")).join(blocks, "cell") \
        .select("*", F.lit(False).alias("member"), F.pmod(chance, "p").alias("theirs"),
                F.explode(F.sequence(F.lit(0).cast("long"), F.col("m") - 1)).alias("mine"))
    columns = ["id", "copies", "embedding", "near", "cell", "member", "mine", "theirs"]
    both = members.select(columns).unionByName(probing.select(columns))
    return both.groupBy("mine", "cell", "theirs").applyInArrow(_compare(index, threshold), "id long, other long, links long") \
        .where("id != other or links > 0")
