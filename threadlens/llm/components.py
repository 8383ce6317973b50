"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.llm.storage import stored


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    """Link the larger neighbours of every node to its smallest neighbour (or itself)."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
    return both.where("v > u").join(low, F.col("u") == F.col("node")) \
        .select(F.col("v").alias("u"), F.least("node", "low").alias("v")).distinct()


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of these."""
    low = edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("low"))
    moved = edges.join(low, F.col("u") == F.col("node")).select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(low.select(F.col("node").alias("u"), F.col("low").alias("v"))).where("u != v").distinct()


def _mark(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(u, v)``: the smallest node it reaches.

    Links count in both directions; loops and nulls are ignored, and a node
    without a link to another does not appear.  Minimums are aggregated and
    joined back, so a node with very many neighbours is never gathered into
    one row or task.  The contraction stops when a round changes nothing:
    every node then points at its component.
    """
    ordered = links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    edges = stored(ordered, "links")
    mark, last = _mark(edges), None
    while mark != last:
        edges = stored(_smaller_to_smallest(_larger_to_smallest(edges)), "links")
        last, mark = mark, _mark(edges)
    pointing = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return pointing.unionByName(pointing.select(F.col("component").alias("node"), "component").distinct())
