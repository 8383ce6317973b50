"""Source mixing with weights that change over training.

A source's weight runs linearly from a start to an end value.  Its integral fixes
how many words the source gives, and its inverse the point in training at which
each document is due.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadlens.llm.storage import stored

SLICES = 1024  # parts of a source that are summed on their own
WORDS = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3, 1, 2)


def default_schedules(sources: DataFrame) -> DataFrame:
    """Weights 3, 1, 2 in turn by source name, null last, as ``start`` and ``end`` with that mean.

    Odd sources fade from one and a half times their weight to half of it; even ones grow.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (rank % len(WEIGHTS) + 1).cast("int"))
    fades = rank % 2 == 0
    return sources.select("source", F.when(fades, weight * 1.5).otherwise(weight * 0.5).alias("start"),
                          F.when(fades, weight * 0.5).otherwise(weight * 1.5).alias("end"))


def source_targets(sizes: DataFrame, schedules: DataFrame, share: float, most: float) -> DataFrame:
    """Words to take from each source: ``share`` of all words by weight, at most ``most`` times a source's size.

    What a source cannot give is shared among the others by weight.  Sources are
    sorted by the level at which they are exhausted; the level that uses up the
    budget follows from running sums.  There is one row per source.
    """
    known = sizes.join(schedules.withColumnRenamed("source", "__source"), F.col("source").eqNullSafe(F.col("__source"))) \
        .drop("__source").withColumn("weight", (F.col("start") + F.col("end")) / 2) \
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    leveled = known.withColumn("level", level)
    final = F.max(F.when(F.col("limit") > F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return leveled.withColumn("target", F.least("limit", F.coalesce(final * F.col("weight"), "limit"))) \
        .select("source", "source_size", "start", "end", "target")


def _due(part: Column) -> Column:
    """Point in training at which a source's weight integral reaches ``part`` of its whole."""
    demand = (F.col("start") + F.col("end")) * part
    return demand / (F.col("start") + F.sqrt(F.col("start") ** 2 + (F.col("end") - F.col("start")) * demand))


def mix_sources(docs: DataFrame, schedules: DataFrame | None = None, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Per row of ``docs(doc_id, text, source)``: ``size``, ``source_size``, ``target``, ``taken`` and ``positions``.

    ``schedules(source, start, end)`` gives the weights, positive at both ends.  Each document is
    taken as often as its source's target has full passes over the source; a last
    partial pass takes documents in a fixed random order up to the target.  Long
    documents come first in that order, so that the cut falls between short ones.
    ``positions`` holds a point from 0 to 1 for each time the document is taken.
    Rows come in the order of their first position, those not taken last.

    A null or empty text has size 0 and takes nothing, though it keeps its passes'
    positions; a null source is a source of its own.  Repeated rows are counted
    each.  Other columns are ignored.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORDS)), F.lit(0)).cast("long").alias("size"))
    sized = stored(sized, "sizes")
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(sizes, schedules or default_schedules(sizes), share, most), "targets")

    key = F.xxhash64("doc_id", "size")
    named = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("name")
    placed = sized.join(F.broadcast(targets.withColumnRenamed("source", "__source")),
                        F.col("source").eqNullSafe(F.col("__source"))).drop("__source") \
        .select("*", named, key.alias("key")) \
        .withColumn("slice", F.when(F.col("size") * 200 > F.col("source_size"), -1).otherwise(F.pmod("key", F.lit(SLICES))))
    # Running sums over a source: within each slice, plus what the slices before it hold.
    sums = placed.groupBy("name", "slice").agg(F.sum("size").alias("held"))
    before = Window.partitionBy("name").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("name", "slice", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("name", "slice").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0))).join(offsets, ["name", "slice"])

    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    middle = F.col("offset") + F.col("ahead") + F.col("size") / 2
    counted = summed.withColumn("passes", passes).withColumn("middle", middle) \
        .withColumn("times", F.col("passes") + (F.col("middle") < F.col("target") - F.col("passes") * F.col("source_size")).cast("int"))
    part = lambda i: F.least((i * F.col("source_size") + F.col("middle")) / F.greatest("target", F.lit(1.0)), F.lit(1.0))
    positions = F.when(F.col("times") > 0, F.transform(F.sequence(F.lit(0), F.col("times") - 1), lambda i: _due(part(i)))) \
        .otherwise(F.array().cast("array<double>"))
    return counted.select("doc_id", "size", "source_size", "target", (F.col("times") * F.col("size")).alias("taken"),
                          positions.alias("positions")) \
        .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), F.xxhash64("doc_id"))
