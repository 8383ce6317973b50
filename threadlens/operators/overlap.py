"""Communities that share authors.

An author of few communities adds its pairs within the row.  Authors active in very
many places would add a row for each pair of all of these, so they are gathered in
blocks of 64 instead: each community then has one number per block with a bit for
each author, and two communities share as many authors as bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from threadlens.operators.influence import known_author
from threadlens.sources.datasets import stored

MANY = 64  # communities from which an author counts as active in very many


def memberships(*texts: DataFrame) -> DataFrame:
    """Distinct ``(author, community)`` of posts and comments by known authors; communities in lower case."""
    rows = [df.where(known_author("author")).select("author", F.lower("subreddit").alias("community")) for df in texts]
    both = rows[0]
    for more in rows[1:]:
        both = both.unionByName(more)
    return both.where("community is not null").distinct()


def community_overlap(members: DataFrame, many: int = MANY) -> DataFrame:
    """For each two communities that share authors: how many, of how many each, and their Jaccard similarity.

    ``members`` holds distinct ``(author, community)``.  ``community_a`` comes before
    ``community_b`` in code-point order.
    """
    members = stored(members, "members")
    sizes = stored(members.groupBy("community").agg(F.count("*").alias("authors")), "community-sizes")
    active = members.groupBy("author").agg(F.count("*").alias("places"))
    few, lots = active.where(F.col("places") < many), stored(active.where(F.col("places") >= many).select("author"), "active-authors")

    lists = members.join(few, "author").groupBy("author").agg(F.array_sort(F.collect_list("community")).alias("all"))  # below ``many`` each
    light = lists.select("all", F.posexplode("all").alias("at", "community_a")) \
        .select("community_a", F.explode(F.slice("all", F.col("at") + 2, many)).alias("community_b")) \
        .groupBy("community_a", "community_b").agg(F.count("*").alias("shared"))

    groups = max(1, lots.count() // 64)
    group = F.pmod(F.xxhash64("author"), F.lit(groups))
    number = F.row_number().over(Window.partitionBy("group").orderBy("author")) - 1
    bits = lots.withColumn("group", group).select("author", "group", F.floor(number / 64).alias("block"), (number % 64).alias("bit"))
    masks = stored(members.join(bits, "author").groupBy("group", "block", "community")
                   .agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("mask")), "masks")
    other = masks.select("group", "block", F.col("community").alias("community_b"), F.col("mask").alias("other"))
    heavy = masks.withColumnRenamed("community", "community_a").join(other, ["group", "block"]).where("community_a < community_b") \
        .groupBy("community_a", "community_b").agg(F.sum(F.bit_count(F.col("mask").bitwiseAND(F.col("other")))).cast("long").alias("shared"))

    shared = light.unionByName(heavy).groupBy("community_a", "community_b").agg(F.sum("shared").alias("shared_authors")).where("shared_authors > 0")
    of = lambda side: sizes.select(F.col("community").alias(f"community_{side}"), F.col("authors").alias(f"authors_{side}"))
    together = F.col("authors_a") + F.col("authors_b") - F.col("shared_authors")
    return shared.join(of("a"), "community_a").join(of("b"), "community_b") \
        .select("community_a", "community_b", "shared_authors", "authors_a", "authors_b", (F.col("shared_authors") / together).alias("jaccard"))
