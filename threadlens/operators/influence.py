"""Influence of authors: who draws discussion, above all from authors who draw much themselves.

A comment links its author to the author of the post.  Influence is the share of
time that a reader spends at an author who follows such links at random and, once
in a while or where there is none, starts anew anywhere (PageRank).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from threadlens.sources.datasets import stored

FOLLOW = 0.85  # chance to follow a link rather than to start anew
CLOSE_ENOUGH = 5e-4  # largest relative change of any value in the last pass
DELETED = "[deleted]"


def known_author(column: str):
    """True where an author has a name."""
    return F.col(column).isNotNull() & (F.col(column) != DELETED)


def reply_links(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """``(source, target, links)``: how often authors commented on posts of others."""
    to = posts.where(known_author("author")).select(F.col("id").alias("post_id"), F.col("author").alias("target"))
    return comments.where(known_author("author")).select("post_id", F.col("author").alias("source")) \
        .join(to, "post_id").where("source != target").groupBy("source", "target").agg(F.count("*").alias("links"))


def author_influence(links: DataFrame) -> DataFrame:
    """``(author, comments_drawn, influence)`` for every author of ``links(source, target, links)``.

    Influence sums to 1.  All starts anew give every author the same share, so
    values are worked out relative to it and scaled once at the end.  Authors who
    draw no comments keep that share; only links among the others take part in the
    passes, each of which is stored.
    """
    links = stored(links, "links")
    sent = links.groupBy("source").agg(F.sum("links").alias("sent"))
    shares = links.join(sent, "source").select("source", "target", "links", (F.col("links") / F.col("sent")).alias("share"))
    drawn = stored(links.groupBy(F.col("target").alias("author")).agg(F.sum("links").alias("comments_drawn")), "drawn")
    placed = shares.join(drawn.select(F.col("author").alias("source"), F.lit(True).alias("draws")), "source", "left")
    inner = stored(placed.where("draws").select("source", "target", "share"), "inner-links")
    fixed = placed.where("draws is null").groupBy(F.col("target").alias("author")).agg(F.sum("share").alias("fixed"))
    start = 1 + FOLLOW * F.coalesce("fixed", F.lit(0.0))
    ranks = stored(drawn.join(fixed, "author", "left").select("author", "comments_drawn", start.alias("start"), start.alias("rank")), "ranks")
    change = 1.0
    while change > CLOSE_ENOUGH:
        passed = inner.join(ranks.select(F.col("author").alias("source"), "rank"), "source") \
            .groupBy(F.col("target").alias("author")).agg(F.sum(F.col("rank") * F.col("share")).alias("passed"))
        rank = F.col("start") + FOLLOW * F.coalesce("passed", F.lit(0.0))
        moved = stored(ranks.join(passed, "author", "left").select("author", "comments_drawn", "start", rank.alias("rank"),
                                                                   (F.abs(rank - F.col("rank")) / rank).alias("change")), "ranks")
        change = moved.agg(F.max("change")).first()[0] or 0.0
        ranks = moved.drop("change")
    silent = sent.select(F.col("source").alias("author")).join(ranks, "author", "left_anti")
    authors = ranks.select("author", "comments_drawn", "rank").unionByName(
        silent.select("author", F.lit(0).cast("long").alias("comments_drawn"), F.lit(1.0).alias("rank")))
    total = authors.agg(F.sum("rank")).first()[0] or 1.0
    return authors.select("author", "comments_drawn", (F.col("rank") / total).alias("influence"))
