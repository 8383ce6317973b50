"""Approximate statistics with stated error bounds.

* Distinct commenters use HyperLogLog++ (``approx_count_distinct``) at 1%
  relative standard deviation; sketches merge map-side, so a hot community
  costs one sketch per task.
* Score quantiles use the Greenwald-Khanna sketch of ``percentile_approx``
  with rank error 1/10,000 of the group size, always returning a value
  that occurs in the group.
* Frequent terms are counted exactly with a partial aggregate on
  ``(community, term)``: the map-side combine keeps the shuffle to one row
  per distinct pair and task, which is cheaper than a sketch here, and an
  exact count is within any error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.time import usable_epoch, utc_date
from threadlens.operators import words
from threadlens.operators.ranking import top_k
from threadlens.plans.inputs import Inputs

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct commenters per UTC day and stored community."""
    rows = Inputs(spark, data_dir).table("comment_snapshots").where(usable_epoch("created_utc"))
    return rows.groupBy(utc_date("created_utc").alias("date"), "subreddit").agg(
        F.approx_count_distinct("author", DISTINCT_RSD).cast("double").alias("authors_estimate")
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile comment score per community."""
    comments = Inputs(spark, data_dir).comments.where(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = comments.groupBy("subreddit").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select(
        "subreddit", "n",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def approx_top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty most frequent processed comment words per stored community."""
    inp = Inputs(spark, data_dir)
    prepared = words.preprocess_comments(inp.comments, inp.token_lists)
    terms = prepared.select("subreddit", F.explode("processed_tokens").alias("term"))
    counts = terms.groupBy("subreddit", "term").agg(F.count(F.lit(1)).cast("double").alias("count_estimate"))
    ranked = top_k(counts, ["subreddit"], [F.col("count_estimate").desc(), F.col("term").asc()], k)
    return ranked.select("subreddit", "term", "count_estimate", F.col("rank").cast("int").alias("rank"))
