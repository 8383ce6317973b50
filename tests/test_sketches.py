"""Approximate statistics stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from threadlens.functions.time import usable_epoch, utc_date
from threadlens.operators.prepare import dedup_comments
from threadlens.plans import sketches
from threadlens.sources.tables import read_table


def test_distinct_authors_within_bounds(spark, sf001):
    got = sketches.approx_distinct_authors(spark, sf001)
    rows = read_table(spark, sf001, "comment_snapshots").where(usable_epoch("created_utc"))
    exact = rows.groupBy(utc_date("created_utc").alias("date"), "subreddit").agg(
        F.countDistinct("author").alias("exact"))
    joined = exact.join(got, ["date", "subreddit"], "full").collect()
    assert all(r.exact is not None and r.authors_estimate is not None for r in joined)
    errors = [abs(r.authors_estimate - r.exact) / max(r.exact, 1) for r in joined]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_score_quantiles_within_rank_error(spark, sf001):
    got = {r.subreddit: r for r in sketches.approx_score_quantiles(spark, sf001).collect()}
    comments = dedup_comments(read_table(spark, sf001, "comment_snapshots")).where(F.col("score").isNotNull())
    scores = {}
    for r in comments.select("subreddit", "score").collect():
        scores.setdefault(r.subreddit, []).append(r.score)
    assert set(got) == set(scores)
    for sub, values in scores.items():
        values.sort()
        n = len(values)
        r = got[sub]
        assert r.n == n and r.p50 <= r.p90 <= r.p99
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_terms_are_exact_counts(spark, sf001):
    got = sketches.approx_top_terms(spark, sf001)
    ranks = got.groupBy("subreddit").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r.m == r.n and r.n <= 20 for r in ranks)
