"""Aggregates over scored posts and comments against brute-force pandas versions.

Sentiment scores and tokens come from the library (checked separately against
Python models); these tests check the grouping, ratios and windows on the odd
tables, which hold NULLs, repeated rows and repeated keys.
"""

import math

import numpy as np
import pandas as pd
import pytest

from threadlens.plans import metrics, sentiment


def _rows(df, cols):
    out = []
    for r in df[cols].itertuples(index=False):
        out.append(tuple(None if (isinstance(v, float) and math.isnan(v)) else v for v in r))
    return sorted(out, key=lambda t: tuple(str(x) for x in t if not isinstance(x, float)))


def _close(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and a == pytest.approx(b, rel=1e-9, abs=1e-9)
    return a == b


def _spark_rows(sdf, cols):
    return _rows(sdf.toPandas(), cols)


def _assert_same(actual, expected):
    assert len(actual) == len(expected)
    for x, y in zip(actual, expected):
        assert all((u is None and v is None) or _close(u, v) for u, v in zip(x, y)), (x, y)


def test_comment_response_time(spark, data_root):
    from threadlens.operators.prepare import dedup_comments, dedup_posts
    from threadlens.sources.tables import read_table

    d = f"{data_root}/odd"
    posts = dedup_posts(read_table(spark, d, "post_snapshots")).toPandas()
    comments = dedup_comments(read_table(spark, d, "comment_snapshots")).toPandas()
    j = comments.merge(posts[["id", "subreddit", "created_utc"]], left_on="post_id", right_on="id",
                       suffixes=("", "_post"))
    j["delay"] = j["created_utc"] - j["created_utc_post"]
    got = {r.subreddit: r for r in metrics.comment_response_time(spark, d).collect()}
    assert set(got) == set(j["subreddit_post"])
    for sub, g in j.groupby("subreddit_post"):
        r = got[sub]
        assert r.comments == len(g) and r.early_comments == int((g["delay"] < 0).sum())
        ok = np.sort(g.loc[g["delay"] >= 0, "delay"].to_numpy())
        for q, v in ((0.5, r.median_seconds), (0.9, r.p90_seconds)):
            if len(ok) == 0:
                assert v is None
                continue
            target = math.ceil(q * len(ok))
            ranks = [i + 1 for i, x in enumerate(ok) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.001 * len(ok))
