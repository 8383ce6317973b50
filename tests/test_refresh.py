"""Datasets kept current batch by batch, also after a stop in between."""

import pytest
from pyspark.sql import functions as F

from threadlens.plans.inputs import Inputs
from threadlens.plans.refresh import CurrentAnalysis


def test_a_stopped_batch_is_finished_by_giving_it_again(spark, sf0001, tmp_path, monkeypatch):
    inp = Inputs(spark, sf0001)
    early = inp.posts.drop("created_datetime").where("created_utc between 1711324800 and 1711497600").orderBy("id").limit(5)
    late = early.withColumns({"listing": F.lit("a"), "created_utc": F.col("created_utc") + 864000})
    current = CurrentAnalysis(inp, str(tmp_path / "current"))
    current.refresh("early", early)
    before = current.daily("subreddit").agg(F.sum("post_count")).first()[0]
    with monkeypatch.context() as patch:
        patch.setattr(CurrentAnalysis, "_count_days", lambda self, name: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            current.refresh("late", late)
    current.refresh("late", late)
    # The late batch moves every post to another day; none is left on, or counted twice for, its old one.
    days = current.daily("subreddit").groupBy("date").agg(F.sum("post_count").alias("n")).collect()
    assert sum(r.n for r in days) == before > 0
    assert min(r.date for r in days).isoformat() >= "2024-04-03"
