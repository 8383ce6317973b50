"""Physical plans stay in the JVM, push filters into scans and limit ranks early."""

import pytest

from threadlens.plans import activity, metrics, ranking, sentiment, text

JOBS = {
    "score_post_sentiment": sentiment.score_post_sentiment,
    "score_comment_sentiment": sentiment.score_comment_sentiment,
    "preprocess_comments": text.preprocess_comments,
    "post_keywords": text.post_keywords,
    "daily_activity_by_category": activity.daily_activity_by_category,
    "community_daily_activity": metrics.community_daily_activity,
    "top_comments": ranking.top_comments,
}


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(spark, sf0001, name):
    plan = _plan(JOBS[name](spark, sf0001))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_time_filter_reaches_the_scan_and_columns_are_pruned(spark, sf0001):
    plan = _plan(activity.hourly_volume(spark, sf0001))
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line and "created_utc" in line)
    assert "isnotnull(created_utc" in scan
    assert "selftext" not in scan and "title" not in scan


def test_rank_filters_use_partial_group_limits(spark, sf0001):
    plan = _plan(ranking.top_comments(spark, sf0001))
    assert "WindowGroupLimit" in plan and "Partial" in plan
