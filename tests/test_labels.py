"""Hand-label consensus, evaluation metrics and the trained classifier."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from threadlens.operators.labels import evaluate, label_consensus
from threadlens.plans import labels as label_jobs


def test_consensus_edge_cases(spark):
    # made-up annotations for the test
    t = datetime(2024, 1, 1)
    rows = [
        (1, "a", "post", "x", " Positive ", t), (2, "a", "post", "y", "positive", t), (3, "a", "post", "z", "neutral", t),
        (4, "b", "post", "x", "negative", t), (5, "b", "post", "y", "neutral", t),
        (6, "c", "comment", "x", None, t), (7, "c", "comment", "y", "great", t),
        (8, "d", "comment", "x", "NEGATIVE\t", t), (8, "d", "comment", "x", "NEGATIVE\t", t),
    ]
    df = spark.createDataFrame(rows, "label_id long, item_id string, item_kind string, annotator string, "
                                     "label string, labelled_at timestamp")
    got = {r.item_id: (r.votes, r.consensus, r.agreement) for r in label_consensus(df).collect()}
    assert got["a"] == (3, "positive", pytest.approx(2 / 3))
    assert got["b"] == (2, None, 0.5)
    assert got["c"] == (0, None, None)
    assert got["d"] == (1, "negative", 1.0)


def test_evaluate_matches_brute_force(spark):
    rows = [("m", "g1", "positive", "positive"), ("m", "g1", "negative", "positive"),
            ("m", "g1", "neutral", "neutral"), ("m", "g2", "negative", "negative"),
            ("m", "g2", "positive", "neutral")]
    df = spark.createDataFrame(rows, "model string, grp string, predicted string, actual string")
    got = {r.grp: (r.items, r.accuracy, r.macro_f1) for r in evaluate(df).collect()}

    def brute(sub):
        acc = sum(p == a for p, a in sub) / len(sub)
        f1s = []
        for lab in ("positive", "negative", "neutral"):
            tp = sum(p == lab and a == lab for p, a in sub)
            fp = sum(p == lab and a != lab for p, a in sub)
            fn = sum(p != lab and a == lab for p, a in sub)
            if 2 * tp + fp + fn:
                f1s.append(2 * tp / (2 * tp + fp + fn))
        return len(sub), acc, sum(f1s) / len(f1s)

    for grp in ("g1", "g2", "ALL"):
        sub = [(p, a) for _, g, p, a in rows if grp in (g, "ALL")]
        assert got[grp] == pytest.approx(brute(sub))


def test_classifier_beats_majority_on_held_out_items(spark, data_root):
    d = f"{data_root}/sf0.1"
    pred = label_jobs.train_sentiment_classifier(spark, d)
    consensus = label_jobs.label_consensus(spark, d)
    test = pred.where(F.col("split") == "test").join(consensus, "item_id")
    n_all, n_test = pred.count(), test.count()
    assert 0.15 <= n_test / n_all <= 0.25
    accuracy = test.agg(F.avg((F.col("predicted") == F.col("consensus")).cast("double"))).first()[0]
    majority = max(r[1] for r in test.groupBy("consensus").count().collect()) / n_test
    assert accuracy >= 0.55 and accuracy >= majority + 0.1
