"""A bag-of-words sentiment classifier trained with Spark ML.

Text is split into words, hashed into term frequencies with IDF weights and
fed to multinomial logistic regression.  Training and scoring are
distributed Spark ML stages; the split into train and test depends only on a
hash of the item id, so it is reproducible and independent of the label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TEST_FRACTION = 0.2
SPLIT_BUCKETS = 10_000


def with_split(items: DataFrame, item_col: str = "item_id", test_fraction: float = TEST_FRACTION) -> DataFrame:
    """Add ``split``: ``'test'`` for a hash-chosen ``test_fraction`` of items, else ``'train'``.

    Items are hashed into 10,000 buckets; the per-bucket counts (a bounded
    aggregate) give the bucket threshold whose cumulative count is closest to
    the target, so the test share is exact up to one bucket and independent of
    the labels.
    """
    bucket = F.pmod(F.xxhash64(F.col(item_col)), F.lit(SPLIT_BUCKETS))
    staged = items.withColumn("_bucket", bucket)
    counts = sorted((r[0], r[1]) for r in staged.groupBy("_bucket").count().collect())
    target = test_fraction * sum(n for _, n in counts)
    threshold, running, best_gap = 0, 0, target
    for b, n in counts:
        running += n
        if abs(running - target) < best_gap:
            threshold, best_gap = b + 1, abs(running - target)
    return staged.withColumn(
        "split", F.when(F.col("_bucket") < threshold, F.lit("test")).otherwise(F.lit("train"))
    ).drop("_bucket")


def sentiment_pipeline(num_features: int = 1 << 14, reg: float = 0.2) -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="label", outputCol="label_idx", handleInvalid="keep"),
        RegexTokenizer(inputCol="text", outputCol="words", pattern=" ", minTokenLength=1),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label_idx", family="multinomial",
                           regParam=reg, elasticNetParam=0.0, maxIter=50),
    ])


def train_and_predict(items: DataFrame) -> DataFrame:
    """Fit on the training split of ``items(item_id, text, label)``; predict all.

    Returns ``item_id, split, predicted``.
    """
    staged = with_split(items)
    model = sentiment_pipeline().fit(staged.where(F.col("split") == "train"))
    indexer = model.stages[0]
    scored = model.transform(staged)
    to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    return to_label.transform(scored).select("item_id", "split", "predicted")


def cross_predict(items: DataFrame, folds: int = 5) -> DataFrame:
    """``items(item_id, text, label)`` with ``predicted``, each by a model that saw neither the item nor its label.

    Items are dealt into ``folds`` parts by a hash of ``item_id``; each part is
    predicted by a model trained on the others.  Without others, as with a single
    item, the prediction is ``neutral``.  All columns are kept.
    """
    fold = F.pmod(F.xxhash64("item_id", F.lit("fold")), F.lit(folds))
    parts = []
    for k in range(folds):
        rest, own = items.where(fold != k), items.where(fold == k)
        if rest.isEmpty():
            parts.append(own.withColumn("predicted", F.lit("neutral")))
            continue
        model = sentiment_pipeline().fit(rest.select("text", "label"))
        to_label = IndexToString(inputCol="prediction", outputCol="predicted", labels=model.stages[0].labels)
        parts.append(to_label.transform(model.transform(own)).select(*items.columns, "predicted"))
    return reduce(DataFrame.unionByName, parts)
