"""Hand labels: consensus per item and evaluation of predicted labels.

Annotators label posts and comments; labels vary in case and surrounding
white space and may be NULL or repeated (same ``label_id``).  Consensus is
a majority vote; evaluation compares predictions with it per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import WHITESPACE

LABELS = ("positive", "negative", "neutral")


def normalized_label(c: Column | str) -> Column:
    """Trimmed, lower-cased label if it is one of ``LABELS``, else NULL."""
    x = F.col(c) if isinstance(c, str) else c
    t = F.lower(F.regexp_replace(x, f"^[{WHITESPACE}]+|[{WHITESPACE}]+$", ""))
    return F.when(t.isin(list(LABELS)), t)


def label_consensus(hand_labels: DataFrame) -> DataFrame:
    """Per item: valid votes, the majority label (NULL on a tie) and agreement.

    Repeated rows (same ``label_id``) count once.  Each item has at most three
    distinct valid labels, so the per-item vote list is bounded.
    """
    votes = hand_labels.dropDuplicates(["label_id"]).withColumn("_label", normalized_label("label"))
    per_label = votes.groupBy("item_id", "_label").agg(F.count(F.lit(1)).alias("_n"))
    per_item = per_label.groupBy("item_id").agg(
        F.sum(F.when(F.col("_label").isNotNull(), F.col("_n")).otherwise(F.lit(0))).alias("votes"),
        F.sort_array(F.collect_list(F.when(F.col("_label").isNotNull(), F.struct("_n", "_label"))), asc=False)
        .alias("_ranked"),
    )
    top, second = F.get(F.col("_ranked"), 0), F.get(F.col("_ranked"), 1)
    clear = top.isNotNull() & (second.isNull() | (top["_n"] > second["_n"]))
    return per_item.select(
        "item_id",
        F.col("votes").cast("bigint").alias("votes"),
        F.when(clear, top["_label"]).alias("consensus"),
        F.when(F.col("votes") > 0, top["_n"] / F.col("votes")).alias("agreement"),
    )


def evaluate(predictions: DataFrame, labels=LABELS, overall: str = "ALL") -> DataFrame:
    """Per ``(model, grp)`` and overall: items, accuracy and macro F1.

    ``predictions`` has ``model, grp, predicted, actual``.  Each row also
    counts towards group ``overall``.  Macro F1 averages ``2TP / (2TP + FP +
    FN)`` over labels whose denominator is not 0.
    """
    rows = predictions.withColumn("grp", F.explode(F.array(F.col("grp"), F.lit(overall))))
    pred, act = F.col("predicted"), F.col("actual")
    aggs = [F.count(F.lit(1)).alias("items"), F.count_if(pred == act).alias("_hits")]
    for lab in labels:
        aggs += [
            F.count_if((pred == lab) & (act == lab)).alias(f"_tp_{lab}"),
            F.count_if((pred == lab) & (act != lab)).alias(f"_fp_{lab}"),
            F.count_if((pred != lab) & (act == lab)).alias(f"_fn_{lab}"),
        ]
    counts = rows.groupBy("model", "grp").agg(*aggs)
    f1s = []
    for lab in labels:
        tp, fp, fn = (F.col(f"_{k}_{lab}") for k in ("tp", "fp", "fn"))
        denom = F.lit(2) * tp + fp + fn
        f1s.append(F.when(denom > 0, F.lit(2.0) * tp / denom))
    defined = F.filter(F.array(*f1s), lambda x: x.isNotNull())
    macro = F.try_divide(F.aggregate(defined, F.lit(0.0), lambda a, x: a + x), F.size(defined).cast("double"))
    return counts.select(
        "model", "grp", "items",
        (F.col("_hits") / F.col("items")).alias("accuracy"),
        macro.alias("macro_f1"),
    )
