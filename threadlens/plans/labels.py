"""Jobs over hand labels: consensus, evaluation and a trained classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text, combine_text
from threadlens.operators import classifier, labels
from threadlens.plans.inputs import Inputs
from threadlens.plans.reference_views import SCORED_WITH
from threadlens.sources.datasets import stored


def label_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hand-labelled item: valid votes, majority label and agreement share."""
    return labels.label_consensus(Inputs(spark, data_dir).table("hand_labels"))


def labelled_inputs(inp: Inputs) -> tuple[Inputs, DataFrame]:
    """Inputs whose snapshots hold only items with a consensus label, and those labels.

    Texts are cleaned and scored for labelled items alone, which are few among all.
    """
    consensus = stored(labels.label_consensus(inp.table("hand_labels")).where(F.col("consensus").isNotNull()), "consensus")
    items = consensus.select(F.col("item_id").alias("id"))
    only = {name: inp.table(name).join(items, "id", "left_semi") for name in ("post_snapshots", "comment_snapshots")}
    return Inputs(inp.spark, inp.data_dir, only), consensus


def lexicon_predictions(inp: Inputs) -> DataFrame:
    """``(item_id, kind, subreddit, text, predicted)`` of every post, and of comments with a text."""
    posts = inp.scored_posts(categorized=False).select(
        F.col("id").alias("item_id"), F.lit("post").alias("kind"), "subreddit", F.col("full_clean_text").alias("text"),
        F.col("sentiment_category").alias("predicted"))
    comments = inp.scored_comments().where(F.col("sentiment_category").isNotNull()).select(
        F.col("id").alias("item_id"), F.lit("comment").alias("kind"), "subreddit", F.col("clean_body").alias("text"),
        F.col("sentiment_category").alias("predicted"))
    return posts.unionByName(comments)


def evaluate_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of lexicon labels against consensus, per community and overall."""
    inp, consensus = labelled_inputs(Inputs(spark, data_dir))
    joined = lexicon_predictions(inp).join(consensus, "item_id", "inner")
    return labels.evaluate(joined.select(
        F.lit("lexicon").alias("model"), F.col("subreddit").alias("grp"), "predicted",
        F.col("consensus").alias("actual"),
    ))


def compare_sentiment_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy and macro F1 of the lexicon and of a learned classifier on the same items, per community and overall.

    Each item's learned label comes from a classifier trained without it.  Both
    labels of every item are stored.
    """
    inp, consensus = labelled_inputs(Inputs(spark, data_dir))
    items = stored(lexicon_predictions(inp).join(consensus, "item_id").select(
        "item_id", "kind", "subreddit", "text", F.col("predicted").alias("lexicon"), F.col("consensus").alias("label")), "labelled-items")
    judged = stored(classifier.cross_predict(items).drop("text").withColumnRenamed("predicted", "learned"), "labels-of-both-models")
    both = F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("predicted")) for m in ("lexicon", "learned")]))
    return labels.evaluate(judged.select(both.alias("m"), "subreddit", "label").select(
        "m.model", F.col("subreddit").alias("grp"), "m.predicted", F.col("label").alias("actual")))


def labelled_texts(inp: Inputs) -> DataFrame:
    """``item_id, text, label`` for items with a consensus label and known text."""
    inp, consensus = labelled_inputs(inp)
    posts = inp.posts.select(F.col("id").alias("item_id"), combine_text("title", "selftext").alias("text"))
    comments = inp.comments.select(F.col("id").alias("item_id"), clean_text("body").alias("text"))
    return posts.unionByName(comments).join(consensus, "item_id", "inner").select(
        "item_id", "text", F.col("consensus").alias("label"))


def train_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a text classifier on consensus labels; predict train and held-out items."""
    return classifier.train_and_predict(stored(labelled_texts(Inputs(spark, data_dir)), "labelled-texts"))


# DuckDB reference SQL for label consensus, over the input tables as views.
LABEL_CONSENSUS_SQL = r"""
WITH v AS (
  SELECT * FROM hand_labels QUALIFY row_number() OVER (PARTITION BY label_id) = 1
), n AS (
  SELECT item_id, lower(regexp_replace(label, '^[\t-\r\x1c-\x20\x85\p{Z}]+|[\t-\r\x1c-\x20\x85\p{Z}]+$', '', 'g'))
         AS lab FROM v
), c AS (
  SELECT item_id, lab, count(*) AS k FROM n WHERE lab IN ('positive', 'negative', 'neutral') GROUP BY ALL
), r AS (
  SELECT item_id, lab, k, row_number() OVER (PARTITION BY item_id ORDER BY k DESC, lab) AS rn,
         count(*) OVER (PARTITION BY item_id, k) AS ties, sum(k) OVER (PARTITION BY item_id) AS votes
  FROM c
)
SELECT i.item_id, CAST(coalesce(t.votes, 0) AS BIGINT) AS votes,
       CASE WHEN t.ties = 1 THEN t.lab END AS consensus, t.k / t.votes AS agreement
FROM (SELECT DISTINCT item_id FROM hand_labels) i LEFT JOIN (SELECT * FROM r WHERE rn = 1) t USING (item_id)
"""

EVALUATE_SENTIMENT_SQL = SCORED_WITH + ", consensus AS (\n" + LABEL_CONSENSUS_SQL.strip().replace(
    "WITH v AS", "WITH v AS", 1) + "\n)" + """
, predictions AS (
  SELECT id AS item_id, subreddit, sentiment_category AS predicted FROM scored_posts
  UNION ALL
  SELECT id, subreddit, sentiment_category FROM scored_comments WHERE sentiment_category IS NOT NULL
), rows AS (
  SELECT p.subreddit AS grp, p.predicted, c.consensus AS actual
  FROM predictions p JOIN consensus c ON p.item_id = c.item_id WHERE c.consensus IS NOT NULL
  UNION ALL
  SELECT 'ALL', p.predicted, c.consensus
  FROM predictions p JOIN consensus c ON p.item_id = c.item_id WHERE c.consensus IS NOT NULL
), per_label AS (
  SELECT grp, lab,
         count(*) FILTER (WHERE predicted = lab AND actual = lab) AS tp,
         count(*) FILTER (WHERE predicted = lab AND actual <> lab) AS fp,
         count(*) FILTER (WHERE predicted <> lab AND actual = lab) AS fn
  FROM rows, (VALUES ('positive'), ('negative'), ('neutral')) l(lab) GROUP BY grp, lab
)
SELECT 'lexicon' AS model, r.grp, r.items, r.accuracy, f.macro_f1 FROM (
  SELECT grp, count(*) AS items, avg(CASE WHEN predicted = actual THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM rows GROUP BY grp) r
JOIN (
  SELECT grp, avg(2.0 * tp / (2 * tp + fp + fn)) FILTER (WHERE 2 * tp + fp + fn > 0) AS macro_f1
  FROM per_label GROUP BY grp) f ON r.grp = f.grp
"""
