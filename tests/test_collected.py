"""Analysis of collected snapshots, and sentiment that is completed but never worked out twice."""

import pytest
from pyspark.sql import functions as F
from threadlens.operators.sentiment import SENTIMENT_COLUMNS, backfill_sentiment, score_posts
from threadlens.operators.words import load_word_lists
from threadlens.plans import sentiment
from threadlens.plans.inputs import Inputs
from threadlens.plans.labels import labelled_inputs, lexicon_predictions
from threadlens.sources.tables import read_table


@pytest.fixture(scope="module")
def lexicon(spark, sf0001):
    return lambda most: load_word_lists(lexicon=read_table(spark, sf0001, "lexicon"), modifiers=read_table(spark, sf0001, "modifiers"),
                                        max_entries=most)


@pytest.mark.parametrize("most", [100_000, 5])  # embedded and joined word lists
def test_only_posts_that_lack_a_value_are_scored(spark, lexicon, most):
    old = (0.5, 0.1, 0.2, 0.7, "positive")
    rows = [("whole", "never read", *old), ("none", "great bad day", *[None] * 5), ("part", "great great day", 0.5, 0.1, None, 0.7, "neutral"),
            ("empty", " ", None, 0.0, 0.0, 0.0, "neutral")]
    posts = spark.createDataFrame(rows, "id string, full_clean_text string, sentiment_compound double, sentiment_pos double, "
                                        "sentiment_neg double, sentiment_neu double, sentiment_category string")
    guarded = posts
    if most > 5:  # reading the text of a complete post fails; joined lists read all texts, but look up words of the others only
        guarded = posts.withColumn("full_clean_text", F.when(F.col("id") == "whole", F.raise_error(F.lit("scored again")).cast("string"))
                                   .otherwise(F.col("full_clean_text")))
    done = backfill_sentiment(guarded, lexicon(most)).select("id", *SENTIMENT_COLUMNS)
    got = {r.id: tuple(r)[1:] for r in done.collect()}
    fresh = {r.id: tuple(r)[1:] for r in score_posts(posts.select("id", "full_clean_text"), lexicon(most)).select("id", *SENTIMENT_COLUMNS).collect()}
    assert got == {**fresh, "whole": old}


def test_only_labelled_items_are_scored(spark, data_root):
    d = f"{data_root}/odd"
    items = read_table(spark, d, "hand_labels").select(F.col("item_id").alias("id"), F.lit(True).alias("labelled")).distinct()
    guarded = {}
    for name, column in (("post_snapshots", "selftext"), ("comment_snapshots", "body")):
        df = read_table(spark, d, name).join(items, "id", "left")
        text = F.when(F.col("labelled").isNull(), F.raise_error(F.lit("scored for nothing")).cast("string")).otherwise(F.col(column))
        guarded[name] = df.withColumn(column, text).drop("labelled")
    labelled, _ = labelled_inputs(Inputs(spark, d, guarded))
    assert len(lexicon_predictions(labelled).select("predicted").collect()) > 20
