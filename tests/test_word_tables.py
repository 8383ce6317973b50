"""Word lists too large to embed take the join path; its results equal the embedded path."""

import pytest
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text
from threadlens.operators.sentiment import score_comments, score_posts
from threadlens.operators.wordjoin import WordTables
from threadlens.operators.words import WordLists, load_word_lists, preprocess_comments, preprocess_posts
from threadlens.sources.tables import read_table


@pytest.fixture(scope="module")
def odd_inputs(spark, data_root):
    d = f"{data_root}/odd"
    names = ("stopwords", "nouns", "noun_exceptions", "lexicon", "modifiers")
    tables = {n: read_table(spark, d, n) for n in names}
    comments = read_table(spark, d, "comment_snapshots").dropDuplicates(["id"])
    posts = read_table(spark, d, "post_snapshots").dropDuplicates(["id"])
    return tables, comments, posts


def _lists(tables, max_entries):
    return load_word_lists(tables["stopwords"], tables["nouns"], tables["noun_exceptions"], tables["lexicon"],
                           tables["modifiers"], max_entries=max_entries)


def test_bound_selects_path(odd_inputs):
    tables, _, _ = odd_inputs
    assert isinstance(_lists(tables, 100_000), WordLists)
    assert isinstance(_lists(tables, 5), WordTables)


def test_join_path_tokens_equal_embedded(odd_inputs):
    tables, comments, posts = odd_inputs
    embedded, joined = _lists(tables, 100_000), _lists(tables, 5)
    for prep, df in ((preprocess_comments, comments), (preprocess_posts, posts)):
        a = prep(df, embedded).select("id", "processed_tokens")
        b = prep(df, joined).select("id", "processed_tokens")
        assert a.count() == b.count()
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_join_path_sentiment_equal_embedded(odd_inputs):
    tables, comments, posts = odd_inputs
    embedded, joined = _lists(tables, 100_000), _lists(tables, 5)
    cols = ["id", "sentiment_compound", "sentiment_pos", "sentiment_neg", "sentiment_neu", "sentiment_category"]
    for score, df in ((score_comments, comments.withColumn("clean_body", clean_text("body"))),
                      (score_posts, posts)):
        a = {r.id: tuple(r)[1:] for r in score(df, embedded).select(*cols).collect()}
        b = {r.id: tuple(r)[1:] for r in score(df, joined).select(*cols).collect()}
        assert a == b


def test_embedded_lists_are_hash_lookups(spark, odd_inputs):
    tables, comments, _ = odd_inputs
    plan = preprocess_comments(comments, _lists(tables, 100_000)).select(
        F.col("processed_tokens"))._jdf.queryExecution().optimizedPlan().toString()
    assert "INSET" in plan.upper()


def test_join_path_lexicon_hits_equal_embedded(odd_inputs):
    from threadlens.operators.sentiment import with_lexicon_hits

    tables, comments, _ = odd_inputs
    df = comments.withColumn("clean_body", clean_text("body"))
    cols = ["id", "scored_tokens", "lexicon_tokens"]
    a = with_lexicon_hits(df, "clean_body", _lists(tables, 100_000)).select(*cols)
    b = with_lexicon_hits(df, "clean_body", _lists(tables, 5)).select(*cols)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
