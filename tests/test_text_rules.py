"""Text rules: cleaning, tokens, lemmas and sentiment, against worked examples and Python models."""

import random

import pytest
from pyspark.sql import functions as F

from tests import models
from threadlens.functions.text import clean_text, sanitize_text, word_count
from threadlens.operators.sentiment import score_comments, score_text
from threadlens.operators.words import WordLists, lemma, process_tokens

CLEAN_CASES = [
    (None, ""),
    ("123 !!!", ""),
    ("Hello,  WORLD!!", "hello world"),
    ("see https://a.b/c?d=1 now", "see now"),
    ("[docs](http://x.y) ok", "docs ok"),
    ("don't re-use ps5", "dont reuse ps"),
    ("snake_case Café", "snake_case café"),
    ("www.a.com", "wwwacom"),
    ("httpd or http", "or http"),
    ("[deleted]", "deleted"),
    ("h.ttpx", "httpx"),
    ("x² ٣", "x²"),
    ("tabs\tand\nnew lines here", "tabs and new lines here"),
]


def test_clean_text_examples(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CLEAN_CASES)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    assert [got[i] for i in range(len(CLEAN_CASES))] == [e for _, e in CLEAN_CASES]


def test_clean_text_matches_model_on_random_unicode(spark):
    rng = random.Random(7)
    alphabet = "abcXYZ éÉß_-.,!?'0123456789٣²😀 \t\n  httpHTTP:/"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(300)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_text("t").alias("c")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == models.clean(t), repr(t)


def test_sanitize_and_word_count(spark):
    df = spark.createDataFrame([("a😀é’",), (None,), (" two  words\n",)], "t string")
    rows = df.select(sanitize_text("t").alias("s"), word_count("t").alias("n")).collect()
    assert [r.s for r in rows] == ["a???", None, " two  words\n"]
    assert [r.n for r in rows] == [1, 0, 2]


FIXTURE_LISTS = WordLists(lexicon={"good": 2.0, "bad": -2.5}, modifiers={"very": "booster", "not": "negator"})

SENTIMENT_CASES = [
    ("good", (0.4588, 1.0, 0.0, 0.0, "positive")),
    ("very good", (0.5095, 0.767, 0.0, 0.233, "positive")),
    ("not good", (-0.357, 0.0, 0.713, 0.287, "negative")),
    ("good but bad", (-0.5789, 0.258, 0.613, 0.129, "negative")),
    ("table", (0.0, 0.0, 0.0, 1.0, "neutral")),
    ("", (0.0, 0.0, 0.0, 0.0, "neutral")),
    (" ", (0.0, 0.0, 0.0, 0.0, "neutral")),
]


def test_sentiment_worked_examples(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(SENTIMENT_CASES)], "i int, t string")
    rows = {r.i: r for r in score_text(df, "t", FIXTURE_LISTS).collect()}
    for i, (_, expected) in enumerate(SENTIMENT_CASES):
        r = rows[i]
        got = (r.sentiment_compound, r.sentiment_pos, r.sentiment_neg, r.sentiment_neu, r.sentiment_category)
        assert got[:4] == pytest.approx(expected[:4], abs=1e-4)
        assert got[4] == expected[4]


def test_comment_with_empty_clean_body_gets_nulls(spark):
    # made-up comment bodies for the test
    df = spark.createDataFrame([("c1", "!!! 123"), ("c2", "good stuff"), ("c3", None)], "id string, body string")
    rows = {r.id: r for r in score_comments(df, FIXTURE_LISTS).collect()}
    assert rows["c1"].sentiment_compound is None and rows["c1"].sentiment_category is None
    assert rows["c3"].sentiment_category is None
    assert rows["c2"].sentiment_category == "positive"


def test_sentiment_matches_model_on_random_texts(spark):
    rng = random.Random(11)
    lexicon = {"good": 1.9, "great": 3.1, "bad": -2.5, "awful": -3.0, "no": -1.2, "ok": 0.9}
    modifiers = {"very": "booster", "really": "booster", "barely": "dampener", "not": "negator",
                 "never": "negator", "dont": "negator"}
    vocab = list(lexicon) + list(modifiers) + ["but", "table", "i", "x", "the", "it"]
    texts = [" ".join(rng.choice(vocab) for _ in range(rng.randint(0, 25))) for _ in range(400)]
    lists = WordLists(lexicon=lexicon, modifiers=modifiers)
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    rows = {r.i: r for r in score_text(df, "t", lists).collect()}
    for i, t in enumerate(texts):
        r = rows[i]
        exp = models.sentiment(t, lexicon, modifiers)
        got = (r.sentiment_compound, r.sentiment_pos, r.sentiment_neg, r.sentiment_neu)
        assert got == pytest.approx(exp[:4], abs=1.5e-3), t
        if abs(exp[0]) > 0.051:
            assert r.sentiment_category == exp[4], t


def test_tokens_and_lemmas(spark):
    lists = WordLists(stopwords=("the", "and", "not"), nouns=("box", "leaf", "child", "city", "bus", "boss"),
                      exceptions={"children": "child"})
    text = "the boxes and leaves cannot gonna children cities buses bosses started lb ab the"
    df = spark.createDataFrame([(text,)], "t string")
    got = df.select(process_tokens(F.col("t"), lists).alias("p")).first().p
    stop = set(lists.stopwords)
    expected = [models.lemma(w, set(lists.nouns), lists.exceptions) for w in models.tokens(text, stop)]
    assert got == expected
    assert got[:3] == ["box", "leaf", "can"]
    assert "started" in got and "lb" not in got and "not" not in got


def test_lemma_examples(spark):
    lists = WordLists(nouns=("box", "leaf", "analysis", "datum", "data"), exceptions={"data": "datum"})
    df = spark.createDataFrame([("boxes",), ("leaves",), ("started",), ("data",)], "w string")
    got = [r.l for r in df.select(lemma(F.col("w"), lists).alias("l")).collect()]
    assert got == ["box", "leaf", "started", "data"]


def _keywords_model(tokens):
    if not tokens:
        return None
    counts, first = {}, {}
    for i, w in enumerate(tokens):
        counts[w] = counts.get(w, 0) + 1
        first.setdefault(w, i)
    return ", ".join(sorted(counts, key=lambda w: (-counts[w], first[w]))[:5])
