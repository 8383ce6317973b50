"""Spelling variants against a comparison of all pairs."""

import random
from collections import Counter

import pytest

from threadlens.llm.spelling import count_words, group_spellings, near_words


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


@pytest.mark.parametrize("most", [2, 40])  # 2 makes nearly every chunk a crowded one
def test_near_words_equal_all_pairs(spark, most):
    rng = random.Random(3)
    words = {"".join(rng.choice("abé") for _ in range(rng.randint(5, 9))) for _ in range(500)} | {"a" * n for n in range(5, 12)}
    df = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = [(r.a, r.b) for r in near_words(df, most).collect()]
    assert len(got) == len(set(got))
    assert {frozenset(p) for p in got} == {frozenset((a, b)) for a in words for b in words if a < b and one_edit(a, b)}


def test_words_lead_to_their_most_frequent_form(spark):
    counts = {"weather": 60, "wether": 20, "wethr": 5, "weathers": 30, "station": 7, "stations": 7, "wzthr": 2, "over": 90, "oever": 9}
    text = " ".join(w for w, n in counts.items() for _ in range(n))
    docs = spark.createDataFrame([(text.replace("wether", "WETHER"), "x"), (None, "x"), ("", "x"), ("1 ?", "x")], "text string, word string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in group_spellings(docs).collect()}
    assert got == {
        "weather": (60, 2, None, None, "weather"), "wether": (20, 2, "weather", 60, "weather"), "wethr": (5, 1, "wether", 20, "weather"),
        "weathers": (30, 1, "weather", 60, "weather"), "station": (7, 1, None, None, "station"),
        "stations": (7, 1, None, None, "stations"), "oever": (9, 0, None, None, "oever")}
    assert group_spellings(docs.where("false")).count() == 0


def test_words_of_long_texts_are_counted_whole(spark):
    text = "Àb ÉT × öß Ω xÿ7 " * 150_000 + "z" * 1_100_000
    got = {r.word: r.n for r in count_words(spark.createDataFrame([(text,)], "text string")).collect()}
    expected = Counter({w: 150_000 for w in ("Àb", "Ét", "×", "öß", "xÿ")})
    assert got == expected | {"z" * 1_100_000: 1}
