"""Jobs about authors and communities against exact solutions and plain Python versions.  All names are made up."""

import hmac
import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from threadlens.operators.influence import author_influence, reply_links
from threadlens.operators.overlap import community_overlap, memberships
from threadlens.operators.pseudonyms import pseudonym, without_mentions
from threadlens.operators.search import SearchIndex
from threadlens.operators.topics import learn_topics, topic_shares
from threadlens.session import new_work_dir


def test_influence_is_close_to_the_exact_solution(spark):
    rng = random.Random(8)
    names = [f"a{i}" for i in range(40)] + [None, "[deleted]"]
    posts = [(f"p{i}", rng.choice(names[:12] + names[-2:])) for i in range(60)]
    comments = [(rng.choice(posts)[0], rng.choice(names)) for _ in range(500)] + [("gone", "a1"), ("p0", "loner")] + [("p1", "bot")] * 200
    posts.append(("p99", "never answered"))
    got = {r.author: (r.comments_drawn, r.influence) for r in author_influence(reply_links(
        spark.createDataFrame(posts, "id string, author string"), spark.createDataFrame(comments, "post_id string, author string"))).collect()}

    of = dict(posts)
    links = [(c, of[p]) for p, c in comments if p in of and c not in (None, "[deleted]", of[p]) and of[p] not in (None, "[deleted]")]
    authors = sorted({a for link in links for a in link})
    place = {a: i for i, a in enumerate(authors)}
    step = np.zeros((len(authors), len(authors)))
    for source, target in links:
        step[place[target], place[source]] += 1
    drawn = step.sum(axis=1)
    silent = step.sum(axis=0) == 0
    step[:, ~silent] /= step[:, ~silent].sum(axis=0)
    step[:, silent] = 1 / len(authors)
    exact = np.linalg.solve(np.eye(len(authors)) - 0.85 * step, np.full(len(authors), 0.15 / len(authors)))
    assert set(got) == set(authors)
    assert [got[a][0] for a in authors] == drawn.tolist()
    assert [got[a][1] for a in authors] == pytest.approx(exact.tolist(), rel=0.01)


def test_no_links_give_no_influence(spark):
    assert author_influence(spark.createDataFrame([], "source string, target string, links long")).count() == 0


@pytest.mark.parametrize("many", [3, 64])  # 3 puts most authors into blocks
def test_overlap_equals_all_pairs(spark, many):
    rng = random.Random(9)
    places = [f"C{i}" for i in range(15)]
    rows = [(f"a{i}", rng.choice(places)) for i in range(150) for _ in range(rng.randint(1, 6))]
    rows += [(name, c) for name in ("everywhere", *[f"b{i}" for i in range(70)]) for c in places] + [("a1", "c1"), (None, "C1"), ("[deleted]", "C2"), ("a1", None)]
    df = spark.createDataFrame(rows, "author string, subreddit string")
    got = {(r.community_a, r.community_b): tuple(r)[2:] for r in community_overlap(memberships(df, df), many).collect()}
    sets = {}
    for author, place in rows:
        if author not in (None, "[deleted]") and place:
            sets.setdefault(place.lower(), set()).add(author)
    assert got == {(a, b): (len(sets[a] & sets[b]), len(sets[a]), len(sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
                   for a, b in combinations(sorted(sets), 2) if sets[a] & sets[b]}


def test_pseudonyms_last_and_hide_the_secret(spark):
    df = spark.createDataFrame([("Ann",), ("ann",), ("Ann",), ("[deleted]",), (None,), ("",)], "author string")
    secret = b"made up for this test"
    named = df.select(pseudonym("author", secret).alias("key"))
    plan = named._jdf.queryExecution().toString()
    assert secret.decode() not in plan and secret.hex() not in plan.lower()
    assert [r.key for r in named.collect()] == [hmac.digest(secret, n.encode(), "sha256").hex() if n is not None else None
                                                for n in ("Ann", "ann", "Ann", None, None, "")]
    with pytest.raises(ValueError):
        pseudonym("author", b"")


def test_mentions_are_blanked(spark):
    texts = {"hi u/Ann-1_b!": "hi u/[user]!", "U/x": "u/[user]", "menu/x u/": "menu/x u/", "éu/x": "éu/x", "7u/x _u/x": "7u/x _u/x",
             "/u/x-u/y": "/u/[user]/y", "\U0001d49cu/x": "\U0001d49cu/x", "\U0001f600u/x": "\U0001f600u/[user]", "u/é": "u/é", "": ""}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(without_mentions("t")).collect()] == list(texts.values())


@pytest.mark.parametrize("use", [learn_topics, lambda texts: SearchIndex(texts.sparkSession, new_work_dir(texts.sparkSession, "index")).build(texts)])
def test_words_of_a_text_are_worked_out_once(spark, use):
    done = spark.sparkContext.accumulator(0)

    def split(text):
        done.add(1)
        return text.split()

    texts = spark.createDataFrame([("post", str(i), f"sun moon{i % 7} star{i % 5}") for i in range(60)], "kind string, id string, text string")
    use(texts.select("kind", "id", F.udf(split, "array<string>")("text").alias("words")))
    assert done.value == 60
