"""Retention, automatic accounts, fits within groups and erasure on small tables.  All names and texts are made up."""

import random

import numpy as np
import pytest

from threadlens.operators.authors import bot_accounts
from threadlens.operators.regression import fit_within_groups
from threadlens.plans.storage import ARCHIVE_SCHEMA, discussion_archive

POSTS = "author string, created_utc double, title string, selftext string"
COMMENTS = "author string, created_utc double, body string"


def test_accounts_that_repeat_or_never_rest_are_found(spark):
    hours = [3600.0 * h for h in range(48)]
    comments = [("echo", t, f"Reminder {int(t)}: read the rules") for t in hours[:22]] \
        + [("sleepless", t, f"{'word ' * i}end") for i, t in enumerate(hours)] \
        + [("person", t * 24, f"{'thought ' * i}end") for i, t in enumerate(hours)] \
        + [("[deleted]", t, "same") for t in hours] + [(None, t, "same") for t in hours] + [("rare", t, "same") for t in hours[:5]] \
        + [("gone", t, "[removed]") for t in hours]
    got = bot_accounts(spark.createDataFrame([], POSTS), spark.createDataFrame(comments, COMMENTS)).collect()
    assert {r.author: r.reasons for r in got} == {"echo": ["repeats itself"], "sleepless": ["never rests"]}


def test_fit_equals_least_squares_with_a_constant_per_group(spark):
    rng = random.Random(4)
    rows = [(g, rng.random(), float(rng.random() < 0.3), rng.gauss(int(g[1:]), 1)) for g in ("g1", "g2", "g7") for _ in range(30)] + [("g9", 1.0, 1.0, 5.0)]
    df = spark.createDataFrame(rows, "g string, a double, b double, y double")
    groups = sorted({r[0] for r in rows})
    x = np.array([[r[1], r[2], *[float(r[0] == g) for g in groups]] for r in rows])
    y = np.array([r[3] for r in rows])
    exact, rest, *_ = np.linalg.lstsq(x, y, rcond=None)
    errors = np.sqrt(rest[0] / (len(y) - x.shape[1]) * np.diag(np.linalg.inv(x.T @ x)))
    got = fit_within_groups(df, "g", "y", ["a", "b"]).collect()
    assert [(r.term, r.rows) for r in got] == [("a", 91), ("b", 91)]
    assert [r.estimate for r in got] == pytest.approx(exact[:2].tolist())
    assert [r.std_error for r in got] == pytest.approx(errors[:2].tolist())
    twice = fit_within_groups(df.withColumn("c", df.a * 2), "g", "y", ["a", "b", "c"]).collect()
    assert [(r.estimate, r.std_error) for r in twice] == [(None, None)] * 3
    assert [tuple(r) for r in fit_within_groups(df.limit(0), "g", "y", ["a"]).collect()] == [("a", 0, None, None)]


def test_erased_rows_leave_the_files_and_stay_out(spark, tmp_path):
    def rows(*some):
        return spark.createDataFrame([("comment", i, listing, author, "c", 1, None, body) for i, listing, author, body in some], ARCHIVE_SCHEMA)

    archive = discussion_archive(spark, str(tmp_path / "archive"))
    archive.add(rows(("1", "a", "ann", "ann's words"), ("2", "a", "bob", "about ann"), ("3", "a", None, "no name here")))
    archive.erase(spark.createDataFrame([("ann",)], "author string"))
    archive.add(rows(("1", "b", None, "ann's words"), ("3", "b", "ann", "her name"), ("4", "b", "Ann", "another"), ("5", "b", "ann", "new")))
    assert {(r.id, r.author) for r in archive.read().collect()} == {("2", "bob"), ("4", "Ann")}
    stored = spark.read.parquet(str(tmp_path / "archive" / "rows"))
    assert {r.body for r in stored.collect()} == {None, "about ann", "another"}
    archive.erase(spark.createDataFrame([("ann",)], "author string"))
    assert archive.read().count() == 2
