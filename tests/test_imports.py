"""CSV snapshots whose columns and times differ from file to file.  All rows are made up."""

from datetime import datetime

import pytest

from threadlens.plans.imports import import_posts
from threadlens.sources.csv_snapshots import read_time

NUMBERS = '''id,title,created_utc,score,selftext,upvote_ratio
a,"comma, ""quote""\nnew line\r\n",1711904709.25,9007199254740993,  spaces  ,0.5
b,NA,NaN,1,null,
c,,99223372036,2,,1
d,x,,3,,1
'''
TEXTS = '''score,created_datetime,id,subreddit,title
5,2024-03-31T17:05:09.250001Z,a,cats,later listing
6,2024-03-31T23:59:59.999999Z,e,Ünï,
x,invalid,f,cats,no time
7,2024-04-01 01:30:00+02:00,b,cats,usable here
'''


def test_files_with_different_headers_give_one_table(spark, tmp_path):
    (tmp_path / "in" / "this_week").mkdir(parents=True)
    (tmp_path / "in" / "latest.csv").write_text(NUMBERS, newline="")
    (tmp_path / "in" / "this_week" / "part.csv").write_text(TEXTS, newline="")
    posts = import_posts(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    got = {r.id: (r.listing, r.title, r.selftext, r.score, r.subreddit, r.upvote_ratio, r.created_datetime, str(r.date)) for r in posts.collect()}
    assert got == {
        "a": ("latest", 'comma, "quote"\nnew line\r\n', "  spaces  ", 9007199254740993, None, 0.5, datetime(2024, 3, 31, 17, 5, 9, 250000), "2024-03-31"),
        "b": ("this_week", "usable here", None, 7, "cats", None, datetime(2024, 3, 31, 23, 30), "2024-03-31"),
        "e": ("this_week", None, None, 6, "Ünï", None, datetime(2024, 3, 31, 23, 59, 59, 999999), "2024-03-31")}
    report = {r.listing: (r.rows, r.bad_time, r.kept) for r in spark.read.parquet(str(tmp_path / "out" / "report")).collect()}
    assert report == {"latest": (4, 3, 1), "this_week": (4, 1, 3)}


def test_times_that_are_none(spark):
    texts = ["2024", "now", "", "2024-13-01T00:00:00Z", "12:00", "2024-03-31", "2024-03-31T10:00:00", None]
    times = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(read_time("t")).collect()]
    assert times == [None] * 6 + [datetime(2024, 3, 31, 10), None]


def test_an_empty_folder_is_an_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        import_posts(spark, str(tmp_path), str(tmp_path / "out"))
