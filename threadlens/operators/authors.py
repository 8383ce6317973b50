"""How long authors stay in a community, and which accounts seem to write by themselves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadlens.functions.time import utc_date, utc_hour
from threadlens.operators.influence import known_author

FEWEST_TEXTS = 20  # below this an account has written too little to tell
REPEATED = 0.5  # share of texts that equal an earlier one of the same account
REST = 6  # quietest hours of the day, in which people sleep
SLEEPLESS = 0.1  # share of texts in those hours, of an account that never rests; an even spread has a quarter
SLEEPLESS_TEXTS = 48  # fewest texts from which missing rest tells, two for each hour


def _texts(posts: DataFrame, comments: DataFrame, **columns: tuple[Column, Column]) -> DataFrame:
    """``author``, ``created_utc`` and the given columns of all posts and comments by known authors."""
    part = lambda df, side: df.where(known_author("author")).select(
        "author", "created_utc", *[c[side].alias(name) for name, c in columns.items()])
    return part(posts, 0).unionByName(part(comments, 1))


def author_retention(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Per community, month of first activity and months since: how many of the new authors are active.

    ``authors`` is the number of authors who were first active in the community in
    month ``cohort``, ``active`` those of them who wrote there ``months_since`` months
    later.  Months in which none did are absent.
    """
    place = F.lower("subreddit")
    day = utc_date("created_utc")
    months = _texts(posts, comments, community=(place, place)) \
        .select("community", "author", (F.year(day) * 12 + F.month(day) - 1).alias("month")).distinct()
    first = F.min("month").over(Window.partitionBy("community", "author"))
    counts = months.withColumn("first", first).groupBy("community", "first", (F.col("month") - F.col("first")).alias("months_since")) \
        .agg(F.count("*").alias("active"))
    size = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("community", "first"))
    return counts.withColumn("authors", size).select(
        "community", F.make_date(F.floor(F.col("first") / 12).cast("int"), (F.pmod("first", F.lit(12)) + 1).cast("int"), F.lit(1)).alias("cohort"),
        "months_since", "authors", "active", (F.col("active") / F.col("authors")).alias("share"))


def bot_accounts(posts: DataFrame, comments: DataFrame) -> DataFrame:
    """Accounts that repeat themselves or never rest, with the figures that tell.

    An account with at least ``FEWEST_TEXTS`` texts is listed if at least half of them
    equal an earlier text of its own once numbers are left out, or if it writes at
    all hours, those of its night included.  Deleted texts don't count.
    ``reasons`` names what applies.  Texts are counted by account and wording first,
    so that an account with very many texts never meets in one task.
    """
    title, body = F.concat_ws("\n", "title", "selftext"), F.col("body")
    texts = _texts(posts, comments, text=(title, body)).where("trim(text) not in ('', '[deleted]', '[removed]')")
    wording = F.xxhash64(F.regexp_replace(F.lower("text"), r"[\p{N}\s]+", " "))
    told = texts.select("author", wording.alias("wording"), utc_hour("created_utc").alias("hour"))
    worded = told.groupBy("author", "wording").agg(F.count("*").alias("n")) \
        .groupBy("author").agg(F.sum("n").alias("texts"), F.count("*").alias("wordings"), F.max("n").alias("most_repeated"))
    counts = F.array_sort(F.collect_list("n"))  # at most 24
    quiet = F.aggregate(F.slice(counts, 1, F.greatest(F.size(counts) - (24 - REST), F.lit(0))), F.lit(0).cast("long"), lambda total, n: total + n)
    nights = told.groupBy("author", "hour").agg(F.count("*").alias("n")).groupBy("author").agg(quiet.alias("quiet"))
    repeats = (F.col("texts") - F.col("wordings")) / F.col("texts")
    reasons = F.array_compact(F.array(
        F.when(F.col("repeated_share") >= REPEATED, "repeats itself"),
        F.when((F.col("night_share") >= SLEEPLESS) & (F.col("texts") >= SLEEPLESS_TEXTS), "never rests")))
    return worded.where(F.col("texts") >= FEWEST_TEXTS).join(nights, "author").withColumns({"repeated_share": repeats, "night_share": F.col("quiet") / F.col("texts")}) \
        .withColumn("reasons", reasons).where(F.size("reasons") > 0) \
        .select("author", "texts", "repeated_share", "most_repeated", "night_share", "reasons")
