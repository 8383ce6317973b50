"""Declared schemas of the input tables.

Tables are always read with these schemas, never inferred, so a missing or
retyped column fails at planning time rather than deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, D, L, B, I = T.StringType(), T.DoubleType(), T.LongType(), T.BooleanType(), T.IntegerType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


BASE_POST_FIELDS = (
    ("id", S), ("listing", S), ("title", S), ("selftext", S), ("created_utc", D),
    ("score", L), ("num_comments", L), ("permalink", S), ("url", S), ("author", S),
    ("subreddit", S), ("upvote_ratio", D), ("is_self", B), ("over_18", B), ("spoiler", B),
    ("stickied", B), ("gilded", L), ("collection_time", D), ("category", S),
)

POST_SNAPSHOTS = _struct(*BASE_POST_FIELDS)

COMMENT_SNAPSHOTS = _struct(
    ("id", S), ("listing", S), ("post_id", S), ("body", S), ("score", L),
    ("created_utc", D), ("author", S), ("subreddit", S), ("category", S),
)

DUMP_COMMENT = _struct(("id", S), ("body", S), ("score", L), ("created_utc", D), ("author", S))

POST_DUMPS = T.StructType(
    POST_SNAPSHOTS.fields + [T.StructField("top_comments", T.ArrayType(DUMP_COMMENT, True), True)]
)

HAND_LABELS = _struct(
    ("label_id", L), ("item_id", S), ("item_kind", S), ("annotator", S), ("label", S),
    ("labelled_at", T.TimestampType()),
)

TAXONOMY = _struct(("subreddit", S), ("subreddit_pos", I), ("category", S), ("category_pos", I))
LEXICON = _struct(("word", S), ("valence", D))
MODIFIERS = _struct(("word", S), ("kind", S))
WORDS = _struct(("word", S))
NOUN_EXCEPTIONS = _struct(("word", S), ("lemma", S))

TABLES: dict[str, T.StructType] = {
    "post_snapshots": POST_SNAPSHOTS,
    "comment_snapshots": COMMENT_SNAPSHOTS,
    "post_dumps": POST_DUMPS,
    "hand_labels": HAND_LABELS,
    "taxonomy": TAXONOMY,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
    "stopwords": WORDS,
    "nouns": WORDS,
    "noun_exceptions": NOUN_EXCEPTIONS,
}

POST_COLUMNS = [f.name for f in POST_SNAPSHOTS.fields]
COMMENT_COLUMNS = [f.name for f in COMMENT_SNAPSHOTS.fields]
LISTINGS = ("latest", "this_week", "this_month", "all_time")
