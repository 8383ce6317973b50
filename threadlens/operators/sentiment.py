"""Lexicon sentiment (valence-aware rules) over cleaned text.

Rules, applied to the pieces of the text split on spaces that are longer
than one code point:

1. A token's valence is its lexicon value, else 0.
2. For a token with non-zero valence and k = 1, 2, 3 in turn, when the k-th
   preceding token exists and is not a lexicon word: a booster adds
   ``0.293 * c * sign(v)`` and a dampener subtracts it (c = 1, 0.95, 0.9);
   then a negator multiplies the valence by -0.74.
3. Valences before the first ``but`` are halved, those after it are
   multiplied by 1.5.
4. ``compound = S / sqrt(S^2 + 15)`` for the sum S, rounded to 4 places.
5. With P the sum of ``v + 1`` over positive tokens, N the sum of ``1 - v``
   over negative ones and Z the count of zero tokens, ``pos, neg, neu`` are
   P, N, Z over P + N + Z, rounded to 3 places; all 0 without tokens.

Everything is one array expression evaluated within the row, so a document
is scored in one pass with no shuffle, and the sum order is fixed.  Each
intermediate is bound once (see ``let``), so the work stays linear in the
document length however Catalyst inlines or pushes the expression.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text, combine_text
from threadlens.operators.wordjoin import with_annotated_tokens
from threadlens.operators.words import WordLists, cached_expression, lookup

BOOST = 0.293
NEGATION = -0.74
DISTANCE_SCALE = (1.0, 0.95, 0.9)
BUT_BEFORE, BUT_AFTER = 0.5, 1.5
ALPHA = 15.0
POSITIVE_AT, NEGATIVE_AT = 0.05, -0.05

SENTIMENT_COLUMNS = ["sentiment_compound", "sentiment_pos", "sentiment_neg", "sentiment_neu", "sentiment_category"]


def sentiment_label(compound: Column | str) -> Column:
    """positive at >= 0.05, negative at <= -0.05, else neutral; NULL stays NULL."""
    c = F.col(compound) if isinstance(compound, str) else compound
    return (
        F.when(c.isNull(), F.lit(None).cast("string"))
        .when(c >= POSITIVE_AT, "positive")
        .when(c <= NEGATIVE_AT, "negative")
        .otherwise("neutral")
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst substitutes staged columns into pushed-down filters and lambda
    bodies, and interpreted lambdas get no common-subexpression elimination,
    so an intermediate referenced several times would be recomputed each
    time.  Binding it through a one-element ``transform`` keeps every input
    of the sentiment expression referenced once.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def annotate(toks: Column, lists: WordLists) -> Column:
    """Per token: ``t``, lexicon valence ``v`` (0 if none), modifier ``kind``, ``lex`` flag.

    Lexicon membership is a hash-set lookup (``InSet``); valences and kinds
    come from ``lookup``, which probes one hash set per distinct value.
    """
    lex_words = list(lists.lexicon)

    def one(x):
        in_lex = x.isin(lex_words) if lex_words else F.lit(False)
        v = F.when(in_lex, lookup(x, lists.lexicon)) if lex_words else F.lit(None)
        kind = lookup(x, lists.modifiers) if lists.modifiers else F.lit(None)
        return F.struct(x.alias("t"), F.coalesce(v.cast("double"), F.lit(0.0)).alias("v"),
                        kind.cast("string").alias("kind"), in_lex.alias("lex"))

    return F.transform(toks, one)


def text_tokens(text: Column) -> Column:
    """Pieces of ``text`` split on spaces that are longer than one code point."""
    return F.filter(F.split(text, " "), lambda x: F.length(x) > 1)


def _adjusted(valence, i, toks, kind, known):
    """The valence of the token at ``i`` after the modifiers among the three before it."""
    scales = F.array(*[F.lit(c) for c in DISTANCE_SCALE])

    def step(v, k):
        def apply(prev):
            shift = F.lit(BOOST) * F.element_at(scales, k) * F.signum(v)
            changed = let(kind(prev), lambda name: F.when(name == "booster", v + shift).when(name == "dampener", v - shift)
                          .when(name == "negator", v * F.lit(NEGATION)).otherwise(v))
            return F.when((v != 0) & prev.isNotNull() & ~known(prev), changed).otherwise(v)

        return let(F.get(toks, i - k), apply)

    return F.aggregate(F.array(F.lit(1), F.lit(2), F.lit(3)), valence, step)


def _score(tokens: Column, word, valence, kind, known) -> Column:
    """Struct ``compound, pos, neg, neu, label`` of an array of tokens.

    The functions give a token's text (None if it is one), valence (NULL or 0 if it has
    none), kind of modifier and whether it is in the lexicon.  Only tokens with a
    valence are worked on; all others just count as neutral.
    """
    zero = F.lit(0.0)

    def scaled(toks):
        felt = F.filter(F.transform(toks, lambda x, i: F.when(known(x), F.struct(i.alias("i"), valence(x).cast("double").alias("v")))),
                        lambda h: h["v"] != 0)

        def with_but(but):
            return F.transform(
                felt,
                lambda h: _adjusted(h["v"], h["i"], toks, kind, known) * F.when(but == 0, F.lit(1.0))
                .when(h["i"] + 1 < but, F.lit(BUT_BEFORE))
                .when(h["i"] + 1 > but, F.lit(BUT_AFTER))
                .otherwise(F.lit(1.0)),
            )

        return let(F.array_position(F.transform(toks, word) if word else toks, "but"), with_but)

    def add(acc, v):
        return F.struct(
            (acc["s"] + v).alias("s"),
            (acc["p"] + F.when(v > 0, v + 1).otherwise(zero)).alias("p"),
            (acc["n"] + F.when(v < 0, F.lit(1.0) - v).otherwise(zero)).alias("n"),
            (acc["z"] + F.when(v == 0, F.lit(1.0)).otherwise(zero)).alias("z"),
        )

    def finish(t):
        total = t["p"] + t["n"] + t["z"]

        def share(c):
            return F.when(total > 0, F.round(t[c] / total, 3)).otherwise(zero)

        return let(F.round(t["s"] / F.sqrt(t["s"] * t["s"] + F.lit(ALPHA)), 4), lambda c: F.struct(
            c.alias("compound"), share("p").alias("pos"), share("n").alias("neg"), share("z").alias("neu"),
            sentiment_label(c).alias("label"),
        ))

    def summed(toks):
        return let(scaled(toks), lambda values: F.aggregate(values, F.struct(
            zero.alias("s"), zero.alias("p"), zero.alias("n"), (F.size(toks) - F.size(values)).cast("double").alias("z")), add))

    return let(tokens, lambda toks: let(summed(toks), finish))


def score_annotated(annotated: Column) -> Column:
    """Struct ``compound, pos, neg, neu, label`` from an annotated token array."""
    return _score(annotated, lambda a: a["t"], lambda a: a["v"], lambda a: a["kind"], lambda a: a["lex"])


def _score_tokens(toks: Column, lists: WordLists) -> Column:
    """The same from plain tokens, looked up in embedded ``lists``."""
    lexicon = list(lists.lexicon)
    return _score(toks, None, lambda x: lookup(x, lists.lexicon), lambda x: lookup(x, lists.modifiers).cast("string"),
                  lambda x: x.isin(lexicon) if lexicon else F.lit(False))


def sentiment_struct(text: Column, lists: WordLists) -> Column:
    """Struct ``compound, pos, neg, neu, label`` scoring cleaned ``text``.

    A text without tokens gets 0, 0, 0, 0 and ``neutral``.
    """
    return cached_expression(
        "sentiment", text, lists,
        lambda t, wl: _score_tokens(text_tokens(t), wl),
    )


def with_sentiment(df: DataFrame, text_col: str, lists, condition: Column | None = None) -> DataFrame:
    """Add a ``_sent`` struct scoring ``text_col`` (NULL where ``condition`` is false).

    Embedded word lists score within the row; word tables too large to
    embed annotate tokens by joins first (see ``wordjoin``).
    """
    if isinstance(lists, WordLists):
        sent = sentiment_struct(F.col(text_col), lists)
        return df.withColumn("_sent", sent if condition is None else F.when(condition, sent))
    text = F.col(text_col) if condition is None else F.when(condition, F.col(text_col))
    joined = with_annotated_tokens(df, text, text_tokens, lists)
    empty = F.array().cast("array<struct<t:string,v:double,kind:string,lex:boolean>>")
    sent = score_annotated(F.coalesce(F.col("_ann"), empty))
    return joined.withColumn("_sent", sent if condition is None else F.when(condition, sent)).drop("_ann")


def with_lexicon_hits(df: DataFrame, text_col: str, lists) -> DataFrame:
    """Add ``scored_tokens`` and ``lexicon_tokens``: scored tokens and those in the lexicon."""
    def counts(anns):
        return F.struct(F.size(anns).alias("n"), F.size(F.filter(anns, lambda a: a["lex"])).alias("hits"))

    if isinstance(lists, WordLists):
        c = let(text_tokens(F.col(text_col)), lambda toks: counts(annotate(toks, lists)))
        staged = df.withColumn("_c", c)
    else:
        empty = F.array().cast("array<struct<t:string,v:double,kind:string,lex:boolean>>")
        staged = with_annotated_tokens(df, F.col(text_col), text_tokens, lists) \
            .withColumn("_c", counts(F.coalesce(F.col("_ann"), empty))).drop("_ann")
    return staged.withColumns({"scored_tokens": F.col("_c.n"), "lexicon_tokens": F.col("_c.hits")}).drop("_c")


def _unpack(df: DataFrame, prefix: str = "sentiment_") -> DataFrame:
    return df.withColumns({
        f"{prefix}compound": F.col("_sent.compound"),
        f"{prefix}pos": F.col("_sent.pos"),
        f"{prefix}neg": F.col("_sent.neg"),
        f"{prefix}neu": F.col("_sent.neu"),
        f"{prefix}category": F.col("_sent.label"),
    }).drop("_sent")


def score_text(df: DataFrame, text_col: str, lists, prefix: str = "sentiment_") -> DataFrame:
    """Add compound, pos, neg, neu and label columns scoring ``text_col``.

    ``text_col`` must already be cleaned.  A text without tokens gets
    0, 0, 0, 0 and ``neutral``.
    """
    return _unpack(with_sentiment(df, text_col, lists), prefix)


def score_posts(posts: DataFrame, lists) -> DataFrame:
    """Score each post on ``clean(title) + ' ' + clean(selftext)``.

    Adds ``full_clean_text`` when absent.  No score is ever NULL.
    """
    if "full_clean_text" not in posts.columns:
        posts = posts.withColumn("full_clean_text", combine_text("title", "selftext"))
    return score_text(posts, "full_clean_text", lists)


def score_comments(comments: DataFrame, lists) -> DataFrame:
    """Score each comment on ``clean(body)``; an empty cleaned body gives NULLs."""
    if "clean_body" not in comments.columns:
        comments = comments.withColumn("clean_body", clean_text("body"))
    return _unpack(with_sentiment(comments, "clean_body", lists, F.col("clean_body") != ""))


def backfill_sentiment(posts: DataFrame, lists, text_col: str = "full_clean_text") -> DataFrame:
    """Complete the five sentiment columns of partly scored posts.

    A row with all five values keeps them and is not scored.  One
    that lacks any gets all five anew from the cleaned text ``text_col``, so old
    and new values are never mixed.
    """
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in SENTIMENT_COLUMNS])
    staged = with_sentiment(posts, text_col, lists, missing)
    scored = dict(zip(SENTIMENT_COLUMNS, ("compound", "pos", "neg", "neu", "label")))
    return staged.withColumns({c: F.when(missing, F.col("_sent")[part]).otherwise(F.col(c)) for c, part in scored.items()}).drop("_sent")
