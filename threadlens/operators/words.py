"""Word lists and token processing: split, drop stop words, singularise nouns.

The word lists (stop words, noun dictionary, irregular plurals, sentiment
lexicon and modifiers) are small fixed tables.  ``WordLists.from_tables``
reads each after proving it holds at most ``max_entries`` rows, and the
token expressions then run per row with the lists embedded as literals:
membership tests become hash-set lookups (``InSet``), so processing a
document is linear in its length and needs no shuffle.  A list above the
bound raises ``WordListTooLarge``; ``load_word_lists`` then returns the
tables themselves and ``threadlens.operators.wordjoin`` does the same work
with joins against the distinct vocabulary instead.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from threadlens.functions.text import clean_text, split_words

# Largest word list embedded in a plan as literals.  Embedded lists score faster
# than joins, but each of their words adds to the time for building the plan, so
# larger lists are joined.  Results are the same either way.
MAX_LIST_ENTRIES = 20_000

# Plural endings and their singular replacements, tried in this order.
NOUN_REWRITES = (
    ("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
    ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"),
)
# The shortest of these endings: a word without one of them ends with none.
PLURAL_ENDS = tuple(s for s, _ in NOUN_REWRITES if not any(s != t and s.endswith(t) for t, _ in NOUN_REWRITES))


class WordListTooLarge(ValueError):
    """A word list exceeds the size that may be embedded in a plan."""


@dataclass(frozen=True)
class WordLists:
    """The word lists that text and sentiment jobs need, as plain values."""

    stopwords: tuple[str, ...] = ()
    nouns: tuple[str, ...] = ()
    exceptions: dict[str, str] = field(default_factory=dict)
    lexicon: dict[str, float] = field(default_factory=dict)
    modifiers: dict[str, str] = field(default_factory=dict)

    def key(self) -> tuple:
        """A hashable fingerprint of the lists' content."""
        return (self.stopwords, self.nouns, tuple(sorted(self.exceptions.items())),
                tuple(sorted(self.lexicon.items())), tuple(sorted(self.modifiers.items())))

    @classmethod
    def from_tables(
        cls,
        stopwords: DataFrame | None = None,
        nouns: DataFrame | None = None,
        exceptions: DataFrame | None = None,
        lexicon: DataFrame | None = None,
        modifiers: DataFrame | None = None,
        max_entries: int = MAX_LIST_ENTRIES,
    ) -> "WordLists":
        """Read the given lists in one Spark job, each bounded by ``max_entries``.

        Every list is scanned with a limit of ``max_entries + 1`` rows, so the
        job stays small however large a table is; a list that reaches the
        limit raises ``WordListTooLarge``.
        """
        sources = {
            "stopwords": (stopwords, None), "nouns": (nouns, None), "noun_exceptions": (exceptions, "lemma"),
            "lexicon": (lexicon, "valence"), "modifiers": (modifiers, "kind"),
        }
        parts = [
            df.select(F.lit(name).alias("list"), F.col("word"),
                      (F.col(value).cast("string") if value else F.lit(None).cast("string")).alias("value"))
            .limit(max_entries + 1)
            for name, (df, value) in sources.items() if df is not None
        ]
        rows: dict[str, list] = {name: [] for name in sources}
        if parts:
            union = parts[0]
            for part in parts[1:]:
                union = union.unionByName(part)
            for r in union.collect():
                rows[r["list"]].append((r["word"], r["value"]))
        for name, found in rows.items():
            if len(found) > max_entries:
                raise WordListTooLarge(f"{name} holds more than {max_entries} entries")

        def words(name):
            return tuple(sorted({w for w, _ in rows[name] if w is not None}))

        def pairs(name, convert=str):
            return {w: convert(v) for w, v in sorted(rows[name]) if w is not None and v is not None}

        return cls(
            stopwords=words("stopwords"),
            nouns=words("nouns"),
            exceptions=pairs("noun_exceptions"),
            lexicon=pairs("lexicon", float),
            modifiers=pairs("modifiers"),
        )


_EXPRESSIONS: dict = {}


def cached_expression(kind: str, source: Column, lists: "WordLists", build) -> Column:
    """Build ``build(source, lists)`` once per source expression, list content and session.

    The text expressions are large lambda trees; building one costs thousands
    of calls into the JVM, while the built Column can be reused by every
    DataFrame of the same session.
    """
    from pyspark import SparkContext

    key = (kind, str(source), lists.key(), id(SparkContext._active_spark_context))
    if key not in _EXPRESSIONS:
        _EXPRESSIONS[key] = build(source, lists)
    return _EXPRESSIONS[key]


# Most distinct values for which a lookup is a chain of hash-set tests.
MAX_LOOKUP_VALUES = 128


def lookup(x: Column, mapping: dict) -> Column:
    """``mapping[x]`` or NULL, for a literal mapping.

    Spark looks up literal maps by scanning their keys, so a lookup costs the
    size of the map.  When the mapping has few distinct values (valences with
    one decimal, modifier kinds) the keys are grouped by value and each group
    is tested as a hash set (``InSet``), so a lookup costs at most one hash
    probe per distinct value, whatever the number of words.
    """
    groups: dict = {}
    for k, v in mapping.items():
        groups.setdefault(v, []).append(k)
    if not mapping:
        return F.lit(None)
    if len(groups) > MAX_LOOKUP_VALUES:
        return F.when(x.isin(list(mapping)), F.try_element_at(_map_literal(mapping), x))
    ordered = sorted(groups.items(), key=lambda kv: -len(kv[1]))
    expr = None
    for value, keys in ordered:
        expr = (F.when(x.isin(sorted(keys)), F.lit(value)) if expr is None
                else expr.when(x.isin(sorted(keys)), F.lit(value)))
    return expr


def _map_literal(d: dict) -> Column:
    keys = list(d)
    return F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(d[k]) for k in keys]))


def drop_stopwords(tokens: Column, stopwords: tuple[str, ...]) -> Column:
    """Keep tokens longer than two code points that are not stop words.

    Order and repeats are kept (unlike ``array_except``).
    """
    sw = list(stopwords)
    if sw:
        return F.filter(tokens, lambda x: (F.length(x) > 2) & ~x.isin(sw))
    return F.filter(tokens, lambda x: F.length(x) > 2)


def tokens(text: Column, lists: WordLists) -> Column:
    """Words of cleaned text without stop words and words of two letters or fewer."""
    return drop_stopwords(split_words(text), lists.stopwords)


def lemma(word: Column, lists: WordLists) -> Column:
    """Singular noun form of ``word``.

    Candidates are the word itself, then its irregular singular if it has one,
    else each plural-ending rewrite that applies.  Among candidates found in
    the noun dictionary the shortest wins (earliest on ties); with none the
    word is returned unchanged.  Words that are neither irregular nor end like a
    plural have no other candidate, so nothing is looked up for them.
    """
    nouns = list(lists.nouns)
    if not nouns:
        return word
    rewrites = [
        F.when(word.endswith(F.lit(suffix)), F.concat(F.left(word, F.length(word) - F.lit(len(suffix))), F.lit(rep)))
        for suffix, rep in NOUN_REWRITES
    ]
    candidates = F.array(word, *rewrites)
    if lists.exceptions:
        irregular = list(lists.exceptions)
        candidates = F.when(
            word.isin(irregular), F.array(word, lookup(word, lists.exceptions))
        ).otherwise(candidates)
    best = F.aggregate(
        candidates,
        F.lit(None).cast("string"),
        lambda acc, c: F.when(
            c.isNotNull() & c.isin(nouns) & (acc.isNull() | (F.length(c) < F.length(acc))), c
        ).otherwise(acc),
    )
    plural = reduce(lambda a, b: a | b, [word.endswith(F.lit(e)) for e in PLURAL_ENDS])
    if lists.exceptions:
        plural = plural | word.isin(list(lists.exceptions))
    return F.when(plural, F.coalesce(best, word)).otherwise(word)


def lemmatize(tokens_col: Column, lists: WordLists) -> Column:
    """Apply ``lemma`` to every token, keeping order and repeats."""
    return F.transform(tokens_col, lambda w: lemma(w, lists))


def process_tokens(cleaned: Column, lists: WordLists) -> Column:
    """Processed word list of cleaned text: split, drop stop words, lemmatise."""
    return cached_expression("process_tokens", cleaned, lists, lambda c, wl: lemmatize(tokens(c, wl), wl))


def with_processed_tokens(df: DataFrame, cleaned: Column, lists, name: str = "processed_tokens") -> DataFrame:
    """Add the processed word list of ``cleaned`` text as ``name`` (never NULL).

    Embedded word lists work within the row; word tables too large to embed go
    through joins on the distinct vocabulary (``wordjoin``).
    """
    if isinstance(lists, WordLists):
        return df.withColumn(name, process_tokens(cleaned, lists))
    from threadlens.operators.wordjoin import with_joined_tokens

    return with_joined_tokens(df, cleaned, lists, "_pt") \
        .withColumn(name, F.coalesce(F.col("_pt"), F.array().cast("array<string>"))).drop("_pt")


def preprocess_comments(comments: DataFrame, lists) -> DataFrame:
    """Add ``clean_body`` and ``processed_tokens`` (never NULL) to comments."""
    return with_processed_tokens(comments.withColumn("clean_body", clean_text("body")), F.col("clean_body"), lists)


def preprocess_posts(posts: DataFrame, lists) -> DataFrame:
    """Add cleaned title and body, combined text and its processed tokens.

    The combined text is cleaned a second time before splitting.
    """
    staged = (
        posts.withColumn("clean_title", clean_text("title"))
        .withColumn("clean_selftext", clean_text("selftext"))
        .withColumn("full_clean_text", F.concat("clean_title", F.lit(" "), "clean_selftext"))
    )
    return with_processed_tokens(staged, clean_text("full_clean_text"), lists)


def load_word_lists(stopwords: DataFrame | None = None, nouns: DataFrame | None = None,
                    exceptions: DataFrame | None = None, lexicon: DataFrame | None = None,
                    modifiers: DataFrame | None = None, max_entries: int = MAX_LIST_ENTRIES):
    """``WordLists`` when every list fits the bound, else the tables as ``WordTables``."""
    try:
        return WordLists.from_tables(stopwords, nouns, exceptions, lexicon, modifiers, max_entries)
    except WordListTooLarge:
        from threadlens.operators.wordjoin import WordTables

        return WordTables(stopwords, nouns, exceptions, lexicon, modifiers)
