"""Text expressions that stay inside Spark's JVM.

Java's regular expression classes are not Unicode-aware by default, so the
classes below spell out the Unicode behaviour the cleaning rules need:

* white space is U+0009-U+000D, U+001C-U+0020, U+0085 and Unicode Z;
* word characters are Unicode letters (L), numbers (N) and ``_``;
* digits are Unicode decimal digits (Nd).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Character classes (Java regex syntax) for the cleaning rules.
WHITESPACE = r"\t-\r\x{1c}-\x{20}\x{85}\p{Z}"
WS_CLASS = f"[{WHITESPACE}]"
NON_WS_CLASS = f"[^{WHITESPACE}]"
URL_PATTERN = f"http{NON_WS_CLASS}+"
PUNCTUATION_PATTERN = rf"[^\p{{L}}\p{{N}}_{WHITESPACE}]"
DIGIT_PATTERN = r"\p{Nd}+"

# Words that the English word tokenizer splits after their third letter.
SPLIT_AFTER_THIRD = ("cannot", "gimme", "gonna", "gotta", "lemme", "wanna")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: Column | str) -> Column:
    """Lower-case; drop links, punctuation and digits; collapse white space.

    NULL becomes ``""``.  The steps run in this order, so ``don't`` gives
    ``dont`` and any run starting with ``http`` disappears.  Cleaning is not
    idempotent (``h.ttpx`` gives ``httpx``), so apply it exactly as needed.
    """
    t = F.lower(F.coalesce(_col(c), F.lit("")))
    t = F.regexp_replace(t, URL_PATTERN, "")
    t = F.regexp_replace(t, PUNCTUATION_PATTERN, "")
    t = F.regexp_replace(t, DIGIT_PATTERN, "")
    t = F.regexp_replace(t, f"{WS_CLASS}+", " ")
    return F.trim(t)


def combine_text(title: Column | str, body: Column | str) -> Column:
    """Cleaned title, one space, cleaned body; not trimmed, so never empty."""
    return F.concat(clean_text(title), F.lit(" "), clean_text(body))


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of non-white-space characters; NULL counts 0."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(f"{NON_WS_CLASS}+")).cast("int")


def sanitize_text(c: Column | str) -> Column:
    """Each code point above U+007F becomes one ``?``; NULL stays NULL."""
    return F.regexp_replace(_col(c), r"[^\x{00}-\x{7F}]", "?")


def category_slug(c: Column | str) -> Column:
    """Folder-safe category name: lower-case, ``' & '`` then ``' '`` to ``_``."""
    return F.replace(F.replace(F.lower(_col(c)), F.lit(" & "), F.lit("_")), F.lit(" "), F.lit("_"))


def split_words(c: Column | str) -> Column:
    """Split cleaned text on single spaces into non-empty pieces.

    Also splits ``cannot, gimme, gonna, gotta, lemme, wanna`` after their
    third letter, as the English word tokenizer does.  The input must
    already be cleaned (single spaces, no punctuation).
    """
    alternatives = "|".join(f"{w[:3]}(?={w[3:]}(?![^ ]))" for w in SPLIT_AFTER_THIRD)
    spaced = F.regexp_replace(_col(c), f"(?<![^ ])({alternatives})", "$1 ")
    return F.filter(F.split(spaced, " "), lambda x: F.length(x) > 0)


def sentence_count(c: Column | str) -> Column:
    """Maximal runs of ``.``, ``!`` or ``?``."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(r"[.!?]+")).cast("int")


def letter_digit_count(c: Column | str) -> Column:
    """Characters that are Unicode letters or decimal digits."""
    return F.regexp_count(F.coalesce(_col(c), F.lit("")), F.lit(r"[\p{L}\p{Nd}]")).cast("int")
