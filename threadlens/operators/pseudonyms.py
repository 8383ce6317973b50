"""Lasting pseudonyms for authors, and texts without mentions of users."""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from threadlens.operators.influence import known_author

# "u/name", not within a word.  The last letter of the class lies beyond U+FFFF, which makes Java look back by whole
# code points; \p{L} covers it already.
MENTION = "(?<![\\p{L}\\p{N}_\U0001d400])[uU]/[A-Za-z0-9_-]+"


def pseudonym(author: str, secret: bytes) -> Column:
    """A keyed digest (HMAC-SHA256) of the author's name; NULL for unknown and deleted authors.

    Equal names give equal digests in every run with the same secret, and without it
    a name can't be tried out.  The secret travels inside the function, so neither
    plans nor results show it; Spark's own hash functions would take it as a visible
    literal.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")

    @F.pandas_udf("string")
    def keyed(names: pd.Series) -> pd.Series:
        return names.map(lambda name: None if name is None else hmac.digest(secret, name.encode(), "sha256").hex())

    return keyed(F.when(known_author(author), F.col(author)))


def without_mentions(text: str) -> Column:
    """``text`` with every mention of a user replaced by ``u/[user]``."""
    return F.regexp_replace(text, MENTION, "u/[user]")
