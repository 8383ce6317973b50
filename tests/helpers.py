"""Comparison of Spark results with DuckDB reference SQL and with Python models."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "post_snapshots", "comment_snapshots", "post_dumps", "hand_labels", "taxonomy", "lexicon", "modifiers",
    "stopwords", "nouns", "noun_exceptions",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(data_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def _sort_key(row, digits: int):
    return tuple((x is None, str(round(x, digits)) if isinstance(x, float) else str(x)) for x in row)


def normalized(rows, digits: int = 6) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: _sort_key(r, digits))


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, digits: int = 6) -> None:
    """The Spark result and the DuckDB result hold the same rows (as a multiset, floats within 1e-9)."""
    cols, expected = duckdb_rows(data_dir, sql)
    actual = [tuple(r) for r in spark_df.select(*cols).collect()]
    a, e = normalized(actual, digits), normalized(expected, digits)
    assert len(a) == len(e), f"row counts differ: spark {len(a)} vs duckdb {len(e)}"
    diffs = [(x, y) for x, y in zip(a, e) if len(x) != len(y) or not all(_close(u, v) for u, v in zip(x, y))]
    assert not diffs, f"{len(diffs)} rows differ, first: {diffs[:3]}"
