"""Shared pieces of the DuckDB reference SQL used to test the jobs.

The reference queries run in DuckDB over the input tables registered as views
under their table names.  These common table expressions state the input
rules once: usable creation times, preferred snapshots, assigned categories.
"""

USABLE_TIME_SQL = "created_utc IS NOT NULL AND NOT isnan(created_utc) AND abs(created_utc) <= 9223372036"

UTC_DATE_SQL = "(DATE '1970-01-01' + CAST(floor(created_utc / 86400) AS INTEGER))"
UTC_HOUR_SQL = "CAST(floor((created_utc - floor(created_utc / 86400) * 86400) / 3600) AS INTEGER)"
WEEKDAY_POS_SQL = "CAST(((CAST(floor(created_utc / 86400) AS BIGINT) + 3) % 7 + 7) % 7 + 1 AS INTEGER)"
WEEKDAY_NAME_SQL = (
    "(['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'])[" + WEEKDAY_POS_SQL + "]"
)
TIMESTAMP_SQL = "make_timestamp(CAST(trunc(created_utc * 1000000) AS BIGINT))"

DEDUP_POSTS_CTE = f"""
dedup_posts AS (
  SELECT * EXCLUDE (rn), {TIMESTAMP_SQL} AS created_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY listing, collection_time) AS rn
    FROM post_snapshots WHERE {USABLE_TIME_SQL}
  ) WHERE rn = 1
)"""

DEDUP_COMMENTS_CTE = f"""
dedup_comments AS (
  SELECT * EXCLUDE (rn), {TIMESTAMP_SQL} AS created_datetime FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY listing, score DESC NULLS LAST) AS rn
    FROM comment_snapshots WHERE {USABLE_TIME_SQL}
  ) WHERE rn = 1
)"""

TAXONOMY_KEYS_CTE = """
tax AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, lower(subreddit) AS subreddit_key,
           row_number() OVER (PARTITION BY lower(subreddit) ORDER BY category_pos, subreddit_pos, subreddit) AS rn
    FROM taxonomy
  ) WHERE rn = 1
),
tax_categories AS (SELECT category, min(category_pos) AS category_pos FROM taxonomy GROUP BY category)"""

CATEGORIZED_POSTS_CTE = """
categorized AS (
  SELECT p.* EXCLUDE (category), p.category AS stored_category,
         coalesce(t.category, p.category, 'Unknown') AS category
  FROM dedup_posts p LEFT JOIN tax t ON lower(p.subreddit) = t.subreddit_key
),
configured AS (
  SELECT p.* EXCLUDE (subreddit), p.subreddit AS stored_subreddit, t.subreddit AS subreddit,
         t.category AS tax_category, t.category_pos, t.subreddit_pos
  FROM dedup_posts p JOIN tax t ON lower(p.subreddit) = t.subreddit_key
)"""

POSTS_WITH = f"WITH {DEDUP_POSTS_CTE},{TAXONOMY_KEYS_CTE},{CATEGORIZED_POSTS_CTE}\n"
POSTS_COMMENTS_WITH = f"WITH {DEDUP_POSTS_CTE},{DEDUP_COMMENTS_CTE},{TAXONOMY_KEYS_CTE},{CATEGORIZED_POSTS_CTE}\n"

WS_CLASS_SQL = r"[\t-\r\x1c-\x20\x85\p{Z}]"
NON_WS_CLASS_SQL = r"[^\t-\r\x1c-\x20\x85\p{Z}]"


def clean_sql(expr: str) -> str:
    """DuckDB expression cleaning ``expr`` by the library's cleaning rules."""
    t = f"lower(coalesce({expr}, ''))"
    t = f"regexp_replace({t}, 'http{NON_WS_CLASS_SQL}+', '', 'g')"
    t = rf"regexp_replace({t}, '[^\p{{L}}\p{{N}}_\t-\r\x1c-\x20\x85\p{{Z}}]', '', 'g')"
    t = rf"regexp_replace({t}, '\p{{Nd}}+', '', 'g')"
    t = f"regexp_replace({t}, '{WS_CLASS_SQL}+', ' ', 'g')"
    return f"trim({t}, ' ')"


def word_count_sql(expr: str) -> str:
    """DuckDB expression counting maximal runs of non-white-space characters."""
    return f"CAST(len(regexp_extract_all(coalesce({expr}, ''), '{NON_WS_CLASS_SQL}+')) AS INTEGER)"


def ascii_sql(expr: str) -> str:
    """DuckDB expression replacing each code point above U+007F by '?'."""
    return rf"regexp_replace({expr}, '[^\x00-\x7F]', '?', 'g')"


WORD_LIST_CTE = """
wl AS (
  SELECT (SELECT map_from_entries(list(struct_pack(k := word, v := valence))) FROM lexicon) AS lexmap,
         (SELECT map_from_entries(list(struct_pack(k := word, v := kind))) FROM modifiers) AS modmap
)"""


def _d(x: float) -> str:
    return f"CAST({x} AS DOUBLE)"


def _valence_sql() -> str:
    scales = "[" + ", ".join(_d(c) for c in (1.0, 0.95, 0.9)) + "]"
    prev = "_toks[i - k]"
    shift = f"{_d(0.293)} * {scales}[k] * sign(v)"
    adjusted = (f"(v + CASE modmap[{prev}] WHEN 'booster' THEN {shift} "
                f"WHEN 'dampener' THEN -({shift}) ELSE {_d(0.0)} END)")
    step = (f"CASE WHEN v <> 0 AND i - k >= 1 AND lexmap[{prev}] IS NULL THEN "
            f"CASE WHEN modmap[{prev}] = 'negator' THEN {adjusted} * {_d(-0.74)} ELSE {adjusted} END ELSE v END")
    base = f"coalesce(lexmap[x], {_d(0.0)})"
    mult = (f"CASE WHEN _but IS NULL OR _but = 0 THEN {_d(1.0)} WHEN i < _but THEN {_d(0.5)} "
            f"WHEN i > _but THEN {_d(1.5)} ELSE {_d(1.0)} END")
    return f"list_transform(_toks, lambda x, i: list_reduce([1, 2, 3], lambda v, k: {step}, {base}) * {mult})"


def scored_ctes(name: str, source: str, text_expr: str) -> str:
    """CTEs ``<name>`` adding ``sentiment_*`` columns scoring ``text_expr`` of ``source`` rows."""
    zero = _d(0.0)
    return f"""
{name}_t AS (
  SELECT src.*, list_filter(string_split({text_expr}, ' '), lambda x: length(x) > 1) AS _toks
  FROM {source} src
),
{name}_v AS (
  SELECT t.*, {_valence_sql()} AS _sv
  FROM (SELECT *, list_position(_toks, 'but') AS _but FROM {name}_t) t, wl
),
{name}_s AS (
  SELECT * EXCLUDE (_toks, _but, _sv),
         list_reduce(_sv, lambda a, x: a + x, {zero}) AS _s,
         list_reduce(list_filter(_sv, lambda x: x > 0), lambda a, x: a + x + 1, {zero}) AS _p,
         list_reduce(list_filter(_sv, lambda x: x < 0), lambda a, x: a + 1 - x, {zero}) AS _n,
         CAST(len(list_filter(_sv, lambda x: x = 0)) AS DOUBLE) AS _z
  FROM {name}_v
),
{name} AS (
  SELECT * EXCLUDE (_s, _p, _n, _z, _c),
         _c AS sentiment_compound,
         CASE WHEN _p + _n + _z > 0 THEN round(_p / (_p + _n + _z), 3) ELSE {zero} END AS sentiment_pos,
         CASE WHEN _p + _n + _z > 0 THEN round(_n / (_p + _n + _z), 3) ELSE {zero} END AS sentiment_neg,
         CASE WHEN _p + _n + _z > 0 THEN round(_z / (_p + _n + _z), 3) ELSE {zero} END AS sentiment_neu,
         CASE WHEN _c >= 0.05 THEN 'positive' WHEN _c <= -0.05 THEN 'negative' ELSE 'neutral' END
           AS sentiment_category
  FROM (SELECT *, round(_s / sqrt(_s * _s + 15), 4) AS _c FROM {name}_s)
)"""


SCORED_WITH = (
    f"WITH {DEDUP_POSTS_CTE},{DEDUP_COMMENTS_CTE},{TAXONOMY_KEYS_CTE},{CATEGORIZED_POSTS_CTE},{WORD_LIST_CTE},"
    + scored_ctes("scored_posts", "categorized", clean_sql("title") + " || ' ' || " + clean_sql("selftext"))
    + ","
    + "\ncleaned_comments AS (SELECT *, " + clean_sql("body") + " AS clean_body FROM dedup_comments),"
    + scored_ctes("scored_all_comments", "cleaned_comments", "clean_body")
    + """,
scored_comments AS (
  SELECT * REPLACE (
    CASE WHEN clean_body = '' THEN NULL ELSE sentiment_compound END AS sentiment_compound,
    CASE WHEN clean_body = '' THEN NULL ELSE sentiment_pos END AS sentiment_pos,
    CASE WHEN clean_body = '' THEN NULL ELSE sentiment_neg END AS sentiment_neg,
    CASE WHEN clean_body = '' THEN NULL ELSE sentiment_neu END AS sentiment_neu,
    CASE WHEN clean_body = '' THEN NULL ELSE sentiment_category END AS sentiment_category)
  FROM scored_all_comments
)
"""
)


TOKEN_LIST_CTE = """
tl AS (
  SELECT (SELECT coalesce(list(word), []) FROM stopwords) AS sw,
         (SELECT coalesce(list(word), []) FROM nouns) AS nn,
         (SELECT map_from_entries(list(struct_pack(k := word, v := lemma))) FROM noun_exceptions) AS exc
)"""

_SPLIT_WORDS = "('cannot', 'gimme', 'gonna', 'gotta', 'lemme', 'wanna')"
_REWRITES = (("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
             ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"))


def tokens_sql(text: str) -> str:
    """DuckDB expression: words of cleaned ``text`` without stop words (needs ``tl``)."""
    pieces = f"list_filter(string_split({text}, ' '), lambda p: p <> '')"
    split = (f"flatten(list_transform({pieces}, lambda p: CASE WHEN p IN {_SPLIT_WORDS} "
             f"THEN [p[1:3], p[4:]] ELSE [p] END))")
    return f"list_filter({split}, lambda w: length(w) > 2 AND NOT list_contains(sw, w))"


def lemma_sql(w: str) -> str:
    """DuckDB expression: singular noun form of word ``w`` (needs ``tl``)."""
    rewrites = ", ".join(
        f"CASE WHEN ends_with({w}, '{s}') THEN {w}[1:length({w}) - {len(s)}] || '{r}' END" for s, r in _REWRITES)
    cands = f"CASE WHEN exc[{w}] IS NOT NULL THEN [{w}, exc[{w}]] ELSE [{w}, {rewrites}] END"
    kept = f"list_filter({cands}, lambda c: c IS NOT NULL AND list_contains(nn, c))"
    shortest = f"list_reduce({kept}, lambda a, c: CASE WHEN length(c) < length(a) THEN c ELSE a END)"
    return f"CASE WHEN len({kept}) = 0 THEN {w} ELSE {shortest} END"


def processed_sql(text: str) -> str:
    """DuckDB expression: processed word list of cleaned ``text`` (needs ``tl``)."""
    return f"list_transform({tokens_sql(text)}, lambda w: {lemma_sql('w')})"


def keywords_sql(toks: str) -> str:
    """DuckDB expression: five commonest tokens joined by ', ', first occurrence on ties."""
    counted = (f"list_transform(list_distinct({toks}), lambda w: struct_pack(neg := -len(list_filter({toks}, "
               f"lambda x: x = w)), f := list_position({toks}, w), w := w))")
    top = f"list_transform(list_slice(list_sort({counted}), 1, 5), lambda s: s.w)"
    return f"CASE WHEN len({toks}) = 0 THEN NULL ELSE array_to_string({top}, ', ') END"
