"""Small pure-Python models of the text rules, used as brute-force references."""

from __future__ import annotations

import math
import re
import unicodedata
from decimal import ROUND_HALF_UP, Decimal

WS = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85"


def is_ws(ch: str) -> bool:
    return ch in WS or unicodedata.category(ch).startswith("Z")


def clean(text: str | None) -> str:
    t = (text or "").lower()
    out, i = [], 0
    # drop "http" followed by one or more non-white-space characters
    while i < len(t):
        if t.startswith("http", i) and i + 4 < len(t) and not is_ws(t[i + 4]):
            j = i + 4
            while j < len(t) and not is_ws(t[j]):
                j += 1
            i = j
            continue
        out.append(t[i])
        i += 1
    t = "".join(out)
    t = "".join(c for c in t if unicodedata.category(c)[0] in "LN" or c == "_" or is_ws(c))
    t = "".join(c for c in t if unicodedata.category(c) != "Nd")
    t = re.sub("[" + re.escape(WS) + "]+", " ", "".join(" " if is_ws(c) else c for c in t))
    return t.strip(" ")


SPLIT = {"cannot", "gimme", "gonna", "gotta", "lemme", "wanna"}


def tokens(t: str, stopwords: set[str]) -> list[str]:
    pieces = []
    for p in t.split(" "):
        if not p:
            continue
        pieces.extend([p[:3], p[3:]] if p in SPLIT else [p])
    return [p for p in pieces if len(p) > 2 and p not in stopwords]


REWRITES = (("s", ""), ("ses", "s"), ("ves", "f"), ("xes", "x"), ("zes", "z"),
            ("ches", "ch"), ("shes", "sh"), ("men", "man"), ("ies", "y"))


def lemma(w: str, nouns: set[str], exceptions: dict[str, str]) -> str:
    cands = [w]
    if w in exceptions:
        cands.append(exceptions[w])
    else:
        cands += [w[: len(w) - len(s)] + r for s, r in REWRITES if w.endswith(s)]
    kept = [c for c in cands if c in nouns]
    if not kept:
        return w
    best = kept[0]
    for c in kept[1:]:
        if len(c) < len(best):
            best = c
    return best


def _round(x: float, places: int) -> float:
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def sentiment(t: str, lexicon: dict[str, float], modifiers: dict[str, str]) -> tuple:
    toks = [p for p in t.split(" ") if len(p) > 1]
    vals = []
    for i, w in enumerate(toks):
        v = lexicon.get(w, 0.0)
        for k, c in ((1, 1.0), (2, 0.95), (3, 0.9)):
            if v == 0 or i - k < 0:
                continue
            prev = toks[i - k]
            if prev in lexicon:
                continue
            kind = modifiers.get(prev)
            sign = (v > 0) - (v < 0)
            if kind == "booster":
                v += 0.293 * c * sign
            elif kind == "dampener":
                v -= 0.293 * c * sign
            if kind == "negator":
                v *= -0.74
        vals.append(v)
    if "but" in toks:
        b = toks.index("but")
        vals = [v * 0.5 if i < b else v * 1.5 if i > b else v for i, v in enumerate(vals)]
    s = sum(vals)
    compound = _round(s / math.sqrt(s * s + 15), 4)
    p = sum(v + 1 for v in vals if v > 0)
    n = sum(1 - v for v in vals if v < 0)
    z = sum(1 for v in vals if v == 0)
    total = p + n + z
    shares = [_round(x / total, 3) if total > 0 else 0.0 for x in (p, n, z)]
    label = "positive" if compound >= 0.05 else "negative" if compound <= -0.05 else "neutral"
    return (compound, *shares, label)
