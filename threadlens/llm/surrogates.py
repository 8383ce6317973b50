"""Replacement of personal data by keyed surrogates of the same type and format.

Each distinct entity of the corpus gets one surrogate, so that mentions of one
person, address or number still belong together, and different ones stay apart.
Surrogates follow from a secret key: whoever lacks it cannot undo them, and a
later run with the same key continues them.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from threadlens.llm.storage import stored

# Given names that mark a person, by script and gender.
GIVEN_NAMES = {
    "latin f": "Alice Amélie Ana Anna Carmen Charlotte Claire Elena Emily Emma Greta Hannah Helga Isabel Julia Laura "
               "Lucía Margaret Maria Marie Mary Olivia Sarah Sofía Sophie Susan",
    "latin m": "Antonio Carlos David Diego François Friedrich George Hans Heinrich Jacques James Javier Jean John José Juan "
               "Jürgen Klaus Louis Michael Miguel Peter Pierre Robert Thomas William",
    "cyrillic f": "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
    "cyrillic m": "Алексей Андрей Борис Владимир Дмитрий Иван Михаил Сергей",
}
NAMES = {kind: names.split() for kind, names in GIVEN_NAMES.items()}
GENDER = {name.lower(): kind for kind, names in NAMES.items() for name in names}
SYLLABLES = {
    "latin": "bel cor dan fen gar hol jas kel lin mor nar pel ras sol tan vel wen zor".split(),
    "cyrillic": "бел вор гал дан зор кас лен мор нов пет рас сол тар фед".split(),
}
_SPELLINGS = {form for names in NAMES.values() for name in names for form in (name, name.upper())}
_ANY_NAME = "|".join(sorted(_SPELLINGS, key=lambda n: (-len(n), n)))

# Email, IP address, telephone, card or account number, and a given name with the surname after it.
PATTERN = re.compile(
    r"(?P<email>[^\W_][\w.%+-]*@[^\W_][\w-]*(?:\.[\w-]+)*\.[^\W\d_]{2,})"
    r"|(?<![\d.])(?P<ip>(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3})(?!\.?\d)"
    r"|(?<!\w)(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[.-]\d{4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)"
    r"|(?<![\w.])(?P<account>\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\w)"
    rf"|\b(?P<given>{_ANY_NAME})\b(?: (?P<surname>[^\W\d_]{{2,}}(?:-[^\W\d_]{{2,}})?))?")
# What every match holds; a quick test for texts without personal data.  Looking at the initial
# first saves trying every name at every character.
_INITIALS = "".join(sorted({name[0] for name in _SPELLINGS}))
HINT = rf"@|\d[\d .()-]{{5,}}\d|(?=[{_INITIALS}])(?:{_ANY_NAME})"


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """Mentions in order: start, end, kind and the form that all mentions of the entity share."""
    for match in PATTERN.finditer(text):
        if match.lastgroup not in ("given", "surname"):
            value = match[0].lower()
            yield *match.span(), match.lastgroup, value if match.lastgroup in ("email", "ip") else re.sub(r"[^\d+]", "", value)
            continue
        yield *match.span("given"), GENDER[match["given"].lower()], match["given"].lower()
        # Only a capitalised word after a given name is a surname.
        if match["surname"] and match["surname"][0].isupper():
            yield *match.span("surname"), f"{GENDER[match['given'].lower()].split()[0]} surname", match["surname"].lower()


def _draw(key: bytes, *parts: object) -> Iterator[int]:
    """An endless stream of bytes that follow from the key and ``parts``."""
    count = 0
    while True:
        yield from hmac.new(key, repr((*parts, count)).encode(), hashlib.sha256).digest()
        count += 1


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """Another value of the same kind and format; each ``attempt`` gives a new one.

    Given names move within the list of their gender and script by a keyed step,
    so no two of them meet.  After 20 attempts the format may grow by a character.
    """
    if kind in NAMES:
        names = [name.lower() for name in NAMES[kind]]
        step = 1 + int.from_bytes(hmac.new(key, kind.encode(), hashlib.sha256).digest()[:4]) % (len(names) - 1)
        return names[(names.index(value) + step) % len(names)]
    chance = _draw(key, kind, value, attempt)
    if kind.endswith("surname"):
        parts = SYLLABLES[kind.split()[0]]
        return "".join(parts[next(chance) % len(parts)] for _ in range(3 + attempt // 20))
    if kind == "ip":
        return ".".join(str(1 + (next(chance) << 8 | next(chance)) % 254) for _ in range(4))
    fixed = 0
    if kind == "phone" and value.startswith("+"):
        fixed = max(2, len(value) - 10)  # the country code stays
    keep = value.rfind(".") if kind == "email" else len(value)  # and so does an address's last label
    out = [c if i < fixed or i >= keep or not c.isalnum() else
           str(next(chance) % 10) if c.isdigit() else chr(97 + next(chance) % 26) for i, c in enumerate(value)]
    if kind == "account" and _checksum(value) == 0:
        out[-1] = "0"
        out[-1] = str(-_checksum("".join(out)) % 10)
    return "".join("x" if kind == "email" else "1" for _ in range(attempt // 20)) + "".join(out)


def _checksum(digits: str) -> int:
    """Luhn's sum modulo 10; valid card numbers have 0."""
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10


def _in_format(mention: str, value: str, kind: str) -> str:
    """``value`` with the capitals, spaces and signs of the mention that it replaces."""
    if kind in ("phone", "account"):
        digits = iter(re.sub(r"\D", "", value))
        shaped = "".join(next(digits, "") if c.isdigit() else c for c in mention)
        return shaped + "".join(digits)
    if mention.isupper():
        return value.upper()
    return value.title() if mention[0].isupper() and kind not in ("email", "ip") else value


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """``(kind, value, surrogate)`` for distinct ``entities(kind, value)``.

    A surrogate that two entities would share, or that is itself an entity of the
    corpus, is drawn anew for all but the first of them until none is left.
    Given names need no such check: their step never joins two.
    """
    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            drawn = [surrogate(row["kind"], row["value"], key, row["attempt"]) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(drawn, pa.string())], [*batch.schema.names, "surrogate"])

    schema = "kind string, value string, attempt int, surrogate string"
    current = stored(entities.select("kind", "value", F.lit(0).alias("attempt")).mapInArrow(draw, schema), "surrogates")
    while True:
        free = ~F.col("kind").isin(list(NAMES))
        first = current.where(free).groupBy("kind", "surrogate").agg(F.min(F.struct("attempt", "value")).alias("first"), F.count("*").alias("n")) \
            .where("n > 1").select("kind", "surrogate", F.col("first.value").alias("keeper"))
        shared = current.join(first, ["kind", "surrogate"]).where("value != keeper").select("kind", "value")
        taken = current.where(free).join(current.select("kind", F.col("value").alias("surrogate")), ["kind", "surrogate"], "left_semi") \
            .select("kind", "value")
        again = stored(shared.unionByName(taken).distinct(), "collisions")
        if again.isEmpty():
            return current.drop("attempt")
        redrawn = current.join(again, ["kind", "value"]).select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        current = stored(current.join(again, ["kind", "value"], "left_anti").select(*current.columns)
                         .unionByName(redrawn.mapInArrow(draw, schema)), "surrogates")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``replaced``, the number of mentions.

    Null and empty texts, and texts without personal data, stay as they are.
    Repeated rows are replaced alike, whatever their other columns, all of which
    are kept.
    """
    docs = docs.drop("replaced")
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(mark, kind, value) for mark, text in zip(batch.column(0).to_pylist(), batch.column(1))
                    for kind, value in sorted({x[2:] for x in find_entities(text.as_py())})]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate((pa.int64(), pa.string(), pa.string()))],
                                             ["mark", "kind", "value"])

    found = stored(docs.where(hinted).select(F.xxhash64("text").alias("mark"), "text")
                   .mapInArrow(detect, "mark long, kind string, value string").distinct(), "entities")
    chosen = assign_surrogates(found.select("kind", "value").distinct(), key)
    by_text = found.join(chosen, ["kind", "value"]).groupBy(F.col("mark").alias("__mark")) \
        .agg(F.collect_list(F.struct("kind", "value", "surrogate")).alias("__new"))

    at = docs.columns.index("text")

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, counts = [], []
            for text, new in zip(batch.column(at), batch.column(batch.num_columns - 1)):
                text, out, last, n = text.as_py(), [], 0, 0
                known = {(x["kind"], x["value"]): x["surrogate"] for x in new.as_py() or ()}
                for start, end, kind, value in find_entities(text) if known else ():
                    out += text[last:start], _in_format(text[start:end], known[kind, value], kind)
                    last, n = end, n + 1
                texts.append("".join(out) + text[last:])
                counts.append(n)
            columns = [*batch.columns[:-1], pa.array(counts, pa.int32())]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "replaced"])

    schema = T.StructType([*docs.schema.fields, T.StructField("replaced", T.IntegerType())])
    changed = docs.where(hinted).join(by_text, F.xxhash64("text") == F.col("__mark"), "left").drop("__mark").mapInArrow(replace, schema)
    return docs.where(~hinted).withColumn("replaced", F.lit(0)).unionByName(changed)
