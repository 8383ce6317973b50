"""Chat formatting with any template, and where each turn's text lies in the result.

A template is a function from turns to a string and is never looked into.  The
turns of a conversation are rendered one more at a time.  Comparing each output
with the one before shows what the last turn added, and two made-up texts in its
place show where its own text begins and ends.  An output that no longer starts
with the text rendered before comes from a template that rewrites history, such as
one that drops earlier reasoning: one string can't then serve all its turns.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text
Template = Callable[[Sequence[Turn]], str]

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
# Strings that common chat models take for control tokens; a backslash after the first character breaks them.
CONTROL = r"\|[a-z_]+\|>|/?s>|/?INST\]|/?SYS>>"
RAW = re.compile(rf"([<\[])(\\*)({CONTROL})")
ESCAPED = re.compile(rf"([<\[])\\(\\*)({CONTROL})")
MARKED = re.compile(f"{re.escape(OPEN)}(.*?)\n(.*?){re.escape(CLOSE)}\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; ``unescape`` gives it back."""
    return RAW.sub(r"\1\\\2\3", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1\2\3", text) if "\\" in text else text


def render_turns(turns: Sequence[Turn]) -> str:
    """The default template: every turn between markers, role first, with control strings escaped."""
    return "".join(f"{OPEN}{_one_line(role)}\n{escape(text)}{CLOSE}\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns that ``render_turns`` was given."""
    return [(_lines(role), unescape(text)) for role, text in MARKED.findall(formatted)]


def _one_line(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _lines(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def locate_texts(template: Template, turns: Sequence[Turn]) -> tuple[str, list[tuple[int, int]], int | None]:
    """The formatted turns, the span of each turn's text, and the first turn that rewrote earlier ones.

    A span covers what the template made of the text.  Spans end before the turn
    that rewrote history; its number is None if there is none.
    """
    formatted, spans, end = template([]), [], 0
    for number, (role, text) in enumerate(turns):
        earlier = list(turns[:number])
        longer = template([*earlier, (role, text)])
        probes = [template([*earlier, (role, letter)]) for letter in "xy"]
        if any(not output.startswith(formatted[:end]) for output in (longer, *probes)):
            return template(turns), spans, number
        start = end + sum(1 for _ in takewhile(lambda pair: pair[0] == pair[1], zip(probes[0][end:], probes[1][end:])))
        after = len(probes[0]) - start - 1
        formatted, end = longer, max(start, len(longer) - after)
        spans.append((start, end))
    return formatted, spans, None


SPANS = "array<struct<role:string,start:int,stop:int>>"


def format_conversations(rows: DataFrame, template: Template = render_turns) -> DataFrame:
    """``(conv_id, formatted, texts, rewritten_at)`` per conversation of ``rows(conv_id, turn, role, text)``.

    ``texts`` has the role and the place (in code points, from 0) of each turn's
    text in ``formatted``, in order; training takes a loss on those of the
    assistant.  ``rewritten_at`` is null, or the place from 0 of the first turn at
    which the template changed earlier turns; ``texts`` then ends before it.

    Rows go by ``turn``, ties by role and text, nulls first, and repeated rows stay.
    A null role or text counts as empty.  Rows without ``conv_id`` belong to no
    conversation and are left out.  A conversation becomes one string, so it has to
    fit in a task; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for conv_id, turns in zip(*map(pa.Array.to_pylist, batch.columns)):
                turns = [(t["role"] or "", t["text"] or "") for t in turns]
                formatted, spans, rewritten = locate_texts(template, turns)
                texts = [{"role": role, "start": a, "stop": b} for (role, _), (a, b) in zip(turns, spans)]
                out.append({"conv_id": conv_id, "formatted": formatted, "texts": texts, "rewritten_at": rewritten})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    place = pa.struct([("role", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
    schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()), ("texts", pa.list_(place)), ("rewritten_at", pa.int32())])
    turns = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns")) \
        .mapInArrow(run, f"conv_id long, formatted string, texts {SPANS}, rewritten_at int")


def read_conversations(formatted: DataFrame, role: str = "assistant") -> DataFrame:
    """``(conv_id, turns, learned, chars)`` read back from conversations that ``render_turns`` formatted.

    ``turns`` holds roles and texts as they were; ``learned`` joins the texts of
    ``role``, which training takes a loss on, cut out by their places; ``chars`` is
    the length of the formatted string.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, learned, chars = [], [], []
            for text, places in zip(batch.column("formatted").to_pylist(), batch.column("texts").to_pylist()):
                turns.append([{"role": r, "text": t} for r, t in read_turns(text)])
                learned.append("".join(unescape(text[p["start"]: p["stop"]]) for p in places if p["role"] == role))
                chars.append(len(text))
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), pa.array(turns, kind), pa.array(learned, pa.string()), pa.array(chars, pa.int64())],
                                             ["conv_id", "turns", "learned", "chars"])

    return formatted.select("conv_id", "formatted", "texts") \
        .mapInArrow(run, "conv_id long, turns array<struct<role:string,text:string>>, learned string, chars long")
