"""Toxic spans from a linear-chain conditional random field, summed up to document scores.

Labels say only whether a document is toxic.  Word stems that occur almost only
in toxic documents therefore mark the tokens to learn from.  The field learns
from the marked tokens how a word's form and its neighbours' tags make it toxic,
so that unseen forms of an insult are found too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from threadlens.llm.text_batches import LOWER, mix, run_spans, span_hashes, text_slices

STRETCH = 64  # words tagged as one chain
STEMS = (3, 4, 5, 6, 8)  # bytes of a word's beginning that serve as features, besides the whole word
BITS = 18
LEAST_SHARE = 0.03  # of toxic documents that chance is taken to give a form; languages differ in it
FALSE_FORMS = 1  # forms that chance may make telling, at most, on average
SAMPLE = 2500  # training documents per label
SAMPLE_CHARS = 4000  # of at most this many characters
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[128:] = True


def _tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of letters: starts, ends, tokens per row, and feature hashes (tokens, features)."""
    starts, ends, counts = run_spans(IS_LETTER[data], offsets)
    lower = LOWER[data]
    capital = (data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[:-1] == 0xC3)  # accented Latin capitals
    lower[1:][capital] += 0x20
    forms = [span_hashes(lower, starts, ends)]
    for length in STEMS:
        forms.append(mix(span_hashes(lower, starts, np.minimum(ends, starts + length)) + np.uint64(length)))
    return starts, ends, counts, (np.stack(forms, axis=1) & np.uint64((1 << BITS) - 1)).astype(np.int32)


def _chains(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut each row's tokens into stretches: place of every token in a (step, chain) table, and its shape."""
    chains = -(-counts // STRETCH)
    within = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    chain = np.repeat(np.cumsum(chains) - chains, counts) + within // STRETCH
    return within % STRETCH * int(chains.sum()) + chain, np.array([STRETCH, int(chains.sum())])


@dataclass
class ToxicField:
    """Emission weight of each feature for the toxic tag, tag transitions, and the document scale."""

    emission: np.ndarray
    bias: float
    transition: np.ndarray  # [tag before, tag]
    slope: float = 1.0
    offset: float = 0.0

    def marginals(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability that each token is toxic, by forward and backward sums over its chain."""
        return self._sums(features, counts)[0]

    def _sums(self, features: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place, shape = _chains(counts)
        score = np.zeros(shape.prod())
        score[place] = self.emission[features].sum(axis=1) + self.bias
        lift = np.exp(np.clip(score, -30, 30)).reshape(shape)  # against the clean tag's 1
        step = np.exp(self.transition)
        ahead, behind = np.ones((2, *shape)), np.ones((2, *shape))  # share of the clean and the toxic tag
        for t in range(STRETCH):
            if t:
                ahead[:, t] = step.T @ ahead[:, t - 1]
            ahead[1, t] *= lift[t]
            ahead[:, t] /= ahead[:, t].sum(axis=0)
        for t in range(STRETCH - 2, -1, -1):
            after = behind[:, t + 1].copy()
            after[1] *= lift[t + 1]
            behind[:, t] = step @ after
            behind[:, t] /= behind[:, t].sum(axis=0)
        both = ahead * behind
        toxic = (both[1] / both.sum(axis=0)).reshape(-1)[place]
        later = behind[:, 1:].copy()
        later[1] *= lift[1:]
        pairs = ahead[:, None, :-1] * step[:, :, None, None] * later[None]
        pairs /= pairs.sum(axis=(0, 1))
        inner = np.zeros(shape.prod(), bool)
        inner[place] = True
        return toxic, (pairs * inner.reshape(shape)[1:]).sum(axis=(2, 3))

    def document_scores(self, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Expected number of toxic tokens, turned into the probability that a document is toxic."""
        return 1 / (1 + np.exp(-(self.slope * np.log(_expected(toxic, counts) + 0.01) + self.offset)))


def _expected(toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    # Faint doubts about many words of a long text are no finding.
    total = np.concatenate(([0.0], np.cumsum(np.where(toxic >= 0.5, toxic, 0.0))))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _marked(features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Tokens of toxic documents with a form that clean documents hardly ever have.

    A form tells if chance would hardly put so many of its documents on the toxic
    side.  Toxic documents that a telling form explains are then set aside: among
    the few left, a form needs only a few documents to tell, so that insults of
    rare languages are found after the common ones.
    """
    row = np.repeat(np.arange(len(counts)), counts)
    held = np.unique(row[:, None] * (1 << BITS) + features.astype(np.int64))
    owner, form = held >> BITS, held & ((1 << BITS) - 1)
    good = np.bincount(form[labels[owner] == 0], minlength=1 << BITS)
    clean, needed = (labels == 0).sum(), np.log(len(np.unique(form)) / FALSE_FORMS) if len(form) else 0.0
    telling, left = np.zeros(1 << BITS, bool), labels == 1
    while left.any():
        bad = np.bincount(form[left[owner]], minlength=1 << BITS)
        share = max(left.sum() / (left.sum() + clean), LEAST_SHARE)
        part = bad / np.maximum(bad + good, 1)
        # Chernoff's bound on the chance of that many toxic documents or more.
        surprise = bad * np.log(np.maximum(part, share) / share) + good * np.log(np.maximum(1 - part, 1e-300) / (1 - share))
        rare = (good == 0) | (bad * clean >= 25 * (good + 0.5) * left.sum())
        new = ~telling & (part > share) & (surprise >= needed) & rare
        if not new.any():
            break
        telling |= new
        left[owner[new[form]]] = False
    return telling[features].any(axis=1) & (labels[row] == 1)


def train_toxic_field(texts: list[str], labels: list[int], rounds: int = 40, rate: float = 0.25) -> ToxicField | None:
    """Learn from documents labelled 1 (toxic) or 0; None unless both labels occur."""
    wanted = np.array(labels, np.int64)
    if len(set(labels)) < 2:
        return None
    parts = [_tokens(data, offsets)[2:] for _, _, data, offsets in text_slices(pa.array(texts, pa.string()))]
    counts, features = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    marked = _marked(features, counts, wanted)
    row = np.repeat(np.arange(len(counts)), counts)
    inner = np.flatnonzero((row[1:] == row[:-1]) & ((np.arange(len(row))[1:] - (np.cumsum(counts) - counts)[row[1:]]) % STRETCH > 0))
    seen = np.zeros((2, 2))
    np.add.at(seen, (marked[inner].astype(int), marked[inner + 1].astype(int)), 1)
    field = ToxicField(np.zeros(1 << BITS), -3.0, np.zeros((2, 2)))
    weights = [field.emission, np.array([field.bias]), field.transition]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, rounds + 1):
        field.bias = float(weights[1][0])
        toxic, pairs = field._sums(features, counts)
        error = toxic - marked
        by_form = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), 1 << BITS)
        grads = [by_form + 0.2 * weights[0], np.array([error.sum()]), pairs - seen + 0.2 * weights[2]]
        for w, g, m, v in zip(weights, grads, mean, spread):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
    field.bias = float(weights[1][0])
    evidence = np.log(_expected(field.marginals(features, counts), counts) + 0.01)
    x = np.stack((evidence, np.ones(len(evidence))), axis=1)
    scale = np.zeros(2)
    for _ in range(50):  # Newton steps of a logistic regression on the documents' own labels
        p = 1 / (1 + np.exp(-(x @ scale)))
        bend = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(2)
        scale -= np.linalg.solve(bend, x.T @ (p - wanted) + 0.5 * scale)
    field.slope, field.offset = map(float, scale)
    return field


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE,
                    chars: int = SAMPLE_CHARS) -> tuple[list[str], list[int]]:
    """Up to ``per_label`` texts of either label, of ``chars`` characters or fewer, in a fixed random order."""
    order = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    # Texts that are too long drop out later, so more ids are drawn; their number is bounded.
    drawn = labels.where("toxic in (0, 1)").select("doc_id", "toxic").distinct() \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= 2 * per_label)
    rows = docs.where(F.length("text") <= chars).select("doc_id", "text").join(F.broadcast(drawn), "doc_id") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_label) \
        .orderBy("toxic", "rank").select("text", "toxic").toArrow()
    return rows["text"].to_pylist(), rows["toxic"].to_pylist()


def score_toxicity(docs: DataFrame, field: ToxicField | None, threshold: float = 0.7) -> DataFrame:
    """Per row of ``docs(doc_id, text)``: ``score``, ``predicted`` and the ``spans`` found toxic.

    Spans are pairs of character offsets (start, end) of neighbouring words that are more likely
    toxic than not.  Only the text is read, to its end.  Null and empty texts
    score like any text without a toxic word; so does everything if there was
    nothing to learn from (``field`` is None).  Repeated rows score alike; other
    columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop, data, offsets in text_slices(batch.column(1), 2 << 20):
                begins, ends, counts, features = _tokens(data, offsets)
                if field:
                    toxic = field.marginals(features, counts)
                    scores = field.document_scores(toxic, counts)
                else:
                    toxic, scores = np.zeros(len(begins)), np.zeros(stop - start)
                found = np.flatnonzero(toxic > 0.5)
                row = np.repeat(np.arange(stop - start), counts)[found]
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                spans: list[list[dict]] = [[] for _ in range(stop - start)]
                last = -2
                for token, owner in zip(found, row):
                    base, end = chars[offsets[owner]], int(chars[ends[token]] - chars[offsets[owner]])
                    if token == last + 1 and spans[owner]:
                        spans[owner][-1]["end"] = end
                    else:
                        spans[owner].append({"start": int(chars[begins[token]] - base), "end": end})
                    last = token
                kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, stop - start), pa.array(scores),
                     pa.array((scores >= threshold).astype(np.int32)), pa.array(spans, kind)],
                    ["doc_id", "score", "predicted", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        score, f"doc_id {kind}, score double, predicted int, spans array<struct<start: int, end: int>>")
