"""Language identification with a small bidirectional recurrent network over bytes.

A gated recurrent layer reads each window of bytes forwards, another backwards.
Both states at a position give its language probabilities, and a document's
probabilities are the mean over its letters.  The network is trained on the
driver from a bounded sample; prediction reads whole texts on the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from threadlens.llm.text_batches import text_slices

UNKNOWN = "und"
WINDOW = 64  # bytes that the network reads at once
HIDDEN = 8
IS_LETTER = np.zeros(256, bool)
IS_LETTER[65:91] = IS_LETTER[97:123] = IS_LETTER[0xC3:0xF5] = True  # a lead byte stands for its character
SAMPLE = 200  # training texts per language
SAMPLE_CHARS = 600  # characters of each


def _run(steps: np.ndarray, layer: list[np.ndarray], keep: list | None = None) -> np.ndarray:
    """States of one gated recurrent layer after each step; ``steps`` holds one row of bytes per step.

    ``layer`` holds what bytes and states add to the two gates and to the fresh
    state.  Gates are the logistic function, written with the faster tanh.
    """
    gate_input, fresh_input, gate_state, fresh_state = layer
    size, kind = fresh_state.shape[0], fresh_state.dtype
    states = np.empty((*steps.shape, size), kind)
    state = np.zeros((steps.shape[1], size), kind)
    gates, fresh = np.empty((steps.shape[1], 2 * size), kind), np.empty_like(state)
    for t, column in enumerate(steps):
        if keep is not None:
            gates, fresh = np.empty_like(gates), np.empty_like(fresh)
        np.take(gate_input, column, axis=0, out=gates, mode="clip")
        gates += state @ gate_state
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        np.take(fresh_input, column, axis=0, out=fresh, mode="clip")
        past = state @ fresh_state
        if keep is not None:
            keep.append((state, gates, fresh, past.copy()))
        past *= gates[:, size:]
        fresh += past
        np.tanh(fresh, out=fresh)
        state = np.subtract(state, fresh, out=states[t])
        state *= gates[:, :size]
        state += fresh
    return states


def _run_back(steps: np.ndarray, layer: list, keep: list, d_states: np.ndarray) -> list[np.ndarray]:
    """Backpropagation through time for ``_run``: the gradients of the layer's weights."""
    grads = [np.zeros_like(w) for w in layer]
    carried = np.zeros_like(d_states[0])
    size = carried.shape[1]
    for t in range(len(steps) - 1, -1, -1):
        state, gates, fresh, past = keep[t]
        stay, use = gates[:, :size], gates[:, size:]
        total = d_states[t] + carried
        d_fresh = total * (1 - stay) * (1 - fresh * fresh)
        d_gates = np.concatenate((total * (state - fresh), d_fresh * past), axis=1) * gates * (1 - gates) * 2
        np.add.at(grads[0], steps[t], d_gates)
        np.add.at(grads[1], steps[t], d_fresh)
        grads[2] += state.T @ d_gates
        grads[3] += state.T @ (d_fresh * use)
        carried = total * stay + d_gates @ layer[2].T + (d_fresh * use) @ layer[3].T
    return grads


@dataclass
class ByteNetwork:
    """Weights of both directions and of the output, and the languages in output order."""

    languages: list[str]
    layers: list[list[np.ndarray]]
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every position: (steps, windows, languages)."""
        steps = np.ascontiguousarray(windows.T, np.intp)
        logits = _run(steps, self.layers[0]) @ self.output[:HIDDEN] + self.bias
        logits += (_run(steps[::-1], self.layers[1]) @ self.output[HIDDEN:])[::-1]
        return _softmax(logits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits)  # states lie between -1 and 1, which keeps logits small
    raised /= (raised @ np.ones(logits.shape[-1], raised.dtype))[..., None]
    return raised


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's bytes cut into windows, the last one padded with zeros: (windows, windows per row)."""
    counts = -(-np.diff(offsets) // WINDOW)
    first = (np.cumsum(counts) - counts) * WINDOW
    padded = np.zeros(int(counts.sum()) * WINDOW, np.uint8)
    padded[np.arange(len(data)) + np.repeat(first - offsets[:-1], np.diff(offsets))] = data
    return padded.reshape(-1, WINDOW), counts


def train_language_network(texts: list[str], labels: list[str], steps: int = 250, batch: int = 128,
                           rate: float = 0.02, seed: int = 7) -> ByteNetwork:
    """Train on labelled texts, every position of a text carrying its label, with Adam."""
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    slices = [(w, c) for _, _, data, offsets in text_slices(pa.array(texts)) for w, c in [_windows(data, offsets)]]
    windows = np.concatenate([w for w, _ in slices])
    wanted = np.repeat([languages.index(x) for x in labels], np.concatenate([c for _, c in slices]))
    n = len(languages)
    shapes = [(256, 2 * HIDDEN), (256, HIDDEN), (HIDDEN, 2 * HIDDEN), (HIDDEN, HIDDEN)] * 2 + [(2 * HIDDEN, n), (n,)]
    weights = [rng.normal(0, 0.3, shape).astype(np.float32) for shape in shapes]
    mean, spread = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    by_language = [np.flatnonzero(wanted == k) for k in range(n)]
    for step in range(1, steps + 1):
        pick = np.concatenate([rng.choice(rows, -(-batch // n)) for rows in by_language])
        columns = np.ascontiguousarray(windows[pick].T, np.intp)
        orders = columns, columns[::-1]
        kept: list[list] = [[], []]
        ahead, behind = (_run(orders[d], weights[4 * d: 4 * d + 4], kept[d]) for d in (0, 1))
        states = np.concatenate((ahead, behind[::-1]), axis=2)
        error = _softmax(states @ weights[8] + weights[9])
        error[:, np.arange(len(pick)), wanted[pick]] -= 1
        error *= (columns > 0)[:, :, None] / np.float32(columns.size)
        d_states = error @ weights[8].T
        parts = d_states[:, :, :HIDDEN], d_states[::-1, :, HIDDEN:]
        grads = [g for d in (0, 1) for g in _run_back(orders[d], weights[4 * d: 4 * d + 4], kept[d], parts[d])]
        grads += np.tensordot(states, error, ((0, 1), (0, 1))), error.sum(axis=(0, 1))
        for w, g, m, v in zip(weights, grads, mean, spread):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return ByteNetwork(languages, [weights[:4], weights[4:8]], weights[8], weights[9])


def labelled_sample(docs: DataFrame, per_language: int = SAMPLE, chars: int = SAMPLE_CHARS) -> tuple[list[str], list[str]]:
    """A stretch of ``chars`` characters from up to ``per_language`` texts of each language, in a fixed random order."""
    chance = F.xxhash64("text")
    start = F.pmod(chance, F.greatest(F.length("text") - chars, F.lit(1))).cast("int") + 1
    rows = docs.where("lang is not null and length(text) > 0") \
        .select("lang", F.substring(F.col("text"), start, F.lit(chars)).alias("part"), chance.alias("chance")) \
        .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("chance", "part"))) \
        .where(F.col("rank") <= per_language).orderBy("lang", "rank").select("part", "lang").toArrow()
    return rows["part"].to_pylist(), rows["lang"].to_pylist()


def identify_languages(docs: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the probability of that language from 0 to 1.

    Only ``text`` is read.  A text that is null, empty or without a letter is
    ``und`` with score 0, as is every text if there was nothing to train from
    (``network`` is None).  Long texts are read to their end; repeated rows are
    predicted alike.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for start, stop, data, offsets in text_slices(batch.column(at), 1 << 20):
                windows, counts = _windows(data, offsets)
                owner = np.repeat(np.arange(stop - start), counts)
                inside = IS_LETTER[windows]
                # Lead bytes also stand for signs and digits; only the characters tell whether there is a letter.
                lettered = np.asarray(pc.fill_null(pc.match_substring_regex(batch.column(at).slice(start, stop - start), r"\p{L}"), False))
                bare = (lettered & (np.bincount(owner, inside.sum(axis=1), stop - start) == 0))[owner]
                inside[bare] = windows[bare] == 0xC2  # the few letters among Latin-1 signs
                letters = np.bincount(owner, inside.sum(axis=1), stop - start)
                languages = network.languages if network else []
                pooled = np.zeros((stop - start, max(len(languages), 1)))
                for a in range(0, len(windows) if network else 0, 4096):
                    part = windows[a: a + 4096]
                    chances = network.probabilities(part)
                    chances *= inside[a: a + 4096].T[:, :, None]
                    sums = chances.sum(axis=0)
                    np.add.at(pooled, owner[a: a + 4096], sums)
                best, known = pooled.argmax(axis=1), lettered & bool(languages)
                score = np.where(known, pooled.max(axis=1) / np.maximum(letters, 1), 0.0).clip(0, 1)
                names = [languages[k] if ok else UNKNOWN for k, ok in zip(best, known)]
                rows = batch.slice(start, stop - start)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(score)],
                                                 [*rows.schema.names, "lang_pred", "score"])

    plain = docs.drop("lang_pred", "score")
    schema = T.StructType([*plain.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    return plain.mapInArrow(predict, schema)


def network_from(docs: DataFrame) -> ByteNetwork | None:
    """Train on a sample of ``docs(text, lang)``; None if no text has a language."""
    texts, labels = labelled_sample(docs)
    return train_language_network(texts, labels) if texts else None
