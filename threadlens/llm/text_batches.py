"""Words of whole Arrow batches as numpy arrays, without a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = (32, 9, 10, 11, 12, 13)
IS_SPACE = np.isin(np.arange(256), SPACES)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
MIXER = np.uint64(0xD6E8FEB86659FD93)
HALF = np.uint64(32)


def text_slices(texts: pa.Array, max_bytes: int = 4 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Runs of rows with about ``max_bytes`` of UTF-8 text: (first row, end row, bytes, offsets).

    Null texts count as empty.  A longer text forms a run of its own, so
    working memory follows the longest text, not the batch.
    """
    filled = pc.fill_null(texts.cast(pa.large_string()), "")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    n = len(filled)
    _, offset_buffer, data_buffer = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[filled.offset: filled.offset + n + 1] if n else np.zeros(1, np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    start = 0
    while start < n:
        stop = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        stop = min(max(stop, start + 1), n)
        yield start, stop, data[offsets[start]: offsets[stop]], offsets[start: stop + 1] - offsets[start]
        start = stop


def run_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of true values that stay within one row: starts, ends and runs per row."""
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    borders = offsets[1:-1]
    borders = borders[(borders > 0) & (borders < len(inside))]
    first[borders] = inside[borders]
    last[borders - 1] = inside[borders - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, offsets))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = (x ^ (x >> HALF)) * MIXER
    x = (x ^ (x >> HALF)) * MIXER
    return x ^ (x >> HALF)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each byte span, read eight bytes at a time."""
    padded = np.concatenate((data, np.zeros(8, np.uint8)))
    eights = np.lib.stride_tricks.as_strided(padded, (len(data) + 1, 8), (1, 1), writeable=False)
    lengths = ends - starts
    out = np.zeros(len(starts), np.uint64)
    rows, offset = np.arange(len(starts)), 0
    while len(rows):
        piece = eights[starts[rows] + offset].reshape(-1).view(np.uint64)
        used = np.minimum(lengths[rows] - offset, 8).astype(np.uint64)
        piece = piece & (~np.uint64(0) >> ((np.uint64(8) - used) * np.uint64(8)))
        out[rows] = mix(out[rows] * GOLDEN + piece + used)
        offset += 8
        rows = rows[lengths[rows] > offset]
    return out


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words between white space, A-Z lower-cased, and the number of words per row."""
    starts, ends, counts = run_spans(~IS_SPACE[data], offsets)
    return span_hashes(LOWER[data], starts, ends), counts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Distinct word shingles per row: (row of each, hash of each), ordered by row and hash.

    A row with fewer than ``width`` words has its whole word sequence as one
    shingle; a row without words has none.
    """
    words, counts = word_hashes(data, offsets)
    row = np.repeat(np.arange(len(counts)), counts)
    n = max(len(words) - width + 1, 0)
    whole = np.flatnonzero(row[:n] == row[width - 1:]) if n else np.zeros(0, np.int64)
    hashes = np.full(len(whole), width, np.uint64)
    for j in range(width):
        hashes = mix(hashes * GOLDEN + words[whole + j])
    short = np.flatnonzero((counts > 0) & (counts < width))
    first = (np.cumsum(counts) - counts)[short]
    few = counts[short].astype(np.uint64)
    for j in range(width - 1):
        more = counts[short] > j
        few[more] = mix(few[more] * GOLDEN + words[first[more] + j])
    rows = np.concatenate((row[whole], short))
    hashes = np.concatenate((hashes, few))
    order = np.argsort(hashes)
    order = order[np.argsort(rows[order], kind="stable")]
    rows, hashes = rows[order], hashes[order]
    new = np.ones(len(rows), bool)
    new[1:] = (rows[1:] != rows[:-1]) | (hashes[1:] != hashes[:-1])
    return rows[new], hashes[new]
