"""Byte-level BPE encoding in linear time, and decoding.

Instead of merging pairs step by step, the encoder takes the longest vocabulary
match at each position and steps back when two neighbours could not both have
come out of the merges.  Whether two tokens can stand side by side depends on
these two only, so the answers are kept.  Bytes are mapped to Latin-1 characters
for the automaton that finds the matches.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

# The split pattern that belongs to the vocabulary; each match is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 300_000  # encoded pieces and pair answers that a worker remembers at once
STOPS = ".,;:!?"


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file (one base64 token and its rank per line), by rank."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


class BytePairEncoder:
    """Encoder and decoder of one vocabulary, built from its tokens by rank."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens = tokens
        self.pattern = regex.compile(pattern)
        self.ranks = {token: rank for rank, token in enumerate(tokens) if token}
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.sizes = [len(token) for token in tokens]
        self.width = max(self.sizes)
        self.parts: list[tuple[int, int] | None] = [None] * len(tokens)
        self.merged: dict[tuple[int, int], int] = {}
        self.fits: dict[tuple[int, int], bool] = {}
        self.shorter: list[int] = [-1] * len(tokens)
        for rank, token in enumerate(tokens):
            self._add(rank, token)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)))
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self.recent: dict[str, bytes] = {}
        self.earlier: dict[str, bytes] = {}

    def _add(self, rank: int, token: bytes) -> None:
        """Learn the two tokens whose merge makes ``token``, and its longest proper prefix that is a token."""
        for end in range(len(token) - 1, 0, -1):
            if (prefix := self.ranks.get(token[:end])) is not None:
                self.shorter[rank] = prefix
                break
        for cut in range(1, len(token)):
            left, right = self.ranks.get(token[:cut], rank), self.ranks.get(token[cut:], rank)
            if left < rank and right < rank and self._compatible(left, right, rank):
                self.parts[rank] = (left, right)
                self.merged[left, right] = rank
                return

    def _compatible(self, left: int, right: int, limit: int) -> bool:
        """Whether merges ranked below ``limit`` leave the border between the tokens alone.

        The last merge inside either token is undone, latest first.  If the
        tokens that then meet at the border merge earlier than the one undone,
        the border would have disappeared before.
        """
        while True:
            if self.merged.get((left, right), limit) < limit:
                return False
            inner_left, inner_right = self.parts[left], self.parts[right]
            if inner_left and (not inner_right or left > right):
                limit, left = left, inner_left[1]
            elif inner_right:
                # Equal merges run from left to right, so the left one comes first.
                limit, right = right + 1, inner_right[0]
            else:
                return True

    def _side_by_side(self, left: int, right: int) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= KEPT_PIECES:
                self.fits.clear()
            known = self.fits[left, right] = self._compatible(left, right, len(self.tokens))
        return known

    def encode_piece(self, piece: bytes) -> list[int]:
        """Token ids of one match of the split pattern."""
        if (whole := self.ranks.get(piece)) is not None:
            return [whole]
        text, size, width, sizes, fits = piece.decode("latin-1"), len(piece), self.width, self.sizes, self.fits
        reach, find = self.automaton.longest_prefix, self.automaton.get
        out, at, last, token = [], 0, -1, -1
        closed = set()  # positions that no valid encoding reaches
        while at < size:
            if token < 0:
                ahead = text[at: at + width]
                length = reach(ahead)  # as far as any token goes; none need end there
                while (token := find(ahead[:length], -1)) < 0:
                    length -= 1
            while token >= 0:
                end = at + sizes[token]
                if end not in closed and (last < 0 or (fit := fits.get((last, token)))
                                          or fit is None and self._side_by_side(last, token)):
                    break
                token = self.shorter[token]
            if token >= 0:
                out.append(token)
                at, last, token = end, token, -1
            else:
                closed.add(at)
                token = out.pop()
                at -= sizes[token]
                last = out[-1] if out else -1
        return out

    def _piece(self, piece: str) -> bytes:
        """Ids of one match of the split pattern as little-endian bytes; recent ones are remembered."""
        ids = self.recent.get(piece)
        if ids is None:
            ids = self.earlier.get(piece)
            if ids is None:
                ids = np.array(self.encode_piece(piece.encode()), "<u4").tobytes()
            if len(self.recent) >= KEPT_PIECES:
                self.earlier, self.recent = self.recent, {}
            if len(piece) <= 64:
                self.recent[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text`` as unsigned 32-bit integers.

        A space before a visible character always starts a new match of the split
        pattern.  Text is cut there first; a run of letters, with punctuation after
        it or not, needs no pattern.  Everything between such words is matched in
        one stretch.
        """
        piece, encoded, rest, space = self._piece, [], [], ""
        for word in text.split(" "):
            plain = word.isalpha()
            if plain or (stem := word.rstrip(STOPS)).isalpha():
                if rest:
                    encoded.extend(map(piece, self.pattern.findall("".join(rest))))
                    rest = []
                if plain:
                    encoded.append(piece(space + word))
                else:
                    encoded += piece(space + stem), piece(word[len(stem):])
            else:
                rest.append(space + word)
            space = " "
        encoded.extend(map(piece, self.pattern.findall("".join(rest))))
        return np.frombuffer(b"".join(encoded), "<u4")

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for."""
        starts, lengths = self.starts[ids], self.starts[ids.astype(np.int64) + 1] - self.starts[ids]
        ends = np.cumsum(lengths)
        return self.bytes[np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)].tobytes()


_encoders: dict[str, BytePairEncoder] = {}


def _encoder(tokens: list[bytes], name: str) -> BytePairEncoder:
    """The worker's encoder of a vocabulary, built once per process."""
    if name not in _encoders:
        _encoders.clear()
        _encoders[name] = BytePairEncoder(tokens)
    return _encoders[name]


def encode_documents(docs: DataFrame, rank_file: str, with_ids: bool = True) -> DataFrame:
    """``docs`` encoded: ``doc_id``, ``n_tokens``, two digests and, if wanted, ``ids``.

    ``rank_file`` is read by the driver only.  ``ids_sha256`` covers the ids as
    little-endian unsigned 32-bit integers, ``decoded_sha256`` the bytes that the
    ids decode to.  Null and empty texts have no tokens.  Every row is encoded by
    itself, repeated ones too; other columns are ignored.
    """
    tokens = read_ranks(rank_file)
    name = hashlib.sha256(b"\0".join(tokens)).hexdigest()
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokens)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value, name)
        for batch in batches:
            for start in range(0, len(batch), 1000):
                part = batch.slice(start, 1000)
                rows = []
                for text in part.column(1):
                    ids = encoder.encode(text.as_py() or "")
                    rows.append((len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(encoder.decode(ids)).hexdigest(),
                                 ids.astype(np.int32) if with_ids else None))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), pa.string(), pa.list_(pa.int32())))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns],
                                                 ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"])

    out = docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_tokens long, ids_sha256 string, "
                "decoded_sha256 string, ids array<int>")
    return out if with_ids else out.drop("ids")
