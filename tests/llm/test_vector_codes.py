"""Vector codes against plain nearest-entry search."""

import hashlib
import random

import numpy as np
import pytest

from threadlens.llm import queries, vector_codes
from threadlens.llm.vector_codes import CellMemory, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks by comparing every part with every entry."""
    vectors = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int).reshape(len(rows), parts, -1)
    books = [vectors[:entries, p].copy() for p in range(parts)]

    def nearest(p):
        apart = ((vectors[:, p, None] - books[p][None]) ** 2).sum(axis=2)
        return apart.argmin(axis=1), apart.min(axis=1)

    for _ in range(rounds):
        for p in range(parts):
            home = nearest(p)[0]
            for e in set(home):
                members = vectors[home == e, p]
                books[p][e] = [int(s) // len(members) for s in members.sum(axis=0)]
    found = [nearest(p) for p in range(parts)]
    codes = ["".join(f"{found[p][0][i]:02x}" for p in range(parts)) for i in range(len(rows))]
    return codes, sum(f[1] for f in found).tolist(), np.stack(books)


@pytest.mark.parametrize("one_key", [False, True])
def test_codes_equal_plain_search(spark, monkeypatch, one_key):
    rng = random.Random(4)
    rows = [(i, [rng.choice([0.0, rng.gauss(0, 0.2), -0.1]) for _ in range(12)], i % 3 or None, "x") for i in range(300)]
    rows += [(400, rows[3][1], 1, "x")] * 40  # copies
    codes, errors, books = plain(rows, 4, 16, 2)
    if one_key:  # all cells share a key
        near = CellMemory(books)
        monkeypatch.setattr(vector_codes, "mix", lambda x: x * np.uint64(0))
        vectors = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 256).astype(int)
        index, distance = near.nearest(vectors)
        assert ["".join(f"{c:02x}" for c in row) for row in index] == codes and distance.sum(axis=1).tolist() == errors
        return
    shuffled = spark.createDataFrame(rng.sample(rows, len(rows)), SCHEMA).repartition(5)
    coded, found = compress_vectors(shuffled, parts=4, entries=16)
    assert (found == books).all()
    assert sorted((r.vec_id, r.code, r.error) for r in coded.collect()) == sorted(zip([r[0] for r in rows], codes, errors))


def test_cells_rule_out_most_entries():
    rng = np.random.default_rng(1)
    near = CellMemory(rng.normal(0, 30, (16, 64, 4)).astype(np.int64))
    near.nearest(rng.normal(0, 30, (500, 64)).astype(np.int64))
    assert near.counts.mean() < 32


def test_unusable_vectors_and_few_rows(spark):
    nan = float("nan")
    rows = [(1, None, 1, ""), (2, [0.5, None], 1, ""), (3, [nan, 0.5], 1, ""), (4, [0.5, float("inf")], 1, ""),
            (5, [0.5, -0.25], None, ""), (6, [0.5, 0.25], 1, ""), (7, [0.5], 1, ""), (8, [], 1, ""), (None, [0.5, -0.25], 2, ""),
            (9, [1e30, 0.5], 1, "")]
    coded, books = compress_vectors(spark.createDataFrame(rows, SCHEMA), parts=2)
    assert {(r.vec_id, r.code, r.error) for r in coded.collect()} == {
        (5, "0000", 0), (6, "0001", 0), (7, None, None), (8, None, None), (None, "0000", 0), (9, None, None)}
    assert books[1, :, 0].tolist() == [-64, 64, -64]
    empty, books = compress_vectors(spark.createDataFrame([], SCHEMA))
    assert empty.count() == 0 and books.size == 0


def test_errors_are_summed_by_label(spark, tmp_path):
    rng = random.Random(7)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(16)], i % 3 or None, "") for i in range(200)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    codes, errors, books = plain(rows, 16, 64, 2)
    by_label = {label: sum(e for e, r in zip(errors, rows) if r[2] == label) for label in (None, 1, 2)}
    digest = hashlib.sha256(",".join(str(x) for part in books for entry in part for x in entry).encode()).hexdigest()
    got = {tuple(r) for r in queries.vector_codes(spark, str(tmp_path)).collect()}
    assert got == {(r[0], c, e, by_label[r[2]], digest) for r, c, e in zip(rows, codes, errors)}
