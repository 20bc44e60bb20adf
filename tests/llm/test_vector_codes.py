"""Vector codes against a plain search of all entries in Python integers."""

import math
import os

import numpy as np
import pytest

from postlens.llm import vector_codes
from postlens.llm.queries import vectors_compressed


def plain(rows, parts, entries, rounds, scale):
    """Codes and errors by vec_id, and the codebooks, with every distance measured."""
    good = sorted((i, [math.floor(scale * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    width = len(good[0][1]) // parts
    cut = [(i, [v[p * width : (p + 1) * width] for p in range(parts)]) for i, v in good]
    books = [[v[p] for _, v in cut[:entries]] for p in range(parts)]

    def assign():
        found = {}
        for i, v in cut:
            best = [min((sum((a - b) ** 2 for a, b in zip(v[p], e, strict=True)), k) for k, e in enumerate(books[p])) for p in range(parts)]
            found[i] = ("".join(f"{k:02x}" for _, k in best), sum(d for d, _ in best), [k for _, k in best])
        return found

    for _ in range(rounds):
        found = assign()
        for p in range(parts):
            for k in range(len(books[p])):
                own = [v[p] for i, v in cut if found[i][2][p] == k]
                if own:
                    books[p][k] = [sum(c) // len(own) for c in zip(*own, strict=True)]
    return {i: (c, e) for i, (c, e, _) in assign().items()}, books


@pytest.mark.parametrize("entries", [5, 40])
def test_codes(spark, entries):
    """Made-up vectors in clusters, with copies, ties and rows that cannot be used."""
    make = np.random.default_rng(9)
    centres = make.normal(size=(7, 12)) * 0.4
    rows = [(i * 3, (centres[i % 7] + make.normal(size=12) * 0.05).tolist()) for i in range(150)]
    rows += [(1, rows[4][1]), (2, rows[4][1]), (4, [0.0] * 12), (5, [-0.0001] * 12), (7, [1e5] + [0.0] * 11)]
    odd = [(901, None), (902, [None] * 12), (903, [float("nan")] * 12), (904, [float("-inf")] * 12)]
    table = spark.createDataFrame([(i, v, "a", 1) for i, v in rows + odd], "vec_id long, embedding array<double>, label string, v int").repartition(5)
    codes, books = vector_codes.compress_vectors(table, entries=entries, rounds=3)
    want, want_books = plain([r for r in rows if r[0] != 7] + [(7, [65536.0] + [0.0] * 11)], 4, entries, 3, 1024)
    assert books.tolist() == want_books
    assert {r.vec_id: (r.code, r.error) for r in codes.collect()} == want


def test_pivots_spare_distances():
    make = np.random.default_rng(3)
    centres = make.normal(size=(64, 4, 8)) * 300
    own = np.floor(centres[make.integers(0, 64, 4000)] + make.normal(size=(4000, 4, 8)) * 20).astype(np.int64)
    books = own[:64].transpose(1, 0, 2)
    pivots = vector_codes.choose_pivots(books, 12)
    known = np.stack([vector_codes._lengths(own[:, p], pivots[p]) for p in range(4)], 1).astype(np.float32)
    found = vector_codes.nearest_entries(own, known, vector_codes.Coder(books, pivots))
    every = ((own[:, :, None] - books[None]) ** 2).sum(3)
    assert (found.codes == every.argmin(2)).all()
    assert found.measured < every.size / 3


def test_odd_tables(spark):
    """No vectors at all, a single one, and vectors of two lengths."""
    schema = "vec_id long, embedding array<float>, label int"
    codes, books = vector_codes.compress_vectors(spark.createDataFrame([], schema))
    assert codes.collect() == [] and books.size == 0
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5, 1.0, 1.5], None)], schema))
    assert [(r.code, r.error) for r in codes.collect()] == [("00000000", 0)]
    codes, _ = vector_codes.compress_vectors(spark.createDataFrame([(1, [0.5], 1), (2, [0.5, 0.0, 0.0, 0.0, 1.0], 1), (3, [], 1)], schema))
    assert {r.vec_id: r.error for r in codes.collect()} == {1: 0, 2: 0, 3: 0}


def test_label_errors(spark):
    rows = vectors_compressed(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "embeddings.parquet")).collect()}
    total = {}
    for r in rows:
        total[labels[r.vec_id]] = total.get(labels[r.vec_id], 0) + r.error
    assert rows and all(r.label_error == total[labels[r.vec_id]] for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1
