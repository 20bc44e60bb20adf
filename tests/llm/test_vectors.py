"""Operators on vectors against all pairs in numpy, and preference formatting."""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pytest

from postlens.llm.preference_chat import format_preferences
from postlens.llm.vector_dedup import link_vectors
from postlens.llm.vector_search import nearest_vectors
from postlens.session import checkpoint_root


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: clusters, copies, a scaled copy and unusable rows."""
    make = np.random.default_rng(4)
    centres = make.normal(size=(6, 8))
    rows = [(i * 5, (centres[i % 6] + make.normal(size=8) * 0.12).tolist()) for i in range(90)]
    rows += [(1, rows[0][1]), (2, rows[0][1]), (3, [2 * x for x in rows[1][1]])]
    return rows + [(1001, None), (1002, []), (1003, [0.0] * 8), (1004, [float("nan")] * 8), (1006, [None] * 8), (1007, [1.0, 2.0]), (1009, [2.0, 3.5]), (1010, [-1.0, 2.0]), (1008, [float("inf")] * 8)]


def usable(rows, length, zero):
    return [(i, v) for i, v in rows if v and len(v) == length and all(x is not None and np.isfinite(x) for x in v) and (zero or any(v))]


def links(rows):
    """n_links, component_id and kept of each vector, by comparing all pairs of a length."""
    want = {i: (0, i, True) for i, _ in rows}
    for length in {len(v or []) for _, v in rows}:
        if good := usable(rows, length, zero=False):
            units = np.array([np.array(v) / max(map(abs, v)) for _, v in good])
            units /= np.linalg.norm(units, axis=1, keepdims=True)
            linked = units @ units.T >= 0.95
            ids = np.array([i for i, _ in good])
            group, before = ids.copy(), None
            while before is None or (before != group).any():
                before, group = group, np.where(linked, group, 10**9).min(1)
            want |= {int(i): (int(n) - 1, int(g), bool(i == g)) for i, n, g in zip(ids, linked.sum(1), group, strict=True)}
    return want


def test_links(spark, vectors):
    # Vectors whose squares are no longer doubles, too.
    rows = vectors + [(1011, [1e-200, 1e-200]), (1012, [1e200, 1e200]), (1013, [5.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    want = links(rows)
    assert want[1009][1:] == (1007, False) and want[1012][1] == 1007 and want[1013] == (0, 1013, True)
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(table).collect()} == want
    assert link_vectors(table.where("vec_id = 1001")).collect()[0].n_links == 0


def test_links_of_many_blocks(spark):
    """Vectors without any order are written once, not once for each comparison, and no link between blocks is lost."""
    make = np.random.default_rng(6)
    units = make.normal(size=(6_010, 64)).astype(np.float32)
    units[5000:6000] = units[:1000] + make.normal(size=(1000, 64)).astype(np.float32) * 0.1
    units[6000:6010] = units[0]
    rows = list(enumerate(units.tolist()))
    folder = Path(urlparse(checkpoint_root(spark)).path, "postlens", "vector_dedup")
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    before = size()
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    assert got == links(rows)
    assert size() - before < 2 * units.nbytes


def test_nearest(spark, vectors):
    want = set()
    for length in (2, 8):
        good = usable(vectors, length, zero=True)
        ids, rows = np.array([i for i, _ in good]), np.floor(256 * np.array([v for _, v in good])).astype(int)
        for k in np.flatnonzero(ids % 3 == 0):
            scores = rows @ rows[k]
            best = [j for j in np.lexsort((ids, -scores)) if j != k][:5]
            want |= {(int(ids[k]), rank + 1, int(ids[j]), int(scores[j])) for rank, j in enumerate(best)}
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    assert {tuple(r) for r in nearest_vectors(table, table.where("vec_id % 3 = 0")).collect()} == want
    assert nearest_vectors(table.where("false"), table).collect() == []


def test_preferences(spark):
    # Made-up turns. Pair 1 differs in its last turn, pair 2 not at all, pair 3 goes on on one side.
    rows = [(1, s, t, r, x) for s in ("chosen", "rejected") for t, r, x in [(0, "user", "Hi <|end|>"), (1, "assistant", s)]]
    rows += [(2, s, 0, "user", None) for s in ("chosen", "rejected")]
    rows += [(3, "chosen", 0, "user", "q"), (3, "rejected", 0, "user", "q"), (3, "chosen", 1, "user", "more"), (3, "other", 1, "user", "x")]
    table = spark.createDataFrame(rows, "pair_id long, side string, turn int, role string, text string")
    got = {(r.pair_id, r.part, r.turn): (r.rendered, r.trained) for r in format_preferences(table).collect()}
    assert got == {
        (1, "prompt", 0): ("<|user|>\nHi < |end|><|end|>\n", False),
        (1, "chosen", 1): ("<|assistant|>\nchosen<|end|>\n", True),
        (1, "rejected", 1): ("<|assistant|>\nrejected<|end|>\n", True),
        (2, "prompt", 0): ("<|user|>\n<|end|>\n", False),
        (3, "prompt", 0): ("<|user|>\nq<|end|>\n", False),
        (3, "chosen", 1): ("<|user|>\nmore<|end|>\n", False),
    }
