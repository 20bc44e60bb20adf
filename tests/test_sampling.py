"""Balanced samples against sorting all digests in plain Python."""

import hashlib

import pytest

from postlens.operators.sampling import balanced_sample, lowest_digests


def plain(rows, k, seed=5):
    out = set()
    for label in {label for label, _ in rows}:
        ids = sorted({i for lab, i in rows if lab == label}, key=lambda i: hashlib.md5(f"{seed}:{i}".encode()).hexdigest())
        out |= {(label, i) for i in ids[:k]}
    return out


@pytest.fixture(scope="module")
def rows():
    rows = [(int(i % 5 == 0), i * 7919 - 10**6) for i in range(3000)]
    return rows + rows[:400] + [(1 - label, i) for label, i in rows[:50]]


@pytest.mark.parametrize("k", [None, 0, 1, 37, 600, 10_000])
def test_sample(spark, rows, k):
    labeled = spark.createDataFrame(rows, "label int, post_id long")
    got = [tuple(r) for r in balanced_sample(labeled, k).collect()]
    smaller = len({i for label, i in rows if label == 1})
    assert len(got) == len(set(got)) and set(got) == plain(rows, smaller if k is None else k)
    if k == 37:
        assert set(got) == {tuple(r) for r in balanced_sample(labeled.repartition(7), k).collect()}
        assert set(got) != {tuple(r) for r in balanced_sample(labeled, k, seed=6).collect()}


def test_one_class_or_none(spark, rows):
    labeled = spark.createDataFrame(rows, "label int, post_id long")
    assert balanced_sample(labeled.where("label = 1")).collect() == []
    assert balanced_sample(labeled.where("false"), 5).collect() == []


def test_uneven_digests(spark):
    """Digests that all lie close together are still ranked exactly."""
    digests = [("a", f"ff{i:030x}") for i in range(500)] + [("b", f"{i:032x}") for i in range(500)] + [(None, "0" * 32)]
    table = spark.createDataFrame(digests, "kind string, digest string")
    assert {tuple(r) for r in lowest_digests(table, "kind", "digest", 20).collect()} == {d for d in digests if d[0] and int(d[1][2:], 16) < 20}
