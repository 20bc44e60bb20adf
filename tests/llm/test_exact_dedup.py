"""Exact copies against a grouping in plain Python, also where all fingerprints collide."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from postlens.llm.exact_dedup import BASES, PRIMES, PartHasher, find_copies

#: Made-up texts: copies, near copies, empty and null ones, several parts, odd characters.
ROWS = [
    (1, "a storm", "x"), (7, "a storm", None), (3, "a storm ", "x"), (4, "A storm", "x"), (5, "", "x"), (6, None, "x"),
    (8, "é" * 40, "x"), (9, "é" * 40, "y"), (10, "é" * 39 + "e", "x"), (11, "\0", "x"), (12, "\0\0", "x"), (13, "ab" * 500, "x"),
    (14, "ab" * 500, "x"), (15, "ab" * 499 + "ba", "x"), (16, "ba" + "ab" * 499, "x"), (2, "once", "x"), (2, "once", "x"),
    (20, "same id", "x"), (20, "other text", "x"), (21, "other text", "x"),
]


def expected(rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        if doc_id is not None:
            groups[(text or "").encode()].append(doc_id)
    out = []
    for text, ids in groups.items():
        kept = False
        for i in ids:
            stays = i == max(ids) and not kept
            kept |= stays
            out.append((i, max(ids), len(ids), stays, hashlib.sha256(text).hexdigest()))
    return sorted(out)


def found(df):
    return sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.digest.hex()) for r in df.collect())


@pytest.mark.parametrize("part_bytes,primes", [(1 << 20, PRIMES), (16, PRIMES), (16, (2, 3)), (1 << 20, (2, 3))])
def test_copies(spark, part_bytes, primes):
    rows = [*ROWS, (None, "no id", "x")]
    # print and part are names that the operator uses itself.
    docs = spark.createDataFrame(rows, "doc_id long, text string, print string").selectExpr("*", "1 as part", "2 as digest")
    assert found(find_copies(docs, part_bytes, primes)) == expected(rows)


def test_no_documents(spark):
    assert find_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_parts_add_up():
    data = np.random.default_rng(2).integers(0, 256, 3000, np.uint8)
    hasher = PartHasher(1000)
    whole = [sum((int(x) + 1) * pow(b, i, p) for i, x in enumerate(data)) % p for b, p in zip(BASES, PRIMES, strict=True)]
    parts = hasher(data, np.array([0, 700, 700, 1700, 2500, 3000]), [0, 700, 700, 1700, 2500])
    assert [int(h.sum()) % p for h, p in zip(parts, PRIMES, strict=True)] == whole
