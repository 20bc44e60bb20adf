"""Almost equal spellings against all pairs."""

import itertools
import random

from postlens.operators.spelling import spelling_variants
from postlens.plans.post_queries import spelling_variants as query
from tests.support import sf_dir


def near(a, b):
    """Whether one inserted, deleted or replaced character turns a into b."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain(counts):
    out = set()
    for a, b in itertools.combinations(sorted(counts), 2):
        if near(a, b):
            a, b = (b, a) if counts[b] > counts[a] else (a, b)
            out.add((a, b, counts[a], counts[b]))
    return out


def test_pairs(spark):
    make = random.Random(2)
    terms = {"".join(make.choices("abé𝄞", k=make.randrange(1, 6))) for _ in range(300)} | {"", "ab" * 3000, "ab" * 3000 + "a", "ba" * 3000}
    counts = {t: make.randrange(1, 4) for t in terms}
    got = [tuple(r) for r in spelling_variants(spark.createDataFrame(list(counts.items()), "term string, n long")).collect()]
    assert len(got) == len(set(got)) and set(got) == plain(counts)


def test_keywords(spark):
    folder = sf_dir("0.001")
    rows = spark.read.parquet(f"{folder}/labeled_posts.parquet").where("trim(target) in ('0', '1') and keyword is not null").groupBy("keyword").count().collect()
    assert {tuple(r) for r in query(spark, folder, "keywords").collect()} == plain({r[0]: r[1] for r in rows})
