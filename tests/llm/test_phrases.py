"""Collocations against counts of all phrases in plain Python."""

import random
import re
from collections import Counter, defaultdict

import pytest

from postlens.llm.phrases import find_collocations

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain(rows, first, least):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = set()
        for p, a in candidates.items():
            for i in range(len(p)):
                for j in range(i + 2, len(p) + 1):
                    part = p[i:j]
                    if part != p and 100 * a >= 100 * f[part]:
                        inside.add(part)
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up(n):
    """Made-up sentences with fixed phrases, a very frequent pair and words that occur once."""
    make = random.Random(5)
    words = ["of", "the", "a", "Zürich", "fire", "STORM", "rain", "É", "x\x01", "road", "é"]
    fixed = ["state of emergency", "in spite of the", "Of The", "one two three four five six", "a a a a a a a"]
    rows = []
    for i in range(n):
        parts = [make.choice(words + fixed) if make.random() < 0.97 else f"rare{i}" for _ in range(make.randrange(1, 30))]
        text = "".join(p + make.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "\x0b", "?"]) for p in parts)
        rows.append((make.choice(["en", "en", "en", "de", None]), text))
    return [*rows, ("en", None), ("en", ""), ("fr", " . "), ("fr", "of the"), (None, None)]


@pytest.mark.parametrize("first,least,budget", [(2000, 5, 10**6), (2000, 5, 40), (7, 20, 300)])
def test_collocations(spark, first, least, budget):
    rows = made_up(400)
    # words and id are names that the operator uses itself.
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, words int, id string").repartition(3)
    assert sorted(map(tuple, find_collocations(docs, first, least, budget).collect())) == plain(rows, first, least)


def test_nothing_frequent(spark):
    schema = "lang string, text string"
    assert find_collocations(spark.createDataFrame([], schema)).collect() == []
    assert find_collocations(spark.createDataFrame([("en", "of the")], schema)).collect() == []
