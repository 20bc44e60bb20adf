"""Operators on documents against plain Python over small tables with odd rows."""

import hashlib
import re

import numpy as np
import pytest

from postlens.llm import language_id, suffix_dedup, toxicity
from postlens.llm.mixing import count_words, mix, mixed_texts
from postlens.llm.ngram_join import join_similar
from postlens.llm.suffix_dedup import remove_repeated_strings
from postlens.llm.text_blocks import Block
from postlens.llm.window_dedup import remove_repeated_windows

SCHEMA = "doc_id long, text string, lang string, source string, size string, block int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Made-up texts: a shared passage, copies, near copies, ties, empty and null texts, one long text.
PASSAGE = " ".join(f"shared{i}" for i in range(20))
BASE = [f"word{i % 97}x{i % 31}" for i in range(120)]
TEXTS = [
    " ".join(BASE),
    "before " + PASSAGE + " after",
    PASSAGE + "\néè other words 中文 behind it",
    " ".join(BASE),
    " ".join(BASE[:60] + ["edit"] + BASE[61:]),
    None,
    "",
    " \t\n ",
    "one",
    "ONE",
    "aaaa" * 100,
    "aaaa" * 90,
    " ".join(f"long{i}" for i in range(3000)) + " " + PASSAGE,
    "two words",
    PASSAGE + " " + PASSAGE,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 15, t, None if i % 4 == 0 else "en", [None, "a", "b"][i % 3], "x", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (None, "a row without an id", None, None, None, None)], SCHEMA).repartition(3)


def by_id(docs):
    return sorted((r.doc_id, r.text or "") for r in docs.collect() if r.doc_id is not None)


def expected_removal(docs, units, size):
    seen, out = {}, {}
    for doc_id, text in by_id(docs):
        parts = units(text)
        marks, keys = [False] * len(parts), [tuple(parts[k : k + size]) for k in range(len(parts) - size + 1)]
        for k, key in enumerate(keys):
            if seen.setdefault(key, doc_id) < doc_id:
                marks[k : k + size] = [True] * size
        out[doc_id] = parts, marks
    return out


def test_repeated_windows(docs):
    got = {r.doc_id: r for r in remove_repeated_windows(docs, 13).collect()}
    want = expected_removal(docs, WORD.findall, 13)
    assert got.keys() == want.keys()
    for doc_id, (words, marks) in want.items():
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(words), sum(marks))
        assert got[doc_id].kept == " ".join(w for w, m in zip(words, marks, strict=True) if not m)
        assert sum(s.stop - s.start for s in got[doc_id].spans) == sum(marks)


@pytest.mark.parametrize("length", [5, 50])
def test_repeated_strings(docs, length):
    got = {r.doc_id: r for r in remove_repeated_strings(docs, length).collect()}
    want = expected_removal(docs, lambda t: list(t.encode()), length)
    assert got.keys() == want.keys()
    for doc_id, (data, marks) in want.items():
        assert bytes(got[doc_id].kept) == bytes(b for b, m in zip(data, marks, strict=True) if not m)
        runs = sum(m and not (k and marks[k - 1]) for k, m in enumerate(marks))
        assert (got[doc_id].n_bytes, len(got[doc_id].spans)) == (len(data), runs)


def test_copies_in_a_block_are_sent_once():
    # Made-up text: many copies of one passage, then a long run of one letter.
    copies = [PASSAGE.encode()] * 500 + [b"a" * 20000]
    ends = np.cumsum([0, *map(len, copies)])
    block = Block(0, np.arange(501), ends, np.frombuffer(b"".join(copies), np.uint8))
    sent = suffix_dedup._sent(block, np.array([False]), 50)
    assert len(sent.keys) <= len(PASSAGE) + 50
    assert set(sent.ids.tolist()) == {0, 500}
    assert len(sent.places) > 10000


@pytest.mark.parametrize(("words", "similarity"), [(4, 85), (5, 80), (1, 60)])
def test_similar_sets(docs, words, similarity):
    sets = {}
    for doc_id, text in by_id(docs):
        found = WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))
        sets[doc_id] = {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= similarity * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in join_similar(docs, words, similarity).collect()}
    assert got == {i: (len(s), group[i]) for i, s in sets.items()}


def test_mix(docs):
    mixed = mix(docs, block_words=8)
    rows = mixed.collect()
    assert sorted(map(str, rows)) == sorted(map(str, mix(docs.repartition(5), block_words=8).collect()))
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, target = {}, {}
    for r in rows:
        taken[r.source_size] = taken.get(r.source_size, 0) + r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 8 for s in taken)
    assert abs(sum(target.values()) - sum(r.size for r in rows)) < 1e-6
    texts = mixed_texts(docs, mixed)
    assert texts.columns == docs.columns
    assert texts.select(count_words("text").alias("n")).groupBy().sum("n").first()[0] == sum(taken.values())


def test_languages(spark):
    # Invented sentences from two small vocabularies.
    rows = [(i, " ".join((["the", "wind", "and", "rain"], ["der", "wind", "und", "regen"])[i % 2][(i + k) % 4] for k in range(9)), ["en", "de"][i % 2]) for i in range(40)]
    table = spark.createDataFrame([*rows, (50, None, "en"), (51, "123 !?", "de"), (52, "the rain", None)], "doc_id long, text string, lang string")
    model = language_id.train(table)
    got = {r.doc_id: r for r in language_id.identify(table, model).collect()}
    assert all(got[i].lang_pred == lang for i, _, lang in rows)
    assert [got[i].lang_pred for i in (50, 51, 52)] == ["und", "und", "en"]
    assert all(0 <= r.score <= 1 for r in got.values())
    nothing = language_id.train(table.where("false"))
    assert {r.lang_pred for r in language_id.identify(table, nothing).collect()} == {"und"}


def test_code_lengths_are_those_of_a_code():
    import numpy as np

    data = b"\n\n" + b"abracadabra abraxas " * 3
    grams = [data[i] << 16 | data[i + 1] << 8 | data[i + 2] for i in range(len(data) - 2)]
    known, n = np.unique(grams, return_counts=True)
    model = language_id._build(["x"], np.zeros(len(known), int), known, n, 2)
    inside = 2.0 ** -model.bits[0].astype(float)
    unseen = 256 - (inside.shape[1] - 1)
    assert np.allclose(inside[:, :-1].sum(1) + unseen * inside[:, -1], 1, atol=1e-4)


def test_toxicity(spark):
    # Invented texts; "zork" marks the toxic ones.
    rows = [(i, f"some plain words number {i % 13} " + ("you zork go" if i % 3 == 0 else "you all go"), int(i % 3 == 0)) for i in range(150)]
    table = spark.createDataFrame([*rows, (200, None, 1), (201, "", 0)], "doc_id long, text string, toxic int")
    model = toxicity.train(table.where("doc_id >= 60"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table, model).collect()}
    assert all((got[i] >= 0.5) == bool(toxic) for i, _, toxic in rows)
    assert 0 <= got[200] == got[201] <= 1
    one_class = toxicity.train(table.where("toxic = 0"))
    assert all(r.score < 0.5 for r in toxicity.score_toxicity(table, one_class).collect())


def test_empty_tables(docs):
    none = docs.where("false")
    for job in (remove_repeated_windows, remove_repeated_strings, join_similar, mix):
        assert job(none).collect() == []


def test_digest_of_kept_words(docs):
    from pyspark.sql import functions as F

    row = remove_repeated_windows(docs).select("kept", F.sha2("kept", 256).alias("digest")).first()
    assert row.digest == hashlib.sha256(row.kept.encode()).hexdigest()
