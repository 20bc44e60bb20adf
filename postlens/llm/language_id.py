"""Language identification by prediction by partial matching.

For every language a tree of byte contexts holds how often each byte followed each
context of up to ``order`` bytes. A text's code length under a language is the sum of
the costs of its bytes: a byte that the longest known context has not seen costs an
escape and is coded by the next shorter one, without the bytes already excluded. The
statistics are frozen after training, so the cost of a byte depends only on its context
and all costs are computed once. The language with the shortest code wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.scratch import written
from postlens.operators.sampling import lowest_digests

#: Longest context in bytes.
ORDER = 3
#: Texts of each language that the trees learn from. This bounds the size of the model.
TEXTS_PER_LANGUAGE = 200
UNKNOWN = "und"

# Texts are preceded by line feeds, so that their first bytes have a full context too.
_PAD = 0x0A
_CHUNK = 1 << 17


@dataclass
class Model:
    """Contexts of all languages as an automaton, and what each byte costs in each of them.

    ``symbol`` numbers the bytes that occur in training, the last number is for all
    others. ``follow[context, symbol]`` is the longest known context after that symbol.
    ``bits[language, context, symbol]`` are code lengths.
    """

    languages: list[str]
    order: int
    symbol: np.ndarray
    follow: np.ndarray
    bits: np.ndarray


def _count_grams(texts: DataFrame, order: int) -> DataFrame:
    """How often each string of ``order`` + 1 bytes occurs in each language: lang, gram, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0), batch.column(1), strict=True):
                data = np.frombuffer(bytes([_PAD]) * order + text.as_py(), np.uint8)
                gram = np.zeros(len(data) - order, np.int64)
                for k in range(order + 1):
                    gram = gram << 8 | data[k : k + len(gram)]
                grams, n = np.unique(gram, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(n)), pa.array(grams), pa.array(n)], ["lang", "gram", "n"])

    counted = texts.select("lang", F.col("text").cast("binary")).mapInArrow(count, "lang string, gram long, n long")
    return counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def train(labelled: DataFrame, order: int = ORDER, texts_per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn the languages in ``lang`` from at most ``texts_per_language`` whole texts of each.

    The texts are chosen by a hash of doc_id. Rows with a null text or lang teach
    nothing. Without any such row the model knows no language.
    """
    if not 1 <= order <= 6:
        raise ValueError("order must be from 1 to 6")
    usable = labelled.select("doc_id", "lang", "text").where("text is not null and lang is not null")
    ids = written(usable.select("doc_id", "lang", F.md5(F.col("doc_id").cast("string")).alias("digest")).where("digest is not null").distinct(), "language_id")
    chosen = lowest_digests(ids, "lang", "digest", texts_per_language)
    # At most texts_per_language rows of two short columns for each language.
    texts = usable.join(F.broadcast(chosen.select("doc_id", "lang")), ["doc_id", "lang"], "left_semi")
    counts = _count_grams(texts, order).toArrow()
    langs, grams, n = counts["lang"].to_pylist(), np.asarray(counts["gram"]), np.asarray(counts["n"])
    languages = sorted(set(langs))
    return _build(languages, np.searchsorted(languages, langs) if langs else np.zeros(0, int), grams, n, order)


def _build(languages: list[str], lang: np.ndarray, grams: np.ndarray, n: np.ndarray, order: int) -> Model:
    used = np.unique([[_PAD] * len(grams)] + [grams >> 8 * k & 255 for k in range(order + 1)]).astype(int)
    size = len(used) + 1
    symbol = np.full(256, size - 1, np.int64)
    symbol[used] = np.arange(len(used))
    parts = [symbol[grams >> 8 * (order - k) & 255] for k in range(order + 1)]

    # The contexts of each length as numbers in base ``size``, and the context without its first byte.
    codes, first, shorter = [np.zeros(1, np.int64)], [0, 1], [np.zeros(1, np.int64)]
    where = np.zeros((order + 1, len(grams)), np.int64)
    for d in range(1, order + 1):
        code = np.zeros(len(grams), np.int64)
        for k in range(order - d, order):
            code = code * size + parts[k]
        known, where[d] = np.unique(code, return_inverse=True)
        where[d] += first[d]
        shorter.append(first[d - 1] + np.searchsorted(codes[d - 1], known % size ** (d - 1)))
        codes.append(known)
        first.append(first[d] + len(known))

    follow = np.zeros((first[-1], size), np.int32)
    for d in range(order + 1):
        own = slice(first[d], first[d + 1])
        if d:
            follow[own] = follow[shorter[d]]
        if d < order and len(codes[d + 1]):
            parent = np.searchsorted(codes[d], codes[d + 1] // size)
            real = codes[d][np.minimum(parent, len(codes[d]) - 1)] == codes[d + 1] // size
            follow[first[d] + parent[real], codes[d + 1][real] % size] = first[d + 1] + np.flatnonzero(real)

    bits = np.zeros((len(languages), first[-1], size), np.float32)
    for i in range(len(languages)):
        mine = lang == i
        counts = np.zeros((first[-1], size), np.float32)
        for d in range(order + 1):
            np.add.at(counts, (where[d][mine], parts[order][mine]), n[mine])
        bits[i] = _code_lengths(counts, first, shorter)
    return Model(languages, order, symbol, follow, bits)


def _code_lengths(counts: np.ndarray, first: list[int], shorter: list[np.ndarray]) -> np.ndarray:
    """Bits of each symbol after each context, with escapes and exclusion."""
    seen = counts > 0
    total, kinds = counts.sum(1), seen.sum(1)
    with np.errstate(divide="ignore", invalid="ignore"):
        escape = np.log2((total + kinds) / kinds)
        bits = np.log2((total + kinds)[:, None] / counts)
        # At the root, bytes never seen share the escape evenly.
        bits[0][~seen[0]] = escape[0] + np.log2(max(1, 256 - kinds[0]))
        for d in range(1, len(shorter)):
            own, up = slice(first[d], first[d + 1]), shorter[d]
            open_ = ~seen[own]
            left = np.where(open_, counts[up], 0)
            left_total, left_kinds = left.sum(1), (left > 0).sum(1)
            there = np.log2((left_total + left_kinds)[:, None] / left)
            # Where nothing is left to exclude, the shorter context escapes for sure, at no cost.
            on = np.where(left_kinds > 0, np.log2((left_total + left_kinds) / left_kinds), 0)[:, None] + bits[up] - escape[up][:, None]
            lower = escape[own][:, None] + np.where(left > 0, there, on)
            bits[own] = np.where(open_, lower, bits[own])
            unused = kinds[own] == 0
            bits[own][unused] = bits[up][unused]
    return bits


def code_lengths(model: Model, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Bits of each text in each language; every text in ``data`` starts with ``order`` pad bytes."""
    order, size = model.order, model.follow.shape[1]
    follow, bits = model.follow.ravel(), model.bits.reshape(len(model.languages), -1)
    sums = np.zeros((len(model.languages), len(ends) - 1))
    for lo in range(0, len(data), _CHUNK):
        hi = min(len(data), lo + _CHUNK)
        symbols = model.symbol[data[max(0, lo - order) : hi]]
        context = np.zeros(len(symbols) + 1, np.int64)
        for _ in range(order):
            context[1:] = follow[context[:-1] * size + symbols]
        at = (context[:-1] * size + symbols)[len(symbols) - (hi - lo) :]
        a, b = np.searchsorted(ends, lo, side="right") - 1, np.searchsorted(ends, hi, side="left")
        pads = (ends[a:b, None] + np.arange(order)).ravel()
        pads = pads[(pads >= lo) & (pads < hi)] - lo
        starts = np.maximum(ends[a:b], lo) - lo
        for i in range(len(sums)):
            cost = bits[i][at]
            cost[pads] = 0
            sums[i, a:b] += np.add.reduceat(cost, starts, dtype=np.float64)
    return sums


def has_letters(text: Column) -> Column:
    """Whether a text can be in a language at all; a null text can't."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def _padded(text: Column, model: Model) -> Column:
    """The bytes of a text that has a language, with those in front that its first bytes' contexts need."""
    return F.when(has_letters(text), F.concat(F.lit(chr(_PAD) * model.order), text)).cast("binary")


def _results(known: Model, column: pa.Array) -> list[pa.Array]:
    """lang_pred, score and bits_per_byte of each padded text."""
    lettered = column.is_valid().to_numpy(zero_copy_only=False) & bool(known.languages)
    texts = column if lettered.all() else column.filter(pa.array(lettered))
    best, share, mean = np.full(len(column), -1), np.zeros(len(column)), np.full(len(column), np.nan)
    if len(texts):
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = np.frombuffer(texts.buffers()[2], np.uint8)[ends[0] : ends[-1]]
        sizes = np.diff(ends) - known.order
        per_byte = code_lengths(known, data, ends - ends[0]) / sizes
        best[lettered] = per_byte.argmin(0)
        mean[lettered] = per_byte.min(0)
        share[lettered] = 1 / np.exp2((per_byte.min(0) - per_byte) * np.minimum(sizes, 64)).sum(0)
    names = [known.languages[i] if i >= 0 else UNKNOWN for i in best.tolist()]
    return [pa.array(names, pa.string()), pa.array(share), pa.array(mean, mask=best < 0)]


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The language of every whole text: doc_id, lang_pred, score, bits_per_byte.

    ``score`` is the winner's share if each language's chance halves with every bit a
    text's mean byte takes more, times its length up to 64 bytes; ``bits_per_byte`` is the
    winner's mean code length. A null text, one without any letter, and every text if the
    model knows no language get ``und``, score 0 and null. Ties go to the first language
    by name. Only doc_id and text are read; each row gets its own result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(0), *_results(shared.value, batch.column(1))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "bits_per_byte"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _padded(F.col("text"), model).alias("text"))
    return rows.mapInArrow(score, "doc_id long, lang_pred string, score double, bits_per_byte double")


def language_of(docs: DataFrame, text: Column, model: Model) -> Column:
    """The ``lang_pred`` of ``identify`` as a column, for rows that keep their other columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def language(column: pa.Array) -> pa.Array:
        return _results(shared.value, column)[0]

    # Without this a filter on the language would compute it twice.
    return F.arrow_udf(language, "string").asNondeterministic()(_padded(text, model))
