"""Toxicity scores from character n-grams.

A text's features are the character n-grams it has, each scaled by its naive Bayes
log-count ratio: how much likelier a toxic text has it than a clean one. A linear
classifier on the scaled features, fitted by logistic regression, gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.hashing import scramble
from postlens.llm.scratch import written
from postlens.operators.sampling import lowest_digests

#: Characters of an n-gram, and hash buckets that n-grams fall into (a power of two).
LENGTH = 5
BUCKETS = 1 << 21
#: Labelled texts of either class that the classifier learns from. This bounds what the driver gets.
TEXTS_PER_CLASS = 3000
#: N-grams in fewer texts of the sample are left out.
LEAST_TEXTS = 4

_CHARACTERS = 1 << 20


@dataclass
class Model:
    length: int
    intercept: float
    weights: np.ndarray  # by bucket; most are 0


def _lowered(docs: DataFrame, *keep: str) -> DataFrame:
    """The texts in lower case with a space at either end, so that n-grams see where words begin and end."""
    return docs.select(*keep, F.concat(F.lit(" "), F.lower(F.coalesce("text", F.lit(""))), F.lit(" ")).alias("text"))


def _buckets(texts: list[str], length: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The bucket of every n-gram of the texts, and the number of its text."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    n = len(codes) - length + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.zeros(n, np.uint64)
    for k in range(length):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    owner = np.repeat(np.arange(len(texts)), sizes)
    inside = owner[:n] == owner[length - 1 :]
    return (scramble(hashes) & np.uint64(buckets - 1)).astype(np.int64)[inside], owner[:n][inside]


def _groups(texts: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of about a million characters, longer ones alone."""
    group, size = [], 0
    for text in texts:
        group.append(text.as_py())
        size += len(group[-1])
        if size >= _CHARACTERS:
            yield group
            group, size = [], 0
    if group:
        yield group


def train(
    docs: DataFrame, labels: DataFrame | None = None, length: int = LENGTH, buckets: int = BUCKETS, texts_per_class: int = TEXTS_PER_CLASS
) -> Model:
    """Learn from at most ``texts_per_class`` whole texts with toxic 1 and as many with 0.

    ``labels`` (doc_id, toxic) says which texts are toxic; by default ``docs`` has that
    column itself. The texts are chosen by a digest of doc_id before any is read; rows with
    another or no label, or without a text, teach nothing. Without texts of both classes every
    text gets the share of toxic ones, or one half without any.
    """
    marks = (docs if labels is None else labels).where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).distinct()
    texts = docs.where("text is not null").select("doc_id", "text")
    ids = marks.join(texts.select("doc_id"), "doc_id", "left_semi").withColumn("digest", F.md5(F.col("doc_id").cast("string")))
    chosen = lowest_digests(written(ids, "toxicity"), "toxic", "digest", texts_per_class)
    # At most texts_per_class rows of two short columns for each class.
    sample = texts.join(F.broadcast(chosen.select("doc_id", "toxic")), "doc_id")

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(_buckets([text.as_py()], length, buckets)[0]).astype(np.int32) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], ["toxic", "found"])

    rows = _lowered(sample, "toxic").mapInArrow(present, "toxic int, found array<int>").toArrow()
    return _fit(np.asarray(rows["toxic"]), rows["found"].combine_chunks(), length, buckets)


def _fit(toxic: np.ndarray, found: pa.ListArray, length: int, buckets: int) -> Model:
    weights = np.zeros(buckets, np.float32)
    if len(np.unique(toxic)) < 2:
        share = (toxic.sum() + 1) / (len(toxic) + 2)
        return Model(length, float(np.log(share / (1 - share))), weights)
    found = found.chunk(0) if isinstance(found, pa.ChunkedArray) else found
    bucket, text = np.asarray(found.flatten()), np.repeat(np.arange(len(toxic)), np.asarray(found.value_lengths()))
    in_toxic = np.bincount(bucket[toxic[text] == 1], minlength=buckets)
    in_clean = np.bincount(bucket[toxic[text] == 0], minlength=buckets)
    ratio = np.log((in_toxic + 1) / (toxic.sum() + 2)) - np.log((in_clean + 1) / ((1 - toxic).sum() + 2))
    # A ratio near 0 tells nothing, and rare n-grams have large ones by chance.
    used = (in_toxic + in_clean >= LEAST_TEXTS) & (np.abs(ratio) > 1)
    keep = used[bucket]
    column, text = np.cumsum(used)[bucket[keep]] - 1, text[keep]
    value, size = ratio[used], int(used.sum())
    # Logistic regression by accelerated gradient steps, each class with half of the weight.
    mass = np.where(toxic == 1, 0.5 / toxic.sum(), 0.5 / (1 - toxic).sum())
    w, b = np.zeros(size), 0.0
    ahead_w, ahead_b = w, b
    scaled = value[column]
    rate = 4 / (1 + np.max(np.bincount(text, scaled**2, minlength=len(toxic))) * 0.05)
    for step in range(300):
        margin = np.bincount(text, ahead_w[column] * scaled, minlength=len(toxic)) + ahead_b
        slope = mass * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic)
        next_w = ahead_w - rate * (np.bincount(column, slope[text] * scaled, minlength=size) + 1e-4 * ahead_w)
        next_b = ahead_b - rate * slope.sum()
        pace = step / (step + 3)
        ahead_w, ahead_b = next_w + pace * (next_w - w), next_b + pace * (next_b - b)
        w, b = next_w, next_b
    weights[used] = w * value
    return Model(length, float(b), weights)


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """The chance from 0 to 1 that each whole text is toxic: doc_id, score.

    Only doc_id and text are read. A null or empty text has no features, so that its score
    is that of the intercept. Each row gets its own score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            sums = []
            for texts in _groups(batch.column(1)):
                bucket, text = _buckets(texts, known.length, len(known.weights))
                telling = np.flatnonzero(known.weights[bucket])
                once = np.unique(text[telling] * len(known.weights) + bucket[telling])
                own = known.weights[once % len(known.weights)]
                sums.append(np.bincount(once // len(known.weights), own, minlength=len(texts)))
            margin = np.clip(np.concatenate([*sums, np.zeros(0)]) + known.intercept, -500, 500)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(1 / (1 + np.exp(-margin)))], ["doc_id", "score"])

    return _lowered(docs, F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(score, "doc_id long, score double")
