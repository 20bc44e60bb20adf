"""Cross-validation of naive Bayes from word counts by fold, without a vector for each post and fold."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions.hashing import word_bucket
from postlens.operators import features


def _bayes_costs(occurrences: np.ndarray, n_with: np.ndarray, n_rows: np.ndarray, smoothing: float) -> tuple[np.ndarray, np.ndarray]:
    """Log priors by class, and by class and bucket what one occurrence of a word adds to a score.

    ``occurrences`` are by class and bucket, ``n_with`` the rows that have a bucket, ``n_rows`` the rows by class.
    """
    idf = np.log((n_rows.sum() + 1) / (n_with + 1))
    weights = occurrences * idf
    with np.errstate(divide="ignore", invalid="ignore"):
        prior = np.log(n_rows + smoothing) - np.log(n_rows.sum() + 2 * smoothing)
        theta = np.log(weights + smoothing) - np.log(weights.sum(1, keepdims=True) + len(idf) * smoothing)
        # Without smoothing a word that a class lacks rules the class out. Words without weight add nothing.
        return prior, np.where(idf == 0, 0.0, idf * np.where(weights + smoothing > 0, theta, -np.inf))


def right_by_fold(posts: DataFrame, smoothings: tuple[float, ...], n_folds: int) -> dict[float, int]:
    """How many of ``posts`` (label, fold, filtered_words) naive Bayes predicts rightly with each smoothing.

    Width, IDF and model for a fold come from the other folds. Words are counted by fold once
    for each width, and the counts of a fold's training rows are all counts less its own.
    """
    lists = posts.groupBy("filtered_words").agg(F.min("fold").alias("a"), F.max("fold").alias("b"))
    only = {r.fold: r["count"] for r in lists.groupBy(F.when(F.col("a") == F.col("b"), F.col("a")).alias("fold")).count().collect()}
    widths = [features.clamp_width(sum(only.values()) - only.get(k, 0)) for k in range(n_folds)]
    n_rows = np.zeros((n_folds, 2))
    for r in posts.groupBy("fold", "label").count().collect():  # two rows for each fold
        n_rows[r.fold, r.label] = r["count"]
    right = dict.fromkeys(smoothings, 0)
    for width in sorted(set(widths)):
        buckets = F.transform("filtered_words", lambda w: word_bucket(w, width)).alias("buckets")
        hashed = posts.select("fold", F.col("label").cast("int").alias("label"), buckets).persist(StorageLevel.MEMORY_AND_DISK)
        occurrences, n_with = np.zeros((n_folds, 2, width)), np.zeros((n_folds, 2, width))
        for table, words in ((occurrences, F.col("buckets")), (n_with, F.array_distinct("buckets"))):
            # At most a row for each fold, label and bucket.
            found = hashed.select("fold", "label", F.explode(words).alias("bucket")).groupBy("fold", "label", "bucket").count().toArrow()
            table[tuple(np.asarray(found[c]) for c in ("fold", "label", "bucket"))] = np.asarray(found["count"])
        for k in (k for k in range(n_folds) if widths[k] == width):
            rest = np.arange(n_folds) != k
            fitted = [_bayes_costs(occurrences[rest].sum(0), n_with[rest].sum((0, 1)), n_rows[rest].sum(0), s) for s in smoothings]
            for s, n in zip(smoothings, _count_right(hashed.where(F.col("fold") == k), fitted)):
                right[s] += n
        hashed.unpersist()
    return right


def _count_right(rows: DataFrame, fitted: list[tuple[np.ndarray, np.ndarray]]) -> list[int]:
    """The number of ``rows`` (label, buckets) that each of the fitted models predicts rightly."""
    shared = rows.sparkSession.sparkContext.broadcast(fitted)

    def count(batches):
        for batch in batches:
            labels, words = np.asarray(batch.column(0)), batch.column(1)
            owner = np.repeat(np.arange(len(labels)), np.asarray(pc.list_value_length(words)))
            buckets = np.asarray(words.flatten())
            n = []
            for prior, costs in shared.value:
                zero, one = (prior[c] + np.bincount(owner, costs[c][buckets], len(labels)) for c in (0, 1))
                n.append(int(np.count_nonzero((one > zero) == (labels == 1))))
            yield pa.RecordBatch.from_pydict({"n": pa.array([n], pa.list_(pa.int64()))})

    counted = rows.select("label", "buckets").mapInArrow(count, "n array<long>")
    found = counted.agg(*[F.sum(F.col("n")[i]) for i in range(len(fitted))]).first()
    return [n or 0 for n in found]
