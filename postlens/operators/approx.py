"""Approximate counts that avoid shuffling the vocabulary.

- Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``):
  each task folds its rows into a fixed-size sketch and only sketches are
  merged, so the shuffle carries a few kilobytes per task however many
  distinct words there are.
- Frequent words come from ``approx_top_k``, whose sketch keeps a bounded number of words and
  counters per class and task. With 10,000 words tracked, a count is off by at most about 0.02%
  of the class's word occurrences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.operators.clean import explode_words
from postlens.operators.words import _two_classes

DEFAULT_RSD = 0.01
DEFAULT_TRACKED = 10_000
#: log2 of the entries of a stored sketch; 2**14 give a relative standard deviation of about 0.8%.
SKETCH_SIZE = 14


def approx_vocabulary_size(labeled: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated distinct words per class (relative standard deviation ``rsd``), 0 for an empty class."""
    words = explode_words(labeled, F.col("label").alias("target"))
    return _two_classes(
        words,
        {c: F.approx_count_distinct(F.when(F.col("target") == c, F.col("word")), rsd) for c in (0, 1)},
        "n_words",
    )


def approx_feature_width(labeled: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    """Estimated number of distinct word lists; words hold no spaces, so a list joined by spaces is unique."""
    return labeled.agg(
        F.approx_count_distinct(F.array_join("filtered_words", " "), rsd).cast("bigint").alias("n_lists")
    )


def approx_top_words(labeled: DataFrame, k: int = 50, tracked: int = DEFAULT_TRACKED) -> DataFrame:
    """Each class's ``k`` most frequent words with estimated counts, from one sketch of ``tracked`` words per class."""
    words = explode_words(labeled, F.col("label").alias("target"))
    top = words.groupBy("target").agg(F.expr(f"approx_top_k(word, {int(k)}, {int(tracked)})").alias("top"))
    return top.select("target", F.inline("top").alias("word", "n"))


def word_sketches(files: DataFrame, records: DataFrame) -> DataFrame:
    """A summary of the distinct words of each file: file_name, words (null without any)."""
    words = explode_words(records, "file_name").groupBy("file_name").agg(F.hll_sketch_agg("word", SKETCH_SIZE).alias("words"))
    return files.select("file_name").distinct().join(words, "file_name", "left")


def vocabulary_growth(sketches: DataFrame) -> DataFrame:
    """Estimated distinct words of each file and all before it by name: file_name, n_words.

    A word in several files counts once, as does a file that is there twice. Only the sketches,
    one row for each file, are read.
    """
    upto = Window.orderBy("file_name").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    merged = sketches.select("file_name", F.hll_union_agg("words").over(upto).alias("all"))
    return merged.select("file_name", F.coalesce(F.hll_sketch_estimate("all"), F.lit(0)).cast("bigint").alias("n_words")).distinct()
