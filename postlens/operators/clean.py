"""Cleaning posts and picking the rows that carry a class label.

``clean_posts`` is one projection with no shuffle: it appends ``new_text``,
``words``, ``filtered_words`` and ``tokens`` to any DataFrame that has a text
column and keeps every row and input column. ``with_label`` and
``labeled_only`` read the delivered label string as an int class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.functions import labels, text
from postlens.functions.text import (
    duckdb_clean_text,
    duckdb_remove_stop_words,
    duckdb_tokenize_words,
)


def clean_posts(posts: DataFrame, text_col: str = "text") -> DataFrame:
    """Append the cleaned text, its word tokens, the tokens without stop words and their count."""
    return (
        posts.withColumn("new_text", text.clean_text(text_col))
        .withColumn("words", text.tokenize_words("new_text"))
        .withColumn("filtered_words", text.remove_stop_words("words"))
        .withColumn("tokens", F.size("filtered_words").cast("int"))
    )


def explode_words(df: DataFrame, *keep, words: F.Column | str = "filtered_words") -> DataFrame:
    """One row per element of ``words`` as column ``word``, with the ``keep`` columns.

    ``explode_outer`` plus a null filter, not ``explode``: for ``explode``
    Spark infers a ``size(words) > 0`` filter and pushes it below the
    projections, which would clean every text twice.
    """
    w = F.col(words) if isinstance(words, str) else words
    return df.select(*keep, F.explode_outer(w).alias("word")).where(F.col("word").isNotNull())


def clean_once(cleaned: DataFrame, columns: list[str]) -> DataFrame:
    """Materialize the named columns of cleaned posts as a reliable checkpoint.

    Jobs that pass over cleaned posts several times (count the width, fit the
    IDF, build features) read this copy instead of cleaning every text again.
    The copy lives under the session's checkpoint folder, so a lost executor
    costs a re-read, not a re-clean, and the lineage stays short.
    """
    return cleaned.select(*columns).checkpoint(eager=True)


def with_label(posts: DataFrame, target_col: str = "target", label_col: str = "label") -> DataFrame:
    """Append the int label read from the delivered label string (null when not an integer)."""
    return posts.withColumn(label_col, labels.read_label(target_col))


def labeled_only(posts: DataFrame, target_col: str = "target", label_col: str = "label") -> DataFrame:
    """Rows whose label reads as class 0 or 1, with the int label appended."""
    return with_label(posts, target_col, label_col).where(labels.is_class_label(label_col))


def split_by_label(posts: DataFrame, target_col: str = "target") -> tuple[DataFrame, DataFrame]:
    """The posts labeled 1 and the posts labeled 0; any other label is in neither."""
    lab = labeled_only(posts, target_col)
    return lab.where(F.col("label") == 1), lab.where(F.col("label") == 0)


def write_clean_posts(posts: DataFrame, path: str, text_col: str = "text") -> DataFrame:
    """Clean the posts, write them as Parquet to ``path`` and return the written table."""
    clean_posts(posts, text_col).write.mode("errorifexists").parquet(path)
    return posts.sparkSession.read.parquet(path)


# DuckDB CTEs that clean a posts table the same way; ``labeled_posts`` keeps
# rows whose label is 0 or 1. Queries' checking SQL starts from these.
def duckdb_clean_ctes(source: str = "labeled_posts", out: str = "cleaned") -> str:
    return (
        f"{out}_t AS (SELECT *, {duckdb_clean_text('text')} AS new_text FROM {source}),\n"
        f"{out}_w AS (SELECT *, {duckdb_tokenize_words('new_text')} AS words FROM {out}_t),\n"
        f"{out} AS (SELECT *, {duckdb_remove_stop_words('words')} AS filtered_words FROM {out}_w)"
    )


def duckdb_labeled_ctes(out: str = "lp") -> str:
    """CTE ``out``: cleaned labeled posts with ``label`` in (0, 1) and ``tokens``."""
    return (
        f"lab AS (SELECT *, {labels.duckdb_read_label('target')} AS label FROM labeled_posts),\n"
        f"lab_ok AS (SELECT * FROM lab WHERE label IN (0, 1)),\n"
        f"{duckdb_clean_ctes('lab_ok', 'lab_c')},\n"
        f"{out} AS (SELECT *, len(filtered_words) AS tokens FROM lab_c)"
    )


CLEAN_POSTS_SQL = (
    "WITH " + duckdb_clean_ctes("labeled_posts", "c") + "\n"
    "SELECT post_id, keyword, location, text, target, new_text, words, filtered_words,"
    " CAST(len(filtered_words) AS INTEGER) AS tokens FROM c"
)
