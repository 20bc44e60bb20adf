"""Named queries over labeled posts: cleaning steps, word counts and rankings.

Each function takes a session and the folder that holds the tables and
returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import text
from postlens.operators import clean, words
from postlens.session import new_output_dir
from postlens.sources.tables import LABELED_POSTS, read_table, table_path


def labeled_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned labeled posts whose label reads as 0 or 1, with ``label`` appended."""
    return clean.clean_posts(clean.labeled_only(read_table(spark, folder, LABELED_POSTS)))


def clean_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Every labeled_posts row cleaned and tokenized, written as Parquet and read back."""
    out = new_output_dir(spark, "clean_posts")
    return clean.write_clean_posts(read_table(spark, folder, LABELED_POSTS), out)


def strip_urls(spark: SparkSession, folder: str) -> DataFrame:
    posts = read_table(spark, folder, LABELED_POSTS)
    return posts.select("post_id", "text", text.strip_urls("text").alias("stripped"))


def strip_punctuation(spark: SparkSession, folder: str) -> DataFrame:
    posts = read_table(spark, folder, LABELED_POSTS)
    return posts.select("post_id", "text", text.strip_punctuation("text").alias("stripped"))


def expand_contractions(spark: SparkSession, folder: str) -> DataFrame:
    posts = read_table(spark, folder, LABELED_POSTS)
    return posts.select("post_id", text.expand_contractions(text.strip_punctuation("text")).alias("expanded"))


def tokenize_whitespace(spark: SparkSession, folder: str) -> DataFrame:
    posts = read_table(spark, folder, LABELED_POSTS)
    return posts.select("post_id", text.tokenize_whitespace(text.clean_text("text")).alias("tokens"))


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    posts = read_table(spark, folder, LABELED_POSTS)
    return posts.select("post_id", text.tokenize_words(text.clean_text("text")).alias("words"))


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    cleaned = clean.clean_posts(read_table(spark, folder, LABELED_POSTS))
    return cleaned.select("post_id", "filtered_words", "tokens")


def preview_rows(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    """The first ``n`` cleaned rows by post id, target and text (nulls first)."""
    order = [F.asc_nulls_first("post_id"), F.asc_nulls_first("target"), F.asc_nulls_first("text")]
    # Only the rows that are shown are cleaned.
    first = spark.read.parquet(table_path(folder, LABELED_POSTS)).orderBy(*order).limit(n)
    return clean.clean_posts(first).select("post_id", "target", "new_text", "filtered_words", "tokens")


def flatten_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return words.flatten_tokens(labeled_posts(spark, folder))


def class_counts(spark: SparkSession, folder: str) -> DataFrame:
    posts = clean.labeled_only(read_table(spark, folder, LABELED_POSTS))
    return words.class_counts(posts)


def token_total_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return words.token_total_by_class(labeled_posts(spark, folder))


def word_counts_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_counts_by_class(labeled_posts(spark, folder))


def vocabulary_size_by_class(spark: SparkSession, folder: str) -> DataFrame:
    return words.vocabulary_size_by_class(labeled_posts(spark, folder))


def words_by_frequency(spark: SparkSession, folder: str) -> DataFrame:
    return words.words_by_frequency(labeled_posts(spark, folder))


def word_frequency_report(spark: SparkSession, folder: str, k: int = 50) -> DataFrame:
    """Each class's ``k`` most frequent words with the class's post, token and word totals."""
    return words.word_frequency_report(labeled_posts(spark, folder), k)


def word_class_association(spark: SparkSession, folder: str) -> DataFrame:
    """How strongly each word's presence tells the classes apart."""
    return words.word_class_association(labeled_posts(spark, folder))


def chart_series(spark: SparkSession, folder: str) -> DataFrame:
    return words.chart_series(labeled_posts(spark, folder))


def top_words_by_keyword(spark: SparkSession, folder: str) -> DataFrame:
    return words.top_words_by_keyword(labeled_posts(spark, folder))


def word_idf(spark: SparkSession, folder: str) -> DataFrame:
    return words.word_idf(labeled_posts(spark, folder))


# SQL over the same tables (DuckDB) that states what the queries above return.
_WS = text.DUCKDB_WS
_PUNCT_STRIPPED = "regexp_replace(text, '[[:punct:]]', '', 'g')"
_CLEAN = clean.duckdb_clean_ctes("labeled_posts", "c")

STRIP_URLS_SQL = (
    f"SELECT post_id, text, regexp_replace(text, 'https?://{text.DUCKDB_NOT_WS}+{_WS}?', '', 'g') AS stripped "
    "FROM labeled_posts"
)

STRIP_PUNCTUATION_SQL = f"SELECT post_id, text, {_PUNCT_STRIPPED} AS stripped FROM labeled_posts"


def _expand_sql(expr: str) -> str:
    for old, new in text.CONTRACTIONS:
        expr = f"replace({expr}, '{old}', '{new}')"
    return expr


EXPAND_CONTRACTIONS_SQL = f"SELECT post_id, {_expand_sql(_PUNCT_STRIPPED)} AS expanded FROM labeled_posts"

TOKENIZE_WORDS_SQL = f"WITH {_CLEAN}\nSELECT post_id, words FROM c"

TOKENIZE_WHITESPACE_SQL = (
    f"WITH {_CLEAN},\n"
    f"l AS (SELECT post_id, lower(new_text) AS low, regexp_replace(lower(new_text), '{_WS}+$', '') AS trimmed FROM c)\n"
    "SELECT post_id, CASE WHEN low = '' THEN [''] WHEN trimmed = '' THEN []::VARCHAR[] "
    f"ELSE string_split_regex(trimmed, '{_WS}') END AS tokens FROM l"
)

REMOVE_STOP_WORDS_SQL = (
    f"WITH {_CLEAN}\nSELECT post_id, filtered_words, CAST(len(filtered_words) AS INTEGER) AS tokens FROM c"
)

PREVIEW_ROWS_SQL = (
    f"WITH {_CLEAN}\nSELECT post_id, target, new_text, filtered_words, CAST(len(filtered_words) AS INTEGER) AS tokens "
    "FROM c ORDER BY post_id ASC NULLS FIRST, target ASC NULLS FIRST, text ASC NULLS FIRST LIMIT 20"
)

CLEAN_POSTS_SQL = clean.CLEAN_POSTS_SQL


def approx_vocabulary_size(spark: SparkSession, folder: str) -> DataFrame:
    from postlens.operators import approx

    return approx.approx_vocabulary_size(labeled_posts(spark, folder))


def approx_feature_width(spark: SparkSession, folder: str) -> DataFrame:
    from postlens.operators import approx

    return approx.approx_feature_width(labeled_posts(spark, folder))


def approx_top_words(spark: SparkSession, folder: str) -> DataFrame:
    from postlens.operators import approx

    return approx.approx_top_words(labeled_posts(spark, folder))
