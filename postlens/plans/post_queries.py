"""Named queries that report on the delivered rows: repeats, conflicts, labels, keywords."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions import labels
from postlens.functions.text import DUCKDB_WS
from postlens.operators import clean, posts, sampling, spelling
from postlens.plans.text_queries import labeled_posts
from postlens.session import new_output_dir
from postlens.sources.tables import LABELED_POSTS, UNLABELED_POSTS, read_table


def distinct_posts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.distinct_posts(read_table(spark, folder, LABELED_POSTS))


def repeated_post_ids(spark: SparkSession, folder: str) -> DataFrame:
    return posts.repeated_post_ids(read_table(spark, folder, LABELED_POSTS))


def conflicting_labels(spark: SparkSession, folder: str) -> DataFrame:
    return posts.conflicting_labels(labeled_posts(spark, folder))


def keyword_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    return posts.keyword_class_balance(clean.labeled_only(read_table(spark, folder, LABELED_POSTS)))


def keyword_normalized_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and incident share per keyword, whatever its case, padding and ``%20`` encoding."""
    labeled = clean.labeled_only(read_table(spark, folder, LABELED_POSTS))
    return posts.keyword_class_balance(labeled.withColumn("keyword", posts.normalized_keyword("keyword")))


def label_validation(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Each raw label value with how it reads and whether it is used.

    The rows whose label is not 0 or 1 are written to ``quarantine_dir`` (a
    fresh folder under the checkpoint root by default) so they can be fixed
    and replayed.
    """
    raw = read_table(spark, folder, LABELED_POSTS)
    out = quarantine_dir or new_output_dir(spark, "label_quarantine")
    posts.quarantined_labels(raw).write.mode("errorifexists").parquet(out)
    return posts.label_validation(raw)


def balanced_sample(spark: SparkSession, folder: str, k: int | None = None, seed: int = 5) -> DataFrame:
    """A training sample with equally many distinct posts of both labels, the same on every run."""
    labeled = clean.labeled_only(read_table(spark, folder, LABELED_POSTS).select("post_id", "target"))
    return sampling.balanced_sample(labeled, k, seed)


def spelling_variants(spark: SparkSession, folder: str, of: str = "words") -> DataFrame:
    """Pairs of the labeled posts' words, or with ``of="keywords"`` of their keywords, that differ in one character."""
    if of not in ("words", "keywords"):
        raise ValueError("of must be 'words' or 'keywords'")
    if of == "words":
        terms = clean.explode_words(labeled_posts(spark, folder)).withColumnRenamed("word", "term")
    else:
        terms = clean.labeled_only(read_table(spark, folder, LABELED_POSTS)).select(F.col("keyword").alias("term")).where("term is not null")
    # Read twice for every kind of pair.
    return spelling.spelling_variants(terms.groupBy("term").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True))


def labeled_text_overlap(spark: SparkSession, folder: str) -> DataFrame:
    unlabeled = clean.clean_posts(read_table(spark, folder, UNLABELED_POSTS))
    return posts.labeled_text_overlap(labeled_posts(spark, folder), unlabeled)


# SQL over the same tables (DuckDB) that states what the queries above return.
_LP = clean.duckdb_labeled_ctes("lp")

BALANCED_SAMPLE_SQL = (
    f"WITH c AS (SELECT DISTINCT {labels.duckdb_read_label('target')} AS label, post_id FROM labeled_posts), "
    "r AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY md5('5:' || post_id)) AS place FROM c WHERE label IN (0, 1)) "
    "SELECT label, post_id FROM r WHERE place <= (SELECT least(count_if(label = 0), count_if(label = 1)) FROM r)"
)

SPELLING_VARIANTS_SQL = (
    f"WITH {_LP}, w AS (SELECT word, count(*) AS n FROM (SELECT unnest(filtered_words) AS word FROM lp) GROUP BY word)\n"
    "SELECT a.word, b.word AS variant, a.n AS n_word, b.n AS n_variant FROM w a JOIN w b "
    "ON (a.n > b.n OR (a.n = b.n AND a.word < b.word)) AND abs(len(a.word) - len(b.word)) <= 1 AND levenshtein(a.word, b.word) = 1"
)

DISTINCT_POSTS_SQL = "SELECT DISTINCT post_id, keyword, location, text, target FROM labeled_posts"

REPEATED_POST_IDS_SQL = (
    "SELECT post_id, count(*)::BIGINT AS n_rows,\n"
    "  (SELECT count(*) FROM (SELECT DISTINCT keyword, location, text, target FROM labeled_posts l2 WHERE l2.post_id = l.post_id))::BIGINT AS n_versions,\n"
    "  (count(DISTINCT target) + max(CASE WHEN target IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_targets\n"
    "FROM labeled_posts l GROUP BY post_id HAVING count(*) > 1"
)

CONFLICTING_LABELS_SQL = (
    f"WITH {_LP}\nSELECT array_to_string(filtered_words, ' ') AS words, count(*)::BIGINT AS n_posts, "
    "count(*) FILTER (WHERE label = 1)::BIGINT AS n_label_1, count(*) FILTER (WHERE label = 0)::BIGINT AS n_label_0 "
    "FROM lp GROUP BY 1 HAVING count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0"
)

KEYWORD_CLASS_BALANCE_SQL = (
    f"WITH lab AS (SELECT *, {labels.duckdb_read_label('target')} AS label FROM labeled_posts)\n"
    "SELECT keyword, count(*)::BIGINT AS n_posts, count(*) FILTER (WHERE label = 1)::BIGINT AS n_label_1, "
    "(count(*) FILTER (WHERE label = 1)) / count(*) AS share_1 FROM lab WHERE label IN (0, 1) GROUP BY keyword"
)

KEYWORD_NORMALIZED_BALANCE_SQL = (
    f"WITH lab AS (SELECT lower(regexp_replace(replace(keyword, '%20', ' '), '^{DUCKDB_WS}+|{DUCKDB_WS}+$', '', 'g')) AS keyword, "
    f"{labels.duckdb_read_label('target')} AS label FROM labeled_posts)\n"
    "SELECT keyword, count(*)::BIGINT AS n_posts, count(*) FILTER (WHERE label = 1)::BIGINT AS n_label_1, "
    "avg(label) AS share_1 FROM lab WHERE label IN (0, 1) GROUP BY keyword"
)

LABEL_VALIDATION_SQL = (
    f"SELECT target, {labels.duckdb_read_label('target')} AS label, "
    f"coalesce(({labels.duckdb_read_label('target')}) IN (0, 1), false) AS accepted, count(*)::BIGINT AS n "
    "FROM labeled_posts GROUP BY target"
)

LABELED_TEXT_OVERLAP_SQL = (
    f"WITH {_LP},\n{clean.duckdb_clean_ctes('unlabeled_posts', 'uc')},\n"
    "lt AS (SELECT array_to_string(filtered_words, ' ') AS words, count(*) AS n, count(*) FILTER (WHERE label = 1) AS n1 FROM lp GROUP BY 1),\n"
    "ut AS (SELECT DISTINCT post_id, array_to_string(filtered_words, ' ') AS words FROM uc)\n"
    "SELECT post_id, sum(n)::BIGINT AS n_labeled, sum(n1)::BIGINT AS n_label_1 FROM ut JOIN lt USING (words) "
    "WHERE words <> '' GROUP BY post_id"
)
