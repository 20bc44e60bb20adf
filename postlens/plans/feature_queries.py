"""Named queries that build and inspect the hashed TF-IDF features.

The hash width defaults to the number of distinct filtered-word lists among
labeled posts (clamped to [1, 2^18]); it is computed once per query with one
aggregate and passed on as a plain int.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.hashing import duckdb_split_side, duckdb_word_bucket_ctes
from postlens.operators import clean, features
from postlens.plans.text_queries import labeled_posts
from postlens.sources.tables import LABELED_POSTS, UNLABELED_POSTS, read_table


def _width(labeled: DataFrame, width: int | None) -> int:
    return features.compute_width(labeled) if width is None else int(width)


def feature_width(spark: SparkSession, folder: str) -> DataFrame:
    return features.feature_width(labeled_posts(spark, folder))


def hashing_tf(spark: SparkSession, folder: str, width: int | None = None) -> DataFrame:
    lp = labeled_posts(spark, folder)
    return features.hashing_tf(lp, _width(lp, width)).select("post_id", "bucket", "tf")


def idf_fit(spark: SparkSession, folder: str, width: int | None = None) -> DataFrame:
    lp = labeled_posts(spark, folder)
    return features.idf_fit(lp, _width(lp, width))


def tf_idf(spark: SparkSession, folder: str, width: int | None = None) -> DataFrame:
    lp = clean.clean_once(labeled_posts(spark, folder), ["post_id", "label", "filtered_words"])
    w = _width(lp, width)
    tf = features.hashing_tf(lp, w, keep=("post_id", "label"))
    return features.tf_idf(tf, features.idf_fit(lp, w)).select("post_id", "label", "bucket", "weight")


def hash_collision_report(spark: SparkSession, folder: str, width: int | None = None) -> DataFrame:
    lp = labeled_posts(spark, folder)
    return features.hash_collisions(lp, _width(lp, width))


def label_index(spark: SparkSession, folder: str) -> DataFrame:
    posts = clean.labeled_only(read_table(spark, folder, LABELED_POSTS))
    return features.label_index(posts)


def vector_index(spark: SparkSession, folder: str, max_categories: int = features.MAX_CATEGORIES) -> DataFrame:
    lp = clean.clean_once(labeled_posts(spark, folder), ["filtered_words"])
    w = _width(lp, None)
    idf = features.idf_fit(lp, w)
    weights = features.tf_idf(features.hashing_tf(lp, w, keep=()), idf)
    n_rows = lp.agg(F.count(F.lit(1)).alias("_n"))
    return features.vector_index(weights, idf, n_rows, max_categories)


def train_test_split(spark: SparkSession, folder: str, seed: int = 5) -> DataFrame:
    posts = clean.labeled_only(read_table(spark, folder, LABELED_POSTS))
    return features.with_split(posts, seed).select("post_id", "side")


def featurize_unlabeled_posts(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabeled posts weighted with a width and IDF fitted on the unlabeled posts alone."""
    posts = clean.clean_once(clean.clean_posts(read_table(spark, folder, UNLABELED_POSTS)), ["post_id", "filtered_words"])
    w = features.compute_width(posts)
    tf = features.hashing_tf(posts, w)
    return features.tf_idf(tf, features.idf_fit(posts, w)).select(
        "post_id", "bucket", "tf", "weight", F.lit(w).cast("int").alias("width")
    )


# SQL over the same tables (DuckDB) that states what the queries above return.
def _feature_ctes(source: str = "lp") -> str:
    return (
        f"wid AS (SELECT least(greatest(count(DISTINCT filtered_words), 1), {features.MAX_WIDTH})::INTEGER AS w FROM {source}),\n"
        f"vocab AS (SELECT DISTINCT unnest(filtered_words) AS word FROM {source}),\n"
        + duckdb_word_bucket_ctes("vocab", "(SELECT w FROM wid)")
        + ",\n"
        f"rws AS (SELECT row_number() OVER () AS rid, * FROM {source}),\n"
        "occ AS (SELECT rid, post_id, label, unnest(filtered_words) AS word FROM rws),\n"
        "tfl AS (SELECT rid, post_id, label, bucket, count(*)::DOUBLE AS tf FROM occ JOIN word_buckets USING (word) "
        "GROUP BY rid, post_id, label, bucket),\n"
        f"nrows AS (SELECT count(*) AS n FROM {source}),\n"
        "dfs AS (SELECT bucket, count(DISTINCT rid) AS df FROM tfl GROUP BY bucket),\n"
        "allb AS (SELECT range::INTEGER AS bucket FROM range((SELECT w FROM wid))),\n"
        "idf AS (SELECT allb.bucket, coalesce(dfs.df, 0) AS df, ln(((SELECT n FROM nrows) + 1) / (coalesce(dfs.df, 0) + 1)) AS idf "
        "FROM allb LEFT JOIN dfs USING (bucket)),\n"
        "tfidf AS (SELECT rid, post_id, label, bucket, tf, tf * idf.idf AS weight FROM tfl JOIN idf USING (bucket))"
    )


_LP = clean.duckdb_labeled_ctes("lp")
_FEATURES = _LP + ",\n" + _feature_ctes("lp")

FEATURE_WIDTH_SQL = (
    f"WITH {_LP}\nSELECT count(DISTINCT filtered_words)::BIGINT AS n_lists, "
    f"least(greatest(count(DISTINCT filtered_words), 1), {features.MAX_WIDTH})::INTEGER AS width FROM lp"
)

HASHING_TF_SQL = f"WITH {_FEATURES}\nSELECT post_id, bucket, tf FROM tfl"

IDF_FIT_SQL = f"WITH {_FEATURES}\nSELECT bucket, df::BIGINT AS df, idf FROM idf"

TF_IDF_SQL = f"WITH {_FEATURES}\nSELECT post_id, label::INTEGER AS label, bucket, weight FROM tfidf"

HASH_COLLISION_REPORT_SQL = (
    f"WITH {_FEATURES}\nSELECT bucket, count(*)::BIGINT AS n_words, list_sort(list(word)) AS words "
    "FROM word_buckets GROUP BY bucket HAVING count(*) >= 2"
)

LABEL_INDEX_SQL = (
    f"WITH {_LP},\nc AS (SELECT label::VARCHAR AS label, count(*) AS n FROM lp GROUP BY label)\n"
    "SELECT label, n::BIGINT AS n, (row_number() OVER (ORDER BY n DESC, label) - 1)::DOUBLE AS idx FROM c"
)

VECTOR_INDEX_SQL = (
    f"WITH {_FEATURES},\n"
    "vals AS (SELECT DISTINCT bucket, weight AS value FROM tfidf\n"
    "  UNION SELECT bucket, 0.0 FROM idf WHERE df < (SELECT n FROM nrows)),\n"
    "k AS (SELECT bucket, count(*) AS k FROM vals GROUP BY bucket)\n"
    "SELECT bucket, value, (row_number() OVER (PARTITION BY bucket ORDER BY CASE WHEN value = 0.0 THEN 0 ELSE 1 END, value) - 1)::INTEGER AS category "
    f"FROM vals JOIN k USING (bucket) WHERE k.k <= {features.MAX_CATEGORIES}"
)

TRAIN_TEST_SPLIT_SQL = f"WITH {_LP}\nSELECT post_id, {duckdb_split_side('post_id', 5)} AS side FROM lp"

_UNL = (
    clean.duckdb_clean_ctes("unlabeled_posts", "uc")
    + ",\nul AS (SELECT *, NULL::INTEGER AS label FROM uc),\n"
    + _feature_ctes("ul")
)

FEATURIZE_UNLABELED_POSTS_SQL = (
    f"WITH {_UNL}\nSELECT post_id, bucket, tf, weight, (SELECT w FROM wid) AS width FROM tfidf"
)
