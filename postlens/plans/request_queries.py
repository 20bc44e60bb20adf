"""Named queries over scoring requests: validation, featurizing and classification."""

from __future__ import annotations

import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.operators import clean, features, models
from postlens.operators import requests as rq
from postlens.operators.posts import append_probes
from postlens.operators.request_documents import validate_documents
from postlens.operators.words import unseen_by_month
from postlens.plans.feature_queries import _feature_ctes
from postlens.plans.model_queries import SETTING_TYPES, corpus, fit_cost, longest_first
from postlens.plans.text_queries import labeled_posts
from postlens.session import new_output_dir
from postlens.sources.tables import PARAM_CHOICES, SCORE_REQUESTS, read_table
from postlens.functions.hashing import duckdb_word_bucket_ctes


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, SCORE_REQUESTS)


def _choices(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PARAM_CHOICES)


def empty_text_guard(spark: SparkSession, folder: str) -> DataFrame:
    return rq.empty_text_guard(_requests(spark, folder))


def request_validation(spark: SparkSession, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accept or reject every distinct request; rejected ones are written with their reason."""
    checked = rq.validate_requests(_requests(spark, folder), _choices(spark, folder))
    out = quarantine_dir or new_output_dir(spark, "request_quarantine")
    checked.where(~F.col("accepted")).write.mode("errorifexists").parquet(out)
    return checked.select("request_id", "accepted", "reason")


def document_validation(spark: SparkSession, documents: DataFrame, folder: str, quarantine_dir: str | None = None) -> DataFrame:
    """Accept or reject requests given as JSON (request_id, document); rejected documents are written with their reason."""
    checked = validate_documents(documents, _choices(spark, folder))
    out = quarantine_dir or new_output_dir(spark, "document_quarantine")
    checked.where(~F.col("accepted")).select("request_id", "document", "reason").write.parquet(out)
    return checked.select("request_id", "accepted", "reason")


def vocabulary_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each month's accepted requests no labeled post has: a sign that retraining is due."""
    requests = rq.distinct_requests(_requests(spark, folder)).where(rq.text_accepted())
    return unseen_by_month(clean.clean_posts(requests.select("requested_at", "text")), labeled_posts(spark, folder))


def accepted_requests(spark: SparkSession, folder: str) -> DataFrame:
    checked = rq.validate_requests(_requests(spark, folder), _choices(spark, folder))
    return checked.where(F.col("accepted")).drop("accepted", "reason")


def distinct_request_settings(spark: SparkSession, folder: str) -> DataFrame:
    return rq.distinct_settings(accepted_requests(spark, folder), _choices(spark, folder))


def featurize_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted request texts weighted with the width and IDF fitted on labeled posts."""
    lp = clean.clean_once(labeled_posts(spark, folder), ["filtered_words"])
    w = features.compute_width(lp)
    idf = features.idf_fit(lp, w)
    texts = clean.clean_posts(accepted_requests(spark, folder).select("request_id", "text"))
    tf = features.hashing_tf(texts, w, keep=("request_id",))
    return features.tf_idf(tf, idf).select("request_id", "bucket", "weight")


def classify_texts(
    spark: SparkSession, folder: str, model_name: str = models.NAIVE_BAYES, settings: dict | None = None, out_dir: str | None = None
) -> DataFrame:
    """A verdict on each accepted request's text by one model: request_id, prediction, verdict, accuracy.

    The texts join the labeled posts as probes, so that width and IDF are fitted on both, and
    leave them before training. ``accuracy`` is that of the model on the hold-out posts. The
    seconds spent on training and on scoring are written to ``<out>/times``.
    """
    models.check_model_name(model_name)
    out = out_dir or new_output_dir(spark, "classify_texts")
    requests = rq.distinct_requests(_requests(spark, folder)).where(rq.text_accepted())
    probes = clean.clean_posts(requests.select(F.col("request_id").alias("post_id"), "text")).withColumn("is_probe", F.lit(True))
    corpus_posts = features.with_split(labeled_posts(spark, folder)).select("post_id", "label", "side", "filtered_words")
    joined = append_probes(corpus_posts, probes.select("post_id", "is_probe", "filtered_words"))
    c = models.prepare_corpus(joined.withColumn("side", F.when(F.col("is_probe"), F.lit("probe")).otherwise(F.col("side"))))
    scorer, tested, training = models.train_and_score(c, model_name, settings)
    accuracy = models.accuracy(tested).first()["accuracy"]
    began = time.time()
    scored = scorer(c.rows.where(F.col("side") == "probe")).select(F.col("post_id").alias("request_id"), "prediction")
    scored.write.parquet(f"{out}/predictions")
    # One row.
    spark.createDataFrame([(model_name, training, time.time() - began)], "model string, training_s double, scoring_s double").write.parquet(f"{out}/times")
    c.release()
    done = spark.read.parquet(f"{out}/predictions")
    return done.select("request_id", "prediction", models.verdict("prediction").alias("verdict"), F.lit(accuracy).cast("double").alias("accuracy"))


def _typed(setting: dict) -> dict:
    return {k: SETTING_TYPES[k](v) for k, v in setting.items() if v is not None}


def classify_requests(
    spark: SparkSession, folder: str, out_dir: str | None = None, workers: int = 4
) -> DataFrame:
    """Train one model per distinct accepted setting and give every accepted request its verdict.

    Requests never enter fitting or accuracy. Each setting's scored requests
    are written below ``<out>/verdicts``; ``<out>/settings`` records per setting
    its request count, hold-out accuracy and the seconds spent training and
    scoring.
    """
    out = out_dir or new_output_dir(spark, "classify_requests")
    choices = _choices(spark, folder)
    accepted = accepted_requests(spark, folder)
    settings_df = rq.distinct_settings(accepted, choices)
    # One row per distinct setting: bounded by the product of the offered choices.
    settings = [r.asDict() for r in settings_df.collect()]
    c = corpus(spark, folder)
    texts = c.featurize(clean.clean_posts(rq.model_settings(accepted, choices)))
    texts = texts.select("request_id", "model", *rq.SETTING_COLUMNS, "features", F.lit(0).alias("label"))
    # Every setting scores its own requests out of this table, so it is kept
    # rather than re-read, re-validated and re-cleaned per setting.
    texts = texts.persist(StorageLevel.MEMORY_AND_DISK)
    report = []

    def own(setting: dict) -> dict:
        return {k: setting[k] for k in rq.SETTING_COLUMNS if setting[k] is not None}

    def matching(setting: dict) -> DataFrame:
        cond = F.col("model") == setting["model"]
        for k in rq.SETTING_COLUMNS:
            cond = cond & (F.col(k).isNull() if setting[k] is None else (F.col(k) == setting[k]))
        return texts.where(cond)

    def write(scored: DataFrame, name: str, acc: float) -> None:
        scored.select(
            "request_id",
            F.lit(name).alias("model"),
            F.col("prediction").cast("int").alias("prediction"),
            models.verdict("prediction").alias("verdict"),
            F.lit(acc).cast("double").alias("accuracy"),
        ).write.parquet(f"{out}/verdicts/setting={uuid.uuid4().hex}")

    def simple(setting: dict):
        def task():
            name = setting["model"]
            t0 = time.time()
            scorer, held_out, _ = models.train_and_score(c, name, _typed(own(setting)), indexers)
            acc = float(models.accuracy(held_out).first()["accuracy"])
            t1 = time.time()
            write(scorer(matching(setting)), name, acc)
            return [(setting, acc, t1 - t0, time.time() - t1)]

        return task

    indexers = models.fit_forest_indexers(c) if any(s["model"] == models.RANDOM_FOREST for s in settings) else None
    tasks = [(fit_cost(s["model"], _typed(own(s))), simple(s)) for s in settings]
    with ThreadPoolExecutor(max_workers=workers) as pool:
        for part in pool.map(lambda t: t(), longest_first(tasks)):
            report.extend(part)
    c.release()
    texts.unpersist()
    schema = (
        "model string, num_trees string, max_depth string, seed string, smoothing string, max_iter string, "
        "reg_param string, standardization string, fit_intercept string, n_requests bigint, accuracy double, "
        "train_seconds double, score_seconds double"
    )
    spark.createDataFrame(
        [
            (s["model"], *[s[k] for k in rq.SETTING_COLUMNS], s["n_requests"], acc, tt, st)
            for s, acc, tt, st in report
        ],
        schema,
    ).write.parquet(f"{out}/settings")
    verdict_schema = "request_id bigint, model string, prediction int, verdict string, accuracy double"
    if not report:
        return spark.createDataFrame([], verdict_schema)
    # Each setting wrote its own folder (concurrent jobs must not share one
    # output folder); the folder name is dropped again here.
    return spark.read.parquet(f"{out}/verdicts").select("request_id", "model", "prediction", "verdict", "accuracy")


# SQL over the same tables (DuckDB) that states what the queries above return.
_DISTINCT = "req AS (SELECT DISTINCT ON (request_id) * FROM score_requests ORDER BY request_id)"
_OFFERED = "off AS (SELECT DISTINCT model, param, value FROM param_choices)"
_SETTINGS_LONG = (
    "sl AS (SELECT request_id, model, param, value FROM req UNPIVOT INCLUDE NULLS (value FOR param IN ("
    + ", ".join(rq.SETTING_COLUMNS)
    + ")))"
)
_VALIDATED = (
    f"{_DISTINCT},\n{_OFFERED},\n{_SETTINGS_LONG},\n"
    "bad AS (SELECT request_id, bool_or(o.value IS NULL) AS bad FROM sl JOIN (SELECT DISTINCT model, param FROM off) mp USING (model, param) "
    "LEFT JOIN off o USING (model, param, value) GROUP BY request_id),\n"
    "val AS (SELECT req.*, CASE WHEN req.text IS NULL OR req.text = '' THEN 'empty_text' "
    "WHEN req.model IS NULL OR req.model NOT IN (SELECT model FROM off) THEN 'unknown_model' "
    "WHEN coalesce(bad.bad, false) THEN 'bad_setting' END AS reason FROM req LEFT JOIN bad USING (request_id))"
)

EMPTY_TEXT_GUARD_SQL = (
    f"WITH {_DISTINCT}\nSELECT request_id, (text IS NOT NULL AND text <> '') AS accepted FROM req"
)

REQUEST_VALIDATION_SQL = f"WITH {_VALIDATED}\nSELECT request_id, reason IS NULL AS accepted, reason FROM val"

VOCABULARY_DRIFT_SQL = (
    f"WITH {clean.duckdb_labeled_ctes('lp')},\n{_DISTINCT},\n"
    f"{clean.duckdb_clean_ctes("(SELECT requested_at, text FROM req WHERE text <> '')", 'rc')},\n"
    "known AS (SELECT DISTINCT unnest(filtered_words) AS word FROM lp),\n"
    "texts AS (SELECT date_trunc('month', requested_at AT TIME ZONE 'UTC')::DATE AS month, filtered_words FROM rc),\n"
    "said AS (SELECT month, unnest(filtered_words) AS word FROM texts),\n"
    "words AS (SELECT month, count(*) AS n_words, count(*) FILTER (word NOT IN (SELECT word FROM known)) AS n_unseen FROM said GROUP BY month)\n"
    "SELECT month, coalesce(n_words, 0)::BIGINT AS n_words, coalesce(n_unseen, 0)::BIGINT AS n_unseen, n_unseen / n_words AS unseen_share "
    "FROM (SELECT DISTINCT month FROM texts) LEFT JOIN words USING (month)"
)


def _own(col: str) -> str:
    return f"CASE WHEN list_contains(own.params, '{col}') THEN {col} END AS {col}"


DISTINCT_REQUEST_SETTINGS_SQL = (
    f"WITH {_VALIDATED},\n"
    "own AS (SELECT model, list(DISTINCT param) AS params FROM param_choices GROUP BY model),\n"
    "acc AS (SELECT val.model, " + ", ".join(_own(c) for c in rq.SETTING_COLUMNS) + " FROM val JOIN own USING (model) WHERE reason IS NULL)\n"
    "SELECT model, " + ", ".join(rq.SETTING_COLUMNS) + ", count(*)::BIGINT AS n_requests FROM acc GROUP BY ALL"
)

FEATURIZE_REQUESTS_SQL = (
    f"WITH {clean.duckdb_labeled_ctes('lp')},\n{_feature_ctes('lp')},\n{_VALIDATED},\n"
    f"{clean.duckdb_clean_ctes('(SELECT request_id, text FROM val WHERE reason IS NULL)', 'rc')},\n"
    "rvocab AS (SELECT DISTINCT unnest(filtered_words) AS word FROM rc),\n"
    + duckdb_word_bucket_ctes("rvocab", "(SELECT w FROM wid)", "rbuckets", "rm")
    + ",\n"
    "rocc AS (SELECT request_id, unnest(filtered_words) AS word FROM rc),\n"
    "rtf AS (SELECT request_id, bucket, count(*)::DOUBLE AS tf FROM rocc JOIN rbuckets USING (word) GROUP BY ALL)\n"
    "SELECT request_id, bucket, tf * idf.idf AS weight FROM rtf JOIN idf USING (bucket)"
)
