"""Named queries that train, score, compare and export the classifiers.

Features are hashed TF-IDF fitted on all labeled posts; the split is the md5
split by post id with seed 5. Every query prepares one persisted corpus and
releases it once its result has been computed, or leaves it cached while the
returned DataFrame still depends on it.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.hashing import duckdb_split_side, duckdb_word_bucket_ctes
from postlens.operators import clean, features, models
from postlens.plans.feature_queries import _feature_ctes
from postlens.plans.text_queries import labeled_posts
from postlens.session import new_output_dir
from postlens.sources.tables import PARAM_CHOICES, UNLABELED_POSTS, read_table
from postlens.streaming.scoring import train_and_save

T = TypeVar("T")


def corpus(spark: SparkSession, folder: str, seed: int = 5, width: int | None = None) -> models.Corpus:
    return models.prepare_corpus(labeled_posts(spark, folder), seed=seed, width=width)


def naive_bayes_classify(spark: SparkSession, folder: str, smoothing: float = 10.0) -> DataFrame:
    c = corpus(spark, folder)
    _, scored, _ = models.train_and_score(c, models.NAIVE_BAYES, {"smoothing": smoothing})
    return scored.select("post_id", "label", "score_0", "score_1", "prediction")


def naive_bayes_model(spark: SparkSession, folder: str, smoothing: float = 10.0, seed: int = 5) -> DataFrame:
    """Log priors and log likelihoods of every bucket, from long-form training weights."""
    lp = clean.clean_once(features.with_split(labeled_posts(spark, folder), seed), ["label", "side", "filtered_words"])
    w = features.compute_width(lp)
    tf = features.hashing_tf(lp, w, keep=("label", "side"))
    weights = features.tf_idf(tf, features.idf_fit(lp, w)).where(F.col("side") == "train")
    train_rows = lp.where(F.col("side") == "train").select("label")
    return models.naive_bayes_parameters(weights, train_rows, w, smoothing)


def linear_svc_classify(spark: SparkSession, folder: str, **settings) -> DataFrame:
    c = corpus(spark, folder)
    _, scored, _ = models.train_and_score(c, models.LINEAR_SVC, settings)
    return scored.select("post_id", "label", "prediction")


def random_forest_classify(spark: SparkSession, folder: str, **settings) -> DataFrame:
    c = corpus(spark, folder)
    _, scored, _ = models.train_and_score(c, models.RANDOM_FOREST, settings)
    return scored.select("post_id", "label", "prediction", "predicted_label")


def _parallel(tasks, workers: int = 4) -> list:
    """Run independent fitting jobs from a few driver threads so their short tasks overlap."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        return list(pool.map(lambda t: t(), tasks))


def evaluate_all(c: models.Corpus, summarize: Callable[[str, DataFrame], T], names: tuple[str, ...] = models.MODEL_NAMES) -> list[T]:
    """What ``summarize`` makes of each model's name and scored hold-out rows, in the order of ``names``.

    The models are fitted at the same time: a forest takes many short jobs, which leave cores to the others.
    """
    return _parallel([lambda name=name: summarize(name, models.train_and_score(c, name)[1]) for name in names])


def model_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out accuracy of the three models with their tested settings on one split."""
    c = corpus(spark, folder)
    n_train = c.train.count()

    def summarize(name: str, scored: DataFrame) -> tuple:
        r = models.accuracy(scored).first()
        return name, n_train, r["n"], float(r["accuracy"]) if r["accuracy"] is not None else None

    rows = evaluate_all(c, summarize)
    c.release()
    return spark.createDataFrame(rows, "model string, n_train bigint, n_test bigint, accuracy double")


def confusion_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Hold-out rows by true and predicted label for each model: twelve rows."""
    c = corpus(spark, folder)
    found = evaluate_all(c, lambda name, scored: models.confusion(scored, name).collect())
    c.release()
    # Twelve rows: one per model, label and prediction.
    return spark.createDataFrame([tuple(r) for rows in found for r in rows], "model string, label int, prediction int, n bigint")


def _choices(spark: SparkSession, folder: str) -> dict[str, dict[str, list[str]]]:
    """The offered values per model and setting, in the form's order (a fixed, small table)."""
    rows = (
        read_table(spark, folder, PARAM_CHOICES)
        .select("model", "param", "choice_no", "value")
        .distinct()
        .orderBy("model", "param", "choice_no")
        .collect()
    )
    out: dict[str, dict[str, list[str]]] = {}
    for r in rows:
        out.setdefault(r["model"], {}).setdefault(r["param"], []).append(r["value"])
    return out


SETTING_TYPES = {
    "num_trees": int,
    "max_depth": int,
    "seed": int,
    "smoothing": float,
    "max_iter": int,
    "reg_param": float,
    "standardization": lambda v: v == "true",
    "fit_intercept": lambda v: v == "true",
}

MODEL_SETTINGS = {
    models.RANDOM_FOREST: ("num_trees", "max_depth", "seed"),
    models.NAIVE_BAYES: ("smoothing",),
    models.LINEAR_SVC: ("max_iter", "reg_param", "standardization", "fit_intercept"),
}

SWEEP_SCHEMA = (
    "model string, num_trees int, max_depth int, seed int, smoothing double, max_iter int, "
    "reg_param double, standardization boolean, fit_intercept boolean, accuracy double"
)


def fit_cost(model: str, settings: dict) -> float:
    """Rough relative cost of one fit, in passes over the training rows.

    A forest makes one pass per tree level, each updating every tree; a
    linear SVM one pass per optimizer iteration; naive Bayes a single pass.
    Only the order matters: fits are started longest first, so a few long
    forests do not run alone at the end while the other threads sit idle.
    """
    if model == models.RANDOM_FOREST:
        return float(settings.get("max_depth", 30)) * (1.0 + float(settings.get("num_trees", 30)) / 10.0)
    if model == models.LINEAR_SVC:
        return float(settings.get("max_iter", 5))
    return 1.0


def longest_first(costed: list[tuple[float, object]]) -> list:
    """The tasks of ``(cost, task)`` pairs, most expensive first."""
    return [t for _, t in sorted(costed, key=lambda p: -p[0])]


def hyperparameter_sweep(spark: SparkSession, folder: str, workers: int = 4) -> DataFrame:
    """Hold-out accuracy of every combination of offered settings, each with a model of its own, on one shared split.

    ``workers`` fits run at a time, the longest first.
    """
    offered = _choices(spark, folder)
    c = corpus(spark, folder)
    indexers = models.fit_forest_indexers(c) if models.RANDOM_FOREST in offered else None

    def fit(name: str, settings: dict):
        def task():
            _, scored, _ = models.train_and_score(c, name, settings, indexers)
            accuracy = models.accuracy(scored).first()["accuracy"]
            return (name, *[settings.get(p) for p in SETTING_TYPES], None if accuracy is None else float(accuracy))

        return task

    tasks = []
    for name, params in MODEL_SETTINGS.items():
        for values in itertools.product(*[offered.get(name, {}).get(p, []) for p in params]):
            settings = {p: SETTING_TYPES[p](v) for p, v in zip(params, values)}
            tasks.append((fit_cost(name, settings), fit(name, settings)))
    rows = _parallel(longest_first(tasks), workers)
    c.release()
    return spark.createDataFrame(rows, SWEEP_SCHEMA)


def _predict_unlabeled(spark: SparkSession, folder: str, out: str, chosen: tuple[str, ...]) -> DataFrame:
    """One row per unlabeled id with a 0 or 1 for each chosen model, trained on all labeled posts.

    The featurizer and each model are saved below ``<out>/models``.
    """
    c = corpus(spark, folder)
    c.featurizer.write().save(f"{out}/models/featurizer")
    rows = c.featurize(clean.clean_posts(read_table(spark, folder, UNLABELED_POSTS))).select("post_id", "features")

    def predict(name: str) -> DataFrame:
        scorer, save = models.fit_scorer(c, c.rows, name)
        column = SUBMISSION_COLUMNS[name]
        save(f"{out}/models/{column}")
        return scorer(rows).groupBy("post_id").agg(F.max("prediction").cast("int").alias(column))

    columns = _parallel([lambda name=name: predict(name) for name in chosen])
    joined = columns[0]
    for more in columns[1:]:
        joined = joined.join(more, "post_id")
    path = f"{out}/predictions"
    joined.withColumnRenamed("post_id", "id").write.parquet(path)
    c.release()
    return spark.read.parquet(path)


#: The column in which each model's prediction is reported.
SUBMISSION_COLUMNS = {models.RANDOM_FOREST: "forest", models.NAIVE_BAYES: "naive_bayes", models.LINEAR_SVC: "svm"}


def submission_export(
    spark: SparkSession, folder: str, out_dir: str | None = None, smoothing: float = 10.0, model: str = models.NAIVE_BAYES
) -> DataFrame:
    """Predict every unlabeled post with one model trained on all labeled posts.

    Writes the submission to ``<out>/submission`` (CSV with header ``id,target``)
    and returns its rows. For naive Bayes, ``<out>/model`` has featurizer and model
    as one pipeline, reloadable to score again without training; other models
    are saved with their featurizer below ``<out>/models``.
    """
    models.check_model_name(model)
    out = out_dir or new_output_dir(spark, "submission_export")
    if model == models.NAIVE_BAYES:
        train_and_save(labeled_posts(spark, folder), f"{out}/model", smoothing)
        unlabeled = clean.clean_posts(read_table(spark, folder, UNLABELED_POSTS))
        submission = models.score_with_saved_model(spark, f"{out}/model", unlabeled)
    else:
        submission = _predict_unlabeled(spark, folder, out, (model,)).select("id", F.col(SUBMISSION_COLUMNS[model]).alias("target"))
    submission.write.option("header", True).csv(f"{out}/submission")
    return spark.read.schema("id bigint, target int").option("header", True).csv(f"{out}/submission")


def ensemble_submission(spark: SparkSession, folder: str, out_dir: str | None = None, model: str | None = None) -> DataFrame:
    """Every unlabeled post by all three models, and what two of them agree on, or what ``model`` says.

    Writes the fitted models and their featurizer to ``<out>/models`` and the submission
    (CSV with header ``id,target``) to ``<out>/submission``.
    """
    if model is not None:
        models.check_model_name(model)
    out = out_dir or new_output_dir(spark, "ensemble_submission")
    votes = _predict_unlabeled(spark, folder, out, models.MODEL_NAMES)
    majority = (F.col("forest") + F.col("naive_bayes") + F.col("svm") >= 2).cast("int")
    result = votes.withColumn("target", F.col(SUBMISSION_COLUMNS[model]) if model else majority)
    result.select("id", "target").write.option("header", True).csv(f"{out}/submission")
    return result.select("id", "forest", "naive_bayes", "svm", "target")


# SQL over the same tables (DuckDB) that states what naive Bayes returns.
def naive_bayes_sql(smoothing: float = 10.0, seed: int = 5) -> str:
    lam = float(smoothing)
    lp = clean.duckdb_labeled_ctes("lp")
    return (
        f"WITH {lp},\n{_feature_ctes('lp')},\n"
        f"sp AS (SELECT rid, post_id, label, {duckdb_split_side('post_id', seed)} AS side FROM rws),\n"
        "trn AS (SELECT * FROM sp WHERE side = 'train'),\n"
        "tst AS (SELECT * FROM sp WHERE side = 'test'),\n"
        "trw AS (SELECT t.label, t.bucket, t.weight FROM tfidf t JOIN trn USING (rid)),\n"
        "sums AS (SELECT label AS c, bucket, sum(weight) AS s FROM trw GROUP BY ALL),\n"
        "tot AS (SELECT c, sum(s) AS st FROM sums GROUP BY c),\n"
        "cls AS (SELECT label AS c, count(*) AS nc FROM trn GROUP BY label),\n"
        "grid AS (SELECT k.c, allb.bucket FROM (VALUES (0), (1)) k(c) CROSS JOIN allb),\n"
        f"theta AS (SELECT grid.c, grid.bucket, ln(coalesce(sums.s, 0) + {lam}) - ln(coalesce(tot.st, 0) + (SELECT w FROM wid) * {lam}) AS lt "
        "FROM grid LEFT JOIN sums USING (c, bucket) LEFT JOIN tot USING (c)),\n"
        f"prior AS (SELECT k.c, ln(coalesce(cls.nc, 0) + {lam}) - ln((SELECT count(*) FROM trn) + 2 * {lam}) AS lp "
        "FROM (VALUES (0), (1)) k(c) LEFT JOIN cls USING (c)),\n"
        "dots AS (SELECT t.rid, theta.c, sum(t.weight * theta.lt) AS d FROM tfidf t JOIN tst USING (rid) JOIN theta USING (bucket) GROUP BY ALL),\n"
        "sc AS (SELECT tst.post_id, tst.label, "
        "(SELECT lp FROM prior WHERE c = 0) + coalesce(d0.d, 0) AS s0, (SELECT lp FROM prior WHERE c = 1) + coalesce(d1.d, 0) AS s1 "
        "FROM tst LEFT JOIN dots d0 ON d0.rid = tst.rid AND d0.c = 0 LEFT JOIN dots d1 ON d1.rid = tst.rid AND d1.c = 1)\n"
        "SELECT post_id, label::INTEGER AS label, s0 AS score_0, s1 AS score_1, "
        "(CASE WHEN NOT isnan(s1) AND (isnan(s0) OR s1 > s0) THEN 1 ELSE 0 END)::INTEGER AS prediction FROM sc"
    )


NAIVE_BAYES_CLASSIFY_SQL = naive_bayes_sql(10.0, 5)


def naive_bayes_model_sql(smoothing: float = 10.0, seed: int = 5) -> str:
    base = naive_bayes_sql(smoothing, seed)
    head = base[: base.index("dots AS")].rstrip().rstrip(",")
    return head + "\nSELECT theta.c::INTEGER AS label, theta.bucket, prior.lp AS log_prior, theta.lt AS log_theta FROM theta JOIN prior USING (c)"


NAIVE_BAYES_MODEL_SQL = naive_bayes_model_sql(10.0, 5)


def naive_bayes_scoring_sql(source: str, keys: tuple[str, ...], final: str, smoothing: float = 10.0) -> str:
    """Naive Bayes trained on all labeled posts scoring the rows of ``source``.

    The scored rows are the CTE ``sc(keys..., s0, s1)``; ``final`` selects from it.
    """
    lam = float(smoothing)
    lp = clean.duckdb_labeled_ctes("lp")
    key_list = ", ".join(keys)
    return (
        f"WITH {lp},\n{_feature_ctes('lp')},\n"
        f"{clean.duckdb_clean_ctes(source, 'uc')},\n"
        "uvocab AS (SELECT DISTINCT unnest(filtered_words) AS word FROM uc),\n"
        + duckdb_word_bucket_ctes("uvocab", "(SELECT w FROM wid)", "ubuckets", "um")
        + ",\n"
        f"urws AS (SELECT row_number() OVER () AS rid, {key_list}, filtered_words FROM uc),\n"
        "uocc AS (SELECT rid, unnest(filtered_words) AS word FROM urws),\n"
        "utf AS (SELECT rid, bucket, count(*)::DOUBLE AS tf FROM uocc JOIN ubuckets USING (word) GROUP BY ALL),\n"
        "uw AS (SELECT rid, bucket, tf * idf.idf AS weight FROM utf JOIN idf USING (bucket)),\n"
        "sums AS (SELECT label AS c, bucket, sum(weight) AS s FROM tfidf GROUP BY ALL),\n"
        "tot AS (SELECT c, sum(s) AS st FROM sums GROUP BY c),\n"
        "cls AS (SELECT label AS c, count(*) AS nc FROM lp GROUP BY label),\n"
        "grid AS (SELECT k.c, allb.bucket FROM (VALUES (0), (1)) k(c) CROSS JOIN allb),\n"
        f"theta AS (SELECT grid.c, grid.bucket, ln(coalesce(sums.s, 0) + {lam}) - ln(coalesce(tot.st, 0) + (SELECT w FROM wid) * {lam}) AS lt "
        "FROM grid LEFT JOIN sums USING (c, bucket) LEFT JOIN tot USING (c)),\n"
        f"prior AS (SELECT k.c, ln(coalesce(cls.nc, 0) + {lam}) - ln((SELECT count(*) FROM lp) + 2 * {lam}) AS lp "
        "FROM (VALUES (0), (1)) k(c) LEFT JOIN cls USING (c)),\n"
        "dots AS (SELECT uw.rid, theta.c, sum(uw.weight * theta.lt) AS d FROM uw JOIN theta USING (bucket) GROUP BY ALL),\n"
        f"sc AS (SELECT {', '.join('urws.' + k for k in keys)}, (SELECT lp FROM prior WHERE c = 0) + coalesce(d0.d, 0) AS s0, "
        "(SELECT lp FROM prior WHERE c = 1) + coalesce(d1.d, 0) AS s1 "
        "FROM urws LEFT JOIN dots d0 ON d0.rid = urws.rid AND d0.c = 0 LEFT JOIN dots d1 ON d1.rid = urws.rid AND d1.c = 1)\n"
        + final
    )


NB_PREDICTION_SQL = "CASE WHEN NOT isnan(s1) AND (isnan(s0) OR s1 > s0) THEN 1 ELSE 0 END"

SUBMISSION_EXPORT_SQL = naive_bayes_scoring_sql(
    "unlabeled_posts",
    ("post_id",),
    f"SELECT post_id AS id, max({NB_PREDICTION_SQL})::INTEGER AS target FROM sc GROUP BY post_id",
)
