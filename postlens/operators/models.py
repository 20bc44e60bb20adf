"""Training, scoring and evaluating the three classifiers.

A ``Corpus`` is prepared once per job: cleaned labeled posts with their
split side and a sparse TF-IDF vector, persisted so that every fit, score
and evaluation reuses it instead of re-reading and re-cleaning the posts.
Persisted blocks that are lost with an executor are recomputed from lineage.

Models are MLlib estimators on that vector:

- naive Bayes (multinomial, smoothing ``l``): ``prior(c) = ln((n_c + l) / (N + 2l))``,
  ``theta(c, j) = ln((s(c, j) + l) / (sum_j s(c, j) + W l))`` and the score of a
  row ``prior(c) + sum_j x_j theta(c, j)``;
- linear support vector classifier (hinge loss, L2 penalty);
- random forest behind label and feature indexers, so the label comes back as text. It is grown
  by ``postlens.operators.forest``, as MLlib's keeps every feature of every row.

Width and IDF are fitted on all labeled posts, hold-out rows included, which
is how the features are defined; pass ``width`` explicitly to skip the count.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.functions.hashing import split_side
from postlens.operators import features, forest
from postlens.operators.clean import clean_once

RANDOM_FOREST = "Random Forest Classifier"
NAIVE_BAYES = "Naive Bayesian Classifier"
LINEAR_SVC = "Linear Support Vector Classification"
MODEL_NAMES = (RANDOM_FOREST, NAIVE_BAYES, LINEAR_SVC)

# The sentences a verdict is reported with, for class 1 and class 0.
VERDICT_DISASTER = "This tweet is reporting a disaster."
VERDICT_NOT_DISASTER = "This tweet is not reporting a disaster."

# Tested settings of each model, used as defaults.
FOREST_DEFAULTS = {"num_trees": 30, "max_depth": 30, "seed": 5}
BAYES_DEFAULTS = {"smoothing": 10.0}
SVC_DEFAULTS = {"max_iter": 5, "reg_param": 2.0, "standardization": False, "fit_intercept": True}

_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label_d"}}


def verdict(prediction: Column | str) -> Column:
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    return (
        F.when(p == 1, F.lit(VERDICT_DISASTER))
        .when(p == 0, F.lit(VERDICT_NOT_DISASTER))
        .otherwise(F.lit("undecided"))
    )


def binary_label(label: Column | str) -> Column:
    """The int label as the double MLlib expects, tagged as a two-class label."""
    c = F.col(label) if isinstance(label, str) else label
    return c.cast("double").alias("label_d", metadata=_BINARY_LABEL)


@dataclass
class Corpus:
    """Featurized labeled posts shared by the model jobs of one run."""

    width: int
    featurizer: PipelineModel
    rows: DataFrame
    seed: int

    @property
    def train(self) -> DataFrame:
        return self.rows.where(F.col("side") == "train")

    @property
    def test(self) -> DataFrame:
        return self.rows.where(F.col("side") == "test")

    def featurize(self, cleaned: DataFrame) -> DataFrame:
        """Vectors for other cleaned posts or texts, with this corpus's width and IDF."""
        return features.vectorize(self.featurizer, cleaned, self.width)

    def release(self) -> None:
        self.rows.unpersist()


def prepare_corpus(labeled: DataFrame, seed: int = 5, width: int | None = None, id_col: str = "post_id") -> Corpus:
    """Fit width and IDF on all labeled posts and persist ``(id, label, side, features, filtered_words)``.

    A ``side`` that the posts already have is kept.
    """
    if "side" not in labeled.columns:
        labeled = labeled.withColumn("side", split_side(id_col, seed))
    labeled = clean_once(labeled, [id_col, "label", "side", "filtered_words"])
    w = features.compute_width(labeled) if width is None else int(width)
    featurizer = features.vector_featurizer(labeled, w)
    vectors = features.vectorize(featurizer, labeled, w)
    rows = (
        vectors
        .select(
            F.col(id_col).alias("post_id"),
            F.col("label").cast("int").alias("label"),
            binary_label("label"),
            "side",
            "features",
            "filtered_words",
        )
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    rows.count()
    return Corpus(width=w, featurizer=featurizer, rows=rows, seed=seed)


# --- naive Bayes ---------------------------------------------------------------------------


def fit_naive_bayes(train: DataFrame, smoothing: float = 10.0):
    """A model of both classes, also where all training rows have one label."""
    some = train.select("features").first()
    if some:
        # A row without words and of next to no weight makes each class known.
        none = Vectors.sparse(some.features.size, [])
        known = train.sparkSession.createDataFrame([(none, 0.0, 1e-300), (none, 1.0, 1e-300)], ["features", "label_d", "weight"])
        train = train.select("features", "label_d", F.lit(1.0).alias("weight")).union(known)
        nb = NaiveBayes(featuresCol="features", labelCol="label_d", weightCol="weight", smoothing=float(smoothing), modelType="multinomial")
        return nb.fit(train)
    nb = NaiveBayes(featuresCol="features", labelCol="label_d", smoothing=float(smoothing), modelType="multinomial")
    return nb.fit(train)


def score_naive_bayes(model, rows: DataFrame) -> DataFrame:
    """Append ``score_0``, ``score_1`` and ``prediction`` (1 only when class 1 scores strictly higher;
    a NaN score counts as undefined, so two undefined scores give 0).

    ``incident_score``, which every model's scorer appends, is higher for a likelier incident."""
    out = model.setPredictionCol("_nb_pred").setProbabilityCol("_nb_prob").setRawPredictionCol("_nb_raw").transform(rows)
    raw = vector_to_array("_nb_raw")
    s0, s1 = raw[0], raw[1]
    pred = F.when(~F.isnan(s1) & (F.isnan(s0) | (s1 > s0)), 1).otherwise(0)
    return (
        out.withColumn("score_0", s0)
        .withColumn("score_1", s1)
        .withColumn("incident_score", s1 - s0)
        .withColumn("prediction", pred.cast("int"))
        .drop("_nb_pred", "_nb_prob", "_nb_raw")
    )


def naive_bayes_parameters(
    train_weights: DataFrame, train_rows: DataFrame, width: int, smoothing: float = 10.0
) -> DataFrame:
    """``label, bucket, log_prior, log_theta`` for both classes and every bucket, as table jobs.

    ``train_weights`` is the long form ``(label, bucket, weight)`` of the
    training rows and ``train_rows`` has one row per training row with its
    ``label``. Bucket sums are one aggregate; the result has ``2 * width``
    rows, bounded by the width cap, and so are the tables broadcast into it.
    """
    spark = train_rows.sparkSession
    lam = float(smoothing)
    sums = train_weights.groupBy("label", "bucket").agg(F.sum("weight").alias("s"))
    totals = sums.groupBy("label").agg(F.sum("s").alias("s_total"))
    class_rows = train_rows.groupBy("label").agg(F.count(F.lit(1)).alias("n_c"))
    n_all = train_rows.agg(F.count(F.lit(1)).alias("n_all"))
    grid = spark.range(int(width)).select(F.col("id").cast("int").alias("bucket")).crossJoin(
        spark.range(2).select(F.col("id").cast("int").alias("label"))
    )
    return (
        grid.join(sums, ["label", "bucket"], "left")
        .join(F.broadcast(class_rows), "label", "left")
        .join(F.broadcast(totals), "label", "left")
        .crossJoin(F.broadcast(n_all))
        .select(
            "label",
            "bucket",
            (F.log(F.coalesce("n_c", F.lit(0)) + lam) - F.log(F.col("n_all") + 2 * lam)).alias("log_prior"),
            (
                F.log(F.coalesce("s", F.lit(0.0)) + lam) - F.log(F.coalesce("s_total", F.lit(0.0)) + int(width) * lam)
            ).alias("log_theta"),
        )
    )


# --- linear SVC ----------------------------------------------------------------------------


def fit_linear_svc(
    train: DataFrame, max_iter: int = 5, reg_param: float = 2.0, standardization: bool = False, fit_intercept: bool = True
):
    svc = LinearSVC(
        featuresCol="features",
        labelCol="label_d",
        maxIter=int(max_iter),
        regParam=float(reg_param),
        standardization=bool(standardization),
        fitIntercept=bool(fit_intercept),
    )
    return svc.fit(train)


def score_linear_svc(model, rows: DataFrame) -> DataFrame:
    out = model.setPredictionCol("_svc_pred").setRawPredictionCol("_svc_raw").transform(rows)
    out = out.withColumn("incident_score", vector_to_array("_svc_raw")[1])
    return out.withColumn("prediction", F.col("_svc_pred").cast("int")).drop("_svc_pred", "_svc_raw")


# --- random forest -------------------------------------------------------------------------


@dataclass
class ForestIndexers:
    """Label and feature indexers fitted on all labeled posts."""

    labels: StringIndexerModel
    values: forest.ValueCodes

    def apply(self, rows: DataFrame) -> DataFrame:
        return self.apply_values(self.labels.transform(rows.withColumn("label_s", F.col("label").cast("string"))))

    def apply_values(self, rows: DataFrame) -> DataFrame:
        """Rows to score may have no label; the label's index is needed in training only."""
        return rows.select("*", self.values.column("features"))


def fit_forest_indexers(corpus: Corpus, max_categories: int = features.MAX_CATEGORIES) -> ForestIndexers:
    rows = corpus.rows.withColumn("label_s", F.col("label").cast("string"))
    si = StringIndexer(inputCol="label_s", outputCol="indexed_label", stringOrderType="frequencyDesc").fit(rows)
    return ForestIndexers(labels=si, values=forest.fit_value_codes(corpus.rows, corpus.width, int(max_categories)))


def fit_random_forest(indexed_train: DataFrame, num_trees: int = 30, max_depth: int = 30, seed: int = 5) -> forest.Forest:
    return forest.grow(indexed_train, int(num_trees), int(max_depth), int(seed))


def score_random_forest(model: forest.Forest, indexers: ForestIndexers, indexed_rows: DataFrame) -> DataFrame:
    out = indexed_rows.withColumn("_rf_second", model.probability(indexed_rows.sparkSession))
    out = out.withColumn("_rf_idx", (F.col("_rf_second") > 0.5).cast("double"))
    known = indexers.labels.labels
    out = IndexToString(inputCol="_rf_idx", outputCol="predicted_label", labels=known).transform(out)
    score = {"1": F.lit(0.0)} | dict(zip(known, (1 - F.col("_rf_second"), F.col("_rf_second"))))
    out = out.withColumn("incident_score", score["1"])
    return out.withColumn("prediction", F.col("predicted_label").cast("int")).drop("_rf_idx", "_rf_second")


def save_random_forest(model: forest.Forest, indexers: ForestIndexers, spark: SparkSession, path: str) -> None:
    indexers.labels.write().save(f"{path}/labels")
    indexers.values.save(spark, f"{path}/values")
    model.save(spark, f"{path}/nodes")


def load_random_forest(spark: SparkSession, path: str) -> tuple[forest.Forest, ForestIndexers]:
    indexers = ForestIndexers(StringIndexerModel.load(f"{path}/labels"), forest.load_value_codes(spark, f"{path}/values"))
    return forest.load_forest(spark, f"{path}/nodes"), indexers


# --- evaluation ----------------------------------------------------------------------------


def accuracy(scored: DataFrame) -> DataFrame:
    """One row: rows, and the share whose prediction equals the label."""
    return scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy"),
    )


def confusion(scored: DataFrame, model_name: str) -> DataFrame:
    """Four rows: every (label, prediction) pair with its row count, 0 when none."""
    row = scored.agg(
        *[
            F.count_if((F.col("label") == lab) & (F.col("prediction") == pred)).alias(f"c{lab}{pred}")
            for lab in (0, 1)
            for pred in (0, 1)
        ]
    )
    return row.selectExpr("stack(4, 0, 0, c00, 0, 1, c01, 1, 0, c10, 1, 1, c11) as (label, prediction, n)").select(
        F.lit(model_name).alias("model"),
        F.col("label").cast("int"),
        F.col("prediction").cast("int"),
        F.col("n").cast("bigint"),
    )


def fit_scorer(
    corpus: Corpus, train: DataFrame, model_name: str, settings: dict | None = None, indexers: ForestIndexers | None = None
) -> tuple[Callable[[DataFrame], DataFrame], Callable[[str], None]]:
    """Fit ``model_name`` on ``train``, rows of the corpus.

    Returns a function from featurized rows to scored rows, and one that saves the model to a folder.
    """
    if model_name == NAIVE_BAYES:
        s = {**BAYES_DEFAULTS, **(settings or {})}
        nb = fit_naive_bayes(train, s["smoothing"])
        return lambda rows: score_naive_bayes(nb, rows), PipelineModel(stages=[nb]).save
    if model_name == LINEAR_SVC:
        svc = fit_linear_svc(train, **{**SVC_DEFAULTS, **(settings or {})})
        return lambda rows: score_linear_svc(svc, rows), PipelineModel(stages=[svc]).save
    check_model_name(model_name)
    idx = indexers or fit_forest_indexers(corpus)
    trees = fit_random_forest(idx.apply(train), **{**FOREST_DEFAULTS, **(settings or {})})
    save = lambda path: save_random_forest(trees, idx, corpus.rows.sparkSession, path)
    return lambda rows: score_random_forest(trees, idx, idx.apply_values(rows)), save


def check_model_name(model_name: str) -> None:
    if model_name not in MODEL_NAMES:
        raise ValueError(f"unknown model {model_name!r}; expected one of {MODEL_NAMES}")


def train_and_score(
    corpus: Corpus, model_name: str, settings: dict | None = None, indexers: ForestIndexers | None = None
) -> tuple[Callable[[DataFrame], DataFrame], DataFrame, float]:
    """Fit ``model_name`` on the training side.

    Returns a scorer (a function from featurized rows to scored rows), the
    scored hold-out rows and the seconds spent fitting.
    """
    t0 = time.time()
    scorer, _ = fit_scorer(corpus, corpus.train, model_name, settings, indexers)
    elapsed = time.time() - t0
    return scorer, scorer(corpus.test), elapsed


# --- a saved featurizer and naive Bayes model ------------------------------------------------


def save_scoring_model(featurizer: PipelineModel, nb, path: str) -> None:
    """Save the featurizer stages and a naive Bayes model as one reloadable pipeline."""
    PipelineModel(stages=[*featurizer.stages, nb]).write().save(path)


def load_scoring_model(spark: SparkSession, model_dir: str) -> tuple[PipelineModel, int]:
    pipeline = PipelineModel.load(model_dir)
    # The IDF vector has one entry per bucket; reading it is one call, unlike the vocabulary.
    width = pipeline.stages[1].idf.size
    return pipeline, width


def score_with_saved_model(spark: SparkSession, model_dir: str, cleaned: DataFrame, id_col: str = "post_id") -> DataFrame:
    """One row per distinct id: ``id, target``, 1 when any of the id's texts predicts 1."""
    pipeline, width = load_scoring_model(spark, model_dir)
    scored = score_texts(pipeline, width, cleaned)
    return scored.groupBy(F.col(id_col).alias("id")).agg(F.max("prediction").cast("int").alias("target"))


def score_texts(pipeline: PipelineModel, width: int, cleaned: DataFrame) -> DataFrame:
    """Append naive Bayes ``score_0``, ``score_1`` and ``prediction`` with a saved featurizer and model."""
    *featurizer, nb = pipeline.stages
    vec = features.vectorize(PipelineModel(stages=featurizer), cleaned, width)
    return score_naive_bayes(nb, vec)


