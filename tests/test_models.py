"""Classifier floors on an invented separable corpus, and the many-categories case."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from postlens.operators import models


@pytest.fixture(scope="module")
def separable(spark):
    # Invented posts: each class draws most words from its own pool, plus shared noise words.
    rng = random.Random(7)
    pools = {0: [f"calm{i}" for i in range(40)], 1: [f"fire{i}" for i in range(40)]}
    noise = [f"noise{i}" for i in range(30)]
    rows = []
    for i in range(400):
        label = i % 2
        ws = [rng.choice(pools[label]) for _ in range(5)] + [rng.choice(noise) for _ in range(3)]
        rng.shuffle(ws)
        rows.append((1000 + i, ws, label))
    df = spark.createDataFrame(rows, "post_id long, filtered_words array<string>, label int")
    c = models.prepare_corpus(df, seed=5)
    yield c
    c.release()


def _accuracy(scored):
    return models.accuracy(scored).first()["accuracy"]


def test_naive_bayes_floor(separable):
    _, scored, _ = models.train_and_score(separable, models.NAIVE_BAYES)
    assert _accuracy(scored) > 0.7


def test_linear_svc_floor(separable):
    _, scored, _ = models.train_and_score(separable, models.LINEAR_SVC)
    assert _accuracy(scored) > 0.7


def test_random_forest_floor_and_labels(separable):
    scorer, scored, _ = models.train_and_score(separable, models.RANDOM_FOREST)
    assert _accuracy(scored) > 0.6
    labels = {r.predicted_label for r in scored.select("predicted_label").distinct().collect()}
    assert labels <= {"0", "1"}


def test_verdicts_cover_both_classes(separable):
    _, scored, _ = models.train_and_score(separable, models.NAIVE_BAYES)
    got = {r.v for r in scored.select(models.verdict("prediction").alias("v")).distinct().collect()}
    assert got == {models.VERDICT_DISASTER, models.VERDICT_NOT_DISASTER}


def test_forest_scores_many_categories(spark):
    # Invented posts repeating one word 0 to 39 times; the scored text repeats it 50 times.
    rows = [(i, ["boom"] * (i % 40) + ["x"], i % 2) for i in range(200)]
    df = spark.createDataFrame(rows, "post_id long, filtered_words array<string>, label int")
    c = models.prepare_corpus(df, seed=5)
    idx = models.fit_forest_indexers(c)
    trees = models.fit_random_forest(idx.apply(c.train), 5, 5, 5)
    probe = c.featurize(spark.createDataFrame([(9999, ["boom"] * 50, 0)], "post_id long, filtered_words array<string>, label int"))
    out = models.score_random_forest(trees, idx, idx.apply(probe)).collect()
    assert len(out) == 1 and out[0].prediction in (0, 1)
    c.release()


def test_unknown_model_name_is_refused(separable):
    with pytest.raises(ValueError):
        models.train_and_score(separable, "Perceptron")


def test_naive_bayes_with_one_class_in_training(spark):
    # Invented posts that all carry the same label.
    rows = [(i, [f"calm{i % 5}", "cake"], 0) for i in range(60)]
    corpus = models.prepare_corpus(spark.createDataFrame(rows, "post_id long, filtered_words array<string>, label int"))
    _, scored, _ = models.train_and_score(corpus, models.NAIVE_BAYES)
    got = scored.select("score_0", "score_1", "prediction").collect()
    assert got and all(r.prediction == 0 and r.score_0 > r.score_1 for r in got)
    corpus.release()


def test_random_forest_with_many_empty_buckets(spark, tmp_path):
    # Invented posts with few words in the widest feature space. Nodes must not spend their draws on buckets without words.
    rows = [(i, [f"{'fire' if i % 2 else 'calm'}{i % 7}", f"noise{i % 5}"], i % 2) for i in range(400)]
    corpus = models.prepare_corpus(spark.createDataFrame(rows, "post_id long, filtered_words array<string>, label int"), width=1 << 18)
    scorer, save = models.fit_scorer(corpus, corpus.train, models.RANDOM_FOREST, {"num_trees": 10, "max_depth": 12})
    scored = scorer(corpus.test)
    assert _accuracy(scored) > 0.8
    save(f"{tmp_path}/forest")
    trees, indexers = models.load_random_forest(spark, f"{tmp_path}/forest")
    again = models.score_random_forest(trees, indexers, indexers.apply_values(corpus.test))
    key = lambda r: (r.post_id, r.prediction, r.predicted_label, round(r.incident_score, 9))
    assert sorted(map(key, again.collect())) == sorted(map(key, scored.collect()))
    corpus.release()
