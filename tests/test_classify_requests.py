"""classify_requests on a small invented folder of tables."""

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens.operators import clean, models
from postlens.plans import model_queries as mq
from postlens.plans import request_queries as rq


@pytest.fixture(scope="module")
def folder(spark):
    # Invented labeled posts from two word pools, requests and offered settings.
    rng = random.Random(11)
    pools = {"0": ["calm", "party", "cake", "music"], "1": ["fire", "flood", "quake", "smoke"]}
    posts = []
    for i in range(300):
        target = str(i % 2)
        text = " ".join(rng.choice(pools[target]) for _ in range(6)) + f" word{i % 17}"
        posts.append((10_000 + i, None, None, text, target))
    d = tempfile.mkdtemp(prefix="postlens-requests-")
    spark.createDataFrame(posts, "post_id long, keyword string, location string, text string, target string").write.parquet(
        os.path.join(d, "labeled_posts.parquet")
    )
    choices = [
        ("Naive Bayesian Classifier", "smoothing", 1, "1", True),
        ("Naive Bayesian Classifier", "smoothing", 2, "10", False),
        ("Linear Support Vector Classification", "max_iter", 1, "5", True),
        ("Linear Support Vector Classification", "reg_param", 1, "2.0", True),
        ("Linear Support Vector Classification", "standardization", 1, "false", True),
        ("Linear Support Vector Classification", "fit_intercept", 1, "true", True),
    ]
    spark.createDataFrame(choices, "model string, param string, choice_no int, value string, is_default boolean").write.parquet(
        os.path.join(d, "param_choices.parquet")
    )
    t = dt.datetime(2020, 1, 1)
    nb, svc = "Naive Bayesian Classifier", "Linear Support Vector Classification"
    reqs = [
        (1, t, "fire and smoke downtown", nb, None, None, None, "10", None, None, None, None),
        (2, t, "cake and music tonight", nb, None, None, None, "1", None, None, None, None),
        (3, t, "flood", svc, None, None, None, None, "5", "2.0", "false", "true"),
        (4, t, "", nb, None, None, None, "10", None, None, None, None),
        (5, t, "fire", nb, None, None, None, "7", None, None, None, None),
        (1, t, "fire and smoke downtown", nb, None, None, None, "10", None, None, None, None),
    ]
    spark.createDataFrame(
        reqs,
        "request_id long, requested_at timestamp, text string, model string, num_trees string, max_depth string, "
        "seed string, smoothing string, max_iter string, reg_param string, standardization string, fit_intercept string",
    ).write.parquet(os.path.join(d, "score_requests.parquet"))
    return d


def test_classify_requests(spark, folder):
    out = {r.request_id: r for r in rq.classify_requests(spark, folder).collect()}
    assert sorted(out) == [1, 2, 3]
    assert out[1].prediction == 1 and out[1].verdict == models.VERDICT_DISASTER
    assert out[2].prediction == 0 and out[2].verdict == models.VERDICT_NOT_DISASTER
    held = mq.naive_bayes_classify(spark, folder, smoothing=10.0)
    acc = held.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert out[1].accuracy == pytest.approx(acc)
    assert 0.0 <= out[3].accuracy <= 1.0


def test_request_features_match_post_features(spark, folder):
    feats = {(r.request_id, r.bucket): r.weight for r in rq.featurize_requests(spark, folder).collect()}
    assert {k[0] for k in feats} == {1, 2, 3}
    c = mq.corpus(spark, folder)
    same = clean.clean_posts(spark.createDataFrame([(1, "fire and smoke downtown")], "request_id long, text string"))
    from pyspark.ml.functions import vector_to_array

    vec = c.featurize(same).select(vector_to_array("features").alias("a")).first().a
    want = {(1, j): v for j, v in enumerate(vec) if v}
    assert {k: v for k, v in feats.items() if k[0] == 1} == pytest.approx(want)
    c.release()
