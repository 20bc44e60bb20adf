"""hyperparameter_sweep on a small invented folder with a few offered settings."""

import itertools
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from postlens.operators import models
from postlens.plans import model_queries as mq

NB, SVC, RF = models.NAIVE_BAYES, models.LINEAR_SVC, models.RANDOM_FOREST


@pytest.fixture(scope="module")
def folder(spark):
    # Invented labeled posts from two word pools, plus a repeated id and a post with no words.
    rng = random.Random(5)
    pools = {"0": ["calm", "party", "cake", "music"], "1": ["fire", "flood", "quake", "smoke"]}
    posts = []
    for i in range(240):
        target = str(i % 2)
        text = " ".join(rng.choice(pools[target]) for _ in range(5)) + f" word{i % 13}"
        posts.append((20_000 + i, None, None, text, target))
    posts.append((20_000, None, None, "fire smoke", "1"))
    posts.append((29_999, "odd", None, "the a an", "0"))
    d = tempfile.mkdtemp(prefix="postlens-sweep-")
    spark.createDataFrame(posts, "post_id long, keyword string, location string, text string, target string").write.parquet(
        os.path.join(d, "labeled_posts.parquet")
    )
    choices = [
        (NB, "smoothing", 1, "0", True),
        (NB, "smoothing", 2, "10", False),
        (SVC, "max_iter", 1, "2", True),
        (SVC, "max_iter", 2, "5", False),
        (SVC, "reg_param", 1, "0.5", True),
        (SVC, "standardization", 1, "true", True),
        (SVC, "standardization", 2, "false", False),
        (SVC, "fit_intercept", 1, "true", True),
        (RF, "num_trees", 1, "10", True),
        (RF, "num_trees", 2, "30", False),
        (RF, "max_depth", 1, "30", True),
        (RF, "seed", 1, "7", True),
        # A repeated copy of a choice, as delivered tables may hold.
        (RF, "seed", 1, "7", True),
    ]
    spark.createDataFrame(choices, "model string, param string, choice_no int, value string, is_default boolean").write.parquet(
        os.path.join(d, "param_choices.parquet")
    )
    return d


def test_sweep_covers_every_combination(spark, folder):
    rows = mq.hyperparameter_sweep(spark, folder, workers=2).collect()
    keys = {(r.model, r.num_trees, r.max_depth, r.seed, r.smoothing, r.max_iter, r.reg_param, r.standardization, r.fit_intercept) for r in rows}
    assert len(rows) == len(keys) == 2 + 4 + 2
    want_svc = {
        (SVC, None, None, None, None, it, 0.5, st, True) for it, st in itertools.product((2, 5), (True, False))
    }
    assert want_svc <= keys
    assert {(RF, 10, 30, 7, None, None, None, None, None), (RF, 30, 30, 7, None, None, None, None, None)} <= keys
    assert all(0.0 <= r.accuracy <= 1.0 for r in rows)


def _accuracy(scored):
    return scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]


def test_sweep_agrees_with_direct_fits(spark, folder):
    rows = mq.hyperparameter_sweep(spark, folder, workers=2).collect()
    by_key = {(r.model, r.num_trees, r.smoothing): r.accuracy for r in rows if r.model in (NB, RF)}
    for smoothing in (0.0, 10.0):
        assert by_key[(NB, None, smoothing)] == pytest.approx(_accuracy(mq.naive_bayes_classify(spark, folder, smoothing=smoothing)))
    # Forest draws depend on how the training rows are partitioned, so the tested
    # forest is held to its law: on balanced classes with distinct word pools,
    # 30 trees of depth 30 beat 0.6.
    assert by_key[(RF, 30, None)] > 0.6
