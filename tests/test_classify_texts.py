"""Verdicts on submitted texts by a model of the caller's choice."""

import datetime as dt
import os

import pytest

from postlens.operators import models
from postlens.plans.request_queries import classify_texts


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Invented posts whose words tell their label, and requests whose ids posts have too."""
    path = str(tmp_path_factory.mktemp("texts"))
    posts = [(i, f"{'fire flood' if i % 2 else 'party music'} number{i % 7}", str(i % 2)) for i in range(200)]
    spark.createDataFrame(posts, "post_id long, text string, target string").write.parquet(os.path.join(path, "labeled_posts.parquet"))
    texts = [(1, "party music tonight"), (2, "flood and fire"), (2, "flood and fire"), (3, ""), (4, None), (5, " ")]
    rows = [(i, dt.datetime(2020, 1, 1), text, "no such model") for i, text in texts]
    spark.createDataFrame(rows, "request_id long, requested_at timestamp, text string, model string").write.parquet(os.path.join(path, "score_requests.parquet"))
    return path


@pytest.mark.parametrize("name,settings", [(models.NAIVE_BAYES, None), (models.LINEAR_SVC, {"max_iter": 9, "reg_param": 0.1}), (models.RANDOM_FOREST, {"num_trees": 9, "max_depth": 5})])
def test_verdicts(spark, folder, tmp_path, name, settings):
    rows = {r.request_id: r for r in classify_texts(spark, folder, name, settings, str(tmp_path / "out")).collect()}
    assert sorted(rows) == [1, 2, 5]
    assert (rows[1].prediction, rows[2].prediction) == (0, 1)
    assert (rows[1].verdict, rows[2].verdict) == ("This tweet is not reporting a disaster.", "This tweet is reporting a disaster.")
    assert {r.accuracy for r in rows.values()} == {1.0}
    times = spark.read.parquet(str(tmp_path / "out" / "times")).first()
    assert times.model == name and times.training_s > 0 and times.scoring_s > 0


def test_unknown_model(spark, folder):
    with pytest.raises(ValueError):
        classify_texts(spark, folder, "no such model")
