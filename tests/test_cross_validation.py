"""Cross-validated naive Bayes on invented posts."""

import random

from pyspark.sql import functions as F

from postlens.operators import features, models
from postlens.operators.cross_validation import right_by_fold


def test_words_that_all_posts_have_add_nothing_without_smoothing(spark):
    # Invented posts; "the" is in each of them and so has no weight.
    rows = [(i % 2, fold, ["the"] + ["fire" if i % 2 else "calm"] * (i + 1)) for i in range(40) for fold in (0, 1)]
    posts = spark.createDataFrame(rows, "label int, fold int, filtered_words array<string>")
    assert right_by_fold(posts, (0.0, 1.0), 2) == {0.0: 80, 1.0: 80}


def test_cross_validation_agrees_with_single_models(spark):
    # Invented posts of which some have words of the other class.
    rng = random.Random(3)
    rows = [(i % 2, i % 3, [f"w{rng.randrange(12) + 6 * (i % 2)}" for _ in range(rng.randrange(6))]) for i in range(240)]
    posts = spark.createDataFrame(rows, "label int, fold int, filtered_words array<string>")
    right = dict.fromkeys((1.0, 10.0), 0)
    for fold in range(3):
        rest, own = posts.where(F.col("fold") != fold), posts.where(F.col("fold") == fold)
        width = features.compute_width(rest)
        featurizer = features.vector_featurizer(rest, width)
        for smoothing in right:
            nb = models.fit_naive_bayes(features.vectorize(featurizer, rest, width).withColumn("label_d", models.binary_label("label")), smoothing)
            right[smoothing] += models.score_naive_bayes(nb, features.vectorize(featurizer, own, width)).where("prediction = label").count()
    assert right_by_fold(posts, tuple(right), 3) == right
