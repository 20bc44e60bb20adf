"""Hash buckets, per-row term frequencies, IDF and the split."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.functions.hashing import split_side, word_bucket
from postlens.operators import features

# Expected buckets at width 1000 of the legacy MurmurHash3 variant.
LEGACY_BUCKETS = {"fire": 191, "cake": 791, "flood": 892, "smoke": 198, "party": 92}


def test_legacy_buckets(spark):
    df = spark.createDataFrame([(w,) for w in LEGACY_BUCKETS], "w string")
    got = {r.w: r.b for r in df.select("w", word_bucket("w", 1000).alias("b")).collect()}
    assert got == LEGACY_BUCKETS


def test_bucket_counts_match_brute_force(spark):
    # Invented word lists, including an empty one, repeats and a long list.
    lists = [[], ["a"], ["a", "a", "b"], ["x%d" % (i % 37) for i in range(2000)], ["fire", "smoke", "fire"]]
    df = spark.createDataFrame([(i, ws) for i, ws in enumerate(lists)], "post_id long, filtered_words array<string>")
    width = 13
    buckets = {r.w: r.b for r in spark.createDataFrame([(w,) for ws in lists for w in ws], "w string").distinct()
               .select("w", word_bucket("w", width).alias("b")).collect()}
    got = Counter()
    for r in features.hashing_tf(df, width).collect():
        got[(r.post_id, r.bucket)] += r.tf
    want = Counter()
    for i, ws in enumerate(lists):
        for w in ws:
            want[(i, buckets[w])] += 1
    assert got == want


def test_idf_counts_every_row(spark):
    df = spark.createDataFrame([(1, ["a"]), (2, []), (3, ["a", "a"])], "post_id long, filtered_words array<string>")
    idf = {r.bucket: (r.df, r.idf) for r in features.idf_fit(df, 4).collect()}
    assert len(idf) == 4
    b = spark.createDataFrame([("a",)], "w string").select(word_bucket("w", 4).alias("b")).first().b
    import math

    assert idf[b][0] == 2 and idf[b][1] == pytest.approx(math.log(4 / 3))
    for k, (d, v) in idf.items():
        if k != b:
            assert d == 0 and v == pytest.approx(math.log(4))


def test_split_is_stable_and_ignores_partitioning(spark):
    df = spark.range(5000).select(F.col("id").alias("post_id"))
    a = {r.post_id: r.side for r in df.select("post_id", split_side("post_id", 5).alias("side")).collect()}
    b = {r.post_id: r.side for r in df.repartition(7).select("post_id", split_side("post_id", 5).alias("side")).collect()}
    assert a == b
    share = sum(1 for v in a.values() if v == "train") / len(a)
    assert 0.57 < share < 0.63


def test_vector_featurizer_matches_long_form(spark, sf001):
    from pyspark.ml.functions import vector_to_array

    from postlens.plans import text_queries as tq

    lp = tq.labeled_posts(spark, sf001).limit(300)
    lp = lp.select("post_id", "label", "filtered_words").persist()
    w = features.compute_width(lp)
    feat = features.vector_featurizer(lp, w)
    vec = features.vectorize(feat, lp.withColumn("_row", F.monotonically_increasing_id()), w)
    long_from_vec = {}
    for r in vec.select("_row", "post_id", vector_to_array("features").alias("a")).collect():
        for j, v in enumerate(r.a):
            if v:
                long_from_vec[(r._row, j)] = v
    tf = features.hashing_tf(lp.withColumn("_row", F.monotonically_increasing_id()), w, keep=("_row",))
    weights = features.tf_idf(tf, features.idf_fit(lp, w))
    long_form = {(r._row, r.bucket): r.weight for r in weights.collect() if r.weight}
    assert long_from_vec.keys() == long_form.keys()
    for k, v in long_form.items():
        assert long_from_vec[k] == pytest.approx(v, rel=1e-9)
    lp.unpersist()
