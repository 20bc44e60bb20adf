"""Word statistics on the five-post corpus and rankings against brute force."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from postlens.operators import features, models, posts, words

# An invented five-post corpus: ids, filtered words and labels.
FIVE_POSTS = [
    (1, ["fire", "fire", "smoke"], 1),
    (2, ["flood", "fire"], 1),
    (3, ["party", "cake"], 0),
    (4, ["party", "cake"], 0),
    (5, ["fire", "party"], 0),
]


@pytest.fixture(scope="module")
def five(spark):
    df = spark.createDataFrame(FIVE_POSTS, "post_id long, filtered_words array<string>, label int")
    return df.withColumn("tokens", F.size("filtered_words"))


def test_ranked_words(five):
    got = {(r.target, r.rank): (r.word, r.n) for r in words.top_words_by_class(five, 50).collect()}
    assert got == {
        (1, 1): ("fire", 3), (1, 2): ("flood", 1), (1, 3): ("smoke", 1),
        (0, 1): ("party", 3), (0, 2): ("cake", 2), (0, 3): ("fire", 1),
    }


def test_whole_vocabulary_rank_matches_top_k(spark, five):
    full = {(r.target, r.rank): (r.word, r.n) for r in words.words_by_frequency(five).collect()}
    top = {(r.target, r.rank): (r.word, r.n) for r in words.top_words_by_class(five, 50).collect()}
    assert full == top


def test_rank_all_spans_partitions(spark):
    rows = [(t, f"w{i:04d}", (i * 7919) % 97) for t in (0, 1) for i in range(3000)]
    df = spark.createDataFrame(rows, "target int, word string, n long")
    got = words.words_by_frequency(df.withColumnRenamed("target", "label").select("label", F.array("word").alias("filtered_words")))
    # word counts are all 1 here; check ranks are 1..n without gaps per class
    per = got.groupBy("target").agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"), F.count("*").alias("n"))
    for r in per.collect():
        assert (r.lo, r.hi, r.n) == (1, 3000, 3000)
    ordered = [r.word for r in got.where("target = 0").orderBy("rank").collect()]
    assert ordered == sorted(ordered)


def test_class_totals_and_empty_class(spark, five):
    assert sorted(tuple(r) for r in words.class_counts(five).collect()) == [(0, 3), (1, 2)]
    assert sorted(tuple(r) for r in words.token_total_by_class(five).collect()) == [(0, 6), (1, 5)]
    only0 = five.where("label = 0")
    assert sorted(tuple(r) for r in words.vocabulary_size_by_class(only0).collect()) == [(0, 3), (1, 0)]
    assert sorted(tuple(r) for r in words.class_counts(only0).collect()) == [(0, 3), (1, 0)]


def test_word_counts_sum_to_tokens(spark, sf001):
    from postlens.plans import text_queries as tq

    lp = tq.labeled_posts(spark, sf001)
    per_class = {r.target: r.s for r in words.word_counts_by_class(lp).groupBy("target").agg(F.sum("n").alias("s")).collect()}
    totals = {r.target: r.n_tokens for r in words.token_total_by_class(lp).collect()}
    assert per_class == totals


def test_feature_width_counts_lists(five):
    assert features.feature_width(five).first()["n_lists"] == 4


def test_word_idf(five):
    got = {r.word: r.idf for r in words.word_idf(five).collect()}
    assert got["cake"] == pytest.approx(0.6931, abs=1e-4)
    assert got["fire"] == pytest.approx(0.4055, abs=1e-4)
    assert got["party"] == pytest.approx(0.4055, abs=1e-4)
    assert got["flood"] == pytest.approx(1.0986, abs=1e-4)


def test_naive_bayes_formula_one_column_per_word(spark, five):
    """Scores with one TF-IDF column per word (width 5) and smoothing 1, as worked out by hand."""
    vocab = {w: i for i, w in enumerate(sorted({w for _, ws, _ in FIVE_POSTS for w in ws}))}
    idf = {r.word: r.idf for r in words.word_idf(five).collect()}
    long_rows = [
        (pid, lab, vocab[w], n * idf[w]) for pid, ws, lab in FIVE_POSTS for w, n in Counter(ws).items()
    ]
    weights = spark.createDataFrame(long_rows, "post_id long, label int, bucket int, weight double")
    params = models.naive_bayes_parameters(weights, five.select("label"), len(vocab), 1.0).collect()
    prior = {r.label: r.log_prior for r in params}
    theta = {(r.label, r.bucket): r.log_theta for r in params}
    assert prior[0] == pytest.approx(-0.559616, abs=1e-6)
    assert prior[1] == pytest.approx(-0.847298, abs=1e-6)
    want = {1: (-4.256328, -3.454560), 2: (-3.550782, -2.913682), 3: (-1.919674, -3.187179),
            4: (-1.919674, -3.187179), 5: (-1.786014, -2.251757)}
    for pid, ws, _ in FIVE_POSTS:
        x = {vocab[w]: n * idf[w] for w, n in Counter(ws).items()}
        s = [prior[c] + sum(v * theta[(c, j)] for j, v in x.items()) for c in (0, 1)]
        assert s[0] == pytest.approx(want[pid][0], abs=1e-5)
        assert s[1] == pytest.approx(want[pid][1], abs=1e-5)
    for c in (0, 1):
        assert sum(math.exp(theta[(c, j)]) for j in range(len(vocab))) == pytest.approx(1.0)


def test_conflicting_labels(spark, five):
    got = posts.conflicting_labels(five).collect()
    assert got == [] or all(r.n_label_1 > 0 and r.n_label_0 > 0 for r in got)
    dup = five.unionByName(five.where("post_id = 3").withColumn("label", F.lit(1)))
    rows = {r.words: (r.n_posts, r.n_label_1, r.n_label_0) for r in posts.conflicting_labels(dup).collect()}
    assert rows == {"party cake": (3, 1, 2)}


def test_repeated_post_ids(spark):
    # Invented delivered rows: id 1 three times in two versions, id 2 once, id 3 twice with a null label.
    rows = [(1, "k", None, "t", "0"), (1, "k", None, "t", "0"), (1, "k", "x", "t", "1"), (2, None, None, "u", "1"),
            (3, None, None, "v", None), (3, None, None, "v", "0")]
    df = spark.createDataFrame(rows, "post_id long, keyword string, location string, text string, target string")
    got = {r.post_id: (r.n_rows, r.n_versions, r.n_targets) for r in posts.repeated_post_ids(df).collect()}
    assert got == {1: (3, 2, 2), 3: (2, 2, 2)}
    assert posts.distinct_posts(df).count() == 5


def test_probes_travel_with_corpus(spark):
    corpus = spark.createDataFrame([("user", "k", "l", "a real post", "0")], "id string, keyword string, location string, text string, target string")
    # Invented texts submitted for classification.
    texts = spark.createDataFrame([("flood downtown",), ("",)], "text string")
    both = posts.append_probes(corpus, posts.texts_as_posts(texts))
    rest, probes = posts.split_probes(both)
    assert rest.count() == 1 and rest.first().id == "user"
    assert probes.count() == 2 and {r.keyword for r in probes.collect()} == {"null"}
    cast = posts.cast_column(both, "target", "int")
    assert sorted(r.target for r in cast.collect()) == [0, 1, 1]


def test_bucket_tf_sums_to_tokens(spark, sf001):
    from postlens.plans import text_queries as tq

    lp = tq.labeled_posts(spark, sf001).withColumn("_row", F.monotonically_increasing_id()).select("_row", "filtered_words", "tokens")
    lp = lp.persist()
    tf = features.hashing_tf(lp, 97, keep=("_row",)).groupBy("_row").agg(F.sum("tf").alias("s"))
    joined = lp.join(tf, "_row", "left").where(F.coalesce(F.col("s"), F.lit(0.0)) != F.col("tokens"))
    assert joined.count() == 0
    lp.unpersist()
