"""Queries over small made-up tables whose results are worked out by hand."""

import math
from collections import Counter, defaultdict

import pytest

from postlens.operators import models
from postlens.plans import feature_queries as fq
from postlens.plans import ingest_queries as iq
from postlens.plans import model_queries as mq
from postlens.plans import post_queries as pq
from postlens.plans import text_queries as tq
from postlens.sources.tables import stream_table
from postlens.streaming import counts

LABELED = "post_id long, keyword string, location string, text string, target string"
UNLABELED = "post_id long, keyword string, location string, text string"
LINES = "line_id long, file_name string, line_no int, line string"

# Made-up posts; the last one has a label that is not used.
POSTS = [
    (1, "fire", None, "Forest fire, FIRE", "1"),
    (2, "fire", None, "calm lake", "0"),
    (3, None, "x", "forest fire", "1"),
    (4, "fire", None, "the forest", "0"),
    (5, None, None, "calm lake", "2"),
]


def lines_of(first_id, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return [(first_id + i, *row) for i, row in enumerate(rows)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("worked")
    unlabeled = [(10, None, None, "Calm LAKE!"), (11, None, None, "http://a.example"), (12, None, None, "forest fire")]
    post_lines = {
        "train/a.csv": ["id,keyword,location,text,target", "1,,,x,1", "b,,,x,0", ""],
        "train/b.csv": ["id,keyword,location,text,target"],
        "test/u.csv": ["id,keyword,location,text", '1,k,"a, b",said', "2,k,l", "3,,,said,more", ""],
    }
    more_lines = {"test/v.csv": ["id,keyword,location,text\r", "4,,l,\r"]}
    for name, rows, schema in (
        ("labeled_posts", POSTS, LABELED),
        ("unlabeled_posts", unlabeled, UNLABELED),
        ("post_lines", lines_of(1, post_lines), LINES),
        ("unlabeled_lines", lines_of(100, more_lines), LINES),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize(
    "query,want",
    [
        (
            tq.chart_series,
            [("balance", 1, "Real", 2), ("balance", 2, "fake", 2), ("fake_words", 1, "calm", 1), ("fake_words", 2, "forest", 1),
             ("fake_words", 3, "lake", 1), ("real_words", 1, "fire", 3), ("real_words", 2, "forest", 2)],
        ),
        (
            tq.top_words_by_keyword,
            [("fire", 1, "fire", 2), ("fire", 2, "forest", 2), ("fire", 3, "calm", 1), ("fire", 4, "lake", 1),
             (None, 1, "fire", 1), (None, 2, "forest", 1)],
        ),
        (
            tq.flatten_tokens,
            [(1, 1, 0, "forest"), (1, 1, 1, "fire"), (1, 1, 2, "fire"), (2, 0, 0, "calm"), (2, 0, 1, "lake"),
             (3, 1, 0, "forest"), (3, 1, 1, "fire"), (4, 0, 0, "forest")],
        ),
        (pq.keyword_class_balance, [("fire", 3, 1, 1 / 3), (None, 1, 1, 1.0)]),
        (pq.labeled_text_overlap, [(10, 1, 0), (12, 1, 1)]),
        (fq.label_index, [("0", 2, 0.0), ("1", 2, 1.0)]),
        (iq.unlabeled_csv_load, [("1", "k", "a, b", "said"), ("4", None, "l", None)]),
    ],
    ids=lambda v: getattr(v, "__name__", ""),
)
def test_rows(spark, folder, query, want):
    assert rows_of(query(spark, folder)) == sorted(want, key=repr)


def test_unused_labels(spark, folder):
    assert {r.target: (r.accepted, r.n) for r in pq.label_validation(spark, folder).collect()} == {
        "0": (True, 2), "1": (True, 2), "2": (False, 1)
    }


def test_reject_summary(spark, folder):
    got = {r.file_name: (r.n_lines, r.n_ok, r.n_label_1, r.n_rejected) for r in iq.ingest_reject_summary(spark, folder).collect()}
    assert got["train/a.csv"] == (3, 1, 1, 2) and got["train/b.csv"] == (0, 0, 0, 0)


def test_unlabeled_weights(spark, folder):
    rows = fq.featurize_unlabeled_posts(spark, folder).collect()
    words, holders = Counter(), Counter(r.bucket for r in rows)
    for r in rows:
        words[r.post_id] += r.tf
        assert r.width == 3 and math.isclose(r.weight, r.tf * math.log(4 / (holders[r.bucket] + 1)), abs_tol=1e-12)
    assert words == {10: 2, 12: 2}


def test_categories_of_weights(spark, folder):
    values, holders = defaultdict(set), Counter()
    for r in fq.tf_idf(spark, folder).collect():
        values[r.bucket].add(r.weight)
        holders[r.bucket] += 1
    got = defaultdict(dict)
    for r in fq.vector_index(spark, folder).collect():
        got[r.bucket][r.category] = r.value
    for bucket in range(4):
        want = values[bucket] | ({0.0} if holders[bucket] < 4 else set())
        assert got[bucket] == dict(enumerate(sorted(want)))


def test_streams_resume(spark, tmp_path):
    """Class counts and top words of posts that arrive in three parts, each after a restart."""
    source = f"{tmp_path}/labeled_posts.parquet"
    for part in (POSTS[:1], POSTS[1:3], POSTS[3:]):
        spark.createDataFrame(part, LABELED).write.mode("append").parquet(source)
        posts = stream_table(spark, str(tmp_path), "labeled_posts")
        counts.start_class_counts(posts, f"{tmp_path}/classes", f"{tmp_path}/classes_state").awaitTermination()
        counts.start_top_words(posts, f"{tmp_path}/words", f"{tmp_path}/words_state", k=2).awaitTermination()
    assert rows_of(counts.read_class_counts(spark, f"{tmp_path}/classes")) == [(0, 2), (1, 2)]
    assert rows_of(spark.read.parquet(f"{tmp_path}/words")) == [(0, 1, "calm", 1), (0, 2, "forest", 1), (1, 1, "fire", 3), (1, 2, "forest", 2)]


def test_three_models_agree_on_clear_posts(spark, tmp_path):
    texts = {"1": "fire smoke", "0": "calm lake"}
    posts = [(i, None, None, f"{texts[str(i % 2)]} w{i}", str(i % 2)) for i in range(80)]
    spark.createDataFrame(posts, LABELED).write.parquet(f"{tmp_path}/labeled_posts.parquet")
    new = [(100, None, None, "smoke and fire"), (101, None, None, "a calm lake")]
    spark.createDataFrame(new, UNLABELED).write.parquet(f"{tmp_path}/unlabeled_posts.parquet")
    sides = Counter(r.side for r in fq.train_test_split(spark, str(tmp_path)).collect())
    cells = mq.confusion_counts(spark, str(tmp_path)).collect()
    assert len(cells) == 12
    for r in mq.model_comparison(spark, str(tmp_path)).collect():
        mine = {(c.label, c.prediction): c.n for c in cells if c.model == r.model}
        assert (r.n_train, r.n_test) == (sides["train"], sides["test"]) and sum(mine.values()) == r.n_test
        assert math.isclose(r.accuracy, (mine[0, 0] + mine[1, 1]) / r.n_test) and r.accuracy > 0.9
    votes = mq.ensemble_submission(spark, str(tmp_path), out_dir=f"{tmp_path}/out")
    assert {r.id: r.target for r in votes.collect()} == {100: 1, 101: 0}
    assert all(r.target == int(r.forest + r.naive_bayes + r.svm >= 2) for r in votes.collect())
    one = mq.ensemble_submission(spark, str(tmp_path), out_dir=f"{tmp_path}/one", model=models.LINEAR_SVC)
    assert all(r.target == r.svm for r in one.collect())
