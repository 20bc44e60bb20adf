"""Streams that stop and resume from their checkpoint give the batch result."""

import os
import tempfile

from postlens.operators import clean, words
from postlens.sources.tables import stream_table
from postlens.streaming import counts
from tests.support import sf_dir


def _split_input(spark, name, parts):
    """Copy a table into a fresh folder as ``parts`` files, returned in arrival order."""
    df = spark.read.parquet(f"{sf_dir('0.001')}/{name}.parquet")
    folder = tempfile.mkdtemp(prefix="postlens-stream-")
    chunks = df.randomSplit([1.0] * parts, seed=3)
    return df, folder, chunks


def test_word_counts_resume_without_double_counting(spark):
    df, folder, chunks = _split_input(spark, "labeled_posts", 3)
    src = os.path.join(folder, "labeled_posts.parquet")
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    chunks[0].write.parquet(src)
    q = counts.start_word_counts(stream_table(spark, folder, "labeled_posts"), out, ckpt)
    q.awaitTermination()
    for chunk in chunks[1:]:
        chunk.write.mode("append").parquet(src)
        q = counts.start_word_counts(stream_table(spark, folder, "labeled_posts"), out, ckpt)
        q.awaitTermination()
    got = sorted(tuple(r) for r in counts.read_word_counts(spark, out).collect())
    want = sorted(tuple(r) for r in words.word_counts_by_class(clean.clean_posts(clean.labeled_only(df))).collect())
    assert got == want
    # Later batches wrote only the words they changed, not the whole vocabulary.
    per_batch = spark.read.parquet(out).groupBy("batch").count().collect()
    assert len(per_batch) == 3
    assert all(r["count"] < len(want) for r in per_batch)


def test_class_counts_stream_reports_both_classes(spark):
    df, folder, chunks = _split_input(spark, "labeled_posts", 2)
    src = os.path.join(folder, "labeled_posts.parquet")
    chunks[0].where("target = '1'").write.parquet(src)
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    counts.start_class_counts(stream_table(spark, folder, "labeled_posts"), out, ckpt).awaitTermination()
    got = {r.target: r.n for r in counts.read_class_counts(spark, out).collect()}
    assert got[0] == 0 and got[1] > 0


def test_request_scoring_once_per_id_and_keeps_late_rows(spark):
    import datetime as dt

    from postlens.plans.text_queries import labeled_posts
    from postlens.streaming import scoring

    folder = tempfile.mkdtemp(prefix="postlens-scoring-")
    model_dir = os.path.join(folder, "model")
    scoring.train_and_save(labeled_posts(spark, sf_dir("0.001")), model_dir)
    schema = spark.read.parquet(f"{sf_dir('0.001')}/score_requests.parquet").schema
    t = dt.datetime(2020, 1, 1, 12, 0, 0)
    # Invented requests: id 1 is submitted twice in separate batches, id 2 arrives
    # five hours behind earlier arrivals, id 3 has an empty text.
    settings = ["Naive Bayesian Classifier", "5", "5", "0", "10", "5", "2.0", "false", "true"]
    batches = [
        [(1, t, "flood warning downtown"), (4, t + dt.timedelta(hours=1), "party tonight")],
        [(1, t, "flood warning downtown"), (2, t - dt.timedelta(hours=5), "fire near school"), (3, t, "")],
    ]
    src = os.path.join(folder, "score_requests.parquet")
    out, ckpt = os.path.join(folder, "out"), os.path.join(folder, "ckpt")
    for rows in batches:
        df = spark.createDataFrame([(i, ts, txt, *settings) for i, ts, txt in rows], schema)
        df.write.mode("append").parquet(src)
        q = scoring.start_request_scoring(spark, stream_table(spark, folder, "score_requests"), model_dir, out, ckpt)
        q.awaitTermination()
    got = spark.read.schema(scoring.SCORED_SCHEMA).parquet(out).collect()
    ids = sorted(r.request_id for r in got)
    assert ids == [1, 2, 4]
    assert all(r.verdict in ("This tweet is reporting a disaster.", "This tweet is not reporting a disaster.") for r in got)
