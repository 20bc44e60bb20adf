"""Per-class post counts, word counts and top words kept up to date as posts arrive.

Each job is a Structured Streaming aggregation whose state lives in the
query's checkpoint folder, so a stopped query resumes from its saved state and
offsets without counting a row twice. Results are written per micro-batch with
``foreachBatch``, always with overwrite, so a retried batch replaces its own
output. Class counts and top words rewrite their small result whole; word
counts run in update mode and write only the words a batch changed, so a
trigger's output grows with the batch, not with the vocabulary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators import clean, words
from postlens.operators.clean import explode_words
from postlens.operators.ranking import top_k
from postlens.session import path_exists


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def _start(
    agg: DataFrame, sink, checkpoint: str, available_now: bool, name: str, mode: str = "complete"
) -> StreamingQuery:
    writer = agg.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_class_counts(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream ``(target, n)`` of labeled rows into ``out``."""
    agg = clean.labeled_only(posts).groupBy(F.col("label").alias("target")).agg(F.count(F.lit(1)).alias("n"))
    return _start(agg, _overwrite(out), checkpoint, available_now, "class_counts")


def read_class_counts(spark: SparkSession, out: str) -> DataFrame:
    """Both classes, 0 for a class not seen yet."""
    seen = spark.read.parquet(out) if path_exists(spark, out) else spark.createDataFrame([], "target int, n bigint")
    classes = spark.range(2).select(F.col("id").cast("int").alias("target"))
    return classes.join(seen, "target", "left").select("target", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"))


def word_count_aggregate(posts: DataFrame) -> DataFrame:
    labeled = clean.clean_posts(clean.labeled_only(posts))
    return (
        explode_words(labeled, F.col("label").alias("target"))
        .groupBy("target", "word")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def start_word_counts(posts: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Stream changed ``(target, word, n)`` totals into ``out/batch=<id>``; read them with ``read_word_counts``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    return _start(word_count_aggregate(posts), sink, checkpoint, available_now, "word_counts", mode="update")


def read_word_counts(spark: SparkSession, out: str) -> DataFrame:
    """Current ``(target, word, n)``: each word's latest total, which is its largest since counts only grow."""
    if not path_exists(spark, out):
        return spark.createDataFrame([], "target int, word string, n bigint")
    changes = spark.read.parquet(out)
    return changes.groupBy("target", "word").agg(F.max("n").alias("n"))


def start_top_words(
    posts: DataFrame, out: str, checkpoint: str, k: int = 50, available_now: bool = True
) -> StreamingQuery:
    """Stream each class's ``k`` most frequent words into ``out`` (ranked per micro-batch)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        ranked = top_k(batch, ["target"], words.rank_order(), k)
        ranked.select("target", F.col("rank").cast("int"), "word", "n").write.mode("overwrite").parquet(out)

    return _start(word_count_aggregate(posts), sink, checkpoint, available_now, "top_words")
