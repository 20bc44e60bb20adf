"""Scoring requests as they arrive with a model trained beforehand.

The featurizer and naive Bayes model are fitted on labeled posts and saved
before the stream starts; the stream only loads and applies them. Requests
are deduplicated by id within a watermark on their client time, so a double
submit is scored once and a request up to ``lateness`` behind earlier
arrivals is still kept; state older than the watermark is dropped, which
bounds it. Results go to a Parquet file sink, whose commit log together with
the checkpoint makes a restarted query continue without loss or repeats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators import clean, features, models
from postlens.operators.requests import text_accepted

# How far behind earlier arrivals a request's client time may be and still be
# scored: six hours. Spark treats a row exactly at the watermark as late, so the
# delay carries one minute of margin to keep rows exactly six hours behind.
DEFAULT_LATENESS = "6 hours 1 minute"

SCORED_SCHEMA = "request_id bigint, requested_at timestamp, prediction int, verdict string"


def train_and_save(labeled: DataFrame, model_dir: str, smoothing: float = 10.0) -> None:
    """Fit width, IDF and naive Bayes on all cleaned labeled posts and save them to ``model_dir``."""
    labeled = clean.clean_once(labeled, ["label", "filtered_words"])
    w = features.compute_width(labeled)
    featurizer = features.vector_featurizer(labeled, w)
    train = features.vectorize(featurizer, labeled, w).select("features", models.binary_label("label"))
    models.save_scoring_model(featurizer, models.fit_naive_bayes(train, smoothing), model_dir)


def scored_requests(spark: SparkSession, requests: DataFrame, model_dir: str, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """The streaming (or batch) plan: dedupe within the watermark, refuse empty texts, score."""
    pipeline, width = models.load_scoring_model(spark, model_dir)
    deduped = requests.withWatermark("requested_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    accepted = deduped.where(text_accepted()).select("request_id", "requested_at", "text")
    scored = models.score_texts(pipeline, width, clean.clean_posts(accepted))
    return scored.select(
        "request_id", "requested_at", F.col("prediction").cast("int"), models.verdict("prediction").alias("verdict")
    )


def start_request_scoring(
    spark: SparkSession,
    requests: DataFrame,
    model_dir: str,
    out: str,
    checkpoint: str,
    lateness: str = DEFAULT_LATENESS,
    available_now: bool = True,
) -> StreamingQuery:
    plan = scored_requests(spark, requests, model_dir, lateness)
    writer = (
        plan.writeStream.format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName("request_scoring")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def daily_incident_rate(scored: DataFrame) -> DataFrame:
    """Requests and reported incidents per UTC day of the client time, from the scored requests so far.

    The stream appends each request once, so a day read again also has its late requests.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("requested_at") / 86400).cast("int"))
    return (
        scored.groupBy(day.alias("day"))
        .agg(F.count(F.lit(1)).alias("n_requests"), F.count_if(F.col("prediction") == 1).alias("n_incidents"))
        .withColumn("incident_share", F.col("n_incidents") / F.col("n_requests"))
    )
