"""Named streaming queries: each runs its stream over the table's files until caught up.

Every run gets a fresh output and checkpoint folder under the session's
checkpoint root, drains the available files with an ``availableNow`` trigger
and returns the result table read back from the sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postlens.operators.clean import duckdb_clean_ctes
from postlens.operators.models import VERDICT_DISASTER, VERDICT_NOT_DISASTER
from postlens.plans.model_queries import NB_PREDICTION_SQL, naive_bayes_scoring_sql
from postlens.plans.text_queries import labeled_posts
from postlens.session import new_output_dir
from postlens.sources.tables import LABELED_POSTS, POST_LINES, SCORE_REQUESTS, stream_table
from postlens.streaming import bursts, counts, ingest, scoring


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_class_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = new_output_dir(spark, "streaming_class_counts")
    _run(counts.start_class_counts(stream_table(spark, folder, LABELED_POSTS), f"{base}/out", f"{base}/checkpoint"))
    return counts.read_class_counts(spark, f"{base}/out")


def streaming_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    base = new_output_dir(spark, "streaming_word_counts")
    _run(counts.start_word_counts(stream_table(spark, folder, LABELED_POSTS), f"{base}/out", f"{base}/checkpoint"))
    return counts.read_word_counts(spark, f"{base}/out")


def streaming_top_words(spark: SparkSession, folder: str) -> DataFrame:
    base = new_output_dir(spark, "streaming_top_words")
    _run(counts.start_top_words(stream_table(spark, folder, LABELED_POSTS), f"{base}/out", f"{base}/checkpoint"))
    return spark.read.parquet(f"{base}/out").select("target", "rank", "word", "n")


def streaming_line_ingest(spark: SparkSession, folder: str) -> DataFrame:
    base = new_output_dir(spark, "streaming_line_ingest")
    _run(ingest.start_line_ingest(stream_table(spark, folder, POST_LINES), f"{base}/out", f"{base}/checkpoint"))
    return ingest.read_line_ingest(spark, f"{base}/out")


def streaming_request_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save naive Bayes on labeled posts, then score the requests stream with it."""
    base = new_output_dir(spark, "streaming_request_scoring")
    scoring.train_and_save(labeled_posts(spark, folder), f"{base}/model")
    stream = stream_table(spark, folder, SCORE_REQUESTS)
    _run(scoring.start_request_scoring(spark, stream, f"{base}/model", f"{base}/out", f"{base}/checkpoint"))
    return spark.read.schema(scoring.SCORED_SCHEMA).parquet(f"{base}/out")


def streaming_incident_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Daily number and share of incident reports among the requests that the stream has scored."""
    return scoring.daily_incident_rate(streaming_request_scoring(spark, folder))


def streaming_word_bursts(spark: SparkSession, folder: str, least: int = 3, factor: float = 3.0) -> DataFrame:
    """Words that are suddenly frequent among a day's scoring requests, after all requests have arrived."""
    base = new_output_dir(spark, "streaming_word_bursts")
    for ended in (False, True):
        _run(bursts.start_word_bursts(spark, stream_table(spark, folder, SCORE_REQUESTS), base, ended, least=least, factor=factor))
    return spark.read.schema(bursts.ALERTS).parquet(f"{base}/alerts")


# SQL over the same tables (DuckDB) that states what the request stream returns.
STREAMING_REQUEST_SCORING_SQL = naive_bayes_scoring_sql(
    "(SELECT DISTINCT ON (request_id) * FROM score_requests WHERE text IS NOT NULL AND text <> '' ORDER BY request_id)",
    ("request_id", "requested_at"),
    f"SELECT request_id, requested_at, ({NB_PREDICTION_SQL})::INTEGER AS prediction, "
    f"CASE WHEN ({NB_PREDICTION_SQL}) = 1 THEN '{VERDICT_DISASTER}' ELSE '{VERDICT_NOT_DISASTER}' END AS verdict FROM sc",
)

STREAMING_INCIDENT_RATE_SQL = (
    f"SELECT CAST(requested_at AS DATE) AS day, count(*) AS n_requests, count(*) FILTER (WHERE prediction = 1) AS n_incidents, "
    f"avg(prediction) AS incident_share FROM ({STREAMING_REQUEST_SCORING_SQL}) GROUP BY day"
)

STREAMING_WORD_BURSTS_SQL = (
    "WITH req AS (SELECT DISTINCT ON (request_id) request_id, requested_at, text FROM score_requests WHERE text <> '' ORDER BY request_id),\n"
    f"{duckdb_clean_ctes('req', 'c')},\n"
    "w AS (SELECT DISTINCT request_id, CAST(requested_at AS DATE) AS day, unnest(filtered_words) AS word FROM c),\n"
    "n AS (SELECT word, day, count(*) AS n FROM w GROUP BY ALL),\n"
    "m AS (SELECT *, coalesce(sum(n) OVER (PARTITION BY word ORDER BY day RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING), 0) / 7 AS mean FROM n)\n"
    "SELECT word, day, n AS n_requests, mean AS previous_mean FROM m WHERE n >= 3 AND n >= 3 * mean"
)
