"""Alerts for words that suddenly become frequent among scoring requests.

Double submits are dropped, and each word is counted in windows of eight days that start a day
apart: the last day of a window is compared with the seven before it. A window is counted out
only when the watermark has passed its end. So late requests can't change an alert any more,
each is given once, and how requests are batched changes nothing. Counts are partly summed
before they are sent, so a word in every request is no hot key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.operators.clean import clean_posts, explode_words
from postlens.operators.requests import text_accepted
from postlens.streaming.scoring import DEFAULT_LATENESS

REQUESTS = "request_id bigint, requested_at timestamp, text string"
ALERTS = "word string, day date, n_requests bigint, previous_mean double"
DAYS = 7

# No request is as late as this; it ends a stream by completing all of its days.
_END = dt.datetime(9000, 1, 1, tzinfo=dt.timezone.utc)


def word_bursts(requests: DataFrame, least: int = 3, factor: float = 3.0, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Words and UTC days with at least ``least`` requests, and ``factor`` times the mean of the seven days before.

    A request counts once for each distinct word, on the day of its client time, also if it
    arrives up to ``lateness`` behind others.
    """
    once = requests.withWatermark("requested_at", lateness).dropDuplicatesWithinWatermark(["request_id"])
    cleaned = clean_posts(once.where(text_accepted()).select("requested_at", "text"))
    words = explode_words(cleaned, "requested_at", words=F.array_distinct("filtered_words"))
    windows = words.select("requested_at", "word", F.window("requested_at", f"{DAYS + 1} days", "1 day").alias("window"))
    today = F.col("requested_at") >= F.col("window.end") - F.expr("interval 1 day")
    counted = windows.withColumn("today", today).groupBy("window", "word").agg(F.count_if("today").alias("n_requests"), F.count_if(~F.col("today")).alias("before"))
    day = F.date_from_unix_date((F.unix_seconds("window.end") / 86400).cast("int") - 1)
    alerts = counted.select("word", day.alias("day"), "n_requests", (F.col("before") / DAYS).alias("previous_mean"))
    return alerts.where((F.col("n_requests") >= least) & (F.col("n_requests") >= factor * F.col("previous_mean")))


def start_word_bursts(spark: SparkSession, requests: DataFrame, base: str, ended: bool = False, **settings) -> StreamingQuery:
    """Append the alerts of all requests that have arrived to ``<base>/alerts``; a restart goes on where it stopped.

    ``ended`` says that no more requests will come, which completes the last days.
    """
    end = spark.createDataFrame([(None, _END, None)] if ended else [], REQUESTS)
    end.write.mode("append").parquet(f"{base}/end")
    rows = requests.select("request_id", "requested_at", "text").unionByName(spark.readStream.schema(REQUESTS).parquet(f"{base}/end"))
    writer = word_bursts(rows, **settings).writeStream.format("parquet").option("path", f"{base}/alerts")
    return writer.option("checkpointLocation", f"{base}/checkpoint").outputMode("append").trigger(availableNow=True).start()
