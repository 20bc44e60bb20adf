"""Typed ingest of delivered lines as they arrive.

Parsing is stateless: a line's outcome depends only on the line and its line
number, so any batching gives the same result. Each micro-batch writes its
parsed posts and its rejected lines to two tables, under a folder named for
the batch id and with overwrite, so a batch replayed after a failure replaces
its own output instead of adding to it; the checkpoint's offsets make a
restarted query continue after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.session import path_exists
from postlens.sources import lines as ln

OUTCOME_COLUMNS = ("file_name", "line_no", "ok", "id", "keyword", "location", "text", "target")


def start_line_ingest(lines: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    def sink(batch: DataFrame, batch_id: int) -> None:
        outcomes = ln.typed_ingest(batch).persist()
        outcomes.where("ok").select(*OUTCOME_COLUMNS).write.mode("overwrite").parquet(f"{out}/posts/batch={batch_id}")
        outcomes.where(~F.col("ok")).select(*OUTCOME_COLUMNS, "line", "reason").write.mode("overwrite").parquet(
            f"{out}/rejected/batch={batch_id}"
        )
        outcomes.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).queryName("line_ingest")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_line_ingest(spark: SparkSession, out: str) -> DataFrame:
    schema = "file_name string, line_no int, ok boolean, id int, keyword string, location string, text string, target boolean"
    parts = [
        spark.read.parquet(f"{out}/{side}").select(*OUTCOME_COLUMNS)
        if path_exists(spark, f"{out}/{side}")
        else spark.createDataFrame([], schema)
        for side in ("posts", "rejected")
    ]
    return parts[0].unionByName(parts[1])
