"""Word alerts of a stream that gets late and double requests and stops after every batch."""

import datetime as dt

from postlens.sources.tables import stream_table
from postlens.streaming import bursts


def test_late_double_and_resumed(spark, tmp_path):
    noon = lambda day, hour=12: dt.datetime(2020, 1, day, hour)
    # Invented requests. "flood" comes once a day, then four times; "quake" is frequent from its first day on.
    batches = [
        [(day, noon(day), "flood") for day in range(1, 8)] + [(20 + i, noon(7), "quake quake") for i in range(3)],
        [(30, noon(8), "flood quake"), (31, noon(8), "Flood!"), (30, noon(8), "flood quake"), (32, noon(9, 3), "")],
        # Up to six hours behind the last request, and a double submit in a later batch.
        [(33, noon(8, 22), "flood"), (34, noon(8, 21), "flood"), (31, noon(8), "Flood!"), (35, noon(9, 3), "the")],
    ]
    base = str(tmp_path / "run")
    for rows in batches:
        spark.createDataFrame(rows, bursts.REQUESTS).write.mode("append").parquet(str(tmp_path / "score_requests.parquet"))
        bursts.start_word_bursts(spark, stream_table(spark, str(tmp_path), "score_requests"), base).awaitTermination()
    read = lambda: sorted((r.word, r.day.day, r.n_requests, round(r.previous_mean * 7)) for r in spark.read.schema(bursts.ALERTS).parquet(f"{base}/alerts").collect())
    # The eighth is not over: a request of that day could still come.
    assert read() == [("quake", 7, 3, 0)]
    bursts.start_word_bursts(spark, stream_table(spark, str(tmp_path), "score_requests"), base, ended=True).awaitTermination()
    assert read() == [("flood", 8, 4, 7), ("quake", 7, 3, 0)]
