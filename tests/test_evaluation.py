"""Calibration bins, misleading words and word association on invented rows with results worked out by hand."""

import math

from pyspark.sql import functions as F
from postlens.operators import words


def test_word_association(spark):
    rows = [(1, ["fire", "fire", "the"]), (1, ["fire", "the"]), (0, ["the"]), (0, ["the", "calm"])]
    labeled = spark.createDataFrame(rows, "label int, filtered_words array<string>")
    got = {r.word: tuple(r)[1:] for r in words.word_class_association(labeled).collect()}
    assert got["fire"] == (2, 0, 4.0, 1)
    assert got["the"] == (2, 2, 0.0, None)
    assert got["calm"][:2] == (0, 1) and math.isclose(got["calm"][2], 4 / 3) and got["calm"][3] == 0


def test_unseen_words_by_month(spark):
    rows = [("2020-01-31 23:59:59Z", ["fire", "new", "new"]), ("2020-01-01 00:00:00Z", ["fire"]), ("2020-02-01 00:00:00Z", []), ("1969-12-31 23:00:00Z", ["old"])]
    texts = spark.createDataFrame(rows, "at string, filtered_words array<string>").withColumn("requested_at", F.col("at").cast("timestamp"))
    labeled = spark.createDataFrame([(["fire", "fire"],), ([],)], "filtered_words array<string>")
    got = {str(r.month): tuple(r)[1:] for r in words.unseen_by_month(texts, labeled).collect()}
    assert got == {"2020-01-01": (4, 2, 0.5), "2020-02-01": (0, 0, None), "1969-12-01": (1, 1, 1.0)}
