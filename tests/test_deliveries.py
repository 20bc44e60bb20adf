"""Merging delivered records and judging locations, on invented records."""

import itertools
import random

import pytest
from postlens.operators.posts import normalized_keyword

RECORDS = "file_name string, line_no int, id string, keyword string, location string, text string, target string"
# Invented records: ids 7 and +07 are the same, the later file wins, and bad records never do.
LOADED = [
    ("train/a.csv", 2, "7", "fire", None, "old", "0"),
    ("train/a.csv", 9, "7", "fire", "Oslo", "later line", "1"),
    ("train/b.csv", 2, "+07", None, None, "later file", " 01"),
    ("train/c.csv", 2, "7", "fire", None, "bad label", "2"),
    ("train/c.csv", 3, "7\r", "fire", None, "bad id", "1"),
    ("train/a.csv", 3, "8", None, None, None, "0"),
    ("train/a.csv", 4, "9999999999", None, None, "id out of range", "0"),
]


def test_keyword_spellings_count_together(spark):
    spellings = ["Forest fire", " forest%20fire\n", "%20FOREST FIRE%20"]
    rows = spark.createDataFrame([(k,) for k in spellings], "keyword string")
    assert {r[0] for r in rows.select(normalized_keyword("keyword")).collect()} == {"forest fire"}
