"""Record types: a caller's own type, and the same rows from a stream that stops and goes on."""

import os

from pyspark.sql import functions as F

from postlens.sources.records import LABELED, UNLABELED, Field, RecordType, parse_records, start_record_ingest
from postlens.sources.tables import stream_table
from tests.support import sf_dir


def test_a_further_type(spark):
    # Invented lines of a kind of file that the library does not know.
    counts = RecordType("counts", lambda name: name.endswith(".counts"), 2, (Field("word", 1), Field("n", 0, "int", "bad_count")))
    lines = [("a.counts", 1, "n,word"), ("a.counts", 2, "7,fire"), ("a.counts", 3, "x,fire"), ("a.counts", 4, "7\r"), ("train/a", 2, "1,k,l,t,1,more"), ("train/a", 3, ""), ("b", 2, "1,k,l,t")]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    rows = {(r.file_name, r.line_no): (r.record_type, r.reason, r.word, r.n, r.id, r.target) for r in parse_records(table, (counts, LABELED)).collect()}
    assert rows == {
        ("a.counts", 2): ("counts", None, "fire", 7, None, None),
        ("a.counts", 3): ("counts", "bad_count", None, None, None, None),
        ("a.counts", 4): ("counts", "too_few_fields", None, None, None, None),
        ("train/a", 2): ("labeled", None, None, None, 1, True),
        ("train/a", 3): ("labeled", "blank_line", None, None, None, None),
        ("b", 2): (None, "unknown_file", None, None, None, None),
    }
    assert parse_records(table.where("file_name = 'b'"), (LABELED, UNLABELED)).first().text == "t"


def test_stream_gives_the_same_rows(spark, tmp_path):
    df = spark.read.parquet(f"{sf_dir('0.001')}/post_lines.parquet")
    for part in df.randomSplit([1.0, 1.0, 1.0], seed=3):
        part.write.mode("append").parquet(str(tmp_path / "post_lines.parquet"))
        start_record_ingest(stream_table(spark, str(tmp_path), "post_lines"), os.path.join(tmp_path, "out"), os.path.join(tmp_path, "ckpt")).awaitTermination()
    want = parse_records(df)
    got = spark.read.parquet(str(tmp_path / "out")).select([F.col(c) for c in want.columns])
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
