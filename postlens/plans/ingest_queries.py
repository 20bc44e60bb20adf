"""Named queries over delivered CSV lines: typed ingest, CSV loads and positional picks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postlens.session import new_output_dir
from postlens.sources import lines as ln
from postlens.sources.records import LABELED, UNLABELED, RecordType, parse_records
from postlens.sources.tables import POST_LINES, UNLABELED_LINES, read_table


def _lines(spark: SparkSession, folder: str, prefix: str | None = None) -> DataFrame:
    df = read_table(spark, folder, POST_LINES)
    return df if prefix is None else df.where(F.col("file_name").startswith(prefix))


def typed_post_ingest(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Every line but each file's first as a typed post or a rejection.

    Parsed posts go to ``<out>/posts`` and rejected lines, with their text and
    reason, to ``<out>/rejected``; the returned table holds both outcomes.
    """
    out = out_dir or new_output_dir(spark, "typed_post_ingest")
    # Lines are parsed once: both tables are written from the persisted outcomes
    # and the result is read back from them. Blocks lost with an executor are
    # parsed again from their lines.
    outcomes = ln.typed_ingest(_lines(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    parsed, rejected = ln.split_outcomes(outcomes)
    parsed.write.parquet(f"{out}/posts")
    rejected.write.parquet(f"{out}/rejected")
    outcomes.unpersist()
    posts = spark.read.parquet(f"{out}/posts").select(
        "file_name", "line_no", F.lit(True).alias("ok"), "id", "keyword", "location", "text", "target"
    )
    refused = spark.read.parquet(f"{out}/rejected").select(
        "file_name",
        "line_no",
        F.lit(False).alias("ok"),
        F.lit(None).cast("int").alias("id"),
        *[F.lit(None).cast("string").alias(c) for c in ("keyword", "location", "text")],
        F.lit(None).cast("boolean").alias("target"),
    )
    return posts.unionByName(refused)


def typed_ingest_by_record_type(
    spark: SparkSession, folder: str, types: Sequence[RecordType] = (LABELED, UNLABELED), out_dir: str | None = None
) -> DataFrame:
    """The lines of all delivered files, each parsed by its file's record type.

    Rejected lines are written with their text and reason to ``<out>/rejected``.
    """
    out = out_dir or new_output_dir(spark, "typed_ingest_by_record_type")
    columns = ["file_name", "line_no", "line"]
    lines = read_table(spark, folder, POST_LINES).select(columns).union(read_table(spark, folder, UNLABELED_LINES).select(columns))
    parsed = parse_records(lines, types)
    parsed.where(~F.col("ok")).select(*columns, "record_type", "reason").write.parquet(f"{out}/rejected")
    return parsed.drop("line", "reason").select("file_name", "line_no", "record_type", "ok", *parsed.columns[6:])


def ingest_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    lines = _lines(spark, folder)
    return ln.reject_summary(ln.typed_ingest(lines), lines)


def select_by_position(spark: SparkSession, folder: str, positions: list[int] = (3, 0)) -> DataFrame:
    return ln.select_by_position(_lines(spark, folder), list(positions))


def labeled_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Labeled files (``train/``) in the one-line dialect, five string columns, malformed records dropped."""
    return ln.csv_one_line(_lines(spark, folder, "train/"), ln.LABELED_CSV_COLUMNS).select(*ln.LABELED_CSV_COLUMNS)


def unlabeled_csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabeled files (``test/``) in the one-line dialect, four string columns, malformed records dropped."""
    lines = _lines(spark, folder, "test/").unionByName(read_table(spark, folder, UNLABELED_LINES), allowMissingColumns=True)
    return ln.csv_one_line(lines, ln.UNLABELED_CSV_COLUMNS).select(*ln.UNLABELED_CSV_COLUMNS)


def multiline_csv_load(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Labeled files with full quoting; loaded posts to ``<out>/posts``, rejected records to ``<out>/rejected``."""
    out = out_dir or new_output_dir(spark, "multiline_csv_load")
    loaded, rejected = ln.csv_multiline(_lines(spark, folder, "train/"))
    loaded.write.parquet(f"{out}/posts")
    rejected.write.parquet(f"{out}/rejected")
    return spark.read.parquet(f"{out}/posts")


# SQL over the same tables (DuckDB) that states what the queries above return.
_PIECES = (
    "pl AS (SELECT *, regexp_replace(line, '\\r$', '') AS l FROM post_lines),\n"
    "pp AS (SELECT *, CASE WHEN l = '' THEN [''] WHEN rtrim(l, ',') = '' THEN []::VARCHAR[] "
    "ELSE string_split(rtrim(l, ','), ',') END AS p FROM pl)"
)


def _int_ok(expr: str) -> str:
    return f"(regexp_matches({expr}, '^[+-]?[0-9]+$') AND TRY_CAST({expr} AS INTEGER) IS NOT NULL)"


_TYPED = (
    f"{_PIECES},\n"
    f"tp AS (SELECT *, len(p) >= 5 AND coalesce({_int_ok('p[1]')}, false) AND coalesce({_int_ok('p[5]')}, false) AS ok "
    "FROM pp WHERE line_no <> 1),\n"
    "typed AS (SELECT file_name, line_no::INTEGER AS line_no, ok, CASE WHEN ok THEN TRY_CAST(p[1] AS INTEGER) END AS id, "
    "CASE WHEN ok THEN p[2] END AS keyword, CASE WHEN ok THEN p[3] END AS location, CASE WHEN ok THEN p[4] END AS text, "
    "CASE WHEN ok THEN TRY_CAST(p[5] AS INTEGER) = 1 END AS target FROM tp)"
)

_ALL_PIECES = _PIECES.replace(
    "FROM post_lines", "FROM (SELECT file_name, line_no, line FROM post_lines UNION ALL SELECT file_name, line_no, line FROM unlabeled_lines)"
)

TYPED_INGEST_BY_RECORD_TYPE_SQL = (
    f"WITH {_ALL_PIECES},\n"
    "t AS (SELECT *, starts_with(file_name, 'train/') AS labeled FROM pp WHERE line_no <> 1),\n"
    f"o AS (SELECT *, coalesce({_int_ok('p[1]')}, false) AND CASE WHEN labeled THEN len(p) >= 5 AND coalesce({_int_ok('p[5]')}, false) "
    "ELSE len(p) >= 4 END AS ok FROM t)\n"
    "SELECT file_name, line_no::INTEGER AS line_no, CASE WHEN labeled THEN 'labeled' ELSE 'unlabeled' END AS record_type, ok, "
    "CASE WHEN ok THEN TRY_CAST(p[1] AS INTEGER) END AS id, CASE WHEN ok THEN p[2] END AS keyword, CASE WHEN ok THEN p[3] END AS location, "
    "CASE WHEN ok THEN p[4] END AS text, CASE WHEN ok AND labeled THEN TRY_CAST(p[5] AS INTEGER) = 1 END AS target FROM o"
)

TYPED_POST_INGEST_SQL = f"WITH {_TYPED}\nSELECT * FROM typed"

INGEST_REJECT_SUMMARY_SQL = (
    f"WITH {_TYPED},\nfiles AS (SELECT DISTINCT file_name FROM post_lines)\n"
    "SELECT f.file_name, count(t.line_no)::BIGINT AS n_lines, count(*) FILTER (WHERE t.ok)::BIGINT AS n_ok, "
    "count(*) FILTER (WHERE t.ok AND t.target)::BIGINT AS n_label_1, "
    "(count(t.line_no) - count(*) FILTER (WHERE t.ok))::BIGINT AS n_rejected "
    "FROM files f LEFT JOIN typed t USING (file_name) GROUP BY f.file_name"
)

SELECT_BY_POSITION_SQL = (
    f"WITH {_PIECES}\n"
    "SELECT line_id, len(p) > 3 AND len(p) > 0 AS ok, CASE WHEN len(p) > 3 THEN [p[4], p[1]] END AS picked FROM pp"
)
