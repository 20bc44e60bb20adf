"""Record types: how the lines of different delivered files become typed fields or rejections.

A record type names its fields, where each stands in a line and what it must look like.
``parse_records`` knows nothing about any particular type, so new kinds of files need a new
``RecordType`` only. Parsing needs no shuffle and no state; lines can come from a table or a
stream.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postlens.sources.lines import TYPED_INT_PATTERN, comma_pieces, strip_cr

_SQL_TYPES = {"text": "string", "int": "int", "flag": "boolean"}


@dataclass(frozen=True)
class Field:
    """A field at a 0-based position. An ``int`` or a ``flag`` (true for 1) must be a 32-bit integer,
    or the line is rejected for ``reason``."""

    name: str
    position: int
    kind: str = "text"
    reason: str = "bad_field"


@dataclass(frozen=True)
class RecordType:
    """A line needs ``n_pieces`` comma pieces; further ones are ignored. ``holds`` tells from a file's name if it has such lines."""

    name: str
    holds: Callable[[Column], Column]
    n_pieces: int
    fields: tuple[Field, ...]


_POST = (Field("id", 0, "int", "bad_id"), Field("keyword", 1), Field("location", 2), Field("text", 3))
LABELED = RecordType("labeled", lambda name: name.startswith("train/"), 5, (*_POST, Field("target", 4, "flag", "bad_label")))
UNLABELED = RecordType("unlabeled", lambda name: F.lit(True), 4, _POST)


def parse_records(lines: DataFrame, types: Sequence[RecordType] = (LABELED, UNLABELED)) -> DataFrame:
    """Every line but each file's first, parsed by the first of ``types`` that holds for its file.

    Columns: file_name, line_no, record_type, ok, line, reason (null when ok) and all fields of
    the types, null when not ok or not of the line's type. A line of no type has record_type
    null and the reason ``unknown_file``.
    """
    staged = lines.where(F.col("line_no") != 1).withColumn("_line", strip_cr("line")).withColumn("_p", comma_pieces(F.col("_line")))
    kinds = {f.name: _SQL_TYPES[f.kind] for t in types for f in t.fields}
    parsed = F.struct(F.lit(None).cast("string").alias("record_type"), F.lit("unknown_file").alias("reason"), *[F.lit(None).cast(k).alias(n) for n, k in kinds.items()])
    for t in reversed(types):
        reason = F.when(F.col("_line") == "", F.lit("blank_line")).when(F.size("_p") < t.n_pieces, F.lit("too_few_fields"))
        values = {}
        for f in t.fields:
            piece = F.try_element_at("_p", F.lit(f.position + 1))
            values[f.name] = piece
            if f.kind != "text":
                number = F.when(piece.rlike(TYPED_INT_PATTERN), piece.try_cast("int"))
                reason = reason.when(number.isNull(), F.lit(f.reason))
                values[f.name] = number if f.kind == "int" else number == 1
        ok = reason.isNull()
        own = [F.when(ok, values[n]).cast(k).alias(n) if n in values else F.lit(None).cast(k).alias(n) for n, k in kinds.items()]
        parsed = F.when(t.holds(F.col("file_name")), F.struct(F.lit(t.name).alias("record_type"), reason.alias("reason"), *own)).otherwise(parsed)
    rows = staged.select("file_name", F.col("line_no").cast("int").alias("line_no"), "line", parsed.alias("r"))
    return rows.select("file_name", "line_no", "r.record_type", F.col("r.reason").isNull().alias("ok"), "line", "r.reason", *[f"r.{n}" for n in kinds])


def start_record_ingest(lines: DataFrame, out: str, checkpoint: str, types: Sequence[RecordType] = (LABELED, UNLABELED)) -> StreamingQuery:
    """Parse a stream of lines into the table ``out``, rejected lines under ``ok=false``; a restart goes on where it stopped."""
    writer = parse_records(lines, types).writeStream.format("parquet").partitionBy("ok").option("path", out)
    return writer.option("checkpointLocation", checkpoint).outputMode("append").trigger(availableNow=True).start()
