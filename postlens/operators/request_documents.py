"""Scoring requests that arrive as JSON documents, validated like those from the form.

A document is an object with ``text``, ``model`` and ``settings``. Settings are an object of
values by name, or a list of objects with ``name`` and ``value``, whose last entry of a name
counts. Values are strings, numbers or booleans: a string must be spelled as offered, while a
number or boolean must mean the same as an offered value, so that 0 matches ``0.0``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.operators.requests import SETTING_COLUMNS, validate_requests


def parse_document(document: Column | str) -> Column:
    """The document as a variant; null if it is null or not exactly one JSON value, or repeats a key.

    Spark's parser stops after the first value. What follows it can be valid within a list or
    within an object, but not in both.
    """
    text = F.col(document) if isinstance(document, str) else document
    listed = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    named = F.try_parse_json(F.concat(F.lit('{"document":'), text, F.lit("}")))
    return F.when((F.size(listed) == 1) & named.isNotNull(), listed[0])


def _string(value: Column) -> Column:
    """The text of a JSON string; null for anything else."""
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _number_key(number: Column) -> Column:
    # Adding 0 makes minus zero equal to zero.
    return F.concat(F.lit("number "), (number + F.lit(0.0)).cast("string"))


def _meaning(value: Column) -> Column:
    """A string that two values share if they match; null for null, lists and objects."""
    kind = F.schema_of_variant(value)
    return (
        F.when(kind == "STRING", F.concat(F.lit("string "), F.try_variant_get(value, "$", "string")))
        .when(kind == "BOOLEAN", F.concat(F.lit("boolean "), F.try_variant_get(value, "$", "string")))
        .when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE)"), _number_key(F.try_variant_get(value, "$", "double")))
    )


def _offered_meanings(choices: DataFrame) -> DataFrame:
    """The choices with one row for each kind of JSON value that can stand for an offered one."""
    value = F.col("value")
    boolean = F.when(value.isin("true", "false"), F.concat(F.lit("boolean "), value))
    keys = F.array(F.concat(F.lit("string "), value), _number_key(value.try_cast("double")), boolean)
    return choices.select("model", "param", F.explode(F.array_compact(keys)).alias("value"))


def validate_documents(documents: DataFrame, choices: DataFrame) -> DataFrame:
    """``request_id, document, accepted, reason`` for each request id of ``documents`` (request_id, document).

    What is no valid JSON has the reason ``broken_document``. All others are checked as
    ``validate_requests`` does; a missing value, or one of another type, counts as null.
    Numbers are compared as doubles.
    """
    parsed = documents.select("request_id", "document", parse_document("document").alias("parsed"))
    part = lambda path, kind="variant": F.try_variant_get("parsed", path, kind)
    listed = part("$.settings", "array<variant>")

    def setting(name: str) -> Column:
        own = F.filter(listed, lambda entry: F.try_variant_get(entry, "$.name", "string") == name)
        last = F.try_variant_get(F.try_element_at(own, F.lit(-1)), "$.value", "variant")
        return _meaning(F.coalesce(part(f"$.settings.{name}"), last)).alias(name)

    requests = parsed.select(
        "request_id",
        "document",
        F.col("parsed").isNull().alias("broken"),
        _string(part("$.text")).alias("text"),
        _string(part("$.model")).alias("model"),
        *[setting(name) for name in SETTING_COLUMNS],
    )
    checked = validate_requests(requests, _offered_meanings(choices))
    reason = F.when(F.col("broken"), "broken_document").otherwise(F.col("reason"))
    return checked.select("request_id", "document", reason.isNull().alias("accepted"), reason.alias("reason"))
