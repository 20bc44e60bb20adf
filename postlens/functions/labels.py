"""How a delivered label string is read as a class.

Labels arrive as strings. A label is an integer when it is optional
white space, an optional sign and decimal digits, then optional white space
(so ``'01'`` and ``' 1'`` read as 1, while ``'1.0'``, ``'true'``, the empty
string and null are not integers). Only 0 (not an incident) and 1 (a real
incident) are classes; every other row is left out of counting and training.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer label with optional surrounding ASCII white space (Java regex).
INTEGER_LABEL_PATTERN = r"^\s*[+-]?[0-9]+\s*\z"
DUCKDB_INTEGER_LABEL_PATTERN = r"^[\t\n\v\f\r ]*[+-]?[0-9]+[\t\n\v\f\r ]*$"

CLASSES = (0, 1)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def read_label(target: Column | str) -> Column:
    """The label as an int, or null when it is not an integer in 32-bit range."""
    t = _col(target)
    digits = F.regexp_extract(t, r"[+-]?[0-9]+", 0)
    return F.when(t.rlike(INTEGER_LABEL_PATTERN), digits.try_cast("int")).cast("int")


def is_class_label(label: Column | str) -> Column:
    """True when the label is one of the two classes (never null)."""
    return F.coalesce(_col(label).isin(*CLASSES), F.lit(False))


def duckdb_read_label(expr: str) -> str:
    return (
        f"CASE WHEN regexp_matches({expr}, '{DUCKDB_INTEGER_LABEL_PATTERN}') "
        f"THEN TRY_CAST(regexp_extract({expr}, '[+-]?[0-9]+') AS INTEGER) END"
    )
