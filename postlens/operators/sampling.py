"""Reproducible samples with a fixed number of rows of each class.

Rows are chosen by the lowest digests, which depend on nothing but an id and a seed. As
digests are spread evenly, the k-th lowest of a class of n rows lies near the fraction
k / n of their range. Rows well below it are taken as they are, and only the few around it
are put in order. So no task gets a whole class, however large k is.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.functions.hashing import id_digest_text

_DIGITS = 32


def _digest_at(part: int, whole: int) -> str:
    """The digest below which about ``part`` of ``whole`` digests lie."""
    part = min(max(part, 0), whole)
    return "g" if part == whole else format((part << 4 * _DIGITS) // whole, f"0{_DIGITS}x")


def lowest_digests(rows: DataFrame, class_col: str, digest_col: str, k: int) -> DataFrame:
    """Of each class the ``k`` rows with the lowest digests (32 lower-case hexadecimal digits), or all if it has fewer.

    The classes should be few, as the driver keeps a row for each; rows without a class
    are left out. ``rows`` is read several times.
    """
    rows = rows.where(F.col(class_col).isNotNull())
    sizes = rows.groupBy(class_col).count().collect()
    if not sizes or k <= 0:
        return rows.where("false")
    kind = rows.schema[class_col].dataType.simpleString()
    slack = 8 * isqrt(k) + 16
    while True:
        # One row for each class.
        limits = [(r[0], _digest_at(k - slack, r["count"]), _digest_at(k + slack, r["count"])) for r in sizes]
        bounds = rows.sparkSession.createDataFrame(limits, f"_class {kind}, _low string, _high string")
        near = rows.join(F.broadcast(bounds), F.col(class_col) == F.col("_class")).where(F.col(digest_col) < F.col("_high"))
        sure = F.col(digest_col) < F.col("_low")
        found = {r[0]: r for r in near.groupBy(class_col).agg(F.count_if(sure).alias("below"), F.count("*").alias("n")).collect()}
        if all(r[0] in found and found[r[0]].below <= k and found[r[0]].n >= min(k, r["count"]) for r in sizes):
            break
        slack *= 4
    left = rows.sparkSession.createDataFrame([(c, k - r.below) for c, r in found.items()], f"_class {kind}, _left long")
    place = F.row_number().over(Window.partitionBy(class_col).orderBy(digest_col))
    edge = near.where(~sure).withColumn("_place", place).join(F.broadcast(left), "_class").where("_place <= _left")
    return near.where(sure).select(rows.columns).union(edge.select(rows.columns))


def balanced_sample(labeled: DataFrame, k: int | None = None, seed: int = 5, id_col: str = "post_id") -> DataFrame:
    """Exactly ``k`` distinct ids of each label, or all if there are fewer: label, id.

    By default k is the number of ids of the rarer of the two labels, so that both give
    equally many and none if one has no posts. An id with both labels can be drawn for each.
    A smaller k gives a part of the sample for a larger one.
    """
    ids = labeled.select("label", id_col).distinct().withColumn("digest", id_digest_text(id_col, seed)).checkpoint(eager=True)
    if k is None:
        sizes = [r["count"] for r in ids.groupBy("label").count().collect()]
        k = min(sizes) if len(sizes) > 1 else 0
    return lowest_digests(ids, "label", "digest", k).select("label", id_col)
