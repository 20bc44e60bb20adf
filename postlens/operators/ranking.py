"""Ranking rows without putting a whole group into one task.

``top_k`` keeps the k first rows of each group with ``row_number`` directly
under a filter, which Spark plans as a ``WindowGroupLimit`` on both sides of
the shuffle: every map task forwards at most k rows per group, however large
or skewed the group is.

``rank_all`` numbers every row of each group (1, 2, 3, ... without gaps). A
window partitioned by the group would sort a whole group, such as a class's
entire vocabulary, in one task. Instead the rows are range-partitioned and
sorted across many tasks, each row gets its position inside its partition,
and a small table of per-partition counts turns positions into ranks. The
sorted rows are checkpointed first, so positions and counts come from the
same materialized partitions even when an executor is lost or adaptive
execution re-plans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postlens.session import checkpoint_root


def top_k(
    df: DataFrame, partition_cols: Sequence[str], order_cols: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of each group by ``order_cols``, numbered from 1."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def rank_all(
    df: DataFrame,
    partition_cols: Sequence[str],
    order_cols: Sequence[Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Every row of each group numbered 1, 2, ... by ``order_cols``; ties are broken by the order given."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in partition_cols] + list(order_cols)
    placed = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = placed.groupBy("_part", *partition_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first")
    )
    before = Window.partitionBy(*partition_cols).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (partition, group) pair, at most partitions plus groups rows;
    # adaptive execution broadcasts it when its measured size allows.
    ranked = placed.join(offsets.drop("_n"), ["_part", *partition_cols])
    return ranked.withColumn(
        rank_col, (F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint")
    ).drop("_part", "_pos", "_first", "_offset")


def running_sums(df: DataFrame, groups: Sequence[str], order_cols: Sequence[Column], values: Sequence[str]) -> DataFrame:
    """``df`` with each of ``values`` replaced by its sum over the group's rows up to and with this one.

    No two rows of a group may be equal in ``order_cols``. As in ``rank_all``, the rows are
    range-partitioned, and a table with one row for each partition and group adds what lies before.
    """
    checkpoint_root(df.sparkSession)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.repartitionByRange(n, *groups, *order_cols).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    upto = Window.partitionBy("_part", *groups).orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy("_part", *groups).agg(*[F.sum(v).alias(v) for v in values])
    offsets = totals.select("_part", *groups, *[F.coalesce(F.sum(v).over(before), F.lit(0)).alias(f"_{v}") for v in values])
    inside = placed.withColumns({v: F.sum(v).over(upto) for v in values}).join(offsets, ["_part", *groups])
    return inside.withColumns({v: F.col(v) + F.col(f"_{v}") for v in values}).select(df.columns)
