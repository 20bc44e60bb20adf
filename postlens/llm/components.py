"""Connected components of a graph whose edges are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.scratch import written


def components(links: DataFrame) -> DataFrame:
    """The component of every node of ``links`` (a, b): node, component, its smallest node.

    Each round every node joins its smallest neighbour and the links between joined
    nodes disappear, so long chains shrink as fast as stars. Tables are written between
    rounds. Nodes without links are not returned.
    """
    links = written(links.where("a <> b").distinct(), "components")
    joined = None
    while links.take(1):
        both = links.union(links.select("b", "a")).toDF("node", "other")
        least = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("to")), "components")
        if joined is None:
            joined = least.select("node", F.col("to").alias("component"))
        else:
            step = least.withColumnRenamed("node", "component")
            joined = joined.join(step, "component", "left").select("node", F.coalesce("to", "component").alias("component"))
        joined = written(joined, "components")
        a, b = least.toDF("a", "to_a"), least.toDF("b", "to_b")
        links = links.join(a, "a").join(b, "b").select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
        links = written(links.where("a <> b").distinct(), "components")
    if joined is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return joined
