"""Exact search for the highest inner products with M-trees.

Vectors get one more coordinate that gives all of them the same length. The nearest
vectors to a query are then those with the highest inner products, and the triangle
inequality holds. Vectors are dealt to trees by their nearest routing object; a large
group of equal or close vectors fills several trees. A tree has pages, each with its own
routing object, its covering radius, and the distances of its members and of the page
to their parents. A search visits pages in order of the least distance that these leave
possible, and computes no distance that the stored ones show to be too large.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.scratch import settled, written
from postlens.llm.vectors import by_length, matrix, usable_vectors

SCALE = 256
#: Vectors of a tree and of a page, on average, and the most routing objects, which every task gets.
TREE = 4096
PAGE = 256
ROUTES = 1024
#: The least number of tasks that share the queries of a routing object, and the most queries of one, on average.
SHARES = 16
QUERIES = 4096
#: Distances are rounded; nothing is passed over by less than this.
SLACK = 1e-6


def _scaled(vectors: DataFrame) -> DataFrame:
    return vectors.select("vec_id", F.transform("embedding", lambda x: F.floor(x * SCALE).cast("double")).alias("v"))


def _distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.sqrt(((rows - point) ** 2).sum(1))


def _lengthened(rows: np.ndarray, largest: float) -> np.ndarray:
    return np.column_stack([rows, np.sqrt(np.maximum(0, largest - (rows**2).sum(1)))])


def _build(table: pa.Table, routes: np.ndarray, largest: float) -> pa.Table:
    """The pages of one tree."""
    ids, rows = np.asarray(table["vec_id"]), matrix(table["v"].combine_chunks())
    order = np.argsort(ids, kind="stable")
    ids, rows = ids[order], rows[order]
    points = _lengthened(rows, largest)
    root = routes[table["route"][0].as_py()]
    centres = points[:: max(1, min(PAGE, len(points)))]
    nearest = ((points**2).sum(1)[:, None] - 2 * points @ centres.T + (centres**2).sum(1)).argmin(1)
    pages = []
    for page in np.unique(nearest):
        own = nearest == page
        away = _distances(points[own], centres[page])
        pages.append(
            {
                "centre": centres[page].tobytes(),
                "radius": float(away.max()),
                "from_root": float(_distances(centres[page][None], root)[0]),
                "ids": ids[own].tobytes(),
                "away": away.tobytes(),
                "rows": rows[own].tobytes(),
            }
        )
    radius = float(_distances(points, root).max())
    return pa.table({"route": table["route"][:1], "salt": table["salt"][:1], "radius": [radius], "pages": pa.array([pages], _PAGES)})


_PAGES = pa.list_(pa.struct([("centre", pa.binary()), ("radius", pa.float64()), ("from_root", pa.float64()), ("ids", pa.binary()), ("away", pa.binary()), ("rows", pa.binary())]))
_TREE = "route int, salt int, radius double, pages array<struct<centre:binary,radius:double,from_root:double,ids:binary,away:binary,rows:binary>>"


def _best(query: np.ndarray, query_id: int, floor: float, root: np.ndarray, pages: list[dict], largest: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of up to ``k`` best members of a tree with a score of at least ``floor``."""
    point = np.append(query, 0.0)
    reach = (query**2).sum() + largest
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    limit = np.sqrt(max(0.0, reach - 2 * floor)) + SLACK
    to_root = _distances(root[None], point)[0]
    possible = np.array([abs(to_root - page["from_root"]) - page["radius"] for page in pages])
    for i in np.argsort(possible):
        if possible[i] > limit:
            break
        page = pages[i]
        to_centre = _distances(page["centre"][None], point)[0]
        if to_centre - page["radius"] > limit:
            continue
        near = (np.abs(to_centre - page["away"]) <= limit) & (page["ids"] != query_id)
        ids, scores = np.append(ids, page["ids"][near]), np.append(scores, page["rows"][near] @ query)
        if len(ids) > k:
            first = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[first], scores[first]
            limit = min(limit, np.sqrt(max(0.0, reach - 2 * scores[-1])) + SLACK)
    good = scores >= floor
    return ids[good], scores[good]


def _search(asked: DataFrame, trees: DataFrame, routes, largest: float, k: int, shares: int) -> DataFrame:
    """The best members of every tree for the queries sent to its route, in ``shares``: query_id, vec_id, score."""
    packed = asked.groupBy("route", F.pmod(F.xxhash64("query_id"), F.lit(shares)).alias("share")).agg(F.collect_list(F.struct("query_id", "floor", "q")).alias("asked"))

    def search(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                route, asked_, pages = (c[i].as_py() for c in batch.columns)
                for page in pages:
                    page["ids"] = np.frombuffer(page["ids"], np.int64)
                    page["rows"] = np.frombuffer(page["rows"], np.float64).reshape(len(page["ids"]), -1)
                    page["centre"], page["away"] = np.frombuffer(page["centre"]), np.frombuffer(page["away"])
                for one in asked_:
                    ids, scores = _best(np.array(one["q"]), one["query_id"], one["floor"], routes.value[route], pages, largest, k)
                    found = [pa.array([one["query_id"]] * len(ids), pa.int64()), pa.array(ids), pa.array(scores.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(found, ["query_id", "vec_id", "score"])

    return packed.join(trees, "route").select("route", "asked", "pages").mapInArrow(search, "query_id long, vec_id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def nearest_vectors(embeddings: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest inner products of each query with all other vectors: query_id, rank, vec_id, score.

    Each component x counts as floor(256 * x). ``queries`` are rows like those of
    ``embeddings``; a query is not compared with the vector that has its id. Equal scores go
    by vec_id. Vectors that are null or hold null or non-finite components take no part. A
    query is compared with the vectors of its length. Other columns are not read.
    """
    vectors = written(_scaled(usable_vectors(embeddings)), "vector_search")
    asked = _scaled(usable_vectors(queries)).toDF("query_id", "q")
    found = [_nearest(own, asked, k) for own in by_length(vectors, "v")]
    if not found:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return settled(reduce(DataFrame.union, found), "vector_search")


def _nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The best of ``vectors``, which have one length, for the queries of that length."""
    spark = vectors.sparkSession
    square = F.aggregate("v", F.lit(0.0), lambda total, x: total + x * x)
    count, largest, size = vectors.agg(F.count("*"), F.max(square), F.max(F.size("v"))).first()
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(min(ROUTES, -(-count // TREE))).toArrow()
    routes = spark.sparkContext.broadcast(_lengthened(matrix(chosen["v"].combine_chunks()), largest))

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                points = _lengthened(matrix(batch.column(1)), largest)
                squares = (routes.value**2).sum(1) - 2 * points @ routes.value.T
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(squares.argmin(1).astype(np.int32))], ["vec_id", "v", "route"])

    assigned = vectors.mapInArrow(assign, "vec_id long, v array<double>, route int")
    sizes = assigned.groupBy("route").agg(F.ceil(F.count("*") / TREE).alias("trees"))
    salted = assigned.join(F.broadcast(sizes), "route")  # at most ROUTES rows
    salted = salted.select("route", F.pmod(F.xxhash64("vec_id"), "trees").cast("int").alias("salt"), "vec_id", "v")
    trees = written(salted.groupBy("route", "salt").applyInArrow(lambda table: _build(table, routes.value, largest), _TREE), "vector_search")
    radius = np.full(len(routes.value), -1.0)
    for row in trees.groupBy("route").agg(F.max("radius").alias("radius")).collect():  # at most ROUTES rows
        radius[row.route] = row.radius

    asked = queries.where(F.size("q") == size)
    shares = max(SHARES, -(-asked.count() // QUERIES))

    def route(every: bool):
        """Send queries to the nearest route, or to all that can hold a vector with at least their floor."""

        def send(batches):
            for batch in batches:
                if batch.num_rows:
                    rows, floor = matrix(batch.column(1)), np.asarray(batch.column(2))
                    squares = (rows**2).sum(1)
                    away = np.sqrt(np.maximum(0, squares[:, None] + (routes.value**2).sum(1) - 2 * rows @ routes.value[:, :-1].T))
                    if every:
                        limit = np.sqrt(np.maximum(0, squares + largest - 2 * floor)) + SLACK
                        query, to = np.nonzero((away - radius <= limit[:, None]) & (radius >= 0))
                    else:
                        query, to = np.arange(len(rows)), np.where(radius >= 0, away, np.inf).argmin(1)
                    yield pa.RecordBatch.from_arrays([*batch.take(pa.array(query)).columns, pa.array(to.astype(np.int32))], ["query_id", "q", "floor", "route"])

        return send

    schema = "query_id long, q array<double>, floor double, route int"
    lowest = -float(largest) - 1
    near = asked.withColumn("floor", F.lit(lowest)).mapInArrow(route(False), schema)
    first = _top(_search(near, trees, routes, largest, k, shares), k).where(F.col("rank") == k).select("query_id", F.col("score").cast("double").alias("floor"))
    floors = asked.join(first, "query_id", "left").select("query_id", "q", F.coalesce("floor", F.lit(lowest)).alias("floor"))
    found = _search(floors.mapInArrow(route(True), schema), trees, routes, largest, k, shares)
    return _top(found, k).select("query_id", "rank", "vec_id", "score")
