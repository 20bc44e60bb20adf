"""Near-duplicate vectors by an epsilon grid order join.

Vectors are rotated so that the directions in which they differ most come first, and
sorted by the grid cells of side epsilon that these leading coordinates fall into.
Sequences of that order are boxed. Pairs of long sequences, the blocks, are split into
pairs of shorter ones as long as their boxes are near enough to hold linked vectors, and
these are compared. The blocks are written once and read by all tasks that compare them,
so the room that they take grows with the table, not with the pairs. Equal vectors of a
block are one with a number of copies.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.components import components
from postlens.llm.scratch import settled, written
from postlens.llm.vectors import by_length, matrix, usable_vectors

COSINE = 0.95
#: Vectors and bytes of a block at most, vectors of the shorter sequences that it is split into, and blocks that a task holds.
BLOCK = 4096
BLOCK_BYTES = 1 << 23
TILE = 1024
HELD = 128
#: Leading coordinates that sort the vectors, those that boxes have, and those that bound a cosine.
GRID_AXES = 4
BOX_AXES = 12
BOUND_AXES = 16
#: Vectors that the rotation is fitted on. Any rotation gives the same links.
SAMPLE = 4096

BOXED = "block long, low array<double>, high array<double>, ids binary, copies binary, vectors binary, equal array<struct<vec_id:long,first:long,copies:long>>"


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _rotation(vectors: DataFrame) -> np.ndarray:
    rows = vectors.select("embedding", F.xxhash64("vec_id").alias("h"), "vec_id").orderBy("h", "vec_id").limit(SAMPLE).toArrow()
    sample = _units(matrix(rows["embedding"].combine_chunks()))
    _, axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(sample.shape[1], -1))
    return axes[:, ::-1].copy()


def _boxed(vectors: DataFrame, axes: np.ndarray, epsilon: float) -> DataFrame:
    """Blocks of vectors next to each other in grid order. ``equal`` has the vectors that are not alone, and the first of each kind."""
    shared = vectors.sparkSession.sparkContext.broadcast(axes)
    kind = vectors.schema["embedding"].dataType.simpleString()

    def place(batches):
        for batch in batches:
            if batch.num_rows:
                values = matrix(batch.column(1))
                cells = np.floor(_units(values) @ shared.value[:, :GRID_AXES] / epsilon).astype(np.int32)
                # Equal vectors of a cell are next to each other by a hash.
                bits = np.ascontiguousarray(values).view(np.uint32)
                hashes = (bits * (np.arange(bits.shape[1], dtype=np.uint32) * np.uint32(0x9E3779B2) + np.uint32(1))).sum(1, dtype=np.uint32)
                cells = np.column_stack([cells, hashes.view(np.int32)])
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(cells))], ["vec_id", "embedding", "cell"])

    placed = vectors.select("vec_id", "embedding").mapInArrow(place, f"vec_id long, embedding {kind}, cell array<int>")
    ordered = placed.repartitionByRange("cell", "vec_id").sortWithinPartitions("cell", "vec_id").select("vec_id", "embedding")

    def box(batches):
        # Numbers of a part go up by one, and so do the first numbers of parts next to each other, besides their upper half.
        number = TaskContext.get().partitionId() * ((1 << 32) + 1)
        for batch in batches:
            if not batch.num_rows:
                continue
            ids, values = np.asarray(batch.column(0)), matrix(batch.column(1))
            size = max(1, min(BLOCK, BLOCK_BYTES // values[0].nbytes))
            for at in range(0, len(ids), size):
                own, rows = ids[at : at + size], values[at : at + size]
                first = np.flatnonzero(np.append(True, (rows[1:] != rows[:-1]).any(1)))
                copies = np.diff(np.append(first, len(own)))
                leading = _units(rows[first]) @ shared.value[:, :BOX_AXES]
                several = np.repeat(copies, copies) > 1
                equal = [own[several], np.repeat(own[first], copies)[several], np.repeat(copies, copies)[several]]
                equal = pa.StructArray.from_arrays([pa.array(x) for x in equal], ["vec_id", "first", "copies"])
                columns = [pa.array([number]), pa.array([leading.min(0)]), pa.array([leading.max(0)]), *[pa.array([x.tobytes()]) for x in (own[first], copies, rows[first])]]
                columns.append(pa.ListArray.from_arrays(pa.array([0, len(equal)], pa.int32()), equal))
                yield pa.RecordBatch.from_arrays(columns, ["block", "low", "high", "ids", "copies", "vectors", "equal"])
                number += 1

    return ordered.mapInArrow(box, BOXED)


def _near_blocks(blocks: DataFrame, epsilon: float, axes: int) -> DataFrame:
    """Pairs of blocks whose boxes are no further apart than ``epsilon``, each pair once."""
    # Every task compares some blocks with some others, so this many parts a side keep all cores busy.
    parts = max(blocks.count() // HELD, 2 * ceil(sqrt(blocks.sparkSession.sparkContext.defaultParallelism)))
    side = lambda x: blocks.select(*[F.col(c).alias(f"{c}_{x}") for c in ("block", "low", "high", "ids", "copies", "vectors")]).coalesce(parts)
    gap = lambda i: F.greatest(F.lit(0.0), F.col("low_a")[i] - F.col("high_b")[i], F.col("low_b")[i] - F.col("high_a")[i])
    near = sum((gap(i) * gap(i) for i in range(1, axes)), gap(0) * gap(0)) <= epsilon * epsilon + 1e-9
    # Half of the pairs have the smaller number first, so that all tasks have the same share.
    once = (F.col("block_a") == F.col("block_b")) | ((F.col("block_a") < F.col("block_b")) == ((F.col("block_a") + F.col("block_b")) % 2 == 1))
    pairs = side("a").join(side("b").hint("shuffle_replicate_nl"), once & near)
    return pairs.select("block_a", "ids_a", "copies_a", "vectors_a", "block_b", "ids_b", "copies_b", "vectors_b")


def _links(a: np.ndarray, b: np.ndarray, bound_a: np.ndarray, bound_b: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The places of linked vectors in ``a`` and ``b``. Only where the bounds allow it is the cosine computed."""
    most = bound_a @ bound_b.T
    if most.max() < cosine - 1e-5:
        return np.empty(0, int), np.empty(0, int)
    i, j = np.nonzero(most >= cosine - 1e-5)
    if len(i) > most.size // 16:
        return np.nonzero(a @ b.T >= cosine)
    linked = np.einsum("ij,ij->i", a[i], b[j]) >= cosine
    return i[linked], j[linked]


def _compare(pairs: DataFrame, axes: np.ndarray, kind: type, cosine: float, epsilon: float) -> DataFrame:
    """For each vector with links in a pair of sequences their number and the smallest vector that links within the pair lead to."""
    shared = pairs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(axes[:, :BOUND_AXES]))

    def tiles(ids, copies, vectors):
        """Shorter sequences: ids, copies, units, bounds of cosines, and the box."""
        ids, copies = np.frombuffer(ids.as_buffer(), np.int64), np.frombuffer(copies.as_buffer(), np.int64)
        units = _units(np.frombuffer(vectors.as_buffer(), kind).reshape(len(ids), -1))
        leading = units @ shared.value
        # What the other coordinates add to a cosine is at most the product of their lengths.
        rest = np.sqrt(np.maximum(0.0, 1.0 - (leading * leading).sum(1)))
        bounds = np.column_stack([leading, rest]).astype(np.float32)
        cut = [slice(at, at + TILE) for at in range(0, len(ids), TILE)]
        return [(ids[c], copies[c], units[c], bounds[c], leading[c].min(0), leading[c].max(0)) for c in cut]

    def links(batches):
        last, tiles_a = None, []
        for batch in batches:
            for row in range(batch.num_rows):
                block_a, block_b = batch.column(0)[row].as_py(), batch.column(4)[row].as_py()
                if block_a != last:
                    last, tiles_a = block_a, tiles(*(batch.column(c)[row] for c in (1, 2, 3)))
                tiles_b = tiles_a if block_a == block_b else tiles(*(batch.column(c)[row] for c in (5, 6, 7)))
                found = []
                for x, (ids_a, copies_a, units_a, bounds_a, low_a, high_a) in enumerate(tiles_a):
                    for y, (ids_b, copies_b, units_b, bounds_b, low_b, high_b) in enumerate(tiles_b):
                        same = block_a == block_b and x == y
                        gap = np.maximum(0.0, np.maximum(low_a - high_b, low_b - high_a))
                        if block_a == block_b and x > y or gap @ gap > epsilon * epsilon + 1e-9:
                            continue
                        i, j = _links(units_a, units_b, bounds_a, bounds_b, cosine)
                        if same:
                            i, j = i[i != j], j[i != j]
                        if not len(i):
                            continue
                        root_a, root_b, before = ids_a.copy(), ids_b.copy(), None
                        while before is None or (before != root_a).any():
                            before = root_a.copy()
                            np.minimum.at(root_b, j, root_a[i])
                            np.minimum.at(root_a, i, root_b[j])
                        sides = [(ids_a, np.bincount(i, copies_b[j], len(ids_a)), root_a)]
                        if not same:
                            sides.append((ids_b, np.bincount(j, copies_a[i], len(ids_b)), root_b))
                        found += [(ids[n > 0], n[n > 0].astype(np.int64), root[n > 0]) for ids, n, root in sides]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["vec_id", "n", "root"])

    return pairs.mapInArrow(links, "vec_id long, n long, root long")


def _within_range(embedding: str) -> F.Column:
    """The vector, divided by its largest component if the squares of its components leave the range of doubles."""
    largest = F.array_max(F.transform(embedding, F.abs))
    return F.when(largest.between(1e-100, 1e100), F.col(embedding)).otherwise(F.transform(embedding, lambda x: F.try_divide(x, largest)))


def _linked(usable: DataFrame, cosine: float) -> DataFrame:
    """vec_id, n_links and component_id of those vectors of one length that have links."""
    epsilon = float(np.sqrt(max(0.0, 2 - 2 * cosine))) + 1e-6
    axes = _rotation(usable)
    blocks = written(_boxed(usable, axes, epsilon), "vector_dedup")
    kind = np.float32 if usable.schema["embedding"].dataType.elementType.typeName() == "float" else np.float64
    near = _near_blocks(blocks, epsilon, min(BOX_AXES, len(axes)))
    found = written(_compare(near, axes, kind, cosine, epsilon), "vector_dedup")

    roots = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).toDF("first", "component")
    counts = found.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n").alias("n"))
    firsts = counts.join(roots, "first", "left")
    equal = blocks.select(F.inline("equal"))
    alone = firsts.join(equal.select(F.col("vec_id").alias("first")), "first", "left_anti").select(F.col("first").alias("vec_id"), "first", F.lit(1).cast("long").alias("copies"), "n", "component")
    named = alone.unionByName(equal.join(firsts, "first", "left"))
    return named.select("vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))


def link_vectors(embeddings: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors with a cosine of at least ``cosine``: vec_id, n_links, component_id, kept.

    ``component_id`` is the smallest vec_id that links lead to and ``kept`` marks the vectors
    that have it. Vectors that are null or zero, or hold null or non-finite components,
    link with nothing; vectors of different lengths don't link. ``cosine`` must be above 0.
    Rows without a vec_id are left out; other columns are not read.
    """
    usable = usable_vectors(embeddings).where(F.exists("embedding", lambda x: x != 0))
    out = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).where("vec_id is not null")
    if embeddings.schema["embedding"].dataType.simpleString() == "array<float>":
        # Floats take half the room, and their squares are within the range of doubles.
        usable = usable.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"))
    else:
        usable = usable.select("vec_id", _within_range("embedding").alias("embedding"))
    if found := [_linked(vectors, cosine) for vectors in by_length(usable, "embedding")]:
        out = out.join(reduce(DataFrame.union, found), "vec_id", "left")
    else:
        out = out.select("vec_id", F.lit(0).alias("n_links"), F.col("vec_id").alias("component_id"))
    component = F.coalesce("component_id", "vec_id")
    return settled(out.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")), "vector_dedup")
