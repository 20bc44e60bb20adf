"""Short codes for vectors: product quantization in exact integer arithmetic.

Each vector is cut into parts, and each part becomes the number of its nearest codebook
entry. The nearest entry is found by the LAESA method. Distances from every part to a few
fixed pivots are computed once and stored. In each round the codebook's own distances to
the pivots give, by the triangle inequality, a lower bound for the distance from a part to
every entry. The entry with the least bound is measured first, and then only those whose
bound does not exceed the best distance found. The measuring itself is in integers, so that
results do not depend on partitions or on the order of the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.scratch import written

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
PIVOTS = 12
#: Integer components are held within this, so that every squared distance fits into 64 bits.
LIMIT = 1 << 26

_SLICE = 2048


@dataclass
class Coder:
    """Codebooks [part, entry, position] and fixed pivots [part, pivot, position], both of integers."""

    books: np.ndarray
    pivots: np.ndarray


@dataclass
class Codes:
    """Of each vector: codes [vector, part] and the sum of its parts' squared distances."""

    codes: np.ndarray
    error: np.ndarray
    measured: int


def _lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of a and all rows of b."""
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(2).astype(np.float64))


def choose_pivots(books: np.ndarray, n: int) -> np.ndarray:
    """For each part ``n`` entries of its first codebook that lie far from each other."""
    chosen = []
    for book in books:
        picked, nearest = [0], _lengths(book, book[:1])[:, 0]
        while len(picked) < min(n, len(book)):
            picked.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, _lengths(book, book[picked[-1:]])[:, 0])
        chosen.append(book[picked])
    return np.array(chosen)


def nearest_entries(parts: np.ndarray, to_pivots: np.ndarray, coder: Coder) -> Codes:
    """The nearest entry of every part [vector, part, position], the lower index on ties."""
    codes, error, measured = np.zeros(parts.shape[:2], np.int64), np.zeros(len(parts), np.int64), 0
    for p, book in enumerate(coder.books):
        entry_to_pivots = _lengths(book, coder.pivots[p])
        for first in range(0, len(parts), _SLICE):
            own, known = parts[first : first + _SLICE, p], to_pivots[first : first + _SLICE, p]
            bound = np.zeros((len(own), len(book)), np.float32)
            for k in range(known.shape[1]):
                np.maximum(bound, np.abs(known[:, k, None] - entry_to_pivots[None, :, k].astype(np.float32)), out=bound)
            every = np.arange(len(own))
            start = bound.argmin(1)
            best = ((own - book[start]) ** 2).sum(1)
            # Bounds are rounded; the slack is far above what rounding can add.
            reach = np.sqrt(best.astype(np.float64)) * (1 + 1e-5) + known.max(1) * 1e-5 + 1e-3
            bound[every, start] = np.inf
            row, entry = np.nonzero(bound <= reach[:, None])
            distance = ((own[row] - book[entry]) ** 2).sum(1)
            measured += len(own) + len(row)
            # Of each row's distances the least, with the least index among equals.
            row, entry, distance = np.r_[row, every], np.r_[entry, start], np.r_[distance, best]
            order = np.lexsort((entry, distance, row))
            least = order[np.r_[True, np.diff(row[order]) > 0]]
            codes[first : first + _SLICE, p] = entry[least]
            error[first : first + _SLICE] += distance[least]
    return Codes(codes, error, measured)


def integer_vectors(embeddings: DataFrame, scale: int = SCALE, parts: int = PARTS) -> DataFrame:
    """vec_id, label and ``v``, the components as floor(scale * x), of vectors without null or non-finite components.

    Vectors shorter than the longest, or not divisible into equal parts, get zeros at their
    end. Integers beyond LIMIT are set to it.
    """
    whole = embeddings.where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    )
    longest = whole.agg(F.max(F.size("embedding"))).first()[0] or 0
    size = max(-(-longest // parts) * parts, parts)
    # In doubles, as the products may pass 64 bits before they are held.
    integer = lambda x: F.greatest(F.least(F.floor(F.greatest(F.least(x.cast("double") * scale, F.lit(1e15)), F.lit(-1e15))), F.lit(LIMIT)), F.lit(-LIMIT)).cast("int")
    filled = F.concat(F.transform("embedding", integer), F.array_repeat(F.lit(0), F.lit(size) - F.size("embedding")))
    return whole.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").alias("label"), filled.alias("v"))


def _cut(column: pa.Array, parts: int) -> np.ndarray:
    return np.asarray(column.flatten()).astype(np.int64).reshape(len(column), parts, -1)


def _with_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """The vectors with the distances of their parts to the pivots, written once for all rounds."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _cut(batch.column(2), len(pivots))
                known = np.stack([_lengths(own[:, p], pivots[p]) for p in range(len(pivots))], 1).astype(np.float32)
                column = pa.FixedSizeListArray.from_arrays(pa.array(known.ravel()), known[0].size).cast(pa.list_(pa.float32()))
                yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vec_id", "label", "v", "known"])

    label = vectors.schema["label"].dataType.simpleString()
    return written(vectors.mapInArrow(measure, f"vec_id long, label {label}, v array<int>, known array<float>"), "vector_codes")


def _encoded(batch: pa.RecordBatch, coder: Coder) -> tuple[np.ndarray, Codes]:
    own = _cut(batch.column("v"), len(coder.books))
    known = np.asarray(batch.column("known").flatten()).reshape(len(own), len(coder.books), -1)
    return own, nearest_entries(own, known, coder)


def _improved(vectors: DataFrame, coder: Coder) -> np.ndarray:
    """The codebooks with every used entry moved to the floor of its parts' mean."""
    n_parts, n_entries, width = coder.books.shape
    shared = vectors.sparkSession.sparkContext.broadcast(coder)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        # One more position than the entry has, for the number of its parts.
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            own, found = _encoded(batch, known)
            for p in range(n_parts):
                np.add.at(sums[p], found.codes[:, p], np.concatenate([own[:, p], np.ones((len(own), 1), np.int64)], 1))
        slot = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(sums.ravel()[slot])], ["slot", "total"])

    # At most one row for each number in the codebooks reaches the driver.
    rows = vectors.select("v", "known").mapInArrow(add_up, "slot long, total long").groupBy("slot").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(n_parts * n_entries * (width + 1), np.int64)
    sums[np.asarray(rows["slot"])] = np.asarray(rows["total"])
    sums = sums.reshape(n_parts, n_entries, width + 1)
    count = sums[:, :, -1:]
    return np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), coder.books)


def fit_codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, pivots: int = PIVOTS) -> tuple[DataFrame, Coder]:
    """Codebooks for ``integer_vectors``, and the vectors with their distances to the pivots.

    A codebook starts as the parts of the ``entries`` smallest vec_ids.
    """
    # A stated number of short rows.
    first = vectors.orderBy("vec_id", "v").limit(entries).select("v").toArrow()["v"].combine_chunks()
    books = _cut(first, parts).transpose(1, 0, 2) if len(first) else np.zeros((parts, 1, 1), np.int64)
    coder = Coder(books, choose_pivots(books, pivots))
    known = _with_pivots(vectors, coder.pivots)
    for _ in range(rounds if len(first) else 0):
        coder = Coder(_improved(known, coder), coder.pivots)
    return known, coder


def encode_vectors(known: DataFrame, coder: Coder) -> DataFrame:
    """The codes of the vectors that ``fit_codebooks`` returned: vec_id, label, code, error."""
    shared = known.sparkSession.sparkContext.broadcast(coder)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = shared.value
        for batch in batches:
            _, found = _encoded(batch, coder)
            code = pa.array(["".join(f"{c:02x}" for c in row) for row in found.codes.tolist()], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), code, pa.array(found.error)], ["vec_id", "label", "code", "error"])

    return known.mapInArrow(encode, f"vec_id long, label {known.schema['label'].dataType.simpleString()}, code string, error long")


def compress_vectors(embeddings: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors (vec_id, label, code, error) and the codebooks [part, entry, position].

    Vectors that are null or have null or non-finite components, and rows without a vec_id,
    are left out. Repeated rows are vectors of their own. Without vectors there are no codes,
    and the codebooks are empty. Columns other than vec_id, label and embedding are not read.
    """
    vectors = written(integer_vectors(embeddings, scale, parts), "vector_codes")
    known, coder = fit_codebooks(vectors, parts, entries, rounds)
    codes = written(encode_vectors(known, coder), "vector_codes")
    return codes, coder.books if vectors.take(1) else np.zeros((parts, 0, 0), np.int64)


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, in order, as decimal text with commas between."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
