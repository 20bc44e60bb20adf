"""Exact copies of whole texts, by polynomial fingerprints that compose.

A text is cut into parts. The hash of a part is a polynomial of its bytes modulo a prime;
times the base to the power of the part's offset it is the part's share of the whole text's
hash. So the parts of a huge text are hashed apart, and a plain sum puts them together in
any order. Texts with equal fingerprints are then compared byte by byte, part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.scratch import written

#: Bytes of a part, and so the most that a row of a comparison holds.
PART_BYTES = 1 << 20
#: The largest primes below 2**31, and a base for each.
PRIMES = (2147483647, 2147483629)
BASES = (1103515245, 1664525)

_SLICE = 1 << 20
_ENTITY = ["doc_id", "digest"]


def _powers(base: int, prime: int, n: int) -> np.ndarray:
    """base**0 .. base**(n - 1) modulo prime."""
    out = np.ones(n, np.uint64)
    have = 1
    while have < n:
        more = min(have, n - have)
        out[have : have + more] = out[:more] * np.uint64(pow(base, have, prime)) % np.uint64(prime)
        have += more
    return out


class PartHasher:
    """Hashes of many byte strings at once, moved to the offsets that they have in their texts."""

    def __init__(self, part_bytes: int, primes: tuple[int, ...] = PRIMES):
        n = part_bytes + _SLICE
        self.primes = primes
        self.up = [_powers(b, p, n) for b, p in zip(BASES, primes, strict=True)]
        self.down = [_powers(pow(b, -1, p), p, n) for b, p in zip(BASES, primes, strict=True)]

    def __call__(self, data: np.ndarray, ends: np.ndarray, offsets: list[int]) -> list[np.ndarray]:
        """For each prime the hash of every ``data[ends[i]:ends[i + 1]]`` times base**offsets[i]."""
        out = [np.zeros(len(ends) - 1, np.int64) for _ in self.primes]
        first = 0
        while first < len(ends) - 1:
            stop = max(first + 1, int(np.searchsorted(ends, ends[first] + _SLICE, side="right")) - 1)
            # A byte counts one more than its value, so that zeros at the end of a text count too.
            values = data[ends[first] : ends[stop]].astype(np.uint64) + np.uint64(1)
            own = ends[first : stop + 1] - ends[first]
            for k, prime in enumerate(self.primes):
                sums = np.zeros(len(values) + 1, np.uint64)
                np.cumsum(values * self.up[k][: len(values)], out=sums[1:])
                mod = np.uint64(prime)
                hashes = (sums[own[1:]] - sums[own[:-1]]) % mod * self.down[k][np.minimum(own[:-1], len(self.down[k]) - 1)] % mod
                shift = np.array([pow(BASES[k], o, prime) if o else 1 for o in offsets[first:stop]], np.uint64)
                out[k][first:stop] = hashes * shift % mod
            first = stop
        return out


def _parts(docs: DataFrame, part_bytes: int) -> DataFrame:
    """The texts in parts: doc_id, digest (SHA-256 of the text, telling apart rows that share a doc_id), part, data."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    texts = texts.where("doc_id is not null").withColumn("digest", F.unhex(F.sha2("text", 256)))
    numbers = F.sequence(F.lit(0), F.greatest(F.ceil(F.length("text") / part_bytes).cast("int") - 1, F.lit(0)))
    cut = F.transform(numbers, lambda i: F.struct(i.alias("part"), F.substring("text", i * part_bytes + 1, F.lit(part_bytes)).alias("data")))
    return texts.select("doc_id", "digest", F.explode(cut).alias("p")).select("doc_id", "digest", "p.part", "p.data")


def fingerprints(docs: DataFrame, part_bytes: int = PART_BYTES, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """Length and fingerprint of each text: doc_id, digest, n_rows, print (n_bytes, h0, h1).

    Rows that share both doc_id and text are one row here; n_rows counts them.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = PartHasher(part_bytes, primes)
        for batch in batches:
            texts, part = batch.column(3), batch.column(2)
            width = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
            ends = np.frombuffer(texts.buffers()[1], width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            own = hasher(data, ends, [p * part_bytes for p in part.to_pylist()])
            columns = [batch.column(0), batch.column(1), part, pa.array(np.diff(ends)), *map(pa.array, own)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "part", "n", "h0", "h1"])

    parts = _parts(docs, part_bytes).mapInArrow(hashed, "doc_id long, digest binary, part int, n long, h0 long, h1 long")
    whole = parts.groupBy(*_ENTITY).agg(F.count_if(F.col("part") == 0).alias("n_rows"), *[F.sum(c).alias(c) for c in ("n", "h0", "h1")])
    # Each of the n_rows equal rows has added the same to the sums.
    once = [F.expr(f"{c} div n_rows") for c in ("n", "h0", "h1")]
    fields = [once[0].alias("n_bytes"), (once[1] % primes[0]).alias("h0"), (once[2] % primes[1]).alias("h1")]
    return whole.select(*_ENTITY, "n_rows", F.struct(*fields).alias("print"))


def _split_unequal(docs: DataFrame, found: DataFrame, part_bytes: int) -> DataFrame:
    """``found`` with another ``split`` wherever texts with one fingerprint differ.

    The texts of a group are equal if the least and the greatest value of each part are. Both
    are taken before the shuffle too, so that a group of any size sends two values a task. A
    group with a difference is divided by the first part that differs, and compared again.
    """
    several = found.groupBy("print", "split").count().where("count > 1").drop("count")
    unsure = found.join(several, ["print", "split"]).select(*_ENTITY, "print", "split")
    while True:
        rows = _parts(docs, part_bytes).join(unsure, _ENTITY)
        unequal = rows.groupBy("print", "split", "part").agg(F.min("data").alias("least"), F.max("data").alias("most")).where("least <> most")
        unequal = written(unequal.groupBy("print", "split").agg(F.min("part").alias("part")), "exact_dedup")
        if not unequal.take(1):
            return found
        differing = written(rows.join(unequal, ["print", "split", "part"]).distinct(), "exact_dedup")
        names = differing.groupBy("print", "split", "data").agg(F.min("digest").alias("new"))
        renamed = differing.join(names, ["print", "split", "data"]).select(*_ENTITY, "new")
        found = written(found.join(renamed, _ENTITY, "left").withColumn("split", F.coalesce("new", "split")).drop("new"), "exact_dedup")
        unsure = found.join(renamed.select(*_ENTITY), _ENTITY, "left_semi").select(*_ENTITY, "print", "split")


def find_copies(docs: DataFrame, part_bytes: int = PART_BYTES, primes: tuple[int, ...] = PRIMES) -> DataFrame:
    """Which documents have the same text, byte for byte: doc_id, keep_id, group_size, kept, n_bytes, digest.

    Of equal texts the one with the largest doc_id stays, its ``keep_id`` in every row of the
    group. A null text counts as empty, and all empty texts are equal. Every row of ``docs``
    gives one row; if rows repeat both doc_id and text, all count in ``group_size`` and one
    stays. Rows without a doc_id are left out. Other columns are not read.
    """
    found = written(fingerprints(docs, part_bytes, primes).withColumn("split", F.lit(b"")), "exact_dedup")
    found = _split_unequal(docs, found, part_bytes)
    groups = found.groupBy("print", "split").agg(F.max("doc_id").alias("keep_id"), F.sum("n_rows").alias("group_size"), F.count("*").alias("n"))
    # Written, so that a group with very many rows is a plain skewed join, which Spark divides.
    several = written(groups.where("n > 1").drop("n"), "exact_dedup")
    rows = found.join(several, ["print", "split"], "left").withColumn("row", F.explode(F.sequence(F.lit(1).cast("long"), "n_rows")))
    keep = F.coalesce("keep_id", "doc_id")
    kept = (keep == F.col("doc_id")) & (F.col("row") == 1)
    return rows.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", "n_rows").alias("group_size"), kept.alias("kept"), F.col("print.n_bytes").alias("n_bytes"), "digest"
    )
