"""Whole texts packed into blocks, and keys compared between blocks.

Jobs that compare every text with every other by hashed keys (word windows,
signatures, byte strings) have many more keys than rows. As Spark rows the keys
would take several times their own size. Here the texts are packed into blocks
of a few megabytes, written once as a table. Each block sends its sorted keys,
packed and compressed, to the partitions that own them, and gets back one bit a
key. Work and memory of a task depend on the sizes of a block and of a
partition, which do not grow with the corpus.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
#: Text whose keys one partition of an exchange takes at most, on average.
PART_BYTES = 32 << 20

BLOCK_SCHEMA = "block long, n_docs int, n_bytes long, ids binary, ends binary, text binary"


@dataclass
class Block:
    """Documents in ascending order of id; ``ends`` are their offsets in ``data``, from 0."""

    number: int
    ids: np.ndarray
    ends: np.ndarray
    data: np.ndarray


def compress(data, level: int = 5) -> bytes:
    return pa.Codec("zstd", compression_level=level).compress(data, asbytes=True)


def expand(data, n_bytes: int) -> memoryview:
    return memoryview(pa.decompress(data, n_bytes, codec="zstd")) if n_bytes else memoryview(b"")


def pack_sorted(values: np.ndarray) -> bytes:
    """Ascending unsigned integers as compressed differences, one byte plane after another."""
    steps = np.diff(values, prepend=values.dtype.type(0))
    return compress(steps.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack_sorted(data, n: int, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    planes = np.frombuffer(expand(data, n * width), np.uint8).reshape(width, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(dtype).ravel(), dtype=dtype)


def pack_ids(values: np.ndarray) -> bytes:
    return compress(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpack_ids(data, n: int) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(expand(data, n * 8), np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def _pack(batches: Iterator[pa.RecordBatch], block_bytes: int) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = np.asarray(batch.column(0))
        order = np.argsort(ids, kind="stable")
        ids, texts = ids[order], batch.column(1).fill_null(b"").take(pa.array(order))
        ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        data = memoryview(texts.buffers()[2] or b"")
        first = 0
        while first < len(ids):  # at most 65,535 documents, so that their numbers take 16 bits
            stop = min(first + 0xFFFF, max(first + 1, int(np.searchsorted(ends, ends[first] + block_bytes, side="right")) - 1))
            own = ends[first : stop + 1]
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([number], pa.int64()),
                    "n_docs": pa.array([stop - first], pa.int32()),
                    "n_bytes": pa.array([int(own[-1] - own[0])], pa.int64()),
                    "ids": [pack_ids(ids[first:stop])],
                    "ends": [pack_ids(own - own[0])],
                    "text": [compress(data[own[0] : own[-1]])],
                }
            )
            number, first = number + 1, stop


def write_blocks(docs: DataFrame, path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Pack ``doc_id`` and ``text`` of ``docs`` into blocks written to ``path``.

    A null text counts as empty; rows without a doc_id are left out. A text longer
    than a block gets a block of its own.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), F.col("text").cast("binary").alias("text"))
    blocks = rows.where(F.col("id").isNotNull()).mapInArrow(lambda batches: _pack(batches, block_bytes), BLOCK_SCHEMA)
    blocks.write.option("compression", "none").parquet(path)
    return docs.sparkSession.read.schema(BLOCK_SCHEMA).parquet(path)


def read_block(row: dict) -> Block:
    n = row["n_docs"]
    data = np.frombuffer(expand(row["text"], row["n_bytes"]), np.uint8)
    return Block(row["block"], unpack_ids(row["ids"], n), unpack_ids(row["ends"], n + 1), data)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """The rows one at a time, each a dict of Python values."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(k)[i].as_py() for k, name in enumerate(batch.schema.names)}


def count_parts(blocks: DataFrame) -> int:
    """Partitions for an exchange of keys: as many as shuffles have, more for a large corpus."""
    total = blocks.agg(F.sum("n_bytes")).first()[0] or 0
    return max(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // PART_BYTES))


def owners(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The partition that owns each key and the key's 32 leading bits within it, both ascending with the key."""
    scaled = (keys >> np.uint64(24)) * np.uint64(parts)
    return (scaled >> np.uint64(40)).astype(np.int32), ((scaled >> np.uint64(8)) & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def runs(owner: np.ndarray) -> Iterator[tuple[int, int]]:
    cuts = np.flatnonzero(np.diff(owner)) + 1
    return zip([0, *cuts.tolist()], [*cuts.tolist(), len(owner)], strict=True) if len(owner) else iter(())


def replies_to(sent: DataFrame, answer: Callable) -> DataFrame:
    """What ``answer`` makes of each part of ``sent``, brought together by block: block, replies."""
    replies = sent.groupBy("part").applyInArrow(answer, "part int, block long, n int, hits binary")
    return replies.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "n", "hits"))).alias("replies"))


def read_reply(row: dict, name: str = "replies") -> np.ndarray:
    """One truth value for each key that the block of ``row`` has sent, in the order sent."""
    parts = [np.unpackbits(np.frombuffer(r["hits"], np.uint8), count=r["n"]).astype(bool) for r in row[name] or ()]
    return np.concatenate(parts) if parts else np.zeros(0, bool)


def pack_replies(table: pa.Table, hits: list[np.ndarray]) -> pa.Table:
    packed = pa.array([np.packbits(h).tobytes() for h in hits], pa.binary())
    return pa.table({"part": table["part"], "block": table["block"], "n": table["n"], "hits": packed})


def find_shared(blocks: DataFrame, keys_of: Callable[[Block], np.ndarray], parts: int) -> DataFrame:
    """A reply for each key of a block, whether another block has it too: block, replies.

    ``keys_of`` returns a block's distinct keys, ascending. Only 32 bits of a key
    within its partition are compared, so a few keys are marked that no other block
    has; none is missed. Callers check what is marked.
    """

    def send(batches):
        for row in rows_of(batches):
            keys = keys_of(read_block(row))
            owner, short = owners(keys, parts)
            cuts = list(runs(owner))
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([int(owner[a]) for a, _ in cuts], pa.int32()),
                    "block": pa.array([row["block"]] * len(cuts), pa.int64()),
                    "n": pa.array([b - a for a, b in cuts], pa.int32()),
                    "keys": pa.array([pack_sorted(short[a:b]) for a, b in cuts], pa.binary()),
                }
            )

    def answer(table: pa.Table) -> pa.Table:
        own = [unpack_sorted(k.as_py(), n.as_py(), np.uint32) for k, n in zip(table["keys"], table["n"], strict=True)]
        # Neighbouring keys of one block may agree in the compared bits; they count once.
        every = np.sort(np.concatenate([np.unique(k) for k in own]))
        shared = np.unique(every[1:][every[1:] == every[:-1]])
        hits = []
        for k in own:
            at = np.searchsorted(shared, k)
            hits.append(shared[np.minimum(at, len(shared) - 1)] == k if len(shared) else np.zeros(len(k), bool))
        return pack_replies(table, hits)

    return replies_to(blocks.mapInArrow(send, "part int, block long, n int, keys binary"), answer)


def find_seen_before(blocks: DataFrame, keys_of: Callable[[Block], tuple[np.ndarray, np.ndarray]], parts: int) -> DataFrame:
    """A reply for each key of a block, whether another block has it in a document with a smaller id: block, replies.

    ``keys_of`` returns a block's distinct keys, ascending, and for each the smallest
    id of the block's documents that have it. All 64 bits of the keys are compared.
    """

    def send(batches):
        for row in rows_of(batches):
            keys, ids = keys_of(read_block(row))
            owner, _ = owners(keys, parts)
            cuts = list(runs(owner))
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([int(owner[a]) for a, _ in cuts], pa.int32()),
                    "block": pa.array([row["block"]] * len(cuts), pa.int64()),
                    "n": pa.array([b - a for a, b in cuts], pa.int32()),
                    "keys": pa.array([pack_sorted(keys[a:b]) for a, b in cuts], pa.binary()),
                    "ids": pa.array([pack_ids(ids[a:b]) for a, b in cuts], pa.binary()),
                }
            )

    def answer(table: pa.Table) -> pa.Table:
        n = table["n"].to_pylist()
        keys = np.concatenate([unpack_sorted(k.as_py(), m, np.uint64) for k, m in zip(table["keys"], n, strict=True)])
        ids = np.concatenate([unpack_ids(k.as_py(), m) for k, m in zip(table["ids"], n, strict=True)])
        order = np.argsort(keys)
        keys = keys[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        least = np.minimum.reduceat(ids[order], starts)
        seen = np.empty(len(ids), bool)
        seen[order] = np.repeat(least, np.diff(np.r_[starts, len(ids)])) < ids[order]
        return pack_replies(table, np.split(seen, np.cumsum(n)[:-1]))

    return replies_to(blocks.mapInArrow(send, "part int, block long, n int, keys binary, ids binary"), answer)


def spans_of(marked: np.ndarray, ends: np.ndarray) -> list[list[tuple[int, int]]]:
    """The maximal runs of marked positions in each document, counted from its start."""
    edge = np.diff(np.concatenate([[0], marked.astype(np.int8), [0]]))
    # A run that goes on into the next document is cut where that one starts.
    inner = ends[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(marked))])
    inner = inner[marked[inner - 1] & marked[inner]] if len(inner) else inner
    starts = np.sort(np.concatenate([np.flatnonzero(edge == 1), inner]))
    stops = np.sort(np.concatenate([np.flatnonzero(edge == -1), inner]))
    owner = np.searchsorted(ends, starts, side="right") - 1
    spans: list[list[tuple[int, int]]] = [[] for _ in range(len(ends) - 1)]
    for d, a, b in zip(owner.tolist(), (starts - ends[owner]).tolist(), (stops - ends[owner]).tolist(), strict=True):
        spans[d].append((a, b))
    return spans
