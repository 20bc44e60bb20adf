"""Removing passages of words that an earlier document has already.

Every run of ``window`` consecutive words in every whole text gets a Rabin-Karp
hash. The hashes are dealt over the cluster by value and counted there, which
tells for each the smallest doc_id that has it. A window that starts in a document
with a smaller id marks its words for removal; overlapping and adjacent windows
merge into maximal intervals.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm import text_blocks as tb
from postlens.llm.hashing import BYTE_BASE, SEPARATOR, byte_values, find_words, range_hashes, window_hashes
from postlens.llm.scratch import settled
from postlens.session import new_output_dir

WINDOW = 13

SCHEMA = "doc_id long, n_words long, n_removed long, spans array<struct<start:int,stop:int>>, kept string"


def _windows(block: tb.Block, size: int):
    starts, stops, docs = find_words(block.data, block.ends)
    words = range_hashes(byte_values(block.data), starts, stops, BYTE_BASE)
    at, hashes = window_hashes(words, docs, size)
    return starts, stops, docs, at, hashes


def _kept_texts(block: tb.Block, starts, stops, docs, removed) -> list[bytes]:
    """The words that stay, joined by one space."""
    text = block.data.copy()
    text[SEPARATOR[text]] = 0x20
    edge = np.zeros(len(text) + 1, np.int8)
    kept = ~removed
    # Each kept word takes the separator behind it along, unless its document ends there.
    until = np.minimum(stops + 1, block.ends[docs + 1])
    edge[starts[kept]] += 1
    np.subtract.at(edge, until[kept], 1)
    keep = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    sizes = np.concatenate([[0], np.cumsum(keep)])[block.ends]
    joined = text[keep].tobytes()
    return [joined[a:b].rstrip(b" ") for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)]


def remove_repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by a run of ``window`` words that also starts in a document with a smaller id.

    Words are runs of bytes other than space and the control characters from tab to
    carriage return. Runs are judged on the input, not on what is left of it. Returns
    for each row with a doc_id: doc_id, n_words, n_removed, the removed spans as
    [start, stop) word numbers, and the kept words joined by one space. A null text has
    no words; rows that share a doc_id never remove each other's words; other columns of
    ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "window_dedup")
    blocks = tb.write_blocks(docs, folder)

    def keys_of(block: tb.Block):
        _, _, owner, at, hashes = _windows(block, window)
        keys, first = np.unique(hashes, return_index=True)
        return keys, block.ids[owner[at[first]]]

    def remove(batches):
        for row in tb.rows_of(batches):
            block, seen = tb.read_block(row), tb.read_reply(row)
            starts, stops, owner, at, hashes = _windows(block, window)
            _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
            ids = block.ids[owner[at]]
            hit = at[seen[which] | (ids > ids[first][which])] if len(at) else at
            edge = np.zeros(len(starts) + 1, np.int32)
            edge[hit] += 1
            edge[hit + window] -= 1
            removed = np.cumsum(edge[:-1]) > 0
            bounds = np.searchsorted(owner, np.arange(len(block.ids) + 1))
            total = np.concatenate([[0], np.cumsum(removed)])[bounds]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(block.ids),
                    "n_words": pa.array(np.diff(bounds)),
                    "n_removed": pa.array(np.diff(total)),
                    "spans": pa.array(
                        [[{"start": a, "stop": b} for a, b in s] for s in tb.spans_of(removed, bounds)],
                        pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])),
                    ),
                    "kept": pa.array(_kept_texts(block, starts, stops, owner, removed), pa.binary()).cast(pa.string()),
                }
            )

    seen = tb.find_seen_before(blocks, keys_of, tb.count_parts(blocks))
    return settled(blocks.join(seen, "block", "left").mapInArrow(remove, SCHEMA), "window_dedup", folder)
