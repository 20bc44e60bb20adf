"""Removing byte strings that an earlier document has already, with suffix arrays.

Every string of ``length`` bytes has an anchor: the shorter string in it with the
smallest hash. Equal strings have equal anchors, so the strings can be dealt to shards
by anchor and no two equal ones are parted. Anchors that occur once in the corpus are
found first, by an exchange of packed hashes, and their strings stay where they are. The
others go to their shard as snippets, each with all strings around one anchor. Equal
snippets of a block go as one, so that copies of a text cost a shard no more than one a
block. There a suffix array over the snippets brings equal strings together, and common prefixes tell
where one ends and the next begins.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from postlens.llm import text_blocks as tb
from postlens.llm.hashing import BYTE_BASE, byte_values, range_hashes, scramble
from postlens.llm.scratch import settled, written
from postlens.llm.suffix_array import suffix_array
from postlens.session import new_output_dir

#: Bytes of a string that is removed if it repeats.
LENGTH = 50

#: Shards for each partition of other exchanges, as suffix arrays take many times the size of their text.
SHARDS = 4

SCHEMA = "doc_id long, n_bytes long, spans array<struct<start:int,stop:int>>, kept binary"

_CHUNK = 1 << 16
_STRETCH = 1 << 20
_PLACE = np.uint64((1 << 20) - 1)


def _anchors(block: tb.Block, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each anchor its hash, the first string that has it, and how many strings from there on have it."""
    gram = max(1, length * 2 // 5)
    width = length - gram + 1
    last = len(block.data) - length
    whole = np.ones(max(0, last + 1), bool)
    for end in block.ends[1:-1].tolist():  # strings that would run on into the next document
        whole[max(0, end - length + 1) : end] = False
    found = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))]
    for lo in range(0, last + 1, _CHUNK):
        inside = np.flatnonzero(whole[lo : lo + _CHUNK])
        if not len(inside):
            continue
        data = byte_values(block.data[lo : lo + _CHUNK + length - 1])
        starts = np.arange(len(data) - gram + 1)
        own = range_hashes(data, starts, starts + gram, BYTE_BASE)
        # The place in the low bits comes along and breaks ties by position.
        least, reach = own & ~_PLACE | starts.astype(np.uint64), 1
        while reach < width:
            step = min(reach, width - reach)
            least, reach = np.minimum(least[:-step], least[step:]), reach + step
        place = (least[inside] & _PLACE).astype(np.int64)
        new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (np.diff(inside) > 1)]))
        # The smallest hashes are all low; scrambled again they deal the anchors out evenly.
        found.append((scramble(~own[place[new]]), inside[new] + lo, np.diff(np.append(new, len(place)))))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    ends = np.cumsum(sizes)
    return np.repeat(starts - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)


def _merged(text: np.ndarray, keys: np.ndarray, ids: np.ndarray, starts: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Equal snippets as one: where each distinct one comes first, its smallest id, and for every snippet which one it is."""
    stops = starts + counts + length - 1
    content = np.zeros(len(keys), np.uint64)
    order = np.argsort(starts, kind="stable")
    # Hashing takes many times the size of the text, so it goes by stretches.
    cuts = np.searchsorted(starts[order], np.arange(0, len(text) + _STRETCH, _STRETCH))
    for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
        own = order[a:b]
        if len(own):
            lo = starts[own[0]]
            content[own] = range_hashes(byte_values(text[lo : stops[own].max()]), starts[own] - lo, stops[own] - lo, BYTE_BASE)
    _, first, which = np.unique(scramble(content + keys), return_index=True, return_inverse=True)
    order = np.argsort(first)
    first, which = first[order], np.argsort(order)[which]
    least = np.full(len(first), np.iinfo(np.int64).max)
    np.minimum.at(least, which, ids)
    return first, least, which


@dataclass
class _Snippets:
    """A block's distinct snippets around anchors that occur elsewhere too, in the order in which they are sent.

    ``places`` are the starts of all snippets, ``which`` tells the distinct one that each
    is, and ``later`` whether a document of the block with a smaller id has it too.
    """

    keys: np.ndarray
    ids: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    which: np.ndarray
    later: np.ndarray


def _sent(block: tb.Block, shared: np.ndarray, length: int) -> _Snippets:
    keys, starts, counts = _anchors(block, length)
    _, which, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = np.flatnonzero((shared | (times > 1))[which]) if len(keys) else np.zeros(0, int)
    again = again[np.argsort(keys[again], kind="stable")]
    keys, starts, counts = keys[again], starts[again], counts[again]
    ids = block.ids[np.searchsorted(block.ends, starts, side="right") - 1]
    first, least, which = _merged(block.data, keys, ids, starts, counts, length)
    return _Snippets(keys[first], least, starts[first], counts[first], starts, which, ids > least[which])


def _seen_before(keys: np.ndarray, ids: np.ndarray, counts: np.ndarray, text: np.ndarray, length: int) -> np.ndarray:
    """For every string of the snippets in ``text``, whether it is in a snippet of a document with a smaller id."""
    sizes = counts + length - 1
    starts = np.cumsum(sizes) - sizes
    # Equal snippets are one, which belongs to the smallest id.
    first, least, which = _merged(text, keys, ids, starts, counts, length)
    seen = np.repeat(ids > least[which], counts)

    # Only snippets whose anchor has other surroundings too can have strings in common.
    anchor, times = np.unique(keys[first], return_counts=True)
    mixed = np.flatnonzero(times[np.searchsorted(anchor, keys[first])] > 1)
    if not len(mixed):
        return seen
    chosen = first[mixed]
    joined = text[_ranges(starts[chosen], sizes[chosen])]
    order = suffix_array(joined, length)
    # Of the suffixes, those that start one of the strings.
    at = np.cumsum(sizes[chosen]) - sizes[chosen]
    string = np.full(len(joined), -1, np.int64)
    string[_ranges(at, counts[chosen])] = np.arange(counts[chosen].sum())
    order = order[string[order] >= 0]
    # Common prefixes in text order: eight bytes at a time, as far as the length of a string.
    padded = np.append(joined, np.zeros(8, np.uint8)).astype(np.uint64)
    words = sum((padded[k : len(joined) + k] << np.uint64(8 * k) for k in range(8)), np.zeros(len(joined), np.uint64))
    before, after = order[:-1], order[1:]
    equal = np.arange(len(after))
    for k in [*range(0, length - 7, 8), length - 8] if length >= 8 else []:
        equal = equal[words[before[equal] + k] == words[after[equal] + k]]
    if length < 8:
        for k in range(length):
            equal = equal[joined[before[equal] + k] == joined[after[equal] + k]]
    new = np.ones(len(order), bool)
    new[equal + 1] = False
    group = np.cumsum(new) - 1
    owner = np.repeat(least[mixed], counts[chosen])[string[order]]
    earliest = np.minimum.reduceat(owner, np.flatnonzero(new))[group]
    hit = np.zeros(len(order), bool)
    hit[string[order]] = earliest < owner

    # Back from the distinct snippets to all.
    slot = np.full(len(first), -1, np.int64)
    slot[mixed] = np.cumsum(counts[chosen]) - counts[chosen]
    member = np.flatnonzero(slot[which] >= 0)
    seen[_ranges((np.cumsum(counts) - counts)[member], counts[member])] |= hit[_ranges(slot[which][member], counts[member])]
    return seen


def remove_repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts are UTF-8 bytes. Strings do not cross documents and are judged on the input, not on
    what is left of it. Returns for each row with a doc_id: doc_id, n_bytes, the removed spans
    as maximal [start, stop) byte offsets, and the bytes kept, which may start or end within
    a character. A null text is empty; rows that share a doc_id never remove each other's
    bytes; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "suffix_dedup")
    blocks = tb.write_blocks(docs, folder)
    parts = SHARDS * tb.count_parts(blocks)
    shared = tb.find_shared(blocks, lambda block: np.unique(_anchors(block, length)[0]), parts)
    shared = written(shared, "suffix_dedup").withColumnRenamed("replies", "shared")

    def send(batches):
        for row in tb.rows_of(batches):
            block = tb.read_block(row)
            own = _sent(block, tb.read_reply(row, "shared"), length)
            keys, ids, starts, counts = own.keys, own.ids, own.starts, own.counts
            owner, _ = tb.owners(keys, parts)
            cuts = list(tb.runs(owner))
            texts = [block.data[_ranges(starts[a:b], counts[a:b] + length - 1)] for a, b in cuts]
            yield pa.RecordBatch.from_pydict(
                {
                    "part": pa.array([int(owner[a]) for a, _ in cuts], pa.int32()),
                    "block": pa.array([row["block"]] * len(cuts), pa.int64()),
                    "n": pa.array([int(counts[a:b].sum()) for a, b in cuts], pa.int32()),
                    "snippets": pa.array([b - a for a, b in cuts], pa.int32()),
                    "keys": pa.array([tb.pack_sorted(keys[a:b]) for a, b in cuts], pa.binary()),
                    "ids": pa.array([tb.pack_ids(ids[a:b]) for a, b in cuts], pa.binary()),
                    "counts": pa.array([tb.compress(counts[a:b].astype(np.uint16).tobytes()) for a, b in cuts], pa.binary()),
                    "n_text": pa.array([len(t) for t in texts], pa.int64()),
                    "text": pa.array([tb.compress(t.tobytes()) for t in texts], pa.binary()),
                }
            )

    def answer(table: pa.Table) -> pa.Table:
        rows = table.select(["snippets", "keys", "ids", "counts", "n_text", "text"]).to_pylist()
        keys = np.concatenate([tb.unpack_sorted(r["keys"], r["snippets"], np.uint64) for r in rows])
        ids = np.concatenate([tb.unpack_ids(r["ids"], r["snippets"]) for r in rows])
        counts = np.concatenate([np.frombuffer(tb.expand(r["counts"], 2 * r["snippets"]), np.uint16) for r in rows]).astype(np.int64)
        text = np.concatenate([np.frombuffer(tb.expand(r["text"], r["n_text"]), np.uint8) for r in rows])
        seen = _seen_before(keys, ids, counts, text, length)
        return tb.pack_replies(table, np.split(seen, np.cumsum(table["n"].to_numpy())[:-1]))

    def remove(batches):
        for row in tb.rows_of(batches):
            block = tb.read_block(row)
            own = _sent(block, tb.read_reply(row, "shared"), length)
            counts = own.counts[own.which]
            replies = tb.read_reply(row)[_ranges((np.cumsum(own.counts) - own.counts)[own.which], counts)]
            hit = _ranges(own.places, counts)[replies | np.repeat(own.later, counts)]
            edge = np.zeros(len(block.data) + 1, np.int32)
            edge[hit] += 1
            edge[hit + length] -= 1
            removed = np.cumsum(edge[:-1]) > 0
            sizes = np.concatenate([[0], np.cumsum(~removed)])[block.ends]
            kept = block.data[~removed].tobytes()
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(block.ids),
                    "n_bytes": pa.array(np.diff(block.ends)),
                    "spans": pa.array(
                        [[{"start": a, "stop": b} for a, b in s] for s in tb.spans_of(removed, block.ends)],
                        pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())])),
                    ),
                    "kept": pa.array([kept[a:b] for a, b in zip(sizes[:-1].tolist(), sizes[1:].tolist(), strict=True)], pa.binary()),
                }
            )

    columns = "part int, block long, n int, snippets int, keys binary, ids binary, counts binary, n_text long, text binary"
    seen = tb.replies_to(blocks.join(shared, "block").mapInArrow(send, columns), answer)
    replied = blocks.join(shared.join(seen, "block", "left"), "block", "left")
    return settled(replied.mapInArrow(remove, SCHEMA), "suffix_dedup", folder)
