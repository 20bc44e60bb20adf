"""Joining texts whose sets of word n-grams have a high Jaccard similarity.

The universe of n-grams is cut into segments by hash, as many as fit a document's size.
Two similar sets differ in few n-grams, so more segments than there are differences
leave some segment the same in both. The hash of that part of the set is a signature
which both documents have. Which parts are indexed is chosen by cost: parts with few
n-grams meet many strangers and are passed over as far as the number of segments
allows, and small sets use fewer, larger parts, indexed also with each of their n-grams
left out. All pairs found are checked exactly.

N-grams that no other document has can't be shared. They are found first, by an exchange
of packed hashes, and most documents then have too few others to be similar to anything.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm import text_blocks as tb
from postlens.llm.components import components
from postlens.llm.hashing import BYTE_BASE, LOWER, WORD_BASE, byte_values, find_words, range_hashes, scramble, window_hashes
from postlens.llm.scratch import settled, written
from postlens.session import new_output_dir

#: Words of an n-gram, and the least similarity in hundredths.
WORDS = 5
SIMILARITY = 80

#: Strangers that share a part of one n-gram; each further n-gram divides them by four.
STRANGERS = 100
#: Deals of n-grams to segments that are tried for a set that leaves too many segments empty.
DEALS = 16

#: Text whose words are hashed at a time, which takes many times its size in memory. Longer documents are a piece each.
PIECE_BYTES = 1 << 20

#: Bits of a set's sketch, each the parity of the number of its n-grams with that hash.
SKETCH_BITS = 512

PROFILE = "doc_id long, n_shingles long, n_shared int, set_hash long, shingles binary, sketch array<long>, signatures array<long>"


@lru_cache(maxsize=4096)
def allocation(size: int, similarity: int) -> tuple[int, int, bool]:
    """For sets of at most ``size`` n-grams and their partners: segments, how many of them are passed over, whether to leave n-grams out."""
    differ = (100 - similarity) * (size + size * 100 // similarity) // (100 + similarity)
    if not differ:
        return 1, 0, False
    cost = lambda parts, n_grams: parts * (1 + STRANGERS / 4.0**n_grams)
    spare = (differ + 4) // 4
    whole = cost(differ + 1, size / (differ + 1 + spare))
    half = differ // 2 + 1
    return (half, 0, True) if cost(half + size, size / half - 1) < whole else (differ + 1 + spare, spare, False)


def _bands(size: int, similarity: int) -> tuple[int, int]:
    """The largest sizes of the band of ``size`` and of the band below; partners are in one band or in neighbours."""
    below, top = 0, 1
    while top < size:
        below, top = top, (top + 1) * 100 // similarity
    return top, below


def signatures(shingles: np.ndarray, size: int, similarity: int) -> np.ndarray:
    """Hashes of parts of a set, one of which any set with the given similarity has too.

    ``shingles`` are the 48-bit hashes of those n-grams that may be shared, ``size`` counts all.
    """
    found = []
    for top in _bands(size, similarity):
        if not top:
            continue
        segments, spare, leave_out = allocation(top, similarity)
        for deal in range(DEALS):
            salt = np.uint64(top * DEALS + deal)
            mixed = scramble(shingles ^ (salt << np.uint64(48)))
            segment = ((mixed >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
            counts = np.bincount(segment, minlength=segments)
            sums = np.zeros(segments, np.uint64)
            np.add.at(sums, segment, mixed)
            label = scramble((np.arange(segments, dtype=np.uint64) << np.uint64(32)) + salt)
            if leave_out:
                found += [scramble(sums + label), scramble(sums[segment] - mixed + label[segment])]
                enough = counts.min() > 1
            else:
                # The parts with the fewest n-grams go, in an order that the content of a part decides.
                kept = np.lexsort((np.arange(segments), counts))[spare:]
                found.append(scramble(sums[kept] + label[kept]))
                enough = np.count_nonzero(counts == 0) <= spare
            if enough:
                break
            # Both of two similar sets come here if only empty parts are the same in both.
            if deal + 1 < DEALS:
                empty = scramble(label)
                found[-1] = found[-1][~np.isin(found[-1], empty)]
                if leave_out:
                    found[-2] = found[-2][~np.isin(found[-2], empty)]
    return np.unique(np.concatenate(found))


def _shingles(block: tb.Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each document as (document number << 48 | hash), ascending, and the offsets of the documents."""
    found, first = [], 0
    while first < len(block.ids):
        stop = max(first + 1, int(np.searchsorted(block.ends, block.ends[first] + PIECE_BYTES, side="right")) - 1)
        ends = block.ends[first : stop + 1]
        found.append(_shingles_of(block.data[ends[0] : ends[-1]], ends - ends[0], words) + (np.uint64(first) << np.uint64(48)))
        first = stop
    found = np.concatenate(found) if found else np.zeros(0, np.uint64)
    return found, np.searchsorted(found, np.arange(len(block.ids) + 1, dtype=np.uint64) << np.uint64(48))


def _shingles_of(data: np.ndarray, ends: np.ndarray, words: int) -> np.ndarray:
    """The same for the documents of a piece, numbered from 0."""
    data = LOWER[data]
    starts, stops, docs = find_words(data, ends)
    hashes = range_hashes(byte_values(data), starts, stops, BYTE_BASE)
    at, grams = window_hashes(hashes, docs, words)
    # A text with fewer words is one n-gram of all of them.
    bounds = np.searchsorted(docs, np.arange(len(ends)))
    short = np.flatnonzero((np.diff(bounds) > 0) & (np.diff(bounds) < words))
    few = range_hashes(hashes, bounds[short], bounds[short + 1], WORD_BASE)
    owner = np.concatenate([docs[at], short]).astype(np.uint64)
    return np.unique(owner << np.uint64(48) | np.concatenate([grams, few]) >> np.uint64(16))


_HASH = np.uint64((1 << 48) - 1)


def _profiles(docs: DataFrame, folder: str, words: int, similarity: int) -> DataFrame:
    """Each document's number of n-grams; of those that may have a partner also the shared n-grams and signatures."""
    blocks = tb.write_blocks(docs, folder)

    def keys_of(block: tb.Block) -> np.ndarray:
        return np.unique(_shingles(block, words)[0] & _HASH) << np.uint64(16)

    def profile(batches):
        for row in tb.rows_of(batches):
            block = tb.read_block(row)
            found, bounds = _shingles(block, words)
            hashes = found & _HASH
            known, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
            shared = (tb.read_reply(row) | (times > 1))[which] if len(known) else np.zeros(0, bool)
            sizes, n_shared = np.diff(bounds), np.diff(np.concatenate([[0], np.cumsum(shared)])[bounds])
            near = (sizes > 0) & (100 * n_shared >= similarity * sizes)
            sets, signs, marks, sketches = [], [], [], []
            for d in range(len(sizes)):
                if not near[d]:
                    sets.append(None)
                    signs.append(None)
                    marks.append(None)
                    sketches.append(None)
                    continue
                own = slice(bounds[d], bounds[d + 1])
                every, mine = hashes[own], hashes[own][shared[own]]
                sets.append(tb.pack_sorted(mine))
                signs.append(signatures(mine, int(sizes[d]), similarity).view(np.int64))
                odd = np.bincount((mine % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
                sketches.append(np.packbits(odd.astype(bool)).view(np.int64))
                marks.append(int(scramble(every * np.uint64(WORD_BASE)).sum().view(np.int64)))
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(block.ids),
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "n_shared": pa.array(n_shared, pa.int32()),
                    "set_hash": pa.array(marks, pa.int64()),
                    "shingles": pa.array(sets, pa.binary()),
                    "sketch": pa.array(sketches, pa.list_(pa.int64())),
                    "signatures": pa.array(signs, pa.list_(pa.int64())),
                }
            )

    shared = tb.find_shared(blocks, keys_of, tb.count_parts(blocks))
    return written(blocks.join(shared, "block", "left").mapInArrow(profile, PROFILE), "ngram_join")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are similar enough."""

    def check(batches):
        for batch in batches:
            keep = []
            last, first = None, None
            for i, row in enumerate(tb.rows_of([batch])):
                if row["a"] != last:
                    last, first = row["a"], tb.unpack_sorted(row["set_a"], row["shared_a"], np.uint64)
                second = tb.unpack_sorted(row["set_b"], row["shared_b"], np.uint64)
                at = np.minimum(np.searchsorted(first, second), len(first) - 1)
                both = int(np.count_nonzero(first[at] == second))
                if 100 * both >= similarity * (row["size_a"] + row["size_b"] - both):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    sides = [sets.select(F.col("doc_id").alias(x), *[F.col(c).alias(f"{n}_{x}") for c, n in (("n_shingles", "size"), ("n_shared", "shared"), ("shingles", "set"))]) for x in "ab"]
    return pairs.join(sides[0], "a").join(sides[1], "b").mapInArrow(check, "a long, b long")


def _may_be_similar(similarity: int) -> F.Column:
    """Whether sets of these sizes can be similar if they have all shared n-grams in common."""
    return (100 + similarity) * F.least("shared_a", "shared_b") >= similarity * (F.col("size_a") + F.col("size_b"))


def _sketches_agree(similarity: int) -> F.Column:
    """Whether the sketches differ in no more bits than the shared n-grams of similar sets can."""
    bits = [F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_BITS // 64)]
    sizes = F.col("size_a") + F.col("size_b")
    unshared = sizes - F.col("shared_a") - F.col("shared_b")
    return (100 + similarity) * (sum(bits[1:], bits[0]) + unshared) <= (100 - similarity) * sizes


def join_similar(docs: DataFrame, words: int = WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Groups of texts linked by similar sets of n-grams: doc_id, n_shingles, component_id.

    A text's set holds its distinct runs of ``words`` words, lower-cased from A to Z; a
    text with fewer words has one run of all of them. Two documents link if the
    intersection has at least ``similarity`` hundredths of the union. ``component_id`` is
    the smallest doc_id that links lead to. Documents without words, also null texts, link
    with nothing. Rows without a doc_id are left out; rows that share one are returned
    each, with one component. Other columns are not read.
    """
    spark = docs.sparkSession
    folder = new_output_dir(spark, "ngram_join")
    profiles = _profiles(docs, folder, words, similarity)

    # Copies of a set have one representative.
    sets = profiles.where("shingles is not null")
    firsts = sets.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("first"))
    own = sets.select("doc_id", F.col("n_shingles").alias("size"), F.col("n_shared").alias("shared"), "signatures")
    own = written(own.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id", "left_semi"), "ngram_join")
    signed = own.select("doc_id", "size", "shared", F.explode("signatures").alias("signature"))

    # First each document is compared with the one of its signature that has most in common with others.
    side = lambda x: F.struct("shared", (-F.col("doc_id")).alias("minus"), "size")
    hubs = signed.groupBy("signature").agg(F.max(side("b")).alias("hub"), F.count("*").alias("n")).where("n > 1")
    hubs = hubs.select("signature", (-F.col("hub.minus")).alias("a"), F.col("hub.size").alias("size_a"), F.col("hub.shared").alias("shared_a"))
    members = signed.toDF("b", "size_b", "shared_b", "signature")
    pairs = members.join(hubs, "signature").where((F.col("a") != F.col("b")) & _may_be_similar(similarity)).select("a", "b").distinct()
    links = written(_similar(pairs, sets, similarity), "ngram_join")

    # Then, where a signature still joins several groups, those outside its largest group with all others.
    grouped = components(links).withColumnRenamed("node", "doc_id")
    grouped = written(signed.join(grouped, "doc_id", "left").withColumn("group", F.coalesce("component", "doc_id")), "ngram_join")
    by_group = grouped.groupBy("signature", "group").agg(F.count("*").alias("n"))
    largest = by_group.groupBy("signature").agg(F.max_by("group", F.struct("n", "group")).alias("largest"), F.count("*").alias("groups"))
    open_ = grouped.join(largest.where("groups > 1"), "signature").join(sets.select("doc_id", "sketch"), "doc_id")
    columns = ["signature", "group", "doc_id", "size", "shared", "sketch"]
    rest = open_.where("group <> largest").select([F.col(c).alias(f"{c}_a") for c in columns])
    others = open_.select([F.col(c).alias(f"{c}_b") for c in columns] + ["largest"])
    once = (F.col("group_b") == F.col("largest")) | (F.col("doc_id_a") < F.col("doc_id_b"))
    pairs = rest.join(others, F.col("signature_a") == F.col("signature_b")).where((F.col("group_a") != F.col("group_b")) & once & _may_be_similar(similarity) & _sketches_agree(similarity))
    more = _similar(pairs.select(F.col("doc_id_a").alias("a"), F.col("doc_id_b").alias("b")).distinct(), sets, similarity)

    found = components(links.union(more)).select(F.col("node").alias("first"), "component")
    named = sets.select("doc_id", "set_hash", "n_shingles").join(firsts, ["set_hash", "n_shingles"])
    named = named.join(found, "first", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "first")).alias("component"))
    out = profiles.select("doc_id", "n_shingles").join(named, "doc_id", "left")
    return settled(out.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")), "ngram_join", folder)
