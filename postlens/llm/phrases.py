"""Phrases whose words go together more often than chance would have it.

Counts of all frequent phrases come from suffix trees cut off at the longest phrase's depth.
No tree of a whole corpus fits into memory, so it is partitioned vertically (as in the ERA
method): word prefixes are chosen so that no prefix has more occurrences than a task can
hold, one more word being added to a prefix that has too many. Prefixes are dealt into
groups of about that size, and every group's subtree is built apart from the others, from
its sorted suffixes. A phrase's count is the sum of the leaves below its node.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlens.llm.hashing import BYTE_BASE, LOWER, byte_values, range_hashes, scramble
from postlens.llm.scratch import written
from postlens.llm.text_blocks import compress, expand, owners, rows_of, runs
from postlens.operators.ranking import top_k

LONGEST = 5
LEAST_COUNT = 100
FIRST = 2000
#: Occurrences of word prefixes that one group's subtree is built from, on average.
BUDGET = 2_000_000

# Space and tab separate words; these end a piece of text that phrases don't cross.
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = 1
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = 2

_BLOCK_BYTES = 8 << 20
_BLOCKS = "block long, lang string, words array<string>, counts array<long>, n int, codes binary"
_ANSWERS = "block long, part int, ids array<int>, lang string, id long, word string, f long"


def _rows(shape: str, n: int, **columns: pa.Array) -> pa.RecordBatch:
    """``n`` rows with the given columns; the others of ``shape`` are null."""
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    fields = dict(field.split() for field in shape.split(", "))
    filled = [columns[name] if name in columns else pa.nulls(n, kinds[kind]) for name, kind in fields.items()]
    return pa.RecordBatch.from_arrays([c.cast(k) for c, k in zip(filled, (kinds[k] for k in fields.values()), strict=True)], list(fields))


def _pack(columns: np.ndarray) -> bytes:
    """Whole numbers, compressed one byte plane after another."""
    return compress(np.ascontiguousarray(columns).view(np.uint8).reshape(-1, columns.itemsize).T.tobytes(), 1)


def _unpack(data: bytes, n: int, dtype) -> np.ndarray:
    width = np.dtype(dtype).itemsize
    return np.ascontiguousarray(np.frombuffer(expand(data, n * width), np.uint8).reshape(width, -1).T).view(dtype).ravel()


def _word_hashes(words: pa.StringArray) -> np.ndarray:
    """A hash of each word, which only says where it is counted."""
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1].astype(np.int64)
    return range_hashes(byte_values(np.frombuffer(words.buffers()[2] or b"", np.uint8)), ends[:-1], ends[1:], BYTE_BASE)


def _numbered(texts: list[bytes]) -> tuple[pa.StringArray, np.ndarray]:
    """The distinct words of the texts by hash, and all words by their number from 1, with 0 between pieces."""
    data = LOWER[np.frombuffer(b"\n".join(texts), np.uint8)]
    kind = _KIND[data]
    inside = kind == 0
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, stops = edge[::2], edge[1::2]
    ends = np.concatenate([[0], np.cumsum(stops - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(ends), pa.py_buffer(data[inside])).dictionary_encode()
    piece = np.searchsorted(np.flatnonzero(kind == 2), starts)
    new = np.cumsum(np.diff(piece, prepend=piece[:1]) > 0)
    codes = np.zeros(len(starts) + (int(new[-1]) if len(new) else 0), np.int32)
    order = np.argsort(_word_hashes(words.dictionary))
    number = np.empty(len(order), np.int32)
    number[order] = np.arange(1, len(order) + 1)
    codes[np.arange(len(starts)) + new] = number[np.asarray(words.indices)]
    return words.dictionary.take(pa.array(order)), codes


def _word_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    number = TaskContext.get().partitionId() << 32
    for batch in batches:
        by_lang: dict[str, list[bytes]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            by_lang.setdefault(lang, []).append(text.as_py())
        for lang, texts in by_lang.items():
            at = np.cumsum([len(t) for t in texts]) // _BLOCK_BYTES
            for part in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(at)) + 1):
                words, codes = _numbered([texts[i] for i in part])
                if len(words):
                    counts = np.bincount(codes, minlength=len(words) + 1)[1:]
                    ends = pa.array([0, len(words)], pa.int32())
                    columns = [
                        pa.array([number]), pa.array([lang]), pa.ListArray.from_arrays(ends, words), pa.ListArray.from_arrays(ends, pa.array(counts)),
                        pa.array([len(codes)], pa.int32()), pa.array([_pack(codes)], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in _BLOCKS.split(", ")])
                    number += 1


def _number_words(blocks: DataFrame, least: int, parts: int) -> DataFrame:
    """Give every word with ``least`` occurrences or more in its language a number of its own.

    Each block sends its distinct words and their counts to the parts that own them. The
    owner adds up and answers with the numbers, 0 for rarer words (block, part, ids). It also
    returns one row for each frequent word (lang, id, word, f).
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                words, counts = batch.column(2)[i].values, batch.column(3)[i].values
                cuts = list(runs(owners(_word_hashes(words), parts)[0]))
                part = owners(_word_hashes(words.take(pa.array([a for a, _ in cuts]))), parts)[0]
                ends = pa.array([0, *(b for _, b in cuts)], pa.int32())
                same = [pa.array([batch.column(k)[i].as_py()] * len(cuts), batch.column(k).type) for k in (0, 1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), *same, pa.ListArray.from_arrays(ends, words), pa.ListArray.from_arrays(ends, counts)], ["part", "block", "lang", "words", "counts"]
                )

    def answer(table: pa.Table) -> Iterator[pa.RecordBatch]:
        table, last = table.combine_chunks(), 0
        part = table["part"][0].as_py()
        for lang in pc.unique(table["lang"]):
            own = table.filter(pc.equal(table["lang"], lang)).combine_chunks()
            words = pc.list_flatten(own["words"]).combine_chunks().dictionary_encode()
            index = np.asarray(words.indices)
            totals = np.bincount(index, np.asarray(pc.list_flatten(own["counts"])), minlength=len(words.dictionary)).astype(np.int64)
            frequent = totals >= least
            ids = np.where(frequent, (last + np.cumsum(frequent)) * parts + part, 0)
            last += int(frequent.sum())
            if last * parts + part >> 32:
                raise ValueError("more frequent words than 32 bits can number")
            ends = np.r_[0, np.cumsum(np.asarray(pc.list_value_length(own["words"])))].astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids[index].astype(np.uint32).view(np.int32)))
            yield _rows(_ANSWERS, own.num_rows, block=own["block"].combine_chunks(), part=own["part"].combine_chunks(), ids=lists)
            at = np.flatnonzero(frequent)
            word = words.dictionary.take(pa.array(at))
            yield _rows(_ANSWERS, len(at), lang=pa.array([lang.as_py()] * len(at), pa.string()), id=pa.array(ids[at]), word=word, f=pa.array(totals[at]))

    sent = blocks.select("block", "lang", "words", "counts").mapInArrow(send, "part int, block long, lang string, words array<string>, counts array<long>")
    return sent.groupBy("part").applyInArrow(lambda table: pa.Table.from_batches(answer(table)), _ANSWERS)


class Prefixes:
    """Prefixes with too many occurrences, which one more word divides, and their counts.

    A level holds those of one length. Their keys are the place of the shorter prefix in the
    level before, and the last word in the lower 32 bits; so a lookup is exact.
    """

    def __init__(self):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        order = np.argsort(keys)
        self.levels.append((keys[order], counts[order]))

    def follow(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each suffix: the length of its prefix, the counts above that, and its key in a next level."""
        n = suffixes.shape[1]
        length, above, place = np.ones(n, np.int64), np.zeros((LONGEST, n), np.int64), np.zeros(n, np.uint64)
        going = np.ones(n, bool)
        for k, (keys, counts) in enumerate(self.levels):
            key = place << np.uint64(32) | suffixes[k].astype(np.uint64)
            at = np.minimum(np.searchsorted(keys, key), max(len(keys) - 1, 0))
            going &= (keys[at] == key) if len(keys) else False
            length[going] += 1
            above[k][going] = counts[at[going]]
            place[going] = at[going]
        last = suffixes[np.minimum(length - 1, LONGEST - 1), np.arange(n)].astype(np.uint64)
        return length, above, place << np.uint64(32) | last

    def phrases(self) -> Iterator[tuple[list[int], int, list[int]]]:
        """The prefixes of two words or more: words, count, and the counts of the shorter ones."""
        before: list[tuple[list[int], list[int]]] = [([], [])]
        for keys, counts in self.levels:
            here = []
            for key, count in zip(keys.tolist(), counts.tolist(), strict=True):
                words, lefts = before[key >> 32]
                here.append(([*words, key & 0xFFFFFFFF], [*lefts, count]))
                if words:
                    yield here[-1][0], count, lefts
            before = here


def _merged(suffixes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct suffixes, sorted, with the sum of their counts."""
    wide = suffixes.astype(np.uint64)
    order = np.lexsort((wide[4], wide[2] << np.uint64(32) | wide[3], wide[0] << np.uint64(32) | wide[1]))
    suffixes = suffixes[:, order]
    starts = np.flatnonzero(np.r_[True, (suffixes[:, 1:] != suffixes[:, :-1]).any(0)]) if len(order) else order
    return suffixes[:, starts], np.add.reduceat(counts[order], starts) if len(order) else counts


def _suffixes(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of a block, cut off at the longest phrase, at a piece's end and before rare words."""
    known = np.concatenate([[0], row["ids"]]).astype(np.int32).view(np.uint32)
    codes = np.concatenate([known[_unpack(row["codes"], row["n"], np.int32)], np.zeros(LONGEST, np.uint32)])
    at = np.flatnonzero(codes)
    own = np.zeros((LONGEST, len(at)), np.uint32)
    for k in range(LONGEST):
        own[k] = np.where(own[k - 1] > 0, codes[at + k], 0) if k else codes[at]
    return _merged(own, np.ones(len(at), np.int64))


def _count_longer(blocks: DataFrame, prefixes: Prefixes, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """The prefixes one word longer than the last level's that have more than ``budget`` occurrences."""
    shared, depth = blocks.sparkSession.sparkContext.broadcast(prefixes), len(prefixes.levels)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            own, counts = _suffixes(row)
            length, _, key = shared.value.follow(own)
            longer = (length == depth + 1) & (own[depth] > 0)
            keys, which = np.unique(key[longer], return_inverse=True)
            sums = np.bincount(which, counts[longer], minlength=len(keys)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(sums)], ["key", "n"])

    counted = blocks.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))
    # At most one for each ``budget`` words of the corpus.
    rows = counted.where(F.col("n") > budget).toArrow()
    return np.asarray(rows["key"]).astype(np.int64).view(np.uint64), np.asarray(rows["n"]).astype(np.int64)


def _subtree(table: pa.Table, prefixes: Prefixes, least: int) -> pa.Table:
    """All phrases of a group's tree with ``least`` occurrences or more, and the counts of the nodes above each."""
    parts = [_unpack(s.as_py(), n.as_py() * LONGEST, np.uint32).reshape(LONGEST, -1) for s, n in zip(table["suffixes"], table["n"], strict=True)]
    counts = [_unpack(c.as_py(), n.as_py(), np.int64) for c, n in zip(table["counts"], table["n"], strict=True)]
    own, counts = _merged(np.concatenate(parts, 1), np.concatenate(counts))
    length, above, _ = prefixes.follow(own)
    words, totals, lefts = [], [], []
    new = np.zeros(own.shape[1], bool)
    new[0] = True
    for depth in range(1, LONGEST + 1):
        new[1:] |= own[depth - 1, 1:] != own[depth - 1, :-1]
        starts = np.flatnonzero(new)
        leaves = np.add.reduceat(counts, starts)
        # Above the prefix the tree is divided between groups; those counts are known already.
        whole = length[starts] <= depth
        total = np.where(whole, leaves, above[depth - 1][starts])
        if depth > 1:
            found = whole & (own[depth - 1][starts] > 0) & (total >= least)
            words.append(own[:depth, starts[found]].T)
            totals.append(total[found])
            lefts.append(above[: depth - 1, starts[found]].T)
        above[depth - 1] = np.repeat(total, np.diff(np.r_[starts, len(new)]))
    n = sum(map(len, totals))
    lists = lambda arrays: pa.ListArray.from_arrays(
        pa.array(np.r_[0, np.cumsum(np.concatenate([np.full(len(a), a.shape[1]) for a in arrays]))].astype(np.int32)),
        pa.array(np.concatenate([a.ravel() for a in arrays]).astype(np.int64)),
    )
    lang = pa.array([table["lang"][0].as_py()] * n, pa.string())
    return pa.table({"lang": lang, "words": lists(words), "a": pa.array(np.concatenate(totals)), "lefts": lists(lefts)})


def count_phrases(docs: DataFrame, least: int = LEAST_COUNT, budget: int = BUDGET) -> tuple[DataFrame, DataFrame]:
    """Every phrase of 2 to 5 words with ``least`` occurrences or more in its language, and the frequent words.

    Phrases: lang, words (their ids), a (the count), lefts (the counts of the phrase's first
    word, first two words, and so on). Words: lang, id, word, f, and n, the count of all the
    language's words.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")), F.coalesce(F.col("text").cast("binary"), F.lit(b"")))
    blocks = written(texts.mapInArrow(_word_blocks, _BLOCKS), "phrases")
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = written(_number_words(blocks, least, spread), "phrases")
    totals = blocks.groupBy("lang").agg(F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)).alias("n"))
    words = written(numbered.where("id is not null").join(totals, "lang").select("lang", "id", "word", "f", "n"), "phrases")
    # As many numbers as a block has distinct words.
    ids = numbered.where("block is not null").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("part", "ids"))).alias("found"))
    coded = written(blocks.select("block", "lang", "n", "codes").join(ids.select("block", F.flatten("found.ids").alias("ids")), "block"), "phrases")

    # One row for each language.
    sizes = {r.lang: r.n for r in words.groupBy("lang").agg(F.sum("f").alias("n")).collect()}
    budget = max(min(budget, sum(sizes.values()) // spread), 1)
    prefixes = Prefixes()
    # At most one word for each ``budget`` words of the corpus.
    rows = words.where(F.col("f") > budget).select("id", "f").toArrow()
    longer = np.asarray(rows["id"]).astype(np.uint64), np.asarray(rows["f"]).astype(np.int64)
    while len(longer[0]):
        prefixes.add(*longer)
        if len(prefixes.levels) == LONGEST - 1:
            break
        longer = _count_longer(coded, prefixes, budget)
    shared = spark.sparkContext.broadcast(prefixes)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            own, counts = _suffixes(row)
            length, _, _ = shared.value.follow(own)
            mixed = np.zeros(own.shape[1], np.uint64)
            for k in range(LONGEST):
                mixed = np.where(length > k, scramble(mixed * np.uint64(31) + own[k] + np.uint64(1)), mixed)
            group = (mixed % np.uint64(max(-(-sizes.get(row["lang"], 0) // budget), 1))).astype(np.int64)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            for part in np.split(order, cuts):
                if len(part):
                    columns = [[row["lang"]], [int(group[part[0]])], [len(part)], [_pack(own[:, part].ravel())], [_pack(counts[part])]]
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, sent.values(), strict=True)], list(sent))

    sent = {"lang": pa.string(), "group": pa.int64(), "n": pa.int32(), "suffixes": pa.binary(), "counts": pa.binary()}
    suffixes = coded.mapInArrow(send, "lang string, group long, n int, suffixes binary, counts binary")
    shape = "lang string, words array<long>, a long, lefts array<long>"
    below = suffixes.groupBy("lang", "group").applyInArrow(lambda table: _subtree(table, shared.value, least), shape)
    above = spark.createDataFrame([(w[0], w, a, lefts) for w, a, lefts in prefixes.phrases()], "id long, words array<long>, a long, lefts array<long>")
    above = above.join(words, "id").select("lang", "words", "a", "lefts").where(F.col("a") >= least)
    return written(below.unionByName(above), "phrases"), words


def find_collocations(docs: DataFrame, first: int = FIRST, least: int = LEAST_COUNT, budget: int = BUDGET) -> DataFrame:
    """Each language's ``first`` strongest phrases: lang, rank, phrase, a, l, r, n, score.

    A phrase of 2 to 5 words that occurs a times is compared with the chance meeting of its
    two halves, which occur l and r times among the language's n words: the score is
    floor(1000 * a * n / (l * r)), for the cut with the lowest one. Phrases that occur only
    inside one and the same longer phrase are left out. Words are compared without regard to
    the case of A-Z, and phrases don't cross punctuation, line ends or documents.

    A null text counts as empty, a null lang as ``und``. Repeated rows count again. Only lang
    and text are read. Without frequent phrases the result is empty.
    """
    phrases, words = count_phrases(docs, least, budget)
    counts = phrases.select(F.col("words").alias("rest"), F.col("a").alias("r")).union(words.select(F.array("id"), "f"))
    cuts = phrases.select("lang", "words", "a", F.posexplode("lefts").alias("k", "l")).withColumn("k", F.col("k") + 1)
    cuts = cuts.withColumn("rest", F.expr("slice(words, k + 1, size(words))")).join(counts, "rest")
    totals = words.select("lang", "n").distinct()
    wide = lambda name: F.col(name).cast("decimal(17,0)")
    score = F.expr("cast(1000 as decimal(4,0)) * a1 * n1 div (l1 * r1)")
    cuts = cuts.join(totals, "lang").withColumns({f"{c}1": wide(c) for c in "anlr"}).withColumn("score", score)
    cuts = written(cuts.select("lang", "words", "a", "k", "l", "r", "n", "score"), "phrases")

    # A longer phrase occurs as often as one within it only if that one never occurs elsewhere.
    # Then the same holds for every phrase between the two, so one word more is enough to look at.
    within = cuts.where("k = 1 and r = a").select(F.expr("slice(words, 2, size(words))").alias("words"))
    within = within.union(cuts.where("k = size(words) - 1 and l = a").select(F.expr("slice(words, 1, k)")))
    weakest = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    left = weakest.join(within.distinct(), "words", "left_anti").select("lang", "words", "a", "cut.l", "cut.r", "n", "cut.score")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"))
    left = written(left.withColumn("place", F.rank().over(best)).where(F.col("place") <= first), "phrases")
    spelled = left.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("words").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    ranked = top_k(left.join(spelled, "words"), ["lang"], [F.desc("score"), F.desc("a"), F.col("phrase")], first)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
