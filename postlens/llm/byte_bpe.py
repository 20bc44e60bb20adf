"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has exactly one BPE encoding, so it has exactly one
last token. Two tokens can stand side by side in an encoding only if no merge across
their border would have come before the merges that made them. The last token of a
prefix is therefore the one vocabulary entry that ends there and fits behind the last
token of the prefix before it. Walking back from the end gives the encoding. Appending
bytes only adds entries, and an edit changes entries only until they agree with the
old ones again.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Texts are cut by this pattern first; each piece is encoded by itself.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

#: White space in front of a space.
SPACED = [chr(c) + " " for c in (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

#: Strings whose tokens a worker remembers, the longest of them in characters, and the pairs of tokens it remembers.
REMEMBERED = 500_000
REMEMBERED_LENGTH = 48
KNOWN_PAIRS = 300_000

_ROWS = 256


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes to rank, from a file with a base64 token and its rank on each line.

    The default is the multilingual vocabulary in the folder named by TOKENIZER_DIR.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class Vocabulary:
    """The tokens, and which of them can be neighbours."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks))
        self._edges: dict[tuple[int, bool], list[tuple[bytes, float, float]]] = {}
        self.known: dict[int, bool] = {}

    def _halves(self, token: bytes) -> tuple[bytes, bytes]:
        """The two tokens whose merge makes ``token``."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            merged = [self.ranks.get(a + b, 1 << 40) for a, b in zip(parts, parts[1:], strict=False)]
            i = merged.index(min(merged))
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts[0], parts[1]

    def _edge(self, token: int, right: bool) -> list[tuple[bytes, float, float]]:
        """What stood at one end of ``token`` over time: the bytes, since when and until when."""
        known = self._edges.get((token, right))
        if known is None:
            known, part, until = [], self.tokens[token], float("inf")
            while True:
                born = self.ranks[part] if len(part) > 1 else -1
                known.append((part, born, until))
                if len(part) == 1:
                    break
                until, part = born, self._halves(part)[right]
            self._edges[token, right] = known
        return known

    def fits(self, left: int, right: int) -> bool:
        """Whether the BPE encoding of the two tokens' bytes is these two tokens."""
        known = self.known.get(left << 32 | right)
        if known is None:
            if len(self.known) >= KNOWN_PAIRS:
                self.known.clear()
            known = self.known[left << 32 | right] = not self._merges(left, right)
        return known

    def _merges(self, left: int, right: int) -> bool:
        """Whether a merge across the border comes before those that make the two tokens."""
        for a, a_born, a_until in self._edge(left, True):
            for b, b_born, b_until in self._edge(right, False):
                merge = self.ranks.get(a + b)
                # Of two equal merges the left one comes first.
                if merge is not None and merge < a_until and merge <= b_until and a_born < b_until and b_born < a_until:
                    return True
        return False


class Encoding:
    """A byte string with the last token of each of its prefixes."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary = vocabulary
        self.data = b""
        self.last: list[int] = []
        self.append(data)

    def _grow(self, stop: int) -> None:
        """Find the last tokens of the prefixes up to ``stop`` bytes. Short tokens are the most frequent."""
        data, last, rank, longest = self.data, self.last, self.vocabulary.ranks.get, self.vocabulary.longest
        known, fits = self.vocabulary.known.get, self.vocabulary.fits
        for end in range(len(last) + 1, stop + 1):
            for start in range(end - 1, max(-1, end - 1 - longest), -1):
                token = rank(data[start:end])
                if token is not None:
                    if not start:
                        break
                    before = last[start - 1]
                    fit = known(before << 32 | token)
                    if fit or fit is None and fits(before, token):
                        break
            else:
                raise ValueError("the vocabulary lacks a single byte")
            last.append(token)

    def append(self, more: bytes) -> None:
        self.data += more
        self._grow(len(self.data))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put ``new`` in the place of ``data[start:stop]``."""
        behind, grown = self.last[stop:], start + len(new)
        self.data = self.data[:start] + new + self.data[stop:]
        del self.last[start:]
        same = 0
        for end in range(start + 1, len(self.data) + 1):
            if same == self.vocabulary.longest:  # all that later entries depend on is as before
                self.last += behind[end - 1 - grown :]
                return
            self._grow(end)
            same = same + 1 if end > grown and self.last[-1] == behind[end - 1 - grown] else 0

    def tokens(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[out[-1]])
        return out[::-1]


class _Pieces(dict):
    """Strings to their token ids as little-endian unsigned 32-bit integers; the first that come are remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.cut = regex.compile(PATTERN).findall

    def __missing__(self, text: str) -> bytes:
        pieces = self.cut(text)
        if len(pieces) == 1:
            tokens = Encoding(self.vocabulary, text.encode()).tokens()
            ids = struct.pack(f"<{len(tokens)}I", *tokens)
        else:
            ids = b"".join(map(self.__getitem__, pieces))
        if len(self) < REMEMBERED and len(text) <= REMEMBERED_LENGTH:
            self[text] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text.

        A space with another character than white space before it starts a new piece, so
        that texts are cut at their spaces first and most words are found ready.
        """
        if any(pair in text for pair in SPACED):
            return b"".join(map(self.__getitem__, self.cut(text)))
        first, *words = text.split(" ")
        return b"".join([self[first], *[self[" " + word] for word in words]])


class _Shared:
    """What tasks share. A worker keeps what it has learnt for as long as its tasks use this vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.pieces: _Pieces | None = None

    def ready(self) -> _Pieces:
        if self.pieces is None:
            self.pieces = _Pieces(Vocabulary(self.ranks))
        return self.pieces


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows a few hundred at a time, so that a worker never holds the results of a whole batch."""
    for batch in batches:
        for first in range(0, batch.num_rows, _ROWS):
            yield batch.slice(first, _ROWS)


def encode_texts(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Token ids of every whole text of ``docs``: doc_id, n_tokens, ids.

    ``ids`` is what a packed token file holds: little-endian unsigned 32-bit integers.
    A null or empty text has none. There are no special tokens. Every row is encoded,
    also those that share a doc_id or have none; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_Shared(ranks))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = shared.value.ready()
        for batch in _slices(batches):
            ids = [pieces.encode(text.as_py() or "") for text in batch.column(1)]
            counts = pa.array([len(x) // 4 for x in ids], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with ``decoded``, the bytes that the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token = shared.value.__getitem__
        for batch in _slices(batches):
            texts = [b"".join(map(token, np.frombuffer(x.as_py(), "<u4").tolist())) for x in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, "decoded"])

    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(decode, "doc_id long, n_tokens long, ids binary, decoded binary")
