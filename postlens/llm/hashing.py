"""Vectorized hashes of bytes, words and word windows in a block of texts.

Hashes are polynomial (Rabin-Karp) over the integers modulo 2**64: a running
sum of ``value * base**position`` gives the hash of any range as a difference
of two entries, moved back to position zero by the inverse power. Every hash
is scrambled at the end so that its high bits can deal keys to partitions.
"""

from __future__ import annotations

import numpy as np

BYTE_BASE = 0xD6E8FEB86659FD93
WORD_BASE = 0x9FB21C651E98DF25
_WORD = 1 << 64

# Space and the control characters from tab to carriage return separate words.
SEPARATOR = np.zeros(256, bool)
SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True

# A-Z folded to a-z; every other byte stays.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20

_BYTE_VALUES = np.random.default_rng(20240229).integers(1, _WORD - 1, 256, dtype=np.uint64)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit of ``x`` over all 64 bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def _powers_of(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """base**0 .. base**n and their inverses modulo 2**64, kept for the next block."""
    have = _powers.get(base)
    if have is None or len(have[0]) <= n:
        size = max(n + 1, 1 << 16)
        up, down = np.full(size, base, np.uint64), np.full(size, pow(base, -1, _WORD), np.uint64)
        up[0] = down[0] = 1
        have = _powers[base] = np.multiply.accumulate(up), np.multiply.accumulate(down)
    return have


def range_hashes(values: np.ndarray, starts: np.ndarray, stops: np.ndarray, base: int) -> np.ndarray:
    """The hash of ``values[start:stop]`` for every pair of starts and stops."""
    up, down = _powers_of(base, len(values))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return scramble((sums[stops] - sums[starts]) * down[starts])


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]


def find_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and document number of every word; no word crosses documents.

    ``ends`` holds the offsets of the documents in ``data``, from 0 to its length.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, none
    inside = ~SEPARATOR[data]
    first, last = np.zeros(len(data), bool), np.zeros(len(data), bool)
    full = ends[1:] > ends[:-1]
    first[ends[:-1][full]] = True
    last[ends[1:][full] - 1] = True
    first[1:] |= ~inside[:-1]
    last[:-1] |= ~inside[1:]
    starts = np.flatnonzero(inside & first)
    stops = np.flatnonzero(inside & last) + 1
    return starts, stops, np.searchsorted(ends, starts, side="right") - 1


def window_hashes(words: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one document."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    starts = np.flatnonzero(docs[:n] == docs[size - 1 :])
    return starts, range_hashes(words, starts, starts + size, WORD_BASE)
