"""Suffix arrays by induced sorting, in whole-array steps.

A suffix is of type S if it is smaller than the next one, else L. The leftmost S
suffixes of each run (LMS) are sorted first: their substrings by induction, then the
string of the substrings' names by doubling. From their order that of all others
follows in two passes over the buckets of first symbols. Each bucket is handled at
once: its suffixes place their predecessors, those in the same bucket in further turns.
"""

from __future__ import annotations

import numpy as np

from postlens.llm.hashing import BYTE_BASE, range_hashes


def _types(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is of type S; the last is."""
    at = np.where(text[:-1] != text[1:], np.arange(len(text) - 1), len(text) - 1)
    change = np.minimum.accumulate(at[::-1])[::-1]
    small = np.ones(len(text), bool)
    small[:-1] = text[change] < text[np.minimum(change + 1, len(text) - 1)]
    return small


def _induce(text: np.ndarray, small: np.ndarray, lms: np.ndarray) -> np.ndarray:
    """All suffixes in order, given the LMS suffixes in order."""
    sizes = np.bincount(text)
    ends = np.cumsum(sizes)
    order = np.full(len(text), -1, np.int64)
    head, tail = ends - sizes, ends.copy()
    symbols = np.flatnonzero(sizes)
    lms = lms[np.argsort(text[lms], kind="stable")]
    lms_at = np.searchsorted(text[lms], np.arange(len(sizes) + 1))

    def place(batch: np.ndarray, of_type: bool) -> None:
        before = batch[batch > 0] - 1
        before = before[small[before] == of_type]
        if not len(before):
            return
        symbol = text[before]
        by = np.argsort(symbol, kind="stable")
        before, symbol = before[by], symbol[by].astype(np.int64)
        counts = np.bincount(symbol, minlength=len(sizes))
        turn = np.arange(len(before)) - (np.cumsum(counts) - counts)[symbol]
        if of_type:
            order[tail[symbol] - 1 - turn] = before
            np.subtract(tail, counts, out=tail)
        else:
            order[head[symbol] + turn] = before
            np.add(head, counts, out=head)

    for c in symbols:
        done = ends[c] - sizes[c]
        while done < head[c]:
            batch, done = order[done : head[c]], head[c]
            place(batch, False)
        place(lms[lms_at[c] : lms_at[c + 1]], False)
    for c in symbols[::-1]:
        done = ends[c]
        while done > tail[c]:
            batch, done = order[tail[c] : done][::-1], tail[c]
            place(batch, True)
        place(order[ends[c] - sizes[c] : head[c]][::-1], True)
    order[0] = len(text) - 1  # before the terminal nothing is induced
    return order


def _order_names(names: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``names`` in order of their first ``depth`` names at least."""
    step = 1
    order = np.argsort(names, kind="stable")
    while step < depth:
        following = np.zeros(len(names), np.int64)
        following[:-step] = names[step:] + 1
        pairs = names * (len(names) + 2) + following
        order = np.argsort(pairs, kind="stable")
        ranked = pairs[order]
        fresh = np.concatenate([[0], np.cumsum(ranked[1:] != ranked[:-1])])
        names = np.empty(len(names), np.int64)
        names[order] = fresh
        if fresh[-1] == len(names) - 1:
            break
        step *= 2
    return order


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of the suffixes of ``text`` (bytes) in order of their first ``depth`` symbols."""
    # Dense symbols, and a terminal that is smaller than all of them and occurs once.
    used = np.bincount(text, minlength=256) > 0
    dense = np.cumsum(used).astype(np.uint8 if used.sum() < 256 else np.uint16)
    text = np.append(dense[text], dense.dtype.type(0))
    small = _types(text)
    lms = np.flatnonzero(small[1:] & ~small[:-1]) + 1
    if len(lms) > 1:
        order = _induce(text, small, lms)
        is_lms = np.zeros(len(text), bool)
        is_lms[lms] = True
        found = order[is_lms[order]]
        stops = np.empty(len(text), np.int64)
        stops[lms] = np.append(lms[1:] + 1, len(text))
        part = range_hashes(text.astype(np.uint64) + np.uint64(1), found, stops[found], BYTE_BASE)
        names = np.empty(len(text), np.int64)
        names[found] = np.concatenate([[0], np.cumsum(part[1:] != part[:-1])])
        # An LMS substring goes on for two symbols at least before the next one starts.
        lms = lms[_order_names(names[lms], -(-depth // 2) + 1)]
    return _induce(text, small, lms)[1:]
