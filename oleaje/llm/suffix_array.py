"""A suffix array by induced sorting, in numpy, exact to a given depth.

Suffixes are classed as smaller or larger than the one after them. Only the
leftmost smaller suffixes are sorted directly, by recursion over ties, eight bytes at
a time; the order of all others is induced from them in two linear sweeps over
the buckets of first bytes.
"""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every place as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).tobytes()
    return np.ndarray((len(text),), ">u8", padded, strides=(1,))


def _sorted_by_depth(words: np.ndarray, places: np.ndarray, depth: int, at: int = 0) -> np.ndarray:
    """Sort suffixes by the bytes from ``at`` to ``depth``: by the next eight, then ties among themselves."""
    n = len(words)
    key = np.where(places + at < n, words[np.minimum(places + at, n - 1)], 0).astype(np.uint64)
    order = np.argsort(key, kind="stable")
    places, key = places[order], key[order]
    if at + 8 >= depth:
        return places
    same = np.r_[False, key[1:] == key[:-1]]
    tied = same | np.r_[same[1:], False]
    if tied.any():
        group = np.cumsum(~same)[tied]
        inner = places[tied]
        again = _sorted_by_depth(words, inner, depth, at + 8)
        # Sorted ties return to their own groups, which keep their places.
        owner = np.empty(n, np.int64)
        owner[inner] = group
        places[tied] = again[np.argsort(owner[again], kind="stable")]
    return places


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """The start of every suffix of ``text`` (bytes), in the order of at least their first ``depth`` bytes."""
    n = len(text)
    if n < 2:
        return np.arange(n)
    change = np.where(np.r_[text[1:] != text[:-1], True], np.arange(n), n)
    last = np.minimum.accumulate(change[::-1])[::-1]  # where each run of equal bytes ends
    smaller = np.r_[text, 0].astype(np.int16)[last + 1] > text
    smaller[last == n - 1] = False
    leftmost = np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1
    leftmost = _sorted_by_depth(_words(text), leftmost, depth)

    out = np.full(n, -1, np.int64)
    sizes = np.bincount(text, minlength=256)
    ends = np.cumsum(sizes)
    heads, starts = ends - sizes, ends - sizes
    seeds = np.searchsorted(text[leftmost], np.arange(257))

    def put(found: np.ndarray, step: int, edge: np.ndarray) -> None:
        """Append suffixes to their buckets in the given order, upwards or downwards."""
        letter = text[found]
        order = np.argsort(letter, kind="stable")
        found, letter = found[order], letter[order]
        n_each = np.bincount(letter, minlength=256)
        rank = np.arange(len(found)) - np.repeat(np.cumsum(n_each) - n_each, n_each)
        out[edge[letter] + step * rank - (step < 0)] = found
        edge += step * n_each

    put(np.array([n - 1]), 1, heads)
    for c in np.flatnonzero(sizes):
        done = starts[c]
        while done < heads[c]:
            before = out[done:heads[c]] - 1
            done = heads[c]
            before = before[before >= 0]
            put(before[~smaller[before]], 1, heads)
        put(leftmost[seeds[c]:seeds[c + 1]] - 1, 1, heads)
    tails = ends.copy()
    for c in np.flatnonzero(sizes)[::-1]:
        done = ends[c]
        while done > tails[c]:
            before = out[tails[c]:done][::-1] - 1
            done = tails[c]
            before = before[before >= 0]
            put(before[smaller[before]], -1, tails)
        before = out[starts[c]:heads[c]][::-1] - 1
        before = before[before >= 0]
        put(before[smaller[before]], -1, tails)
    return out


def common_prefixes(text: np.ndarray, order: np.ndarray, depth: int) -> np.ndarray:
    """For each place in the text, whether its suffix shares ``depth`` bytes with the one before it in ``order``.

    Compared in text order (permuted), eight bytes at a time; only pairs that still agree go on.
    """
    words, n = _words(text), len(text)
    before = np.full(n, -1, np.int64)
    before[order[1:]] = order[:-1]
    left = np.flatnonzero((before >= 0) & (np.arange(n) + depth <= n) & (before + depth <= n))
    for at in [*range(0, depth - 7, 8), depth - 8]:
        left = left[words[left + at] == words[before[left] + at]]
    shared = np.zeros(n, bool)
    shared[left] = True
    return shared
