"""Suffix order by the difference-cover method, vectorised."""

from __future__ import annotations

import numpy as np


def _named(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Ranks from 1 of the triples (a, b, c) of numbers under 2 ** 31."""
    bits = int(max(a.max(initial=0), b.max(initial=0), c.max(initial=0))).bit_length()
    if 3 * bits > 63:
        a, b, bits = np.unique(a << bits | b, return_inverse=True)[1], c, 31
        return np.unique(a << bits | b, return_inverse=True)[1] + 1
    keys = (a << bits | b) << bits | c
    order = np.argsort(keys)
    keys = keys[order]
    names = np.empty(len(keys), np.int64)
    names[order] = np.cumsum(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return names


def suffix_ranks(text: np.ndarray, depth: int = 5) -> np.ndarray:
    """Rank of every suffix of a text of positive numbers.

    Triples at places that three doesn't divide are sorted and named; the names in
    turn make a text whose suffixes are ranked the same way; the remaining suffixes
    are sorted by their first number and the rank after it and merged in.  Suffixes
    that agree in their first 3 ** depth places may come in any order.
    """
    n = len(text)
    if n < 3:
        return np.argsort(np.array(sorted(range(n), key=lambda i: text[i:].tolist()), int))
    s = np.concatenate([text, np.zeros(5, np.int64)]).astype(np.int64)
    ones, twos = np.arange(1, n + 1, 3), np.arange(2, n + 1, 3)
    sample = np.concatenate([ones, twos])
    names = _named(s[sample], s[sample + 1], s[sample + 2])
    if depth > 1 and names.max() < len(names):
        names = suffix_ranks(np.concatenate([names[:len(ones)], [0], names[len(ones):]]) + 1, depth - 1)
        names = np.delete(names, len(ones)) + 1
    rank = np.zeros(n + 5, np.int64)
    rank[sample] = names
    rest = np.arange(0, n, 3)
    key = s[rest] << 32 | rank[rest + 1]
    rest = rest[np.argsort(key, kind="stable")]
    sample = sample[np.argsort(names, kind="stable")]
    sample = sample[sample < n]
    ones, twos = sample[sample % 3 == 1], sample[sample % 3 == 2]
    # A sampled suffix is compared with the others through ranks one or two places on.
    before = np.searchsorted(np.sort(s[ones] << 32 | rank[ones + 1]), s[rest] << 32 | rank[rest + 1])
    pairs = np.unique(np.concatenate([s[twos] << 32 | s[twos + 1], s[rest] << 32 | s[rest + 1]]), return_inverse=True)[1]
    before += np.searchsorted(np.sort(pairs[:len(twos)] << 32 | rank[twos + 2]), pairs[len(twos):] << 32 | rank[rest + 2])
    # Ties at the depth limit may be broken differently one place on; the order is kept whole.
    places = np.maximum.accumulate(before) + np.arange(len(rest))
    out = np.empty(n, np.int64)
    out[rest] = places
    free = np.ones(n, bool)
    free[places] = False
    out[sample] = np.flatnonzero(free)
    return out
