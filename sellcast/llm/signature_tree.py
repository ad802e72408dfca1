"""Similar sets found with a tree of signatures.

A set's signature is a bitmap of its hashed tokens.  A node above holds the bits of all
sets below it and the range of their sizes, which bound the overlap that any set below
it can have with one below another node.  Two trees are descended together; pairs of
nodes that can't hold similar sets, or whose sets are all connected already, are left.
"""

from __future__ import annotations

import numpy as np

_BITS, _FAN = 2048, 8


class Forest:
    """Smallest member of each group of connected sets."""

    def __init__(self, n: int):
        self.up = np.arange(n)

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return int(i)

    def join(self, i: int, j: int) -> None:
        a, b = self.find(i), self.find(j)
        self.up[max(a, b)] = min(a, b)

    def labels(self) -> np.ndarray:
        while (self.up != (up := self.up[self.up])).any():
            self.up = up
        return self.up


def _levels(tokens: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Per level, from the sets up: bits, least and greatest size, tokens beyond the bits."""
    flags = np.zeros((len(sizes), _BITS), bool)
    flags[np.repeat(np.arange(len(sizes)), sizes), (tokens * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(53)).astype(int)] = True
    bits = np.packbits(flags, axis=1).view(np.uint64)
    levels = [(bits, sizes, sizes, sizes - flags.sum(axis=1))]
    while len(levels[-1][0]) > 1:
        bits, low, high, spare = levels[-1]
        at = np.arange(0, len(bits), _FAN)
        levels.append((np.bitwise_or.reduceat(bits, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at), np.maximum.reduceat(spare, at)))
    return levels


def connect(tokens: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first one it is connected with by similarities of `percent` or more.

    tokens holds the sets one after the other, from `starts`; no set is empty.
    """
    n = len(starts)
    if n == 1:
        return np.zeros(1, int)
    sizes = np.diff(np.append(starts, len(tokens)))
    forest, places = Forest(n), np.unique(tokens, return_inverse=True)[1]
    seen = np.zeros(places.max() + 1, bool)
    common = np.add.reduceat(np.bincount(places)[places], starts) / sizes

    def similar(i: int, others: np.ndarray) -> np.ndarray:
        """Those of `others` that are similar to set i, by counting all tokens."""
        own = places[starts[i]:starts[i] + sizes[i]]
        seen[own] = True
        lengths = sizes[others]
        begin = np.cumsum(lengths) - lengths
        shared = np.add.reduceat(seen[places[np.repeat(starts[others] - begin, lengths) + np.arange(lengths.sum())]].astype(int), begin)
        seen[own] = False
        return others[100 * shared >= percent * (sizes[i] + lengths - shared)]

    # The set closest to the rest connects most near copies of a text at once.
    first = int(common.argmax())
    for other in similar(first, np.arange(n)).tolist():
        forest.join(first, other)
    if n <= 3 and len(set(forest.labels().tolist())) == 1:
        return forest.labels()
    order = np.lexsort((sizes, forest.labels()))
    lengths = sizes[order]
    ordered = tokens[np.repeat(starts[order] - np.cumsum(lengths) + lengths, lengths) + np.arange(len(tokens))]
    levels = _levels(ordered, starts, lengths)
    stack = [(len(levels) - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        if len(a) > 4096:
            stack += [(level, a[4096:], b[4096:])]
            a, b = a[:4096], b[:4096]
        bits, low, high, spare = levels[level]
        most = np.minimum(np.minimum(high[a], high[b]), np.bitwise_count(bits[a] & bits[b]).sum(axis=1, dtype=int) + np.minimum(spare[a], spare[b]))
        labels, width = forest.labels()[order], _FAN ** level
        at = np.arange(0, n, width)
        least, greatest = np.minimum.reduceat(labels, at), np.maximum.reduceat(labels, at)
        apart = (least[a] != greatest[a]) | (least[b] != greatest[b]) | (least[a] != least[b])
        keep = apart & ((100 + percent) * most >= percent * (low[a] + low[b])) & (100 * high[a] >= percent * low[b]) & (100 * high[b] >= percent * low[a])
        a, b = a[keep], b[keep]
        if level:
            below = len(levels[level - 1][0])
            a = (a[:, None, None] * _FAN + np.arange(_FAN)[:, None] + np.zeros(_FAN, int)).ravel()
            b = (b[:, None, None] * _FAN + np.arange(_FAN) + np.zeros((_FAN, 1), int)).ravel()
            inner = (a < below) & (b < below) & (a <= b)
            if inner.any():
                stack.append((level - 1, a[inner], b[inner]))
            continue
        for i in np.unique(a).tolist():
            others = order[b[(a == i) & (b != i)]]
            others = others[[forest.find(x) != forest.find(order[i]) for x in others.tolist()]] if len(others) else others
            if len(others):
                for other in similar(int(order[i]), others).tolist():
                    forest.join(int(order[i]), other)
    return forest.labels()
