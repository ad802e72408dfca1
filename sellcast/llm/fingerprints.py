"""Hashes of words, shingles and byte strings, over many texts at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)
_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_WHITE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))
_FOLDED = np.where(np.isin(np.arange(256), list(range(65, 91))), np.arange(256) + 32, np.arange(256))
_WORD_VALUES = np.where(_WHITE, np.uint64(0), _VALUES[_FOLDED])
_powers: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if len(_powers.get(base, ())) < n:
        steps = np.full(max(n, 1 << 20), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def text_slices(batches: Iterator[pa.RecordBatch], size: int = 2 << 20) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their texts (last column, binary, never null) as one byte array and its
    offsets, in slices of about `size` bytes; a longer text is a slice of its own."""
    for batch in batches:
        texts = batch.column(batch.num_columns - 1).cast(pa.large_binary())
        lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]) if len(texts) else np.zeros(0, int)
        first, total = 0, 0
        for i, n in enumerate([*lengths.tolist(), None]):
            if n is None or total and total + n > size:
                if i > first:
                    part = texts.slice(first, i - first)
                    ends = np.frombuffer(part.buffers()[1], np.int64)[part.offset:part.offset + len(part) + 1]
                    data = np.frombuffer(part.buffers()[2], np.uint8)[ends[0]:ends[-1]] if part.buffers()[2] is not None else np.zeros(0, np.uint8)
                    yield batch.slice(first, i - first), data, ends - ends[0]
                first, total = i, 0
            total += n or 0


def string_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which string_hashes takes the hash of any part of data."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_VALUES[data] * powers(_BASE, len(data)), out=sums[1:])
    return sums


def string_hashes(sums: np.ndarray, starts: np.ndarray | slice, stops: np.ndarray | slice) -> np.ndarray:
    return mixed((sums[stops] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int = 4) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of `width` words, A-Z in lower case.

    A text of fewer words has one, of all of them; a text without words has none.
    """
    word = ~_WHITE[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    inner = offsets[:-1][offsets[:-1] < len(data)]
    first[inner] = word[inner]
    starts = np.flatnonzero(first)
    if not len(starts):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    values = np.add.reduceat(_WORD_VALUES[data] * powers(_BASE, len(data)), starts)
    words = mixed(values * powers(_INVERSE, len(data))[starts])
    places = np.random.default_rng(8).integers(1, 1 << 63, width, dtype=np.uint64) | np.uint64(1)
    full = max(0, len(words) - width + 1)
    runs = mixed(sum(words[k:full + k] * places[k] for k in range(width)))
    bounds, out = np.searchsorted(starts, offsets), []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            out.append(np.unique(runs[a:b - width + 1]))
        else:
            out.append(mixed((words[a:b] * places[:b - a]).sum(keepdims=True) + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return out
