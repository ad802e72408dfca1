"""Wavelet matrix: a sequence of numbers as bit-planes that can be searched in place."""

from __future__ import annotations

import numpy as np

#: Bits between two entries of the rank directory.
_BLOCK = 512


class WaveletMatrix:
    """A sequence as one bit-plane per binary digit, the highest first.

    Each plane holds its digit of all numbers; for the next plane, numbers with a 0 go
    before those with a 1, in unchanged order.  `ranks` counts the ones before every block
    of 512 bits, so that a step to the next plane costs a few machine words.
    """

    def __init__(self, size: int, zeros: list[int], planes: bytes, ranks: bytes):
        self.size, self.zeros = size, zeros
        self.planes = np.frombuffer(planes, "<u8").reshape(len(zeros), -1)
        self.ranks = np.frombuffer(ranks, "<u4").reshape(len(zeros), -1)

    @classmethod
    def of(cls, numbers: np.ndarray) -> WaveletMatrix:
        size, zeros, planes, ranks = len(numbers), [], [], []
        room = (size // _BLOCK + 1) * _BLOCK
        digits = max(int(numbers.max(initial=0)).bit_length(), 1)
        numbers = numbers.astype(np.uint16 if digits <= 16 else np.uint32)
        for digit in reversed(range(digits)):
            ones = numbers & numbers.dtype.type(1 << digit) != 0
            plane = np.packbits(np.pad(ones, (0, room - size)), bitorder="little")
            blocks = np.bitwise_count(plane.view("<u8")).reshape(-1, _BLOCK // 64).sum(axis=1, dtype=np.uint32)
            planes.append(plane.tobytes())
            ranks.append((np.cumsum(blocks, dtype=np.uint32) - blocks).astype("<u4").tobytes())
            left = np.compress(~ones, numbers)
            zeros.append(len(left))
            numbers = np.concatenate([left, np.compress(ones, numbers)])
        return cls(size, zeros, b"".join(planes), b"".join(ranks))

    def _ones(self, level: int, at: np.ndarray) -> np.ndarray:
        """Set bits of a plane before each place."""
        total = self.ranks[level][at // _BLOCK].astype(np.int64)
        for word in range(_BLOCK // 64):
            index = at // _BLOCK * (_BLOCK // 64) + word
            bits = np.clip(at - index * 64, 0, 64).astype(np.uint64)
            mask = np.where(bits == 64, ~np.uint64(0), (np.uint64(1) << bits % np.uint64(64)) - np.uint64(1))
            total += np.bitwise_count(self.planes[level][index] & mask)
        return total

    def _select(self, level: int, one: int, rank: np.ndarray) -> np.ndarray:
        """Place of the bit of this kind that has `rank` such bits before it."""
        low, high = np.zeros_like(rank), np.full_like(rank, self.size)
        while (low < high).any():
            middle = (low + high) // 2
            ones = self._ones(level, middle + 1)
            enough = (ones if one else middle + 1 - ones) > rank
            low, high = np.where(enough | (low == high), low, middle + 1), np.where(enough, middle, high)
        return low

    def at(self, places: np.ndarray) -> np.ndarray:
        """The numbers at these places."""
        places, found = np.asarray(places, np.int64), np.zeros(len(places), np.int64)
        for level, zeros in enumerate(self.zeros):
            bit = (self.planes[level][places // 64] >> (places % 64).astype(np.uint64) & np.uint64(1)).astype(np.int64)
            ones = self._ones(level, places)
            places = np.where(bit == 1, zeros + ones, places - ones)
            found = found << 1 | bit
        return found

    def _range(self, number: int, start: int, stop: int) -> np.ndarray:
        """Where the number's occurrences in [start, stop) lie after the last plane."""
        ends = np.array([start, stop], np.int64)
        if not 0 <= number < 1 << len(self.zeros):
            return ends[:1].repeat(2)
        for level, zeros in enumerate(self.zeros):
            ones = self._ones(level, ends)
            ends = zeros + ones if number >> (len(self.zeros) - 1 - level) & 1 else ends - ones
        return ends

    def count(self, number: int, start: int = 0, stop: int | None = None) -> int:
        """Occurrences of the number in [start, stop)."""
        first, last = self._range(number, start, self.size if stop is None else stop)
        return int(last - first)

    def places(self, number: int) -> np.ndarray:
        """All places of the number, ascending."""
        first, last = self._range(number, 0, self.size)
        places = np.arange(first, last)
        for level in reversed(range(len(self.zeros)) if len(places) else ()):
            one = number >> (len(self.zeros) - 1 - level) & 1
            places = self._select(level, one, places - self.zeros[level] if one else places)
        return places

    def numbers(self) -> np.ndarray:
        """The whole sequence, put together from the last plane up."""
        digits = len(self.zeros)
        found = np.zeros(self.size, np.uint16 if digits <= 16 else np.uint32)
        for level, zeros in reversed([*enumerate(self.zeros)]):
            ones = np.unpackbits(self.planes[level].view(np.uint8), count=self.size, bitorder="little").view(bool)
            found[zeros:] |= found.dtype.type(1 << (digits - 1 - level))
            above = np.empty_like(found)
            above[~ones], above[ones] = found[:zeros], found[zeros:]
            found = above
        return found.astype(np.uint32)
