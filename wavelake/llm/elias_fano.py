"""Sorted integers in little space, searched many at a time, and arrays mapped from disk."""

from __future__ import annotations

import tempfile

import numpy as np

U = np.uint64


class EliasFano:
    """A sorted sequence: low bits packed side by side, high parts counted in unary in a bit map.

    Takes about two bits per number more than the low bits alone. ``arrays``
    hold all of it and may be replaced by memory-mapped copies.
    """

    def __init__(self, values: np.ndarray, bits: int) -> None:
        n = len(values)
        self.size, self.low_bits = n, max(bits - max(n, 1).bit_length(), 0)
        at = np.arange(n, dtype=np.int64) * self.low_bits
        low = np.zeros(n * self.low_bits // 64 + 2, U)
        rest = values & self._mask
        np.bitwise_or.at(low, at >> 6, rest << (at & 63).astype(U))
        np.bitwise_or.at(low, (at >> 6) + 1, (rest >> U(1)) >> (63 - (at & 63)).astype(U))
        high = (values >> U(self.low_bits)).astype(np.int64) if self.low_bits < 64 else np.zeros(n, np.int64)
        marks = np.zeros((n + (1 << bits - self.low_bits) + 64) // 64 * 64, np.uint8)
        marks[high + np.arange(n)] = 1
        upper = np.packbits(marks, bitorder="little").view(U)
        before = np.concatenate([[0], np.cumsum(np.bitwise_count(upper), dtype=np.int64)])[:-1]
        self.arrays = [low, upper, before]

    @property
    def _mask(self) -> np.uint64:
        return U((1 << self.low_bits) - 1)

    def _low(self, index: np.ndarray) -> np.ndarray:
        low, at = self.arrays[0], index * self.low_bits
        shift = (at & 63).astype(U)
        return (low[at >> 6] >> shift | low[(at >> 6) + 1] << U(1) << (U(63) - shift)) & self._mask

    def _select(self, rank: np.ndarray, ones: bool) -> np.ndarray:
        """Places of the bits with the given ranks among the ones or the zeros of the bit map."""
        _, upper, before = self.arrays
        if not ones:
            before = np.arange(len(upper)) * 64 - before
        at = np.searchsorted(before, rank, side="right") - 1
        word, rank, place = upper[at] if ones else ~upper[at], rank - before[at], np.zeros(len(rank), U)
        for width in (32, 16, 8, 4, 2, 1):
            below = np.bitwise_count(word >> place & U((1 << width) - 1))
            further = rank >= below
            rank, place = rank - below * further, place + U(width) * further
        return at * 64 + place.astype(np.int64)

    def get(self, index: np.ndarray) -> np.ndarray:
        """The numbers at the given places."""
        high = (self._select(index, True) - index).astype(U)
        return high << U(self.low_bits) | self._low(index)

    def find(self, values: np.ndarray) -> np.ndarray:
        """The place of each value, or -1: its high part gives a range, searched by the low bits."""
        if not self.size:
            return np.full(len(values), -1)
        high, rest = (values >> U(self.low_bits)).astype(np.int64), values & self._mask
        last = self._select(high, False) - high
        first = np.where(high > 0, self._select(np.maximum(high - 1, 0), False) - high + 1, 0)
        end, active = last.copy(), np.flatnonzero(first < last)
        while len(active):
            middle = (first[active] + last[active]) // 2
            smaller = self._low(middle) < rest[active]
            first[active] = np.where(smaller, middle + 1, first[active])
            last[active] = np.where(smaller, last[active], middle)
            active = active[first[active] < last[active]]
        found = first < end
        found[found] = self._low(first[found]) == rest[found]
        return np.where(found, first, -1)


def mapped(arrays: list[np.ndarray]) -> list[np.ndarray]:
    """The arrays as read-only views of a temporary file of this task, which vanishes with them."""
    with tempfile.TemporaryFile() as file:
        offsets = []
        for array in arrays:
            offsets.append(file.tell())
            file.write(array.tobytes() or b"\0" * 8)
            file.write(b"\0" * (-file.tell() % 8))
        file.flush()
        return [np.memmap(file, array.dtype, "r", offset, array.shape) if array.size else array
                for array, offset in zip(arrays, offsets)]
