"""Words of many texts at once, as arrays of byte positions and 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
"""Text turned into arrays at once; these take many times its size."""
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.empty(max(n, 1), np.uint64)
    out[0] = 1
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done:done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


class Hasher:
    """Hashes byte ranges of one buffer; equal bytes hash alike in any buffer."""

    def __init__(self) -> None:
        self._up = self._down = np.empty(0, np.uint64)
        rng = np.random.default_rng(20)
        self._code = rng.integers(1, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)

    def ranges(self, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        if len(self._up) < len(data) + 1:
            self._up, self._down = (_powers(b, len(data) + 1) for b in (_BASE, _INVERSE))
        total = np.zeros(len(data) + 1, np.uint64)
        np.multiply(self._code[data], self._up[:len(data)], out=total[1:])
        np.cumsum(total, out=total)
        h = (total[end] - total[start]) * self._down[start]
        h ^= h >> np.uint64(31)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(29))


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column, end to end, and the n + 1 bounds of its texts."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    bounds = np.frombuffer(column.buffers()[1], np.int64, len(column) + 1, column.offset * 8)
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def runs(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each maximal run of marked bytes within a text."""
    n = len(inside)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    cuts = bounds[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < n)]
    begins[cuts] = inside[cuts]
    ends[cuts - 1] = inside[cuts - 1]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    return start, end, np.searchsorted(bounds, start, side="right") - 1


def text_slices(batch: pa.RecordBatch, size: int = SLICE_BYTES, rows: int | None = None) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts take up to ``size`` bytes; a longer text comes alone."""
    bounds, first = text_bytes(batch["text"])[1], 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        last = min(last, first + rows) if rows else last
        yield batch.slice(first, last - first)
        first = last


LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
"""A-Z to lower case; other bytes stay."""
