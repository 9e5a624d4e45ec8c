"""Words of whole texts as arrays: where they lie, and 64-bit hashes of words and of runs of words.

Texts stay UTF-8 bytes in one Arrow buffer.  A word is a run of bytes other
than blank and the control characters tab to carriage return.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK = 1 << 20  # bytes hashed at once, to bound the working arrays
BASE = 0x9E3779B97F4A7C15 | 1
STEP = np.uint64(0xD6E8FEB86659FD93)
_powers: list[np.ndarray] = [np.ones(1, "u8"), np.ones(1, "u8")]


def mixed(h: np.ndarray) -> np.ndarray:
    """Every bit of ``h`` spread over the whole word."""
    for shift in (32, 29):
        h = (h ^ (h >> np.uint64(shift))) * STEP
    return h ^ (h >> np.uint64(32))


def _up_to(n: int) -> list[np.ndarray]:
    """Powers of BASE and of its inverse modulo 2**64, at least ``n`` of them."""
    if len(_powers[0]) < n:
        for k, base in enumerate((BASE, pow(BASE, -1, 1 << 64))):
            steps = np.full(max(n, BLOCK), base, "u8")
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


@dataclass
class Words:
    """``hashes`` and byte positions of all words of some texts; text k has the words ``bounds[k]`` to ``bounds[k + 1]``."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    offsets: np.ndarray

    @property
    def owner(self) -> np.ndarray:
        """Each word's text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First words of all runs of ``length`` words inside one text, and the hashes of these runs."""
        n = len(self.hashes) - length + 1
        if n <= 0:
            return np.empty(0, "i8"), np.empty(0, "u8")
        total = np.zeros(n, "u8")
        for k in range(length):
            total = total * STEP + self.hashes[k:n + k]
        room = np.repeat(self.bounds[1:], np.diff(self.bounds))[:n] - np.arange(n)
        starts = np.flatnonzero(room >= length)
        return starts, mixed(total[starts])

    def text(self, k: int) -> bytes:
        return self.data[self.offsets[k]:self.offsets[k + 1]].tobytes()


def words_of(texts: pa.ChunkedArray | pa.Array, lower: bool = False) -> Words:
    """Words of a text column; null is an empty text.  ``lower`` maps A-Z to a-z first."""
    column = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, where, values = column.buffers()
    offsets = np.frombuffer(where, "i8")[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, "i8")
    data = np.frombuffer(values, "u1") if values else np.empty(0, "u1")
    data, offsets = data[offsets[0]:offsets[-1]], offsets - offsets[0]
    if lower:
        data = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    inside = np.ones(len(data) + 1, bool)
    inside[:-1] = (data != 32) & ((data < 9) | (data > 13))
    inside[-1] = False
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    edges = offsets[offsets < len(data)]
    first[edges] = inside[edges]
    last = inside[:-1] & ~inside[1:]
    edges = offsets[offsets > 0] - 1
    last[edges] = inside[edges]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1

    hashes, i = np.empty(len(starts), "u8"), 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK, "right")))
        size = ends[j - 1] - base
        power, inverse = _up_to(size + 1)
        sums = np.zeros(size + 1, "u8")
        np.cumsum((data[base:base + size].astype("u8") + np.uint64(1)) * power[:size], out=sums[1:])
        a = starts[i:j] - base
        hashes[i:j] = (sums[ends[i:j] - base] - sums[a]) * inverse[a]
        i = j
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, offsets), data, offsets)
