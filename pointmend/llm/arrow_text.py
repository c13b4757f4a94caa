"""Whole texts of Arrow batches as NumPy arrays: bounded slices, bytes, words and hashes.

Operators that run inside ``mapInArrow`` share these helpers. Work is cut into
slices of a few megabytes, so a task's memory does not depend on how many rows
a batch has; a single text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_WORD_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE_INVERSE = pow(_WORD_BASE, -1, 1 << 64)
HASH_BLOCK = 1 << 16


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = 1 << 20, max_rows: int = 1 << 30) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` with about ``max_bytes`` of text each, at least one row."""
    if batch.num_rows == 0:
        return
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = int(np.searchsorted(ends, before + max_bytes, side="right"))
        stop = min(max(stop, start + 1), start + max_rows, batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and each text's bounds in them; null counts as empty."""
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    bounds = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    if bounds[-1] == bounds[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values (the splitmix64 finaliser)."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _WORD_BASE), ("down", _WORD_BASE_INVERSE)):
                steps = np.full(size, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_powers = _Powers()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base, and of its inverse, modulo 2**64."""
    return _powers.get(n)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).view(np.uint8) * np.uint8(32)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes other than space and 0x09-0x0D: first byte, end, and each text's bounds among the words."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], inside[:-1]]) if len(data) else inside
    after = np.concatenate([inside[1:], [False]]) if len(data) else inside
    first = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return first, end, np.searchsorted(first, bounds)


def span_hashes(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """One 64-bit hash for the bytes of each span, given in order; equal bytes give equal hashes wherever they stand.

    Spans are taken block by block, so that few powers of the base are needed however long the data.
    """
    found = np.empty(len(first), np.uint64)
    cuts = np.unique(np.searchsorted(first, np.arange(0, len(data), HASH_BLOCK)))
    for a, b in pairwise([*cuts.tolist(), len(first)]):
        if a < b:
            low = first[a]
            starts, ends = first[a:b] - low, end[a:b] - low
            block = data[low : low + ends[-1]]
            up, down = powers(len(block) + 1)
            sums = np.zeros(len(block) + 1, np.uint64)
            np.cumsum((block + np.uint64(1)) * up[:-1], out=sums[1:])
            found[a:b] = (sums[ends] - sums[starts]) * down[starts]
    return mix(found)
