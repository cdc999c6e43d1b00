"""Texts of an Arrow batch as flat numpy arrays.

Operators that look at every character work on whole slices of a batch at
once: one array of code points, with the places where each text starts.  A
null text counts as an empty one.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_CHARS = 1_000_000
_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def release_memory() -> None:
    """Give freed memory back to the system.

    Arrow and the C library, which numpy's arrays come from, keep it otherwise,
    and a Python worker lives on after its task.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


class Texts:
    """Consecutive texts joined into one string.

    ``code`` holds the code points, and text ``i`` spans
    ``offsets[i]:offsets[i + 1]`` of both ``text`` and ``code``.
    """

    def __init__(self, column: pa.Array):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        lengths = pc.utf8_length(column).to_numpy(zero_copy_only=False)
        self.offsets = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
        self.text = "".join(column.to_pylist())
        self.code = np.frombuffer(self.text.encode("utf-32-le"), dtype=np.uint32)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def words(self, lower: bool = False) -> Words:
        """Maximal runs of characters other than space, tab and line breaks."""
        code = self.code
        inside = (code != 32) & ((code < 9) | (code > 13))
        if lower:
            code = np.where((code >= 65) & (code <= 90), code + 32, code)
        begin, end = inside.copy(), inside.copy()
        begin[1:] &= ~inside[:-1]
        end[:-1] &= ~inside[1:]
        edges = self.offsets[1:-1]
        edges = edges[(edges > 0) & (edges < len(code))]
        begin[edges] = inside[edges]
        end[edges - 1] = inside[edges - 1]
        starts, ends = np.flatnonzero(begin), np.flatnonzero(end) + 1
        return Words(starts, ends, hash_spans(code, starts, ends), np.searchsorted(starts, self.offsets))


class Words:
    """Word spans and 64-bit hashes; text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray, bounds: np.ndarray):
        self.starts, self.ends, self.hashes, self.bounds = starts, ends, hashes, bounds


def slices(column: pa.Array | pa.ChunkedArray, most: int = SLICE_CHARS) -> Iterator[tuple[int, Texts]]:
    """Cut a column into runs of whole texts of about ``most`` characters.

    Yields the index of the run's first text with the run.  A longer text
    makes a run of its own.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = pc.fill_null(pc.utf8_length(column), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(lengths, dtype=np.int64)
    first = 0
    while first < len(column):
        done = total[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(total, done + most, side="right")))
        yield first, Texts(column.slice(first, last - first))
        first = last
    release_memory()


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    def row(base: int) -> np.ndarray:
        out = np.full(size, base, dtype=np.uint64)
        out[0] = 1
        return np.cumprod(out, dtype=np.uint64)
    return row(_BASE), row(pow(_BASE, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def hash_spans(code: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of code points, equal for equal spans.

    A polynomial in an odd base modulo 2^64, read off running sums, so the
    cost does not depend on how the spans lie.
    """
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    size = 1 << max(20, int(len(code)).bit_length())
    up, down = _powers(size)
    sums = np.zeros(len(code) + 1, dtype=np.uint64)
    np.cumsum((code.astype(np.uint64) + np.uint64(1)) * up[:len(code)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def shingle_sets(texts: Texts, size: int) -> Iterator[np.ndarray]:
    """Per text the sorted distinct hashes of its ``size``-word shingles.

    Words are compared with A-Z in lower case.  A text with fewer words gives
    one shingle, its whole word sequence; a text without words gives none.
    """
    words = texts.words(lower=True)
    h, bounds = words.hashes, words.bounds
    count = max(0, len(h) - size + 1)
    rolled = np.zeros(count, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * np.uint64(_BASE) + h[k:k + count]
    rolled = mix(rolled)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= size:
            yield np.unique(rolled[a:b - size + 1])
        elif b > a:
            whole = b - a
            for x in h[a:b].tolist():
                whole = (whole * _BASE + x) & _MASK
            yield mix(np.array([whole], dtype=np.uint64))
        else:
            yield h[:0]


def places(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All places of several stretches, one after the other."""
    upto = np.cumsum(size, dtype=np.int64)
    return np.repeat(begin - upto + size, size) + np.arange(upto[-1] if len(upto) else 0)
