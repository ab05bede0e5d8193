"""Word and line positions and hashes of many texts at once, for use inside Spark tasks.

The functions work on the UTF-8 bytes of an Arrow string column, so a batch of
texts is cut into words, lines and word n-grams by a handful of NumPy passes
instead of a Python loop per word. White space is space, tab, line feed,
vertical tab, form feed and carriage return; all of them are single bytes in
UTF-8, so cutting bytes and cutting characters gives the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_GRAM_BASE = 0xD6E8FEB86659FD93


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-spread 64-bit hash of 64-bit values; each seed gives another one."""
    x = values ^ np.uint64((int(seed) * 0xA0761D6478BD642F) & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    ups, downs = np.full(n, _BASE, np.uint64), np.full(n, _BASE_INVERSE, np.uint64)
    ups[0] = downs[0] = 1
    return np.multiply.accumulate(ups), np.multiply.accumulate(downs)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches whose texts take about ``most_bytes`` at most.

    A single longer text is a batch of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, "right")))
            yield batch.slice(start, stop - start)
            start = stop


class Texts:
    """The texts of one Arrow string column, NULL as empty, with their words and lines."""

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column, "").cast(pa.large_binary())
        _, offsets, data = column.buffers()
        at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
        self.data = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
        #: text i is data[bounds[i]:bounds[i + 1]]
        self.bounds = at - at[0]
        if lower:
            self.data = _LOWER[self.data]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def cut(self, gap: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the runs of bytes that ``gap`` does not mark, and the first run of each text."""
        n = len(self.data)
        if not n:
            return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(self) + 1, np.int64)
        full = self.bounds[:-1] < self.bounds[1:]
        opens, closes = np.ones(n, bool), np.ones(n, bool)
        opens[1:], closes[:-1] = gap[:-1], gap[1:]
        opens[self.bounds[:-1][full]] = True
        closes[self.bounds[1:][full] - 1] = True
        starts = np.flatnonzero(opens & ~gap)
        return starts, np.flatnonzero(closes & ~gap) + 1, np.searchsorted(starts, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words; words ``first[i]:first[i + 1]`` belong to text i."""
        return self.cut(_SPACE[self.data])

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same for non-empty lines, cut at each line feed."""
        return self.cut(self.data == 10)

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes of each piece ``starts[i]:ends[i]``."""
        if not len(starts):
            return np.zeros(0, np.uint64)
        ups, downs = _powers(1 << int(len(self.data)).bit_length())
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * ups[: len(self.data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * downs[starts])


def grams(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of ``n`` neighbouring words (one per word; runs past a text's end must be left out)."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - n + 1, np.uint64)
    for k in range(n):
        total += hashes[k : len(hashes) - n + 1 + k] * np.uint64(pow(_GRAM_BASE, k, 1 << 64))
    return mix(total, n)


def shingle_sets(texts: Texts, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its ``n``-word runs.

    A text with fewer words has its whole word sequence as its only run; one
    without words has an empty set.
    """
    starts, ends, first = texts.words()
    words = texts.hashes(starts, ends)
    runs = grams(words, n)
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= n:
            yield distinct(runs[a : b - n + 1])
        else:
            yield grams(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate(([True], values[1:] != values[:-1]))] if len(values) else values
