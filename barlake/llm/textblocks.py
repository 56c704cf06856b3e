"""Vectorised helpers over the text columns of Arrow batches.

An Arrow string column is one byte buffer with offsets, so whole blocks of documents are cut into
words and hashed with numpy, without a Python loop over documents or words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text bytes handled at once; working arrays take about 100 times this much memory.
BLOCK_BYTES = 512 << 10

#: ASCII white space, the only characters that separate words.
SPACES = np.zeros(256, bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


def text_keys(text: Column) -> list[Column]:
    """Two 64-bit digests that together identify a text; a null counts as the empty text."""
    whole = F.coalesce(text, F.lit(""))
    return [F.xxhash64(whole).alias("key_a"), F.xxhash64(F.lit(1), whole).alias("key_b")]


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into row slices of about ``limit`` text bytes.

    Yields (rows, bytes, offsets): document i of the slice is ``bytes[offsets[i]:offsets[i + 1]]``.
    A longer document makes a slice of its own.
    """
    for batch in batches:
        texts = batch.column(column)
        width = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
        if not len(texts):
            continue
        _, offsets, data = texts.buffers()
        ends = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        row = 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(ends, ends[row] + limit, "right")) - 1)
            stop = min(stop, len(texts))
            yield batch.slice(row, stop - row), whole[ends[row] : ends[stop]], ends[row : stop + 1] - ends[row]
            row = stop


def word_bounds(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and per document the index of its first word."""
    inner = ~SPACES[data]
    before = np.empty_like(inner)
    before[1:] = inner[:-1]
    after = np.empty_like(inner)
    after[:-1] = inner[1:]
    firsts = offsets[:-1][offsets[:-1] < len(data)]
    if len(data):
        before[0] = after[-1] = False
        before[firsts] = False
        after[firsts[firsts > 0] - 1] = False
    starts = np.flatnonzero(inner & ~before)
    ends = np.flatnonzero(inner & ~after) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


@lru_cache(maxsize=4)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64, and of its inverse."""
    both = []
    for factor in (base, pow(base, -1, 1 << 64)):
        out = np.ones(size, np.uint64)
        filled = 1
        while filled < size:
            step = min(filled, size - filled)
            out[filled : filled + step] = out[:step] * np.uint64(pow(factor, filled, 1 << 64))
            filled += step
        both.append(out)
    return both[0], both[1]


class RangeHashes:
    """64-bit hashes of any ranges of a sequence, after one pass over it.

    Equal contents hash alike wherever they stand, and each ``seed`` gives an independent hash.
    """

    def __init__(self, values: np.ndarray, seed: int = 0):
        base = (_MULTIPLIER * (2 * seed + 1)) & _MASK | 1
        size = max(2 * BLOCK_BYTES, 1 << len(values).bit_length())  # one size serves all usual blocks
        powers, self._inverse = _powers(size, base)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(mixed(values.astype(np.uint64) + np.uint64(seed + 1)) * powers[: len(values)], out=self._sums[1:])

    def grams(self, size: int) -> np.ndarray:
        """Hashes of all runs of ``size`` values, by their start."""
        if len(self._sums) <= size:
            return np.zeros(0, np.uint64)
        sums = self._sums[size:] - self._sums[:-size]
        return mixed(sums * self._inverse[: len(sums)] + np.uint64(size))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self._sums[ends] - self._sums[starts]) * self._inverse[starts] + (ends - starts).astype(np.uint64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Index of the leftmost smallest value in each window of ``width`` hashes.

    The low bits of a hash give way to its index, so one vectorised minimum finds both.
    """
    if len(values) < width:
        return np.zeros(0, np.int64)
    low = np.uint64((1 << len(values).bit_length()) - 1)
    best = (values & ~low) | np.arange(len(values), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        best = np.minimum(best[:-step], best[step:])
        span += step
    return (best & low).astype(np.int64)
