"""Words of Arrow text batches as NumPy arrays of 64-bit codes.

A word is a run of bytes other than space and ``\\t`` to ``\\r``. Equal words have equal codes;
different words differ but for a chance of 2**-64 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from fieldwork.llm.storage import free_memory, return_memory

SLICE_BYTES = 4 << 20

_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[32, 9, 10, 11, 12, 13]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(8)] + [2**64 - 1], dtype=np.uint64)
_M1, _M2, _M3 = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can serve as a hash."""
    x = (x ^ (x >> np.uint64(30))) * _M2
    x = (x ^ (x >> np.uint64(27))) * _M3
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of a batch of texts; ``first[d]:first[d + 1]`` are those of text ``d``."""

    data: np.ndarray  # bytes of all texts
    starts: np.ndarray  # of each word, in ``data``
    ends: np.ndarray
    codes: np.ndarray
    first: np.ndarray

    def text(self, a: int, b: int) -> bytes:
        """Words ``a`` to ``b`` (exclusive), as they stand in the text."""
        return self.data[self.starts[a] : self.ends[b - 1]].tobytes()


def _buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    kind = np.int64 if wide else np.int32
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(len(column) + 1, np.int64), np.empty(0, np.uint8)
    at = np.frombuffer(offsets, dtype=kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[at[0] : at[-1]] if data else np.empty(0, np.uint8)
    return at - at[0], raw


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text each (one row at least), with null texts empty."""
    free_memory()
    for batch in batches:
        k = batch.schema.get_field_index(column)
        if batch.column(k).null_count:
            batch = batch.set_column(k, column, batch.column(k).fill_null(""))
        at, _ = _buffers(batch.column(k))
        a = 0
        while a < len(batch):
            b = max(a + 1, int(np.searchsorted(at, at[a] + size, side="right")) - 1)
            yield batch.slice(a, b - a)
            a = b
    return_memory()


def words_of(column: pa.Array, lower: bool = False) -> Words:
    """Find and code the words of a text column without nulls; ``lower`` folds A-Z to a-z first."""
    at, data = _buffers(column)
    if lower:
        data = _LOWER[data]
    inside = _IS_WORD[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(data):
        before[0], before[1:] = False, inside[:-1]
        after[-1], after[:-1] = False, inside[1:]
        filled = at[:-1][at[1:] > at[:-1]]
        before[filled] = False
        after[np.append(filled[1:], len(data)) - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return Words(data, starts, ends, _codes(data, starts, ends), np.searchsorted(starts, at))


def _codes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    padded = np.zeros(len(data) + 8, np.uint8)
    padded[: len(data)] = data
    eight = np.ndarray((len(data) + 1,), dtype="<u8", buffer=padded, strides=(1,))  # the 8 bytes from each position on
    left = ends - starts
    codes = mix(eight[starts] & _MASKS[np.minimum(left, 8)] ^ left.astype(np.uint64) * _M1)
    more, k = np.flatnonzero(left > 8), 8
    while len(more):
        codes[more] = mix(codes[more] * _M1 + (eight[starts[more] + k] & _MASKS[np.minimum(left[more] - k, 8)]))
        k += 8
        more = more[left[more] > k]
    return codes


def gram_codes(codes: np.ndarray, n: int) -> np.ndarray:
    """A code for each run of ``n`` consecutive words (also across texts: callers leave those out)."""
    if len(codes) < n:
        return np.empty(0, np.uint64)
    out = codes[: len(codes) - n + 1].copy()
    for j in range(1, n):
        out = out * _M1 + codes[j : len(codes) - n + 1 + j]
    return mix(out)
