"""Vectorised views of Arrow text columns: bytes, words and substring hashes.

Task-side helpers.  A column's texts are seen as one byte array with document
offsets; words and 64-bit hashes are found with array operations, never one
Python call per word.  NULL texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; a longer single text is handled alone.
BLOCK_BYTES = 4 << 20

#: ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])

LOWER_ASCII = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)

_RANDOM = np.random.default_rng(20_240_229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)


def byte_column(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' UTF-8 bytes in one array, and the offsets at which each text begins and ends."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    binary = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(binary.buffers()[1], dtype=np.int64)[binary.offset : binary.offset + len(binary) + 1]
    if not len(binary) or binary.buffers()[2] is None:
        return np.empty(0, dtype=np.uint8), np.zeros(len(binary) + 1, dtype=np.int64)
    data = np.frombuffer(binary.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def blocks(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole texts of about ``size`` bytes; a longer text has a range of its own."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def slices(batches: Iterable[pa.RecordBatch], column: int, size: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``size`` bytes of text, so that memory stays bounded when texts are long."""
    for batch in batches:
        for first, last in blocks(byte_column(batch.column(column))[1], size):
            yield batch.slice(first, last - first)


def word_spans(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of words (runs without separator bytes), and each text's first word number (with a last sentinel)."""
    inside = ~separators[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = offsets[:-1][offsets[1:] > offsets[:-1]]
    begins[filled] = inside[filled]
    last = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


@lru_cache(maxsize=16)
def _table(base: int) -> np.ndarray:
    powers = np.ones(1, dtype=np.uint64)
    for bit in range(12):
        powers = np.concatenate([powers, powers * np.uint64(pow(base, 1 << bit, 2**64))])
    return powers


def _power_of(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base ** exponents`` modulo 2**64, from tables of 4,096 entries."""
    out, rest, step = _table(base)[exponents & 0xFFF], exponents >> 12, base
    while rest.size and rest.max() > 0:
        step = pow(step, 1 << 12, 2**64)
        out *= _table(step)[rest & 0xFFF]
        rest = rest >> 12
    return out


class SequenceHashes:
    """64-bit hashes of any stretches of one sequence of 64-bit values, after one pass over it.

    Equal stretches get equal hashes wherever they stand.
    """

    def __init__(self, values: np.ndarray):
        values = values * _power_of(_BASE, np.arange(len(values), dtype=np.int64))
        self._sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(values, dtype=np.uint64)])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        found = (self._sums[ends] - self._sums[starts]) * _power_of(_INVERSE, starts)
        return mix(found ^ (ends - starts).astype(np.uint64))

    def same(self, starts: np.ndarray, shift: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Whether each stretch stands again ``shift`` places later."""
        here = self._sums[starts + lengths] - self._sums[starts]
        return here * _power_of(_BASE, shift) == self._sums[starts + shift + lengths] - self._sums[starts + shift]


class SubstringHashes(SequenceHashes):
    """The same for the bytes of a text; with ``lower``, ASCII letters count as lower case."""

    def __init__(self, data: np.ndarray, lower: bool = False):
        codes = _RANDOM[LOWER_ASCII] if lower else _RANDOM
        super().__init__(codes[data])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    out = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    out = (out ^ (out >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return out ^ (out >> np.uint64(32))


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The indices ``starts[i] .. starts[i] + lengths[i] - 1`` of all i in order."""
    total = int(lengths.sum())
    before = np.cumsum(lengths) - lengths
    return np.arange(total, dtype=np.int64) + np.repeat(starts - before, lengths)
