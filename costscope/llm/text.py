"""Words of Arrow text columns as flat NumPy arrays.

Operators that look at every word of a corpus work on slices of a few
megabytes of UTF-8 bytes.  A slice's words are offsets into its bytes, and
words or runs of words are compared by 64-bit hashes taken from prefix sums,
so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; longer documents form a slice of their own.
SLICE_BYTES = 1 << 19

#: ASCII white space: tab, line feed, vertical tab, form feed, carriage return, space.
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Maps A-Z to a-z and every other byte to itself.
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)

_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverse_powers = np.ones(1, np.uint64)


def _grow_powers(n: int) -> None:
    global _powers, _inverse_powers
    if len(_powers) < n:
        size = max(n, SLICE_BYTES * 5 // 4)
        for name, base in (("_powers", _BASE), ("_inverse_powers", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            globals()[name] = np.cumprod(steps, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that any of their bits can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``codes[start:end]`` for each range; equal sequences hash alike wherever they stand."""
    _grow_powers(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _powers[: len(codes)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _inverse_powers[starts])


def repeated(keys: np.ndarray) -> np.ndarray:
    """Marks the keys that occur more than once."""
    if len(keys) < 2:
        return np.zeros(len(keys), bool)
    ordered = np.sort(keys)
    again = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(again):
        return np.zeros(len(keys), bool)
    return again[np.minimum(np.searchsorted(again, keys), len(again) - 1)] == keys


@dataclass
class Words:
    """Words of some texts: word i is ``data[starts[i]:ends[i]]``; text d has words ``first[d]`` to ``first[d + 1]``."""

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @cached_property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @cached_property
    def doc(self) -> np.ndarray:
        """Number of the text of each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return range_hashes(_BYTE_CODES[self.data], self.starts, self.ends)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words that lies within one text."""
        at = np.arange(max(0, len(self.starts) - size + 1))
        at = at[at + size <= self.first[self.doc[at] + 1]]
        return at, range_hashes(self.hashes, at, at + size)

    def line_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Text number and hash of every line that holds a word; lines end at line feeds."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.union1d(self.offsets[:-1], breaks + 1)
        starts = starts[starts < len(self.data)]
        stops = np.append(starts[1:], len(self.data))[: len(starts)]
        stops = stops - ((stops > starts) & (self.data[stops - 1] == 10))
        with_word = np.searchsorted(self.starts, stops) > np.searchsorted(self.starts, starts)
        starts, stops = starts[with_word], stops[with_word]
        return np.searchsorted(self.offsets, starts, "right") - 1, range_hashes(_BYTE_CODES[self.data], starts, stops)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the offset of each text in them; null reads as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words are runs of bytes other than ASCII white space; ``lower`` maps A-Z to a-z first."""
    data, offsets = text_bytes(texts)
    if lower:
        data = LOWER[data]
    inside = ~SPACE[data]
    begins, finishes = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    finishes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins[edges] = inside[edges]
    finishes[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(finishes) + 1
    return Words(data, offsets, starts, ends, np.searchsorted(starts, offsets))


def sums_by_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values[first[d]:first[d + 1]]`` for each text d."""
    sums = np.zeros(len(values) + 1, np.float64 if values.dtype.kind == "f" else np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of the text column, and one text at least."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        groups = np.cumsum(lengths, dtype=np.int64) // size
        edges = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for begin, end in zip(edges, edges[1:]):
            if end > begin:
                yield batch.slice(begin, end - begin)
