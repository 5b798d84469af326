"""Words of many texts at once: flat numpy views over Arrow string batches.

A task turns a batch of texts into one array of word positions and one array of
64-bit word hashes, so that counting, shingling and comparing words costs a few
array operations per batch and no Python loop per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
# One fixed random 64-bit value per byte, the same in every process.
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20_13)).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Text bytes handled at once; numpy needs about fifty times as much while it works.
CHUNK_BYTES = 1_000_000


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for every range, from one running sum."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * _powers(_BASE, len(values)), out=sums[1:])
    back = _powers(_INVERSE, len(values) + 1)
    return mix((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """The words of a run of texts, in order.

    ``data`` holds the UTF-8 bytes of the texts, text i from ``offsets[i]`` to
    ``offsets[i + 1]``; word j lies at ``starts[j]:ends[j]`` in text ``text[j]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @property
    def first(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words at the end."""
        return np.searchsorted(self.text, np.arange(len(self.offsets)))

    def hashes(self) -> np.ndarray:
        return range_hashes(_BYTE_VALUES[self.data], self.starts, self.ends)

    def grams(self, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``size`` words within one text."""
        if len(hashes) < size:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(self.text[: len(hashes) - size + 1] == self.text[size - 1 :])
        return at, range_hashes(hashes, at, at + size)


def split_words(texts: pa.Array, lower: bool = False, separators: np.ndarray = WHITE_SPACE) -> Words:
    """All words of ``texts``; null counts as empty. ``lower`` lower-cases A-Z."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[offsets[0] : offsets[-1]] if raw is not None else np.empty(0, np.uint8)
    offsets = offsets - offsets[0]
    if lower:
        data = _LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~separators[data]
    full = offsets[:-1] < offsets[1:]
    opens = inside[1:-1] & ~inside[:-2]
    begins = offsets[:-1][full]
    opens[begins] = inside[1:-1][begins]
    closes = inside[1:-1] & ~inside[2:]
    lasts = offsets[1:][full] - 1
    closes[lasts] = inside[1:-1][lasts]
    starts = np.flatnonzero(opens)
    return Words(data, offsets, starts, np.flatnonzero(closes) + 1, np.searchsorted(offsets, starts, side="right") - 1)


def chunks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds at most ``CHUNK_BYTES`` of text, or one longer text."""
    for batch in batches:
        sizes = np.asarray(pa.compute.binary_length(batch.column(column)).fill_null(0), np.int64)
        block = np.cumsum(sizes) // CHUNK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def run_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of every ``size`` neighbouring words, also across the ends of texts."""
    at = np.arange(len(hashes) - size + 1)
    return range_hashes(hashes, at, at + size)


def sliding(reduce: np.ufunc, values: np.ndarray, size: int) -> np.ndarray:
    """``reduce`` (minimum or maximum) over every ``size`` neighbouring values."""
    width = 1
    while 2 * width <= size:
        values = reduce(values[:-width], values[width:])
        width *= 2
    return reduce(values[: len(values) - (size - width)], values[size - width :]) if size > width else values
