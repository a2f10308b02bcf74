"""Words of whole texts as numpy arrays, for functions that run in Spark's Arrow batches.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and carriage
return. A null text counts as an empty one. Texts are handled a few megabytes at a time, so memory
follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2_000_000
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
_VALUES = np.random.default_rng(7).integers(1, 2**64, 256, dtype=np.uint64)
_LOWER = _VALUES.copy()
_LOWER[ord("A"):ord("Z") + 1] = _VALUES[ord("a"):ord("z") + 1]
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; for 64-bit values much faster than ``np.unique``, which hashes them."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(n + n // 4, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices of about ``limit`` bytes of text."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes), 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, to - at)
            at = to


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins (one more entry than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or bounds[0] == bounds[-1]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


@dataclass
class Words:
    """Word k spans ``data[starts[k]:ends[k]]``; those of text i are ``first[i]`` to ``first[i+1]``."""

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; ``fold_case`` takes A-Z as a-z."""
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        powers, inverse = _power_tables(len(self.data))
        terms = (_LOWER if fold_case else _VALUES)[self.data]
        terms *= powers[:len(terms)]
        sums = np.cumsum(terms)
        own = sums[self.ends - 1] - sums[self.starts] + terms[self.starts]
        return mix(own * inverse[self.starts])


def words(texts: pa.Array) -> Words:
    """Find the words of every text."""
    data, bounds = utf8(texts)
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    begins[heads] = inside[heads]
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    starts = np.flatnonzero(begins)
    return Words(data, bounds, starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def shingle_sets(found: Words, hashes: np.ndarray, length: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its runs of ``length`` words.

    A text with fewer words has its whole sequence as the one shingle; without words, none.
    """
    out = []
    for a, b in zip(found.first[:-1], found.first[1:]):
        own = hashes[a:b]
        n = min(length, len(own))
        if not n:
            out.append(own)
            continue
        rolled = np.zeros(len(own) - n + 1, np.uint64)
        for k in range(n):
            rolled = rolled * np.uint64(_BASE) + own[k:len(own) - n + 1 + k]
        out.append(distinct(mix(rolled)))
    return out
