"""Find and hash the words of many texts at once, inside the Arrow buffers of a batch.

Texts are handled in slices of a few megabytes, so the memory a task needs
follows the slice (or the longest text), not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C13
_BYTE = np.random.default_rng(20150101).integers(1, 2**63, 256, dtype=np.uint64)


@dataclass
class Slice:
    """Rows ``first`` to ``first + n`` of a batch: their UTF-8 bytes and row borders."""

    first: int
    data: np.ndarray
    borders: np.ndarray

    @property
    def n(self) -> int:
        return len(self.borders) - 1


def slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[Slice]:
    """Cut a string column into slices of whole texts; a null text is empty."""
    if not len(texts):
        return
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    borders = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(borders, borders[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield Slice(first, raw[borders[first]:borders[last]], borders[first:last + 1] - borders[first])
        first = last


def word_spans(s: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end of every run of non-space bytes, and the words of each row."""
    inside = np.zeros(len(s.data) + 2, bool)
    inside[1:-1] = ~SPACE[s.data]
    starts = inside[1:-1] & ~inside[:-2]
    ends = inside[1:-1] & ~inside[2:]
    edge = s.borders[(s.borders > 0) & (s.borders < len(s.data))]
    starts[edge] = inside[edge + 1]
    ends[edge - 1] = inside[edge]
    start = np.flatnonzero(starts)
    return start, np.flatnonzero(ends) + 1, np.diff(np.searchsorted(start, s.borders))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return _LOWER[data]


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    out = []
    for base in (_BASE, pow(_BASE, -1, 2**64)):
        p = np.full(n, base, np.uint64)
        p[0] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of ``data``; equal bytes give equal hashes anywhere."""
    if not len(start):
        return np.zeros(0, np.uint64)
    size = 1 << max(20, int(len(data)).bit_length())
    power, inverse = _powers(size)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:len(data)], out=total[1:])
    value = (total[end] - total[start]) * inverse[start]
    return mix(value + (end - start).astype(np.uint64) * np.uint64(_BASE))


def run_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` consecutive words of each row, and count them per row.

    A row with fewer words gives one hash of its whole word sequence; a row
    without words gives none.
    """
    first = np.concatenate([[0], np.cumsum(counts)])[:-1]
    runs = np.where(counts >= width, counts - width + 1, (counts > 0).astype(counts.dtype))
    row = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(row)) - np.repeat(np.cumsum(runs) - runs, runs) + first[row]
    stop = first[row] + counts[row]
    value = np.zeros(len(row), np.uint64)
    for k in range(width):
        here = at + k
        ok = here < stop
        value = np.where(ok, mix(value + words[np.where(ok, here, 0)] + np.uint64(k + 1)), value)
    return value, runs
