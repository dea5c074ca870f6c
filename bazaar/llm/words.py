"""Hashes of the words of many texts at once, as numpy arrays."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# Bytes of text handled at a time; a longer single text makes a larger slice.
SLICE_BYTES = 1_000_000
STEP = np.uint64(0x9E3779B97F4A7C15)
_FACTOR = 0xD1342543DE82EF95

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[32, *range(9, 14)]] = True
BYTE_VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 2**63, 256, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse modulo 2**64, for 2**bits positions."""
    both = []
    for factor in (_FACTOR, pow(_FACTOR, -1, 2**64)):
        out = np.ones(1 << bits, np.uint64)
        for k in range(bits):
            out[1 << k:2 << k] = out[:1 << k] * np.uint64(pow(factor, 1 << k, 2**64))
        both.append(out)
    return both[0], both[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hash of each span of bytes; equal bytes have equal hashes wherever they stand."""
    power, inverse = _powers(max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * power[:len(data)], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64) * STEP)


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """UTF-8 bytes of runs of texts: first row, bytes, and each row's start plus the end.

    Nulls count as empty.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + SLICE_BYTES, "right")) - 1)
        yield first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first]
        first = last


def words_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and row of each word, a run of bytes other than ASCII white space, of one slice."""
    inside = ~IS_SPACE[data]
    before = np.concatenate(([False], inside[:-1])) if len(data) else inside
    begins = inside & ~before
    edges = bounds[:-1][bounds[:-1] < len(data)]
    begins[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    # A word ends at the next white space or at the end of its text.
    stops = np.concatenate((np.flatnonzero(~inside), bounds[1:]))
    stops.sort()
    ends = stops[np.searchsorted(stops, starts, "right")]
    return starts, ends, np.searchsorted(bounds, starts, "right") - 1
