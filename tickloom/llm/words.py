"""Words of whole columns of text as 64-bit numbers, computed with numpy over Arrow buffers.

A word is a maximal run of bytes other than ASCII white space (0x20, 0x09-0x0D);
A-Z count as a-z.  Each word gets a polynomial hash over its bytes, so equal
words always share a number and different words collide with a probability of
about 2**-64 a pair.  No Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
STRETCH = 1 << 16
BASE = 0x9E3779B97F4A7C15
U64 = np.uint64

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers (the splitmix64 finaliser)."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.arange(256, dtype=U64)
    if fold_case:
        values[65:91] += U64(32)
    return mixed(values + U64(BASE))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, U64)
    out[0] = 1
    return np.cumprod(out, dtype=U64)


FOLDED = _byte_values(True)
AS_WRITTEN = _byte_values(False)
POWER = _powers(BASE, STRETCH + 1)
INVERSE = _powers(pow(BASE, -1, 1 << 64), STRETCH + 1)


class Words(NamedTuple):
    """Words of some consecutive texts: ``first[i]:first[i + 1]`` are those of text ``i``."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset where each text begins (and the last ends); null reads as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts of at most ``limit`` bytes together; a longer text is a range of its own."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + limit, "right")) - 1)
        yield lo, min(hi, n)
        lo = min(hi, n)


def hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = FOLDED) -> np.ndarray:
    """Hashes of the byte runs ``data[starts[i]:ends[i]]``, in order of their place, a bounded stretch at a time."""
    out = np.zeros(len(starts), U64)
    lo = 0
    while lo < len(starts):
        at = int(starts[lo])
        hi = int(np.searchsorted(ends, at + STRETCH, "right"))
        if hi <= lo:  # one run longer than a stretch
            value = np.zeros(1, U64)
            for k in range(at, int(ends[lo]), STRETCH):
                part = values.take(data[k:min(k + STRETCH, int(ends[lo]))], mode="clip")
                value = mixed(value + (part * POWER[:len(part)]).sum(dtype=U64))
            out[lo] = value[0]
            lo += 1
            continue
        part = values.take(data[at:int(ends[hi - 1])], mode="clip")
        total = np.zeros(len(part) + 1, U64)
        np.cumsum(part * POWER[:len(part)], out=total[1:])
        a, b = starts[lo:hi] - at, ends[lo:hi] - at
        out[lo:hi] = (total[b] - total[a]) * INVERSE[a]
        lo = hi
    return mixed(out)


def words(data: np.ndarray, offsets: np.ndarray, values: np.ndarray = FOLDED) -> Words:
    """All words of the texts ``data[offsets[i]:offsets[i + 1]]``; a word never spans two texts."""
    base, end = int(offsets[0]), int(offsets[-1])
    inside = ~IS_SPACE[data[base:end]]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    cuts = offsets[1:-1] - base
    cuts = cuts[(cuts > 0) & (cuts < end - base)]
    begins[cuts] = inside[cuts]
    stops[cuts - 1] = inside[cuts - 1]
    starts = np.flatnonzero(begins) + base
    ends = np.flatnonzero(stops) + base + 1
    return Words(np.searchsorted(starts, offsets), starts, ends, hash_runs(data, starts, ends, values))


def texts(column: pa.Array) -> Iterator[tuple[int, int, Words]]:
    """Words of a whole column, in ranges ``(lo, hi, words)`` of bounded size."""
    data, offsets = buffers(column)
    for lo, hi in slices(offsets):
        yield lo, hi, words(data, offsets[lo:hi + 1])
