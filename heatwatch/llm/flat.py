"""Whole columns of text as flat numpy arrays, so that per-word work runs without a Python loop.

A word is a run of characters other than the six ASCII blanks (space, tab, line feed, vertical
tab, form feed, carriage return). No byte of a multi-byte UTF-8 character is one of them, so words
can be found in the encoded bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_HASHED_AT_ONCE = 1 << 20


def portions(texts: pd.Series, characters: int = 4_000_000) -> Iterator[pd.Series]:
    """The texts in order, in portions of about so many characters; a longer text stands alone."""
    ends = texts.str.len().fillna(0).cumsum().to_numpy()
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + characters, "right")))
        yield texts.iloc[start:stop]
        start = stop


def utf8(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, and where each text begins and the last ends; null is empty."""
    column = pa.array(texts, pa.large_string(), from_pandas=True).fill_null("")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in the bytes, and the number of words before each text bound."""
    inside = ~BLANK[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    begins[bounds[filled]] = inside[bounds[filled]]
    ends[bounds[filled + 1] - 1] = inside[bounds[filled + 1] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, bounds)


def mix(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit values, one to one."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def powers(count: int, base: np.uint64 = _BASE) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    if count:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def span_hashes(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every span of symbols; equal spans have equal hashes wherever they stand.

    The spans are in order and don't overlap. Memory stays bounded: they are hashed a portion at
    a time.
    """
    out = np.empty(len(starts), np.uint64)
    first = 0
    while first < len(starts):
        low = starts[first]
        last = max(first + 1, int(np.searchsorted(ends, low + _HASHED_AT_ONCE, "right")))
        part = symbols[low : ends[last - 1]].astype(np.uint64) + np.uint64(1)
        up, down = _tables(len(part))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * up, out=sums[1:])
        begin, end = starts[first:last] - low, ends[first:last] - low
        out[first:last] = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
        first = last
    return out


_UP, _DOWN = powers(_HASHED_AT_ONCE), powers(_HASHED_AT_ONCE, _BASE_INVERSE)


def _tables(count: int) -> tuple[np.ndarray, np.ndarray]:
    if count <= _HASHED_AT_ONCE:
        return _UP[:count], _DOWN[:count]
    return powers(count), powers(count, _BASE_INVERSE)
