"""A bitmap of fixed size that tells tasks which 64-bit hashes a large table may hold."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS_PER_ROW = 1 << 15


def bitmap(hashes: DataFrame, bits: int) -> np.ndarray:
    """2**bits bits, each set if a hash of the one column starts with its number.

    Spark builds it in pieces of four kilobytes; its size doesn't depend on the number of hashes.
    The more hashes, the more others share a set bit: callers use it to leave out work, never to
    decide.
    """
    slot = F.shiftrightunsigned(F.col(f"`{hashes.columns[0]}`"), 64 - bits) + 1
    pieces = hashes.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
    out = np.zeros(max(1 << bits, _BITS_PER_ROW) // 8, np.uint8)
    for number, piece in pieces.toLocalIterator():
        at = (number - 1) * _BITS_PER_ROW // 8
        out[at : at + len(piece)] = np.frombuffer(piece, np.uint8)
    return out


def may_hold(filled: np.ndarray, bits: int, hashes: np.ndarray) -> np.ndarray:
    slot = hashes >> np.uint64(64 - bits)
    return (filled[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
