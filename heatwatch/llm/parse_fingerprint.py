"""Document fingerprints from locally consistent parsing.

A text is cut into short phrases at places that only depend on the characters around them: by
deterministic coin tossing, neighbouring symbols get small labels that differ from each other, and
phrases begin where a label is larger than both neighbours. Each phrase gets a name, a hash of what
it holds, and the names are parsed again in the same way. So equal passages get the same names at
every level, but for a few at their ends, wherever in a text they begin.

A fingerprint holds the smallest names of a text. Two fingerprints are as alike as their texts share
names.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from heatwatch.llm import flat

LEVELS = 2
NAMES = 64
DIGITS = 8


def _toss(symbols: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Label each symbol by the lowest bit in which it differs from the one before, and that bit's value."""
    before = np.roll(symbols, 1)
    before[begins] = ~symbols[begins]
    differ = symbols ^ before
    lowest = np.bitwise_count((differ & (~differ + symbols.dtype.type(1))) - symbols.dtype.type(1))
    return 2 * lowest + ((symbols >> lowest.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)


def parse(symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level: the names of all phrases, and which phrase begins each sequence.

    symbols holds sequences one after another, none empty, which begin at begins. Repeats of one
    symbol are a symbol of their own first, since coin tossing needs neighbours that differ.
    """
    new = np.append(True, symbols[1:] != symbols[:-1])
    new[begins] = True
    at = np.flatnonzero(new)
    length = np.diff(at, append=len(symbols)).astype(np.uint64)
    begins = np.searchsorted(at, begins)
    symbols = symbols[at].astype(np.uint64)
    repeated = length > 1
    symbols[repeated] = flat.mix(symbols[repeated] + length[repeated] * np.uint64(0x9E3779B97F4A7C15))
    label = _toss(_toss(_toss(symbols, begins), begins), begins)
    high = np.zeros(len(label), bool)
    high[1:-1] = (label[1:-1] > label[:-2]) & (label[1:-1] > label[2:])
    high[begins] = True
    high[begins[1:] - 1] &= np.diff(begins) == 1
    phrase = np.flatnonzero(high)
    return flat.span_hashes(symbols, phrase, np.append(phrase[1:], len(symbols))), np.searchsorted(phrase, begins)


def _fingerprints(texts: pd.Series) -> list[str]:
    texts = texts.fillna("")
    lengths = texts.str.len().to_numpy(np.int64)
    filled = np.flatnonzero(lengths)
    out = np.full(len(texts), "", object)
    if len(filled):
        names = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        begins = (np.cumsum(lengths) - lengths)[filled]
        for _ in range(LEVELS):
            names, begins = parse(names, begins)
        owner = np.repeat(np.arange(len(filled)), np.diff(begins, append=len(names)))
        short = (names >> np.uint64(64 - 4 * DIGITS)) | owner.astype(np.uint64) << np.uint64(4 * DIGITS)
        short.sort()
        short = short[np.append(True, short[1:] != short[:-1])]
        owner = (short >> np.uint64(4 * DIGITS)).astype(np.int64)
        first = np.searchsorted(owner, np.arange(len(filled) + 1))
        digits = short.astype(">u4").tobytes().hex()
        out[filled] = [digits[DIGITS * a : DIGITS * min(b, a + NAMES)] for a, b in zip(first[:-1], first[1:])]
    return out.tolist()


def fingerprint(text: Column) -> Column:
    """Up to NAMES phrase names of a whole text, smallest first, of eight hexadecimal digits each.

    Equal texts have equal fingerprints; that of an empty or null text is empty.
    """

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([f for part in flat.portions(texts, 1_000_000) for f in _fingerprints(part)], dtype=object)

    return F.pandas_udf(fingerprints, "string")(text)


def likeness(one: Column, other: Column) -> Column:
    """Share (0 to 1) of phrase names that two texts have in common, estimated from their fingerprints.

    Of the smallest NAMES names of both together, it is the share that both have. For texts with more
    names, the estimate has a standard error of up to about 0.06, whatever their length; a short
    passage that two very long texts share usually leaves no common name. Two empty
    fingerprints are alike, an empty and a filled one are not; null counts as empty.
    """

    def compare(a: str | None, b: str | None) -> float:
        if a == b or not (a or b):
            return 1.0
        a, b = ({x[i : i + DIGITS] for i in range(0, len(x or ""), DIGITS)} for x in (a, b))
        smallest = sorted(a | b)[:NAMES]
        return sum(x in a and x in b for x in smallest) / len(smallest)

    return F.pandas_udf(lambda a, b: pd.Series(map(compare, a, b), dtype="float64"), "double")(one, other)
