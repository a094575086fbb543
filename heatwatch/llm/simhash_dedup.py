"""Near-copies by SimHash: fingerprints that differ in a few bits, found by a hierarchical index.

Each document gets a 64-bit fingerprint of its word shingles. To find all fingerprints within a few
bits of each other, every fingerprint is filed under the bit patterns that remain when a few of its
eight bytes are masked: two fingerprints that differ in at most that many bits share one of these
patterns. The patterns are the upper nodes of the index and spread it over the cluster. Under a
pattern, fingerprints are sorted by Gray rank, so that neighbours differ in few bits, and grouped
into nodes that hold the bits their members share; two nodes whose shared bits already differ too
much are left out with all that is below them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm import flat
from heatwatch.operators.graph import connected_components
from heatwatch.sources.workspace import stored

FAN_OUT = 4
ROWS_AT_ONCE = 100_000


def simhash(text: Column, shingle_words: int = 3) -> Column:
    """64-bit fingerprint (as a long) of the shingles of a text's words, A to Z in lower case.

    A bit is set if more than half of the shingles' XXH64 hashes (seed 42) have it. A text of fewer
    words is one shingle; a text without words, or null, has fingerprint zero.
    """

    def fingerprints(texts: pd.Series) -> pd.Series:
        parts = [_fingerprints(part, shingle_words) for part in flat.portions(texts, 1_000_000)]
        return pd.Series(np.concatenate([np.empty(0, np.int64), *parts]))

    return F.pandas_udf(fingerprints, "long")(text)


def _fingerprints(texts: pd.Series, shingle_words: int) -> np.ndarray:
    digest, out = xxhash.xxh64_intdigest, np.zeros(len(texts), np.uint64)
    for row, text in enumerate(texts):
        words = (text or "").encode("utf-8", "surrogatepass").lower().split()
        if not words:
            continue
        joined = b" ".join(words)
        ends = np.cumsum([len(w) + 1 for w in words])
        starts = [0, *ends[:-shingle_words].tolist()]
        ends = (ends[shingle_words - 1 :] - 1).tolist() or [len(joined)]
        hashes = np.fromiter((digest(joined[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
        ones = np.zeros(64, np.int64)
        for at in range(0, len(hashes), 1 << 16):
            part = hashes[at : at + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8)
            ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[row] = np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0]
    return out.view(np.int64)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray order, in which successive codes differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes ^ (codes >> np.uint64(shift))
    return codes


def close_pairs(groups: np.ndarray, codes: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (a < b) of all codes of the same group that differ in at most most_bits bits.

    groups is in order and its codes are in Gray order. A node covers up to FAN_OUT successive
    nodes of one group and holds the bits they all have and the bits any of them has. The search
    starts at the topmost pairs and goes down only where the shared bits differ little enough.
    """
    levels = [(groups, codes, codes, np.arange(len(codes) + 1))]
    while len(levels[-1][0]) > len(np.unique(groups)):
        group, every, any_, _ = levels[-1]
        new = np.flatnonzero(np.diff(group, prepend=group[0] - 1))
        place = np.arange(len(group)) - np.repeat(new, np.diff(new, append=len(group)))
        first = np.flatnonzero(place % FAN_OUT == 0)
        bounds = np.append(first, len(group))
        levels.append((group[first], np.bitwise_and.reduceat(every, first), np.bitwise_or.reduceat(any_, first), bounds))
    a = b = np.arange(len(levels[-1][0]))
    for level in range(len(levels) - 1, 0, -1):
        bounds, (_, every, any_, _) = levels[level][3], levels[level - 1]
        below_a, below_b = bounds[a + 1] - bounds[a], bounds[b + 1] - bounds[b]
        steps = [(i, j) for i in range(FAN_OUT) for j in range(FAN_OUT)]
        pairs = [(bounds[a] + i, bounds[b] + j, (i < below_a) & (j < below_b)) for i, j in steps]
        a, b = (np.concatenate([p[k][p[2]] for p in pairs]) for k in (0, 1))
        a, b = a[a <= b], b[a <= b]
        differ = (every[a] & ~any_[b]) | (every[b] & ~any_[a])
        near = np.bitwise_count(differ) <= most_bits
        a, b = a[near], b[near]
    return a[a < b], b[a < b]


def close_fingerprints(fingerprints: DataFrame, most_bits: int) -> DataFrame:
    """Pairs (a, b) of the distinct fingerprints that differ in at most most_bits bits, or chains of them.

    A pattern leaves most_bits of the eight bytes open, which bounds what can share it: 65,536
    fingerprints for two bits. Pairs are listed up to their number's natural bound (a fingerprint
    has 136 neighbours within two bits under a pattern), never per document.
    """
    if not 0 <= most_bits < 8:
        raise ValueError("most_bits must be from 0 to 7")
    masks = [sum(0xFF << 8 * byte for byte in range(8) if byte not in open_) for open_ in combinations(range(8), most_bits)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    patterns = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)])
    filed = fingerprints.select("fingerprint", F.explode(patterns).alias("pattern"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches):
            codes = rows["fingerprint"].to_numpy().view(np.uint64)
            mask, bits = rows["mask"].to_numpy(), rows["bits"].to_numpy()
            group = np.cumsum(np.append(True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])))
            shared = np.repeat(*(lambda n: (n > 1, n))(np.unique(group, return_counts=True)[1]))
            codes, group = codes[shared], group[shared]
            order = np.lexsort((gray_rank(codes), group))
            codes, group = codes[order], group[order]
            if len(codes):
                a, b = close_pairs(group, codes, most_bits)
                yield pd.DataFrame({"a": codes[a].view(np.int64), "b": codes[b].view(np.int64)})

    placed = filed.select("fingerprint", "pattern.*").repartition("mask", "bits").sortWithinPartitions("mask", "bits")
    return placed.mapInPandas(search, "a long, b long").distinct()


def _whole_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted rows in portions that never part a pattern's fingerprints."""
    held, size = [], 0
    for batch in batches:
        if size >= ROWS_AT_ONCE and len(batch):
            rows = pd.concat([*held, batch], ignore_index=True)
            last = (rows[["mask", "bits"]] != rows[["mask", "bits"]].iloc[-1]).any(axis=1)
            cut = int(last.to_numpy().nonzero()[0].max(initial=-1)) + 1
            if cut:
                yield rows.iloc[:cut]
            held, size = [rows.iloc[cut:]], len(rows) - cut
        else:
            held.append(batch)
            size += len(batch)
    if size:
        yield pd.concat(held, ignore_index=True)


def near_copy_groups(documents: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """For every row: doc_id, fingerprint (16 hexadecimal digits), component_id, component_fingerprint.

    Documents whose fingerprints differ in at most most_bits bits are linked; component_id is the
    smallest doc_id that can be reached over links. Links are sought between distinct fingerprints,
    so copies cost nothing. Documents without words share fingerprint zero and are linked like any
    other. Null doc_ids are ignored in the choice of component_id. component_fingerprint is one of the
    group's fingerprints (a long) and tells groups apart even where doc_ids repeat. An empty table gives an
    empty result.
    """
    rows = stored(documents.select("doc_id", simhash(F.col("text"), shingle_words).alias("fingerprint")), "simhash")
    smallest = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    links = close_fingerprints(smallest.select("fingerprint"), most_bits)
    joined = smallest.join(connected_components(links), F.col("fingerprint") == F.col("node"), "left")
    members = stored(joined.select("fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("component")), "members")
    least = members.groupBy("component").agg(F.min("smallest").alias("component_id"))
    groups = stored(members.join(least, "component").select("fingerprint", "component_id", "component"), "groups")
    digits = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint")
    return rows.join(groups, "fingerprint").select("doc_id", digits, "component_id", F.col("component").alias("component_fingerprint"))


def without_near_copies(documents: DataFrame, shingle_words: int = 3, most_bits: int = 2) -> DataFrame:
    """The documents, with all their columns: exactly one row of each group of near-copies.

    The row with the smallest doc_id stays, null ones last; of rows that share it, one is chosen by its
    contents. Only rows whose doc_id is null or repeated need their fingerprint again to be told apart.
    """
    groups = stored(near_copy_groups(documents, shingle_words, most_bits), "near-copies")
    order = F.struct(F.col("doc_id").isNull(), F.col("doc_id"), F.col("fingerprint"))
    first = groups.groupBy("component_fingerprint").agg(F.min(order).alias("first"))
    staying = first.select(F.col("first.doc_id").alias("stays"), F.col("first.fingerprint").alias("print"))
    times = groups.groupBy("doc_id").agg(F.count("*").alias("times"))
    once = times.where("times = 1 and doc_id is not null").join(staying, F.col("doc_id") == F.col("stays")).select("stays")
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), "text")
    plain = rows.join(once, F.col("id") == F.col("stays"), "left_semi").select("document.*")
    if times.where("times > 1 or doc_id is null").isEmpty():
        return plain

    repeated = rows.join(times.where("times > 1 and doc_id is not null"), F.col("id") == F.col("doc_id"), "left_semi").unionByName(rows.where("id is null"))
    prints = F.lpad(F.lower(F.hex(simhash(F.col("text"), shingle_words))), 16, "0")
    told = repeated.select("document", "id", prints.alias("own")).join(staying, F.col("id").eqNullSafe(F.col("stays")) & (F.col("own") == F.col("print")))
    one = told.groupBy("id", "own").agg(F.max_by("document", F.xxhash64("document")).alias("document"))
    return plain.unionByName(one.select("document.*"))
