"""Removal of documents whose texts are equal but for the case of A to Z.

Every partition of the corpus builds a counting quotient filter of its text fingerprints: the high
bits of a fingerprint (the quotient) say in which run it belongs, the low bits (the remainder) are
kept in order within the run, each with its count. Filters merge without loss by merging their
sorted remainders. Only texts whose fingerprint was counted more than once move between machines,
where their bytes are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.bitmaps import bitmap, may_hold
from heatwatch.sources.workspace import stored

FINGERPRINTS_PER_FILTER = 1 << 20
ROUTING_BITS = 26
REMAINDER_BITS = np.uint64(32)


def normalised(text: str | None) -> bytes:
    """UTF-8 with A to Z in lower case and nothing else changed; null is empty."""
    return (text or "").encode("utf-8", "surrogatepass").lower()


def _fingerprints(texts: pd.Series) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(normalised(t)) for t in texts), np.uint64, len(texts))


def pack(fingerprints: np.ndarray, counts: np.ndarray) -> dict[str, bytes]:
    """A counting quotient filter: quotients with the length of their runs, sorted remainders, counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.diff(fingerprints, prepend=~fingerprints[:1]))
    fingerprints, counts = fingerprints[first], np.add.reduceat(counts, first) if len(first) else counts
    quotients, runs = np.unique(fingerprints >> REMAINDER_BITS, return_counts=True)
    parts = quotients.astype(np.uint32), runs.astype(np.uint32), fingerprints.astype(np.uint32), counts.astype(np.int64)
    return dict(zip(("quotients", "runs", "remainders", "counts"), (p.tobytes() for p in parts)))


def unpack(quotients: bytes, runs: bytes, remainders: bytes, counts: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The sorted fingerprints of a filter and their counts."""
    high = np.repeat(np.frombuffer(quotients, np.uint32).astype(np.uint64), np.frombuffer(runs, np.uint32))
    return high << REMAINDER_BITS | np.frombuffer(remainders, np.uint32), np.frombuffer(counts, np.int64)


def repeated_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints (one long column) that more than one row of documents has.

    The fingerprint space is cut into ranges, as many as keep a merged filter near
    FINGERPRINTS_PER_FILTER entries at any size of the corpus; copies within a partition are
    already one entry with a count.
    """
    ranges = 1 << max(0, documents.count() // FINGERPRINTS_PER_FILTER).bit_length()
    width = np.uint64(64 - ranges.bit_length() + 1)

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.concatenate([np.empty(0, np.uint64), *(_fingerprints(b["text"]) for b in batches)])
        found.sort()
        part = found >> width if ranges > 1 else np.zeros(len(found), np.uint64)
        for number, start in zip(*np.unique(part, return_index=True)):
            own = found[start : np.searchsorted(part, number, "right")]
            yield pd.DataFrame([{"range": int(number), **pack(own, np.ones(len(own), np.int64))}])

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        entries = [unpack(*f) for f in filters[["quotients", "runs", "remainders", "counts"]].itertuples(index=False)]
        fingerprints, counts = unpack(**pack(*(np.concatenate(x) for x in zip(*entries))))
        return pd.DataFrame({"fingerprint": fingerprints[counts > 1].view(np.int64)})

    fields = "range long, quotients binary, runs binary, remainders binary, counts binary"
    return documents.select("text").mapInPandas(build, fields).groupBy("range").applyInPandas(merge, "fingerprint long")


def _examined(documents: DataFrame) -> Column:
    """Per text: its fingerprint and SHA-256, and its normalised bytes if it may have a copy."""
    routed = documents.sparkSession.sparkContext.broadcast(bitmap(repeated_fingerprints(documents), ROUTING_BITS))

    def examine(texts: pd.Series) -> pd.DataFrame:
        fingerprints = _fingerprints(texts)
        repeated = may_hold(routed.value, ROUTING_BITS, fingerprints)
        return pd.DataFrame(
            {
                "fingerprint": fingerprints.view(np.int64),
                "sha256": [hashlib.sha256(normalised(t)).hexdigest() for t in texts],
                "bytes": [normalised(t) if r else None for t, r in zip(texts, repeated)],
            }
        )

    return F.pandas_udf(examine, "fingerprint long, sha256 string, bytes binary")("text")


def copy_groups(documents: DataFrame) -> DataFrame:
    """For every row: doc_id, keep_id, group_size, kept, text_sha256.

    Of rows with equal texts the one with the largest doc_id stays. A null text is an empty one.
    Rows that repeat a doc_id and its text count singly and share the decision; a null doc_id ranks
    below all others. An empty table gives an empty result.
    """
    rows = stored(documents.select("doc_id", _examined(documents).alias("x")).select("doc_id", "x.*"), "examined")
    groups = (
        rows.where("bytes is not null")
        .groupBy("fingerprint", "bytes")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"), F.max("sha256").alias("sha256"))
        .where("group_size > 1")
        .drop("fingerprint", "bytes")
    )
    both = rows.join(stored(groups, "copies"), "sha256", "left")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return both.select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        F.col("sha256").alias("text_sha256"),
    )


def without_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns: exactly one row of each text.

    Rows without a possible copy never leave their partition; the others are reduced to one per
    text, before and after the shuffle.
    """
    rows = documents.select(F.struct("*").alias("document"), "doc_id", _examined(documents).alias("x"))
    single = rows.where("x.bytes is null").select("document.*")
    order = F.struct("doc_id", F.xxhash64("document"))
    one = rows.where("x.bytes is not null").groupBy("x.fingerprint", "x.bytes").agg(F.max_by("document", order).alias("document"))
    return single.unionByName(one.select("document.*"))
