"""Removal of passages that documents share, by seed and extend.

Seeds: among the word runs of every window the one with the smallest hash is its anchor, so equal
passages have equal anchors wherever they stand. Anchors that the corpus holds once lead nowhere;
they are counted, not moved with their documents. Extension: each anchor found more than once is
extended both ways to every window around it, and the document that comes first keeps the window.
All other occurrences go, and overlapping ones join into maximal repeats.

Windows are compared by a 64-bit hash of all their words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatwatch.llm import flat
from heatwatch.llm.bitmaps import bitmap, may_hold

ANCHOR_WORDS = 8
ROUTING_BITS = 27
BLOCK = 1 << 19


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every `width` successive words, put together from runs of 1, 2, 4, ... words."""
    out, done, piece, size = None, 0, words, 1
    while width:
        if width & 1:
            count = max(len(piece) - done, 0)
            out = piece if out is None else flat.mix(out[:count] * np.uint64(5) + piece[done:])
            done += size
        piece = flat.mix(piece[:-size] * np.uint64(3) + piece[size:])
        size, width = size * 2, width >> 1
    return out


def anchors(runs: np.ndarray, span: int) -> np.ndarray:
    """For every `span` successive runs the place of the one with the smallest hash, the first if tied."""
    out = [np.empty(0, np.int64)]
    for start in range(0, max(len(runs) - span + 1, 0), BLOCK):
        block = runs[start : start + BLOCK + span - 1]
        least = (block & ~np.uint64(2 * BLOCK - 1)) | np.arange(len(block), dtype=np.uint64)
        width = 1
        while 2 * width <= span:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        least = np.minimum(least[: len(block) - span + 1], least[span - width :])
        out.append(start + (least & np.uint64(2 * BLOCK - 1)).astype(np.int64))
    return np.concatenate(out)


class Windows:
    """Every window of `width` words that lies within one of the texts."""

    def __init__(self, texts: pd.Series, width: int):
        data, bounds = flat.utf8(texts)
        starts, ends, self.first = flat.words(data, bounds)
        words = flat.span_hashes(data, starts, ends)
        anchor = min(ANCHOR_WORDS, width)
        text = np.repeat(np.arange(len(texts)), np.diff(self.first))
        last = self.first[1:][text] - width
        self.start = np.flatnonzero(np.arange(len(words)) <= last)
        self.text = text[self.start]
        runs = run_hashes(words, anchor)
        self.anchor_at = anchors(runs, width - anchor + 1)[self.start] if len(self.start) else self.start
        self.anchor = runs[self.anchor_at] if len(self.start) else words[:0]
        self.words, self.width = words, width

    def routed(self, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, start and hash of the windows whose anchor may stand elsewhere too."""
        chosen = may_hold(filled, ROUTING_BITS, self.anchor)
        start = self.start[chosen]
        return self.text[chosen], start, run_hashes(self.words, self.width)[start] if len(start) else self.words[:0]


def without_repeats(documents: DataFrame, width: int = 20) -> DataFrame:
    """For every row: doc_id, text (the words kept, joined by one space), n_words, n_removed.

    A word goes if it lies in a window of `width` words that also begins earlier, in a document
    with a smaller doc_id or further up in the same one. Windows are judged on the texts as given.
    A null text has no words. Rows that share a doc_id count as one document and don't remove each
    other's words; null doc_ids come last. An empty table gives an empty result.
    """
    context = documents.sparkSession.sparkContext

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in flat.portions(batch["text"]):
                windows = Windows(part, width)
                changed = np.flatnonzero(np.diff(windows.anchor_at, prepend=-1))
                yield pd.DataFrame({"anchor": windows.anchor[changed].view(np.int64)})

    found = documents.select("text").mapInPandas(seeds, "anchor long")
    repeated = found.groupBy("anchor").agg(F.count("*").alias("places")).where("places > 1").select("anchor")
    routed = context.broadcast(bitmap(repeated, ROUTING_BITS))

    def extend(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in flat.portions(batch["text"]):
                text, _, window = Windows(part, width).routed(routed.value)
                once = np.unique(flat.mix(window + text.astype(np.uint64)), return_index=True)[1]
                once.sort()
                yield pd.DataFrame({"doc_id": batch["doc_id"].loc[part.index].to_numpy()[text[once]], "window": window[once].view(np.int64)})

    id_type = documents.schema["doc_id"].dataType.simpleString()
    windows = documents.select("doc_id", "text").mapInPandas(extend, f"doc_id {id_type}, window long")
    first = windows.groupBy("window").agg(F.min("doc_id").alias("owner"))
    owned = first.groupBy("owner").agg(F.collect_list("window").alias("owned"))

    def remove(texts: pd.Series, owned: pd.Series) -> pd.DataFrame:
        parts = [_remove(part, owned.loc[part.index], width, routed.value) for part in flat.portions(texts)]
        return pd.concat(parts, ignore_index=True) if parts else pd.DataFrame({"text": [], "n_words": [], "n_removed": []})

    kept = F.pandas_udf(remove, "text string, n_words long, n_removed long")("text", "owned")
    rows = documents.select("doc_id", "text").join(owned, F.col("doc_id").eqNullSafe(F.col("owner")), "left")
    return rows.select("doc_id", kept.alias("kept")).select("doc_id", "kept.*")


def _remove(texts: pd.Series, owned: pd.Series, width: int, filled: np.ndarray) -> pd.DataFrame:
    windows = Windows(texts, width)
    text, start, window = windows.routed(filled)
    key = flat.mix(window) + text.astype(np.uint64)
    own = [np.empty(0, np.uint64)]
    own += [flat.mix(np.asarray(o, np.int64).view(np.uint64)) + np.uint64(i) for i, o in enumerate(owned) if o is not None]
    keeps = np.zeros(len(key), bool)
    keeps[np.unique(key, return_index=True)[1]] = True
    keeps &= np.isin(key, np.concatenate(own))
    gone = start[~keeps]
    count = len(windows.words)
    depth = np.bincount(gone, minlength=count + 1) - np.bincount(gone + width, minlength=count + 1)
    stays = np.cumsum(depth)[:count] == 0
    first, out = windows.first, []
    removed = np.append(0, np.cumsum(~stays))[first]
    for i, words in enumerate((t or "").encode("utf-8", "surrogatepass").split() for t in texts):
        if removed[i + 1] > removed[i]:
            words = [w for w, stay in zip(words, stays[first[i] : first[i + 1]].tolist()) if stay]
        out.append(b" ".join(words).decode("utf-8", "replace"))
    return pd.DataFrame({"text": out, "n_words": np.diff(first), "n_removed": np.diff(removed)})
