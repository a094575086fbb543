"""A supervised text classifier on learned vectors of hashed words and character n-grams.

A document is the average of the vectors of its words, its pairs of successive words and its runs
of four characters, each found by hash in one table; all pairs of a word with itself share a vector,
so that what is learned from one repeated word holds for others. A softmax layer turns the average into class
probabilities, starting from how common each class is. Table and layer are trained together by stochastic gradient descent in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm import flat

SLOT_BITS = 18
DIMENSIONS = 8
NGRAM = 4
SAMPLE = 3000
EPOCHS = 6
RATE = 0.5


def features(texts: pd.Series) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Per portion of texts, for each kind of feature: hashed slots, and where each text's begin and end."""
    for part in flat.portions(texts.fillna(""), 500_000):
        data, bounds = flat.utf8(part)
        starts, ends, first = flat.words(data, bounds)
        word = flat.span_hashes(data, starts, ends)
        pair = flat.mix(np.where(word[:-1] == word[1:], np.uint64(0), word[:-1] * np.uint64(3) + word[1:]))
        points = np.frombuffer("".join(part).encode("utf-32-le", "surrogatepass"), np.uint32)
        run = np.zeros(max(len(points) - NGRAM + 1, 0), np.uint32)
        for i in range(NGRAM):
            run = (run ^ points[i : i + len(run)]) * np.uint32(0x9E3779B1)
            run ^= run >> np.uint32(15)
        yield [
            ((word >> np.uint64(64 - SLOT_BITS)).astype(np.int32), first),
            _within((pair >> np.uint64(64 - SLOT_BITS)).astype(np.int32), np.diff(first), 2),
            _within(run * np.uint32(0x85EBCA6B) >> np.uint32(32 - SLOT_BITS), part.str.len().to_numpy(np.int64), NGRAM),
        ]


def _within(windows: np.ndarray, lengths: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The windows of `width` symbols that lie within one text, and each text's bounds among them."""
    keep = np.ones(lengths.sum(), bool)
    ends = np.cumsum(lengths)
    for i in range(1, width):
        keep[np.maximum(ends - i, ends - lengths)[lengths > 0]] = False
    return windows[keep[: len(windows)]], np.append(0, np.cumsum(np.maximum(lengths - width + 1, 0)))


@dataclass
class Classifier:
    """Trained table and layer; for two classes, scoring needs one number per slot."""

    vectors: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def weights(self) -> np.ndarray:
        """What a feature adds to the log-odds of class 1."""
        return (self.vectors @ (self.layer[1] - self.layer[0])).astype(np.float32)

    def log_odds(self, texts: pd.Series, weights: np.ndarray) -> np.ndarray:
        out = [np.empty(0)]
        for kinds in features(texts):
            total = count = 0
            for slots, bounds in kinds:
                sums = np.append(0, np.cumsum(weights[slots], dtype=np.float64))
                total, count = total + sums[bounds[1:]] - sums[bounds[:-1]], count + np.diff(bounds)
            out.append(total / np.maximum(count, 1))
        return np.concatenate(out) + self.bias[1] - self.bias[0]


def train(texts: pd.Series, labels: np.ndarray, seed: int = 3) -> Classifier:
    """Stochastic gradient descent over the labelled texts, one at a time, with a falling rate."""
    rng = np.random.default_rng(seed)
    vectors = rng.normal(0, 1 / DIMENSIONS, (1 << SLOT_BITS, DIMENSIONS)).astype(np.float32)
    layer = np.zeros((2, DIMENSIONS), np.float32)
    bias = np.log(np.bincount(labels, minlength=2) + 1.0).astype(np.float32)
    counted = []
    for kinds in features(texts):
        for i in range(len(kinds[0][1]) - 1):
            slot, count = np.unique(np.concatenate([slots[b[i] : b[i + 1]] for slots, b in kinds]), return_counts=True)
            counted.append((slot, (count / max(count.sum(), 1)).astype(np.float32)))
    for epoch in range(EPOCHS):
        rate = RATE * (1 - epoch / EPOCHS)
        for i in rng.permutation(len(counted)):
            slot, share = counted[i]
            mean = share @ vectors[slot]
            scores = layer @ mean + bias
            error = np.exp(scores - scores.max())
            error /= error.sum()
            error[labels[i]] -= 1
            down = error @ layer
            layer -= rate * np.outer(error, mean)
            vectors[slot] -= (rate / max(float(share @ share), 1e-3)) * np.outer(share, down)
    return Classifier(vectors, layer, bias)


def fit(documents: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> Classifier | None:
    """Train on labelled (doc_id, label 0 or 1) rows of documents, whole texts; None without any.

    At most about `sample` labelled rows are used, chosen by a hash of doc_id, so the driver's memory
    doesn't depend on how many there are. Rows without a label are left out.
    """
    known = labelled.where("label in (0, 1) and doc_id is not null").dropDuplicates(["doc_id"])
    share = sample / max(known.count(), 1)
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) < share * (1 << 30)).limit(2 * sample)
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", "label")), "doc_id").orderBy("doc_id", "text")
    found = rows.limit(2 * sample).toPandas()
    return train(found["text"], found["label"].to_numpy(int)) if len(found) else None


def quality(text: Column, classifier: Classifier | None) -> Column:
    """Probability (0 to 1) that a text belongs to class 1.

    A null or empty text gets what the classifier knows without features; without a classifier
    every text gets 0.5.
    """
    if classifier is None:
        return F.lit(0.5)
    weights, small = classifier.weights(), Classifier(np.empty((0, 0)), np.empty((0, 0)), classifier.bias)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-small.log_odds(texts, weights))))

    return F.pandas_udf(score, "double")(text)
