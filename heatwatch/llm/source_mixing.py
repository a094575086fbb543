"""Mixing the documents of several sources to given shares of all words.

Each source gets a target number of words. The documents of a source are counted by exact length;
as many of each length are taken as keep the source's spread of lengths, and what is then left of
the target is filled by a bounded-knapsack search over the lengths that remain. Which documents of
a length are taken is a seeded, repeatable choice.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.llm import flat
from heatwatch.sources.workspace import stored

# Documents of one source and length are ranked in so many slices, so that no task ranks all of them.
SLICES = 256
KNAPSACK_WORDS = 1 << 16


def word_count(text: Column) -> Column:
    """Number of words of a text (see flat); null has none."""

    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(np.concatenate([np.diff(flat.words(*flat.utf8(part))[2]) for part in flat.portions(texts)] or [[]]), dtype="int64")

    return F.pandas_udf(count, "long")(text)


def repeating_weights(sources: list[str | None]) -> dict[str | None, float]:
    """Weights 1, 2, 3, 1, 2, 3, ... for the sources by code point, a null source last."""
    return {s: 1 + i % 3 for i, s in enumerate(sorted(sources, key=lambda s: (s is None, s or "")))}


def targets(sizes: dict[str | None, int], weights: dict[str | None, float], most_repeats: int) -> dict[str | None, float]:
    """Share all words by weight; what a source can't fill with most_repeats copies goes to the others."""
    out, open_, left = {}, {s for s in sizes if weights[s] > 0}, float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        share = {s: left * weights[s] / total for s in open_}
        full = [s for s in open_ if share[s] > most_repeats * sizes[s]]
        out |= {s: float(most_repeats * sizes[s]) for s in full} if full else share
        if not full:
            break
        open_ -= set(full)
        left -= sum(out[s] for s in full)
    return {s: out.get(s, 0.0) for s in sizes}


def fill_knapsack(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many items of each size to take so that their sum comes as near to budget as can be, from below.

    Reached sums are kept exactly, in slots: one for each of the KNAPSACK_WORDS sums up to budget, and
    equally wide ones, each with the first sum that falls in it, for what lies below. So the result is
    the best possible for budgets up to KNAPSACK_WORDS. Copies of a size are added in powers of two.
    """
    fine = max(budget - KNAPSACK_WORDS, 0)
    width = fine // KNAPSACK_WORDS + 1
    coarse = -(-fine // width)
    sums = np.full(coarse + budget - fine + 1, -1)
    last_size, copies, before = (np.zeros(len(sums), np.int64) for _ in range(3))
    sums[0] = 0
    for i in np.flatnonzero((sizes > 0) & (sizes <= budget) & (counts > 0)):
        left, some = min(int(counts[i]), budget // int(sizes[i])), 1
        while left and sums[-1] < 0:
            some = min(some, left)
            start = np.flatnonzero(sums >= 0)
            end = sums[start] + some * int(sizes[i])
            start, end = start[end <= budget], end[end <= budget]
            slot = np.where(end < fine, end // width, coarse + end - fine)
            slot, first = np.unique(slot, return_index=True)
            new = sums[slot] < 0
            slot, first = slot[new], first[new]
            sums[slot], last_size[slot], copies[slot], before[slot] = end[first], i, some, start[first]
            left, some = left - some, 2 * some
    taken, at = np.zeros(len(sizes), np.int64), int(np.argmax(sums))
    while sums[at]:
        taken[last_size[at]] += copies[at]
        at = before[at]
    return taken


def shortest_documents(sizes: np.ndarray, counts: np.ndarray, most_words: int) -> np.ndarray:
    """How many of each size belong to the shortest documents, up to most_words in all."""
    out = np.zeros_like(counts)
    for i in np.argsort(sizes, kind="stable"):
        if sizes[i] > most_words:
            break
        out[i] = min(int(counts[i]), most_words // max(int(sizes[i]), 1))
        most_words -= int(out[i] * sizes[i])
    return out


def documents_by_size(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take for about budget words in all.

    Every size first gets its share, rounded, and a knapsack search over the documents that are left fills
    the rest; a second, exact search may exchange the shortest ones. If that can't meet the budget, as with a
    few very long documents, the search gets more of them to choose from.
    """
    total = int(sizes @ counts)
    if budget >= total:
        return counts
    exact = counts * (budget / total)
    shares = np.floor(exact).astype(np.int64)
    left = budget - int(sizes @ shares)
    for i in np.argsort(shares - exact, kind="stable"):
        if left <= KNAPSACK_WORDS:
            break
        if sizes[i] <= left and shares[i] < counts[i]:
            shares[i] += 1
            left -= int(sizes[i])
    best = np.zeros(len(sizes), np.int64)
    for held in (shares, shares // 2, 0 * shares):
        taken = held + fill_knapsack(sizes, counts - held, budget - int(sizes @ held))
        held = taken - shortest_documents(sizes, taken, KNAPSACK_WORDS - budget + int(sizes @ taken))
        taken = held + fill_knapsack(sizes, counts - held, budget - int(sizes @ held))
        best = max(best, taken, key=lambda t: int(sizes @ t))
        if int(sizes @ best) == budget:
            break
    return best


def mix(
    documents: DataFrame,
    weights: Callable[[list[str | None]], dict[str | None, float]] = repeating_weights,
    most_repeats: int = 3,
    seed: int = 20,
) -> DataFrame:
    """Copies of each document in the mix: doc_id, source, size, source_size, target, copies.

    Every row of documents gets one row, with all its words counted. A source is taken whole as
    often as its target holds, and then in part. One row per source reaches the driver, as the
    weights do. A document without words has copies but adds nothing. Rows that are equal in doc_id
    and size are interchangeable: the number taken of them is exact, which of them is not. A null
    source is a source of its own; an empty table gives an empty result.
    """
    sized = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    sizes = {r.source: r.words for r in sized.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    wanted = targets(sizes, weights(list(sizes)), most_repeats)
    passes = {s: min(int(wanted[s] // n), most_repeats) if n else 0 for s, n in sizes.items()}
    numbered = [(i, s, sizes[s], wanted[s], passes[s], round(wanted[s]) - passes[s] * sizes[s]) for i, s in enumerate(sizes)]
    sources = documents.sparkSession.createDataFrame(
        numbered, "source_no int, name string, source_size long, target double, passes int, budget long"
    )
    order = F.xxhash64(F.lit(seed), "doc_id", "size")
    rows = sized.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("name"))).select(
        "doc_id", "source", "size", "source_no", "source_size", "target", "passes", order.alias("order"), F.pmod(order, F.lit(SLICES)).alias("slice")
    )
    budgets = {i: budget for i, *_, budget in numbered}

    def choose(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("size")
        return lengths.assign(rows=documents_by_size(lengths["size"].to_numpy(), lengths["rows"].to_numpy(), budgets[lengths["source_no"].iloc[0]]))

    length, key = ["source_no", "size"], ["source_no", "size", "slice"]
    cells = rows.groupBy(*key).agg(F.count("*").alias("rows"))
    lengths = rows.groupBy(*length).agg(F.count("*").alias("rows"))
    chosen = lengths.groupBy("source_no").applyInPandas(choose, "source_no int, size long, rows long").withColumnRenamed("rows", "wanted")
    before = F.sum("rows").over(Window.partitionBy(*length).orderBy("slice")) - F.col("rows")
    taken = F.least(F.col("wanted") - F.col("before"), F.col("rows"))
    chosen = cells.withColumn("before", before).join(chosen, length).where("wanted > before").select(*key, taken.alias("taken"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy("order", "doc_id"))
    extra = (F.col("place") <= F.coalesce("taken", F.lit(0))).cast("int")
    return (
        rows.withColumn("place", place)
        .join(chosen, key, "left")
        .select("doc_id", "source", "size", "source_size", "target", (F.col("passes") + extra).alias("copies"))
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: every document as often as mix() takes it, with all its columns.

    Rows with the same doc_id and the same number of words get the same number of copies, the
    largest that mix() gives to one of them.
    """
    plan = mix(documents, **options).groupBy("doc_id", "size").agg(F.max("copies").alias("copies")).where("copies > 0")
    rows = documents.select(F.struct("*").alias("document"), F.col("doc_id").alias("id"), word_count(F.col("text")).alias("words"))
    copies = rows.join(plan, F.col("id").eqNullSafe(F.col("doc_id")) & (F.col("words") == F.col("size")))
    return copies.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")
