"""Hard negatives for contrastive training: rows of another label that score close to an anchor's positives.

The score of two vectors is their inner product. One more coordinate, which brings every row to the same
length, makes a window of scores an annulus around the anchor: the higher the score, the smaller the distance.
A tree of split points parts the space: every row belongs to its nearest split point, first among those of the
upper level, then among those below. Each split point stores the range of its distances to the rows of every
sibling. By the triangle inequality a sibling is left out if, for any split point, its range can't meet
the annulus. What remains is compared exactly.

The split points come from a bounded sample; all rows are filed under them. The rows of an upper split point form
one or more blocks of bounded size, and anchors travel to the blocks that they can't rule out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatwatch.llm.vectors import of_one_length
from heatwatch.sources.workspace import stored

SAMPLE = 4096
FAN_OUT = 16
# Entries of all vectors in a block, and of the scores that are worked on at once.
BLOCK_ENTRIES = 1 << 23
SCORES_AT_ONCE = 1 << 21
PLACE_BITS = 20
LONGEST = 1 << 42


def _unpacked(vectors: pd.Series, length: int) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.int32).reshape(-1, length).astype(float)


@dataclass
class Splits:
    """Sibling split points with their extra coordinates, and the least and largest distance of each to every sibling's rows."""

    points: np.ndarray
    extra: np.ndarray
    least: np.ndarray = field(init=False)
    most: np.ndarray = field(init=False)

    def __post_init__(self):
        self.least = np.full((len(self.points),) * 2, np.inf)
        self.most = np.full((len(self.points),) * 2, -np.inf)

    @classmethod
    def chosen(cls, x: np.ndarray, longest: float) -> Splits:
        """Far-apart points among some of the rows of x, each the farthest from those before it."""
        x = x[: 3 * FAN_OUT]
        extra = np.sqrt(np.maximum(longest - (x * x).sum(axis=1), 0))
        whole = np.column_stack([x, extra])
        picked, far = [0], np.full(len(x), np.inf)
        while len(picked) < min(FAN_OUT, len(x)):
            far = np.minimum(far, ((whole - whole[picked[-1]]) ** 2).sum(axis=1))
            if far.max() <= 0:
                break
            picked.append(int(far.argmax()))
        return cls(x[picked], extra[picked])

    def distances(self, x: np.ndarray, longest: float, on_sphere: bool) -> np.ndarray:
        """From every row of x to every split point; rows are brought to one length, anchors (off it) are not."""
        squares = (x * x).sum(axis=1)[:, None]
        near = x @ self.points.T
        if on_sphere:
            near, squares = near + np.sqrt(np.maximum(longest - squares, 0)) * self.extra, longest
        return np.sqrt(np.maximum(squares + longest - 2 * near, 0))

    def meets(self, distances: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Which siblings may hold a row between near and far from each anchor, by its distances to the split points."""
        d = distances[:, :, None]
        slack = 1e-6 * (1 + distances.max(axis=1, initial=0))[:, None]
        lower = np.maximum(d - self.most, self.least - d).max(axis=1)
        upper = (d + self.most).min(axis=1)
        return (lower <= far[:, None] + slack) & (upper >= near[:, None] - slack)


@dataclass
class Tree:
    """Two levels of split points; longest is the largest squared length of any row."""

    length: int
    longest: float
    top: Splits
    below: list[Splits]

    def filed(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Split point of each row on both levels, and its distances to all siblings there."""
        upper = self.top.distances(x, self.longest, True)
        region = upper.argmin(axis=1)
        lower = np.full((len(x), FAN_OUT), np.inf)
        for r in np.unique(region):
            own = region == r
            lower[own, : len(self.below[r].points)] = self.below[r].distances(x[own], self.longest, True)
        return region, lower.argmin(axis=1), upper, lower


def _sphere(x: np.ndarray, scores: np.ndarray, longest: float) -> np.ndarray:
    """Distance from anchors x at which rows have the given scores."""
    return np.sqrt(np.maximum((x * x).sum(axis=1) + longest - 2 * scores, 0))


def _best(scores: np.ndarray, allowed: np.ndarray, least: np.ndarray, most: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, column and score of the first `count` allowed columns of every row with least <= score <= most.

    Columns are in order of preference among equal scores.
    """
    wanted = allowed & (scores >= least[:, None]) & (scores <= most[:, None])
    places = (1 << PLACE_BITS) - 1 - np.arange(scores.shape[1])
    keys = np.where(wanted, scores.astype(np.int64) * (1 << PLACE_BITS) + places, np.iinfo(np.int64).min)
    if scores.shape[1] > count:
        column = np.argpartition(keys, -count, axis=1)[:, -count:]
    else:
        column = np.broadcast_to(np.arange(scores.shape[1]), scores.shape)
    row, place = np.nonzero(np.take_along_axis(wanted, column, axis=1))
    column = column[row, place]
    return row, column, scores[row, column]


class Index:
    """All rows, filed in a tree and in blocks."""

    def __init__(self, rows: DataFrame, length: int):
        squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
        count, longest = rows.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(0.0))).first()
        if longest >= LONGEST:
            raise ValueError(f"the squared length of a vector is {longest:.3g}; scores are exact below {LONGEST}. Scale vectors down.")
        self.length, self.block_rows = length, min(1 << PLACE_BITS - 2, max(1, BLOCK_ENTRIES // max(length, 1)))

        def pack(vectors: pd.Series) -> pd.Series:
            return pd.Series([np.asarray(v, np.int32).tobytes() for v in vectors], dtype=object)

        packed = rows.select("vec_id", F.col("label").cast("long").alias("label"), "anchor", F.pandas_udf(pack, "binary")("vector").alias("packed"))
        chance = F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1 << 30)) / (1 << 30)
        sample = packed.where(chance < SAMPLE / max(count, 1)).limit(2 * SAMPLE).toPandas().sort_values("vec_id")
        if not len(sample):
            sample = packed.limit(1).toPandas()
        self.sample = sample["vec_id"].to_numpy(), sample["label"].to_numpy(), _unpacked(sample["packed"], max(length, 1))
        self.tree = self._grown(self.sample[2], longest)
        self.rows = stored(self._filed(packed), "filed")
        self._measure()

    def _grown(self, x: np.ndarray, longest: float) -> Tree:
        x = x if len(x) else np.zeros((1, max(self.length, 1)))
        top = Splits.chosen(x, longest)
        region = top.distances(x, longest, True).argmin(axis=1)
        return Tree(self.length, longest, top, [Splits.chosen(x[region == r] if (region == r).any() else top.points[r : r + 1], longest) for r in range(len(top.points))])

    def _filed(self, packed: DataFrame) -> DataFrame:
        tree = self.tree

        def file(vectors: pd.Series) -> pd.DataFrame:
            region, leaf, _, _ = tree.filed(_unpacked(vectors, tree.length))
            return pd.DataFrame({"region": region.astype(np.int32), "leaf": leaf.astype(np.int32)})

        return packed.withColumn("filed", F.pandas_udf(file, "region int, leaf int")("packed")).select("vec_id", "label", "anchor", "packed", "filed.*")

    def _measure(self) -> None:
        """Store the ranges of distances and the number of blocks of every region."""
        tree = self.tree

        def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            least, most = np.full((FAN_OUT + 1, FAN_OUT, FAN_OUT), np.inf), np.full((FAN_OUT + 1, FAN_OUT, FAN_OUT), -np.inf)
            for batch in batches:
                region, leaf, upper, lower = tree.filed(_unpacked(batch["packed"], tree.length))
                upper = np.pad(upper, ((0, 0), (0, FAN_OUT - upper.shape[1])), constant_values=np.inf)
                for r in range(FAN_OUT):
                    own = region == r
                    if own.any():
                        least[FAN_OUT, :, r] = np.minimum(least[FAN_OUT, :, r], upper[own].min(axis=0))
                        most[FAN_OUT, :, r] = np.maximum(most[FAN_OUT, :, r], upper[own].max(axis=0))
                    for j in np.unique(leaf[own]):
                        at = own & (leaf == j)
                        least[r, :, j] = np.minimum(least[r, :, j], lower[at].min(axis=0))
                        most[r, :, j] = np.maximum(most[r, :, j], lower[at].max(axis=0))
            seen = np.flatnonzero(np.isfinite(least) & np.isfinite(most))
            yield pd.DataFrame({"cell": seen, "least": least.ravel()[seen], "most": most.ravel()[seen]})

        cells = self.rows.select("packed").mapInPandas(ranges, "cell int, least double, most double")
        for row in cells.groupBy("cell").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect():
            node, i, j = np.unravel_index(row.cell, (FAN_OUT + 1, FAN_OUT, FAN_OUT))
            splits = tree.top if node == FAN_OUT else tree.below[node]
            splits.least[i, j], splits.most[i, j] = row.least, row.most
        self.blocks = np.zeros(FAN_OUT, int)
        for row in self.rows.groupBy("region").count().collect():
            self.blocks[row.region] = -(-row["count"] // self.block_rows)

    def search(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Rows whose scores fall in the anchors' windows, among them the first `count` of every window.

        anchors has vec_id, label, packed, key (tells anchors apart) and the arrays least and most: the windows' ends.
        Returns key, vec_id, score of rows with the same label but another vec_id, or with another label.
        """
        tree, blocks, length = self.tree, self.blocks, self.length
        sample_id, sample_label, sample = self.sample
        order = np.argsort(sample_id, kind="stable")
        sample_id, sample_label, sample = sample_id[order], sample_label[order], sample[order]

        def allowed(batch: pd.DataFrame, ids: np.ndarray, labels: np.ndarray) -> np.ndarray:
            alike = batch["label"].to_numpy()[:, None] == labels
            return alike & (batch["vec_id"].to_numpy()[:, None] != ids) if same_label else ~alike

        def windows(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
            """The first window of every anchor, then the second, and so on; (1, 0) where there is none."""
            for k in range(batch["least"].map(len).max()):
                pairs = [(a[k], b[k]) if k < len(a) else (1, 0) for a, b in zip(batch["least"], batch["most"])]
                yield tuple(np.array(pairs, float).T)

        def annulus(x: np.ndarray, limits: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
            """The nearest and farthest distance at which any of an anchor's windows has rows."""
            lowest = np.min([np.where(a <= b, a, tree.longest) for a, b in limits], axis=0)
            highest = np.max([np.where(a <= b, b, -tree.longest) for a, b in limits], axis=0)
            return _sphere(x, highest, tree.longest), _sphere(x, lowest, tree.longest)

        def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Narrow the windows by what the sample holds, and send anchors to the blocks they can't rule out."""
            for whole in batches:
                for start in range(0, len(whole), 256):
                    batch = whole.iloc[start : start + 256]
                    x = _unpacked(batch["packed"], length)
                    scores, may = x @ sample.T, allowed(batch, sample_id, sample_label)
                    narrowed = []
                    for least, most in windows(batch):
                        row, _, score = _best(scores, may, least, most, count)
                        full = np.bincount(row, minlength=len(batch)) >= count
                        lowest = np.full(len(batch), np.inf)
                        np.minimum.at(lowest, row, score)
                        narrowed.append((np.where(full, np.maximum(least, lowest), least), most))
                    there = np.array([a <= b for a, b in narrowed])
                    ends = {name: [c[t].astype(np.int64) for c, t in zip(np.array(w).T, there.T)] for name, w in zip(("least", "most"), zip(*narrowed))}
                    batch = batch.assign(kind=1, leaf=-1, **ends)
                    meets = tree.top.meets(tree.top.distances(x, tree.longest, False), *annulus(x, narrowed)) & there.any(axis=0)[:, None]
                    for region in np.flatnonzero(meets.any(axis=0)):
                        for block in range(blocks[region]):
                            yield batch[meets[:, region]].assign(region=region, block=block)

        def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            """Rows of a block come before its anchors, which pass by in batches."""
            place, held, leaves = None, [], []
            for batch in batches:
                run = batch[["region", "block", "kind"]].to_numpy()
                starts = np.flatnonzero(np.append(True, (run[1:] != run[:-1]).any(axis=1)))
                for start, stop in zip(starts, [*starts[1:], len(batch)]) if len(batch) else ():
                    part, (region, block, kind) = batch.iloc[start:stop], run[start]
                    if place != (region, block):
                        place, held, leaves = (region, block), [], []
                    if kind == 0:
                        held.append(part[["vec_id", "label", "packed", "leaf"]])
                        continue
                    if held:
                        rows, held = pd.concat(held).sort_values("vec_id", kind="stable"), []
                        leaves = [(leaf, own["vec_id"].to_numpy(), own["label"].to_numpy(), _unpacked(own["packed"], length)) for leaf, own in rows.groupby("leaf")]
                    yield from scored(part, tree.below[region], leaves)

        def scored(anchors: pd.DataFrame, splits: Splits, leaves: list) -> Iterator[pd.DataFrame]:
            x = _unpacked(anchors["packed"], length)
            limits = list(windows(anchors))
            meets = splits.meets(splits.distances(x, tree.longest, False), *annulus(x, limits))
            for leaf, ids, labels, vectors in leaves:
                chosen = np.flatnonzero(meets[:, leaf])
                step = max(1, SCORES_AT_ONCE // len(ids))
                for at in (chosen[i : i + step] for i in range(0, len(chosen), step)):
                    some = anchors.iloc[at]
                    scores, may = x[at] @ vectors.T, allowed(some, ids, labels)
                    found = [_best(scores, may, least[at], most[at], count) for least, most in limits]
                    cells = np.unique(np.concatenate([row * len(ids) + column for row, column, _ in found]))
                    row, column = cells // len(ids), cells % len(ids)
                    yield pd.DataFrame({"key": some["key"].to_numpy()[row], "vec_id": ids[column], "score": scores[row, column].astype(np.int64)})

        fields = "vec_id long, label long, packed binary, key long, least array<long>, most array<long>, kind int, leaf int, region int, block int"
        routed = anchors.select("vec_id", "label", "packed", "key", "least", "most").mapInPandas(route, fields)
        parts = F.create_map(*[F.lit(int(x)) for r, n in enumerate(self.blocks) for x in (r, max(n, 1))])
        block = F.pmod(F.xxhash64("vec_id", "packed"), parts[F.col("region")]).cast("int")
        own = self.rows.select("vec_id", "label", "packed", F.lit(0).cast("long").alias("key"), F.lit(0).alias("kind"), "leaf", "region", block.alias("block"))
        both = own.unionByName(routed, allowMissingColumns=True)
        dealt = both.repartition("region", "block").sortWithinPartitions("region", "block", "kind")
        return dealt.mapInPandas(compare, "key long, vec_id long, score long")


def hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 10,
    least_percent: int = 30,
    most_percent: int = 90,
) -> DataFrame:
    """For every anchor and each of its positives, the highest-scoring rows of another label in a window.

    rows has vec_id (a long), label (a whole number) and vector, an array of longs with a squared length below
    2**42. An anchor's positives are the first `positives` other rows of its label by score; the window of
    a positive runs from least_percent to most_percent of its score. Equal scores go by the smaller vec_id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.

    Rows with a null vec_id, label or vector, with a null entry, or with a vector of an unusual length take no part. A
    positive without any row in its window, such as one with a negative score, has no result. Rows with one vec_id are never each
    other's positives; anchors that repeat as a whole count once.
    """
    usable, length = of_one_length(rows.where("vec_id is not null and label is not null").withColumn("anchor", F.coalesce(is_anchor, F.lit(False))), "vector")
    usable = stored(usable.select("vec_id", "label", "vector", "anchor"), "vectors")
    index = Index(usable, length)
    key = F.xxhash64("vec_id", "label", "packed").alias("key")
    anchors = stored(index.rows.where("anchor").select("vec_id", "label", "packed", key).dropDuplicates(["key"]), "anchors")
    anywhere = {"least": F.array(F.lit(-LONGEST)), "most": F.array(F.lit(LONGEST))}

    def first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    near = first(index.search(anchors.withColumns(anywhere), positives, True), ["key"], positives)
    limits = [F.ceil(F.col("score") * least_percent / 100).alias("least"), F.floor(F.col("score") * most_percent / 100).alias("most")]
    near = stored(near.select("key", F.col("rank").alias("place"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), *limits), "positives")
    windows = near.where("least <= most").groupBy("key").agg(F.collect_list(F.struct("least", "most")).alias("w")).select("key", F.col("w.least"), F.col("w.most"))
    found = index.search(anchors.join(windows, "key"), negatives, False)
    inside = found.join(near, "key").where("score between least and most")
    ranked = first(inside, ["key", "place"], negatives)
    return ranked.join(anchors.select("key", F.col("vec_id").alias("anchor_id")), "key").select(
        "anchor_id",
        "positive_id",
        "rank",
        F.col("vec_id").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
