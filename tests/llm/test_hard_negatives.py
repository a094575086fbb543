"""Hard negatives against a search that compares every anchor with every row."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from heatwatch.llm import hard_negatives as mining


def plain(rows, is_anchor, positives, negatives):
    out = []
    for anchor, label, vector in dict.fromkeys((i, k, tuple(v)) for i, k, v in rows if is_anchor(i)):
        scored = sorted((-int(np.dot(vector, v)), i, k) for i, k, v in rows)
        for score, positive in [(-s, i) for s, i, k in scored if k == label and i != anchor][:positives]:
            inside = [(i, -s) for s, i, k in scored if k != label and 30 * score <= -100 * s <= 90 * score][:negatives]
            out += [(anchor, positive, rank, i, score, s) for rank, (i, s) in enumerate(inside, 1)]
    return sorted(out)


@pytest.mark.parametrize("clusters", [0, 12])
def test_negatives_equal_a_full_comparison(spark, monkeypatch, clusters):
    monkeypatch.setattr(mining, "BLOCK_ENTRIES", 8 * 150)
    monkeypatch.setattr(mining, "SAMPLE", 300)
    rng = np.random.default_rng(clusters)
    x = rng.normal(0, 60, (900, 8))
    if clusters:
        x = rng.normal(0, 200, (clusters, 8))[rng.integers(0, clusters, 900)] + x / 8
    x = np.floor(x).astype(int)
    x[200:500] = x[7]  # A third of the rows are copies.
    x[500] = 0
    rows = [(int(i), int(k), v) for i, k, v in zip(range(900), rng.integers(0, 4, 900), x.tolist())]
    rows += [rows[7], rows[20], rows[20], (2000, 9, x[3].tolist()), (-30, 1, x[4].tolist())]
    odd = [(3000, None, x[0].tolist()), (3010, 1, None), (3020, 1, [1, None, 3, 4, 5, 6, 7, 8]), (3030, 1, [1, 2]), (None, 1, x[0].tolist())]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], "vec_id long, label int, vector array<long>, key string, block int").repartition(4)
    found = mining.hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4).collect()
    assert sorted(map(tuple, found)) == plain(rows, lambda i: i % 10 == 0, 3, 4)


def test_ranges_rule_out_siblings_but_no_row_in_the_annulus():
    rng = np.random.default_rng(3)
    x = np.floor(rng.normal(0, 300, (20, 4))[rng.integers(0, 20, 2000)] + rng.normal(0, 9, (2000, 4)))
    longest = (x * x).sum(axis=1).max()
    splits = mining.Splits.chosen(x, longest)
    distances = splits.distances(x, longest, True)
    owner = distances.argmin(axis=1)
    for j in np.unique(owner):
        splits.least[:, j], splits.most[:, j] = distances[owner == j].min(axis=0), distances[owner == j].max(axis=0)
    anchors = x[:50]
    best = np.sort(anchors @ x.T, axis=1)[:, -10]
    near, far = np.zeros(50), np.sqrt((anchors * anchors).sum(axis=1) + longest - 2 * best)
    meets = splits.meets(splits.distances(anchors, longest, False), near, far)
    assert all(meets[i, owner[x @ a >= b]].all() for i, (a, b) in enumerate(zip(anchors, best)))
    assert meets.mean() < 0.7


def test_without_rows_or_partners(spark):
    schema = "vec_id long, label int, vector array<long>"
    for rows in ([], [(0, 1, [1, 2])], [(0, 1, [1, 2]), (1, 2, [1, 2])], [(0, 1, [-5, 2]), (1, 1, [5, 2]), (2, 2, [1, 1])]):
        assert mining.hard_negatives(spark.createDataFrame(rows, schema), F.lit(True)).count() == 0
    with pytest.raises(ValueError, match="Scale"):
        mining.hard_negatives(spark.createDataFrame([(0, 1, [1 << 30])], schema), F.lit(True))
