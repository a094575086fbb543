"""Connected components against a plain union-find."""

from __future__ import annotations

import random

from heatwatch.operators.graph import connected_components


def components(links):
    parent = {}

    def root(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        if a is not None and b is not None and a != b:
            a, b = sorted((root(a), root(b)))
            parent[b] = a
    return {x: root(x) for x in parent}


def test_random_links_chains_stars_and_odd_rows(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    links += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(60)]
    links += [(7, 7), (None, 3), (5, None), *links[:20]]
    rng.shuffle(links)
    found = connected_components(spark.createDataFrame(links, "x long, y long")).collect()
    assert len(found) == len({r.node for r in found})
    assert {r.node: r.component for r in found} == components(links)


def test_no_links(spark):
    assert connected_components(spark.createDataFrame([], "x long, y long")).count() == 0
