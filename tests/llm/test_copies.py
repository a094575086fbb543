"""Exact copies, near-copies and shared passages against plain versions that compare everything."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import xxhash

from conftest import prose
from heatwatch.llm import exact_dedup, simhash_dedup, substring_dedup


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_copy_groups(documents, rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[lower(text)].append(doc_id)
    found = {r.doc_id: r for r in exact_dedup.copy_groups(documents).collect()}
    assert len(found) == len(rows)
    for doc_id, text, _ in rows:
        own = groups[lower(text)]
        sha = hashlib.sha256(lower(text).encode()).hexdigest()
        assert tuple(found[doc_id]) == (doc_id, max(own), len(own), doc_id == max(own), sha)


def test_one_row_of_each_text_stays_even_if_rows_repeat(spark, documents, rows):
    repeated = documents.unionByName(documents).unionByName(documents.selectExpr("cast(null as long) as doc_id", *documents.columns[1:]))
    kept = exact_dedup.without_copies(repeated)
    assert kept.columns == documents.columns
    assert sorted(lower(r.text) for r in kept.collect()) == sorted({lower(text) for _, text, _ in rows})


def test_merged_filters_lose_nothing():
    rng = np.random.default_rng(2)
    parts = [rng.integers(0, 50, 200).astype(np.uint64) << np.uint64(31) for _ in range(3)]
    packed = [exact_dedup.unpack(**exact_dedup.pack(p, np.ones(len(p), np.int64))) for p in parts]
    merged = exact_dedup.unpack(**exact_dedup.pack(*(np.concatenate(x) for x in zip(*packed))))
    values, counts = np.unique(np.concatenate(parts), return_counts=True)
    assert (merged[0] == values).all() and (merged[1] == counts).all()


def plain_simhash(text):
    w = words(lower(text))
    if not w:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]).encode(), 42) for i in range(max(1, len(w) - 2))]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copy_groups(documents, rows):
    prints = {doc_id: plain_simhash(text) for doc_id, text, _ in rows}
    group = {doc_id: doc_id for doc_id in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and group[b] < group[a]:
                    group[a], changed = group[b], True
    found = simhash_dedup.near_copy_groups(documents).collect()
    assert sorted(tuple(r)[:3] for r in found) == sorted((d, f"{prints[d]:016x}", group[d]) for d in prints)
    kept = simhash_dedup.without_near_copies(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.collect()} == set(group.values())


def test_every_group_of_near_copies_keeps_one_row_even_if_doc_ids_repeat(spark):
    rng = random.Random(5)
    texts = [prose(rng, 60) for _ in range(6)]
    # Document 5 has a copy of document 1's text and one of its own; null ids and whole rows repeat.
    rows = [(1, texts[0]), (5, texts[0]), (5, texts[1]), (7, texts[2]), (7, texts[2]), (None, texts[2]), (None, texts[3]), (None, texts[3]), (None, texts[4]), (9, texts[5]), (8, texts[5])]
    documents = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, fingerprint string")
    kept = simhash_dedup.without_near_copies(documents)
    expected = [(1, texts[0]), (5, texts[1]), (7, texts[2]), (None, texts[3]), (None, texts[4]), (8, texts[5])]
    assert kept.columns == documents.columns
    assert sorted(map(str, ((r.doc_id, r.text) for r in kept.collect()))) == sorted(map(str, expected))


def test_index_finds_all_close_codes():
    rng = np.random.default_rng(0)
    codes = np.unique(rng.integers(0, 1 << 10, 300).astype(np.uint64))
    groups = np.sort(rng.integers(0, 4, len(codes)))
    order = np.lexsort((simhash_dedup.gray_rank(codes), groups))
    codes, groups = codes[order], groups[order]
    a, b = simhash_dedup.close_pairs(groups, codes, 2)
    n = range(len(codes))
    expected = {(i, j) for i in n for j in n if i < j and groups[i] == groups[j] and int(codes[i] ^ codes[j]).bit_count() <= 2}
    assert set(zip(a.tolist(), b.tolist())) == expected and len(a) == len(expected)


def test_repeated_passages(documents, rows):
    seen, expected = set(), {}
    for doc_id, text, _ in sorted(rows):
        w = words(text)
        gone = [False] * len(w)
        for i in range(len(w) - 19):
            window = tuple(w[i : i + 20])
            if window in seen:
                gone[i : i + 20] = [True] * 20
            seen.add(window)
        expected[doc_id] = (" ".join(x for x, g in zip(w, gone) if not g), len(w), sum(gone))
    found = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in substring_dedup.without_repeats(documents).collect()}
    assert found == expected
    assert sum(n for _, _, n in expected.values()) > 150


def test_empty_tables(nothing):
    assert exact_dedup.copy_groups(nothing).count() == 0
    assert exact_dedup.without_copies(nothing).count() == 0
    assert simhash_dedup.near_copy_groups(nothing).count() == 0
    assert substring_dedup.without_repeats(nothing).count() == 0
