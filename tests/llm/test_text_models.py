"""Languages, quality, fingerprints, tokens, mixing: held-out accuracy, round trips and plain versions."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from heatwatch.llm import byte_bpe, language_id, parse_fingerprint, quality_classifier, queries, simhash_dedup, source_mixing


def test_language_and_quality_of_held_out_documents(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    found = queries.document_languages(spark, sf001).join(documents, "doc_id").where("held_out").collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) > 0.97
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = queries.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    assert np.mean([r.quality == r.predicted for r in scored]) > 0.9


def test_languages_of_mixed_and_odd_texts(spark, nothing):
    # Made-up training lines, one per language.
    learned = [(i, t, lang) for i in range(5) for t, lang in [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), ("кот и собака", "ru")]]
    model = language_id.fit(spark.createDataFrame(learned, "doc_id long, text string, lang string"))
    texts = ["the dog and the cat der Hund und die Katze", "собака и кот", None, "", "12 !?", "Ω"]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = [r.x for r in rows.select("i", language_id.language(F.col("text"), model).alias("x")).orderBy("i").collect()]
    assert list(zip(found[0].starts, found[0].ends, found[0].langs)) == [(0, 19, "en"), (20, 42, "de")]
    assert found[1].lang == "ru" and found[1].score == 1.0
    assert [f.lang for f in found[2:5]] == ["und"] * 3 and found[5].score == 0
    untaught = language_id.fit(nothing.select("doc_id", "text", F.lit("en").alias("lang")))
    assert {r.x.lang for r in rows.select(language_id.language(F.col("text"), untaught).alias("x")).collect()} == {"und"}


def test_best_sequence_is_the_best_of_all():
    rng = np.random.default_rng(1)
    bounds = np.array([0, 5, 5, 6, 10])
    scores = rng.normal(0, 3, (10, 3)).astype(np.float32)
    labels = language_id.best_sequence(scores, bounds, 2.0)

    def value(start, chosen):
        return sum(scores[start + i, k] for i, k in enumerate(chosen)) - 2 * sum(a != b for a, b in itertools.pairwise(chosen))

    for a, b in itertools.pairwise(bounds):
        best = max(value(a, c) for c in itertools.product(range(3), repeat=b - a))
        assert value(a, labels[a:b]) == pytest.approx(best, abs=1e-4)


def test_quality_without_labels_and_of_empty_texts(documents, nothing):
    labels = documents.select("doc_id", F.lit(1).alias("label"))
    assert quality_classifier.fit(documents, labels.limit(0)) is None
    assert quality_classifier.fit(nothing, labels) is None
    assert {r[0] for r in documents.select(quality_classifier.quality(F.col("text"), None)).collect()} == {0.5}
    trained = quality_classifier.fit(documents, labels)
    assert all(0.5 < r[0] <= 1 for r in documents.select(quality_classifier.quality(F.col("text"), trained)).collect())


def test_equal_passages_have_equal_names_wherever_they_stand(rows):
    text = next(t for _, t, _ in rows if t and len(t) > 20_000)
    a, b, c = parse_fingerprint._fingerprints(pd.Series([text, text, None]))
    assert a == b != "" and c == ""
    names = [set(parse_fingerprint.parse(np.array([ord(x) for x in t], np.uint32), np.array([0]))[0]) for t in (text, "shifted by this " + text)]
    assert len(names[0] - names[1]) <= 3


def test_tokens_equal_the_public_library(spark, documents, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = byte_bpe.read_ranks(lines.read())
    public = tiktoken.Encoding("public", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    own = byte_bpe.ByteBpe(ranks)
    rng = random.Random(4)
    for _ in range(3000):
        text = "".join(rng.choice("ab'sSt \n\t\r\x0b\x1c\x85\xa0!?$_09éßÀ×÷ª²Ⅷ中🙂́") for _ in range(rng.randrange(25)))
        assert own.encode(text).tolist() == public.encode_ordinary(text), repr(text)
    tokenizer = byte_bpe.Tokenizer(spark, path)
    encoded = documents.select("doc_id", tokenizer.encode(F.col("text")).alias("ids"))
    found = {r.doc_id: r for r in encoded.select("doc_id", "ids", tokenizer.decode(F.col("ids")).alias("text")).collect()}
    for doc_id, text, _ in rows:
        assert found[doc_id].ids == public.encode_ordinary(text or "")
        assert bytes(found[doc_id].text) == (text or "").encode()


def test_every_key_has_its_own_slot():
    keys = {b"%d" % i: i for i in range(3000)}
    table = byte_bpe.PerfectHash(keys)
    assert all(slot is not None for slot in table.slots)
    assert all(table.get(k) == v for k, v in keys.items()) and table.get(b"x") is None
    assert byte_bpe.PerfectHash({}).get(b"x") is None


def test_mix_meets_its_targets_and_repeats(documents, nothing, rows):
    found = source_mixing.mix(documents).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        reach = max(r["size"] for r in own) / 2  # one long document can't be taken in part
        assert sum(r["size"] * r.copies for r in own) == pytest.approx(own[0].target, abs=max(reach, 1))
    assert sorted(map(str, found)) == sorted(map(str, source_mixing.mix(documents.repartition(5)).collect()))
    mixed = source_mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in found)
    assert source_mixing.mix(nothing).count() == 0


def test_knapsack_finds_the_largest_sum():
    rng = random.Random(3)
    for _ in range(40):
        sizes = np.array(sorted(rng.sample(range(1, 30), 4)))
        counts = np.array([rng.randrange(3) for _ in sizes])
        budget = rng.randrange(60)
        taken = source_mixing.fill_knapsack(sizes, counts, budget)
        best = max(s for c in itertools.product(*(range(n + 1) for n in counts)) if (s := sum(sizes * c)) <= budget)
        assert (taken <= counts).all() and taken @ sizes == best


def test_very_long_documents_leave_no_gap():
    cases = [
        ([100, 1_000_000], [10_000, 1], 1_000_000),
        ([100, 1_000_000], [5_000, 1], 1_200_000),
        ([1, 90, 110, 300_000, 2_000_000], [200, 9_000, 9_000, 3, 2], 3_123_450),
        ([0, 7, 70_000], [5, 100_000, 40], 1_500_000),
    ]
    for sizes, counts, budget in cases:
        taken = source_mixing.documents_by_size(np.array(sizes), np.array(counts), budget)
        assert (taken >= 0).all() and (taken <= counts).all()
        assert budget - 10 <= taken @ np.array(sizes) <= budget


def test_a_few_long_documents_come_as_near_as_any_choice_of_them():
    rng = random.Random(8)
    cases = [([70_000, 100_000], [2, 1], 140_000)]
    for _ in range(60):
        sizes = sorted(rng.sample(range(20_000, 400_000), 4))
        counts = [rng.randrange(1, 4) for _ in sizes]
        cases.append((sizes, counts, rng.randrange(sum(s * c for s, c in zip(sizes, counts)))))
    for sizes, counts, budget in cases:
        sizes, counts = np.array(sizes), np.array(counts)
        taken = source_mixing.documents_by_size(sizes, counts, budget)
        best = max(s for c in itertools.product(*(range(n + 1) for n in counts)) if (s := sum(sizes * c)) <= budget)
        assert (taken <= counts).all() and best - 50 <= taken @ sizes <= best


def test_pipeline_keeps_columns_and_one_row_of_each_text(spark, sf001):
    stored = spark.read.parquet(f"{sf001}/documents.parquet").limit(120)
    columns = stored.columns
    odd = stored.limit(20).withColumns({"doc_id": F.lit(None).cast("long"), "text": F.concat("text", F.lit(" added"))})
    documents = stored.unionByName(stored.limit(30)).unionByName(odd).unionByName(odd).unionByName(stored.limit(3).withColumn("text", F.lit(None).cast("string")))
    kept = [documents]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept.append(stage(spark, kept[-1], sf001).cache())
        assert kept[-1].columns == columns
    texts = [[(r.text or "").lower() for r in k.collect()] for k in kept]
    assert set(texts[1]) <= set(texts[0]) and len(texts[1]) > 100
    assert len(texts[2]) == len(set(texts[1])) and set(texts[2]) == set(texts[1])
    groups = simhash_dedup.near_copy_groups(kept[2]).select("component_fingerprint").distinct().count()
    assert len(texts[3]) == groups and set(texts[3]) <= set(texts[2])
    assert set(texts[4]) <= set(texts[3]) and max(Counter(texts[4]).values()) <= 3
    tokens = corpus_pipeline.STAGES[-1][1](spark, kept[-1], sf001)
    assert tokens.count() == kept[-1].count() > 0
