"""Licence notices against a plain search for the phrases, and notices with changed words."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from heatwatch.llm import license_scan, queries


def plain(text):
    """(start, label) of every phrase, by comparing all its words at every place."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    phrases = [(t.label, t.words.split()) for t in license_scan.PHRASES]
    return len(words), sorted((i, label) for label, p in phrases for i in range(len(words)) if words[i : i + len(p)] == p)


# Made-up texts around real licence wording.
TEXTS = [
    "Released under the MIT License.",
    "under-the_MIT/license; under the mit licensed, under the mit licence",
    "CC BY-NC 4.0. cc by nc cc BY nc cc by\nnc",
    "cc by cc by nc by nc",
    "Apache License, Version 2.0 and apache license version 20, É under the MIT LICENSE",
    None,
    "",
    " .,\t",
    "nc",
    "cc by nc " * 5000,
    "This work is licensed under the GNU General Public License, version 3.",
    "Redistribution and use in source and binary forms, with or without changes, are permitted provided that the following conditions are met:",
    "Redistribution in source and binary forms, with or without modification, is permitted provided that the following conditions are met:",
    "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
]


def test_phrases_stand_where_a_plain_search_finds_them(spark, documents, rows):
    texts = [t for _, t, _ in rows] + TEXTS
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, places string").repartition(3)
    found = table.select("doc_id", license_scan.licenses(F.col("text"), license_scan.fit(table)).alias("x")).collect()
    assert len(found) == len(texts)
    for r in found:
        assert (r.x.n_words, [(p.start, p.label) for p in r.x.places if p.whole]) == plain(texts[r.doc_id])
    labels = {r.doc_id - len(rows): {p.label for p in r.x.places} for r in found}
    assert labels[10] == {"gpl-3"} and labels[11] == {"bsd"} and labels[12] == set() and labels[13] == {"cc-by-sa"}
    assert all(0 < p.share <= 1 for r in found for p in r.x.places)


def test_an_empty_table_still_gives_an_index(spark, nothing):
    index = license_scan.fit(nothing)
    assert nothing.select(license_scan.licenses(F.col("text"), index)).count() == 0
    row = spark.createDataFrame([("under the mit license",)], "text string").select(license_scan.licenses(F.col("text"), index).alias("x")).first()
    assert [p.label for p in row.x.places] == ["mit"]


def test_notices_of_stored_documents(spark, sf001):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = queries.license_notices(spark, sf001).collect()
    assert len(found) == len(texts)
    for r in found:
        n_words, places = plain(texts[r.doc_id])
        starts = [start for start, _ in places]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (n_words, len(places), min(starts, default=None), max(starts, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert ("gpl-3" in r.labels) == ("GNU General Public License, version 3" in (texts[r.doc_id] or ""))
