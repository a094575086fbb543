"""Licence notices in texts, found by an index of rare words and their places.

Known notices are templates: a sequence of words, some of which form key phrases that must stand. Spark
counts in how many documents each template word occurs; the rarer, the more it weighs. A text is looked up
by the rarest words of each template: every place of such a word in the text, less its place in the
template, is where the notice may begin. The template's other words are then compared at their relative
places, and a notice counts if its key phrases stand whole and enough of its weight is there.

So many words are looked up that a notice with enough weight always has one of them.

Words are runs of letters, digits and characters beyond ASCII, A to Z in lower case.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm import flat

PLACES_AT_ONCE = 1 << 16


@dataclass(frozen=True)
class Template:
    """Words of a notice, its key phrases, and the share of its weight that must be found."""

    label: str
    words: str
    key_phrases: tuple[str, ...]
    least_share: float = 0.8


def phrase(label: str, words: str) -> Template:
    """A template all of whose words must stand."""
    return Template(label, words, (words,), 1.0)


PHRASES = [
    phrase("mit", "under the mit license"),
    phrase("apache-2", "apache license version 2"),
    phrase("cc-by-nc", "cc by nc"),
]
# Notices as their licences recommend them, without names and dates.
NOTICES = [
    Template("apache-2", "you may not use this file except in compliance with the license", ("in compliance with the license",)),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
        ("redistribution and use in source and binary forms",),
    ),
    Template("cc-by", "licensed under a creative commons attribution 4 0 international license", ("creative commons attribution 4 0",)),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license", ("creative commons attribution sharealike",)),
    Template(
        "gpl-3",
        "under the terms of the gnu general public license as published by the free software foundation either version 3 of the license",
        ("gnu general public license", "version 3"),
    ),
    Template("gpl-3", "licensed under the gnu general public license version 3", ("gnu general public license version 3",)),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
        ("permission to use copy modify", "with or without fee"),
    ),
    Template("lgpl", "under the terms of the gnu lesser general public license", ("gnu lesser general public license",)),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files",
        ("permission is hereby granted free of charge",),
    ),
    Template("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", ("mozilla public license v 2",)),
    Template("unlicense", "this is free and unencumbered software released into the public domain", ("free and unencumbered software",)),
]

# Every byte as itself, A to Z in lower case, and a blank for all that parts words.
_BYTES = np.array([b if b > 127 or chr(b).isdigit() or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint8)


class Vocabulary:
    """The words of all templates, numbered, and their places in texts."""

    def __init__(self, templates: Sequence[Template]):
        self.words = sorted({word for t in templates for word in t.words.split()})
        data, bounds = flat.utf8(pd.Series(self.words, dtype=object))
        hashes = flat.span_hashes(data, bounds[:-1], bounds[1:])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]

    def numbers(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """The number of every word of the texts, -1 if no template has it, and the words before each text."""
        data, bounds = flat.utf8(texts)
        data = _BYTES[data]
        starts, ends, first = flat.words(data, bounds)
        hashes = flat.span_hashes(data, starts, ends)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        out = np.full(len(starts), -1, np.int16)
        for number in np.unique(self.order[at]) if len(starts) else ():
            word = np.frombuffer(self.words[number].encode(), np.uint8)
            alike = np.flatnonzero((self.order[at] == number) & (self.hashes[at] == hashes) & (ends - starts == len(word)))
            out[alike[(data[starts[alike][:, None] + np.arange(len(word))] == word).all(axis=1)]] = number
        return out, first


@dataclass
class Index:
    """Templates with the weights of their words and the places of those that are looked up."""

    templates: list[Template]
    vocabulary: Vocabulary
    words: list[np.ndarray]
    weights: list[np.ndarray]
    required: list[np.ndarray]
    looked_up: list[np.ndarray]

    @classmethod
    def of(cls, templates: Sequence[Template], vocabulary: Vocabulary, rarity: np.ndarray) -> Index:
        index = cls(list(templates), vocabulary, [], [], [], [])
        for template in templates:
            words = template.words.split()
            numbers = np.array([vocabulary.words.index(w) for w in words], np.int16)
            weights = rarity[numbers] / rarity[numbers].sum()
            required = np.zeros(len(words), bool)
            for key in (k.split() for k in template.key_phrases):
                start = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
                required[start : start + len(key)] = True
            rarest = np.argsort(-weights, kind="stable")
            needed = 1 + int(np.searchsorted(np.cumsum(weights[rarest]), 1 - template.least_share + 1e-9))
            index.words.append(numbers)
            index.weights.append(weights)
            index.required.append(required)
            index.looked_up.append(rarest[:needed])
        return index

    def places(self, numbers: np.ndarray, first: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Per template: where in the texts it begins, in order, and the share of its weight found there."""
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        by_number = np.argsort(numbers, kind="stable")
        bounds = np.searchsorted(numbers[by_number], np.arange(len(self.vocabulary.words) + 1))
        for t, words in enumerate(self.words):
            begins = [by_number[bounds[words[k]] : bounds[words[k] + 1]] for k in self.looked_up[t]]
            begin = np.concatenate([b - k for b, k in zip(begins, self.looked_up[t])])
            owner = np.concatenate([text[b] for b in begins])
            begin, once = np.unique(begin, return_index=True)
            owner = owner[once]
            inside = (begin >= first[owner]) & (begin < first[owner + 1])
            begin, owner = begin[inside], owner[inside]
            for start in range(0, len(begin), PLACES_AT_ONCE):
                part = begin[start : start + PLACES_AT_ONCE]
                at = part[:, None] + np.arange(len(words))
                found = (at < first[owner[start : start + PLACES_AT_ONCE] + 1][:, None]) & (numbers[np.minimum(at, len(numbers) - 1)] == words)
                share = found @ self.weights[t]
                right = found[:, self.required[t]].all(axis=1) & (share >= self.templates[t].least_share - 1e-9)
                if right.any():
                    yield t, part[right], np.minimum(share[right], 1.0)


def fit(documents: DataFrame, templates: Sequence[Template] = (*PHRASES, *NOTICES)) -> Index:
    """An index of the templates, their words weighed by how few of all documents hold them.

    One small row per partition and template word is added up. A null text has no words; without
    documents all words weigh the same.
    """
    vocabulary = Vocabulary(templates)
    count = len(vocabulary.words)

    def holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(count + 1, np.int64)
        for batch in batches:
            for part in flat.portions(batch["text"]):
                numbers, first = vocabulary.numbers(part)
                text = np.repeat(np.arange(len(part)), np.diff(first))[numbers >= 0]
                total[:count] += np.bincount(np.unique(text * count + numbers[numbers >= 0]) % count, minlength=count)
                total[count] += len(part)
        yield pd.DataFrame({"number": np.arange(count + 1), "documents": total})

    found = documents.select("text").mapInPandas(holders, "number int, documents long").groupBy("number").agg(F.sum("documents").alias("documents"))
    totals = np.zeros(count + 1)
    for row in found.collect():
        totals[row.number] = row.documents
    return Index.of(templates, vocabulary, np.log1p((1 + totals[count]) / (1 + totals[:count])))


def licenses(text: Column, index: Index) -> Column:
    """Per whole text: n_words and places, an array of (label, start, share, whole) in order of start.

    start counts words from 0, share (0 to 1) is the template's weight found there, and whole says that it is
    a phrase without any tolerance. Places may overlap. A null or empty text has none.
    """
    labels = np.array([t.label for t in index.templates], object)
    whole = np.array([t.least_share == 1 for t in index.templates])

    def scan(texts: pd.Series) -> pd.DataFrame:
        words, places = [], []
        for part in flat.portions(texts):
            numbers, first = index.vocabulary.numbers(part)
            words.append(np.diff(first))
            own: list[list[dict]] = [[] for _ in range(len(part))]
            for t, begin, share in index.places(numbers, first):
                owner = np.searchsorted(first, begin, "right") - 1
                for i, start, found in zip(owner.tolist(), (begin - first[owner]).tolist(), share.tolist()):
                    own[i].append({"label": labels[t], "start": start, "share": found, "whole": bool(whole[t])})
            places += [sorted(p, key=lambda x: (x["start"], x["label"])) for p in own]
        return pd.DataFrame({"n_words": np.concatenate([np.empty(0, np.int64), *words]), "places": pd.Series(places, dtype=object)})

    fields = "n_words long, places array<struct<label: string, start: long, share: double, whole: boolean>>"
    return F.pandas_udf(scan, fields)(text)
