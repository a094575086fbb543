"""Language of a text, and of its parts where it mixes languages.

Letters belong to scripts by their code point, and a word is only compared with the languages that
use its script. Each word is scored under these by the letter trigrams learned for them. The
Viterbi algorithm then finds the most likely sequence of languages, in which every change of
language costs a penalty, so that single odd words don't break a passage apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatwatch.llm.flat import portions

# First code point of each block of letters and the script it belongs to.
SCRIPTS = [
    (0x0000, "Latin"), (0x0370, "Greek"), (0x0400, "Cyrillic"), (0x0530, "Armenian"), (0x0590, "Hebrew"),
    (0x0600, "Arabic"), (0x0780, "other"), (0x0900, "Devanagari"), (0x0980, "Bengali"), (0x0A00, "Gurmukhi"),
    (0x0A80, "Gujarati"), (0x0B00, "other"), (0x0B80, "Tamil"), (0x0C00, "Telugu"), (0x0C80, "Kannada"),
    (0x0D00, "Malayalam"), (0x0D80, "other"), (0x0E00, "Thai"), (0x0E80, "other"), (0x10A0, "Georgian"),
    (0x1100, "Hangul"), (0x1200, "Ethiopic"), (0x1380, "other"), (0x1E00, "Latin"), (0x1F00, "Greek"),
    (0x2000, "other"), (0x3040, "Kana"), (0x3100, "other"), (0x3400, "Han"), (0xA000, "other"),
    (0xAC00, "Hangul"), (0xD7B0, "other"), (0xF900, "Han"), (0xFB00, "Latin"), (0xFB1D, "Hebrew"),
    (0xFB50, "Arabic"), (0xFF00, "Latin"), (0xFF66, "Kana"), (0xFFA0, "Hangul"), (0x10000, "other"), (0x20000, "Han"),
]
NAMES = sorted({name for _, name in SCRIPTS})
TRIGRAM_BITS = 16
SAMPLE = 8000
SWITCH_PENALTY = 12.0
LEAST_SHARE = 0.01


@cache
def _tables() -> tuple[np.ndarray, np.ndarray]:
    """For every code point: its lower-case letter (0 if it is no letter), and its script's number."""
    letters = np.array([(ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0) for i in range(0x110000)], np.uint32)
    starts = np.array([start for start, _ in SCRIPTS])
    number = np.array([NAMES.index(name) for _, name in SCRIPTS], np.uint8)
    return letters, number[np.searchsorted(starts, np.arange(0x110000), "right") - 1]


@dataclass
class Letters:
    """The letters of many texts. Positions count code points, with one line feed after each text."""

    bounds: np.ndarray
    at: np.ndarray
    trigram: np.ndarray
    script: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, texts: pd.Series) -> Letters:
        letters, scripts = _tables()
        texts = texts.fillna("")
        points = np.frombuffer("".join([t + "\n" for t in texts]).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbol = np.zeros(len(points) + 2, np.uint32)
        symbol[1:-1] = letters[points]
        at = np.flatnonzero(symbol[1:-1])
        code = symbol[at] * np.uint32(0x9E3779B1) ^ symbol[at + 1] * np.uint32(0x85EBCA77) ^ symbol[at + 2] * np.uint32(0xC2B2AE3D)
        code ^= code >> np.uint32(15)
        code *= np.uint32(0x2C1B3C6D)
        bounds = np.append(0, np.cumsum(texts.str.len().to_numpy(np.int64) + 1))
        word = np.flatnonzero(np.diff(at, prepend=-2) > 1)
        return cls(bounds, at, code >> np.uint32(32 - TRIGRAM_BITS), scripts[points[at]], word)


@dataclass
class LanguageModel:
    """Trigram scores (slot, language) and which languages use which script."""

    languages: list[str]
    scores: np.ndarray
    uses: np.ndarray


def fit(examples: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from rows with doc_id, text and lang; rows without a text or a lang are left out.

    At most about `sample` rows are used, the same number of each language where there are enough,
    chosen by a hash of doc_id. Spark counts their trigrams; what reaches the driver is bounded by
    languages times trigram slots.
    """
    known = examples.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((1 << TRIGRAM_BITS, 0), np.float32), np.zeros((len(NAMES), 0), bool))
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, sample / len(languages) / sizes[lang])])
    chosen = known.where(F.pmod(F.xxhash64(F.lit("sample"), "doc_id"), F.lit(1 << 30)) / (1 << 30) < rates[F.col("lang")])

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for part in portions(own["text"]):
                    letters = Letters.of(part)
                    slots = np.concatenate([letters.trigram, letters.script.astype(np.uint32) + (1 << TRIGRAM_BITS)])
                    slot, rows = np.unique(slots, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "slot": slot.astype(np.int64), "n": rows})

    counts = chosen.limit(2 * sample).select("text", "lang").mapInPandas(count, "lang string, slot long, n long")
    found = counts.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(((1 << TRIGRAM_BITS) + len(NAMES), len(languages)))
    table[found["slot"].to_numpy(int), found["lang"].map(languages.index).to_numpy(int)] = found["n"]
    trigrams, scripts = table[: 1 << TRIGRAM_BITS] + 0.1, table[1 << TRIGRAM_BITS :]
    scores = np.log(trigrams / trigrams.sum(axis=0))
    uses = scripts > LEAST_SHARE * np.maximum(scripts.sum(axis=0), 1)
    return LanguageModel(languages, (scores - scores.max(axis=1, keepdims=True)).astype(np.float32), uses)


def best_sequence(scores: np.ndarray, bounds: np.ndarray, penalty: float) -> np.ndarray:
    """Viterbi: the label of every word that maximises scores minus penalties for changes, per text.

    Texts take their steps side by side, longest first, so a step costs little more than for one.
    """
    lengths = np.diff(bounds)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = bounds[:-1][order], lengths[order]
    label = np.zeros(len(scores), np.int16)
    from_best = np.zeros(scores.shape, bool)
    best_before = np.zeros(len(scores), np.int16)
    running = np.searchsorted(-lengths, -np.arange(lengths[0] if len(lengths) else 0), "left")
    state = scores[starts[: running[0]]] if len(running) else scores[:0]
    for step, active in enumerate(running[1:], 1):
        if active < len(state):
            label[starts[active : len(state)] + step - 1] = state[active:].argmax(axis=1)
        state, at = state[:active], starts[:active] + step
        top = state.argmax(axis=1)
        jump = state[np.arange(active), top][:, None] - penalty
        from_best[at], best_before[at] = state < jump, top
        state = np.maximum(state, jump) + scores[at]
    if len(running):
        label[starts[: len(state)] + len(running) - 1] = state.argmax(axis=1)
    for step in range(len(running) - 1, 0, -1):
        at = starts[: running[step]] + step
        now = label[at]
        label[at - 1] = np.where(from_best[at, now], best_before[at], now)
    return label


def _label(model: LanguageModel, texts: pd.Series, penalty: float) -> pd.DataFrame:
    letters = Letters.of(texts)
    first = np.searchsorted(letters.at[letters.word], letters.bounds)
    size = np.diff(letters.word, append=len(letters.at))
    candidate = model.uses[letters.script[letters.word]]
    scores = np.add.reduceat(model.scores[letters.trigram], letters.word, axis=0) if len(size) else np.zeros((0, len(model.languages)), np.float32)
    scores[~candidate & candidate.any(axis=1, keepdims=True)] = -1e4
    scores[~candidate.any(axis=1)] = 0
    label = best_sequence(scores, first, penalty)
    text = np.repeat(np.arange(len(texts)), np.diff(first))
    share = np.zeros((len(texts), len(model.languages)))
    np.add.at(share, (text, label), size * candidate[np.arange(len(label)), label])
    change = np.flatnonzero((np.diff(label, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    begins = letters.at[letters.word[change]] - letters.bounds[text[change]]
    last = np.append(change[1:], len(label)) - 1
    ends = letters.at[letters.word[last]] + size[last] - letters.bounds[text[change]] if len(change) else begins
    spans = np.searchsorted(text[change], np.arange(len(texts) + 1))
    names = np.array(model.languages, object)
    total = np.add.reduceat(np.append(size, 0), first[:-1]) * (np.diff(first) > 0)
    top = share.argmax(axis=1)
    return pd.DataFrame(
        {
            "lang": np.where(total > 0, names[top], "und"),
            "score": share.max(axis=1) / np.maximum(total, 1),
            "starts": [begins[a:b] for a, b in zip(spans[:-1], spans[1:])],
            "ends": [ends[a:b] for a, b in zip(spans[:-1], spans[1:])],
            "langs": [names[label[change[a:b]]] for a, b in zip(spans[:-1], spans[1:])],
        }
    )


def language(text: Column, model: LanguageModel, penalty: float = SWITCH_PENALTY) -> Column:
    """struct(lang, score, starts, ends, langs) of a whole text.

    lang is the language of most of its letters and score their share. starts, ends (code points,
    end exclusive) and langs are its spans of one language. A text without letters, or null, is
    `und` with score 0 and no spans, and so is every text if nothing was learned. Letters of a
    script that no learned language uses go with their neighbours and lower the score.
    """
    characters = 16_000_000 // max(8, len(model.languages))

    def label(texts: pd.Series) -> pd.DataFrame:
        if model.languages and len(texts):
            return pd.concat([_label(model, part, penalty) for part in portions(texts, characters)], ignore_index=True)
        nothing = [[]] * len(texts)
        return pd.DataFrame({"lang": "und", "score": 0.0, "starts": nothing, "ends": nothing, "langs": nothing}, index=texts.index)

    return F.pandas_udf(label, "lang string, score double, starts array<int>, ends array<int>, langs array<string>")(text)
