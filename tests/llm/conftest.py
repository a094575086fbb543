"""Small made-up documents with odd rows, shared by the tests of the corpus operations."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and sea wind tide harbour light moves over cold stone water boats rope sail north".split()


def prose(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(words))


@pytest.fixture(scope="session")
def rows():
    """(doc_id, text, source): copies, near-copies, a shared passage, nulls, blanks and one long text."""
    rng = random.Random(11)
    texts = [prose(rng, rng.randrange(1, 120)) for _ in range(40)]
    passage = prose(rng, 30)
    texts += [f"{prose(rng, 25)} {passage}\n{prose(rng, 9)}" for _ in range(6)] + [f"{passage} {passage}"]
    texts += [texts[3].upper(), texts[3], texts[4] + " ", texts[5] + " end"]
    texts += [None, None, "", " \t\n", "a", "É é\xa0x", "x" * 3000, prose(rng, 4000), "one two " * 40]
    rng.shuffle(texts)
    return [(i * 3, text, [None, "b", "a", "ä"][i % 4 if i % 3 else 1]) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, rows):
    """The rows with further columns named as the operators name theirs."""
    wide = [(*row, "x", 1, "y") for row in rows]
    return spark.createDataFrame(wide, "doc_id long, text string, source string, fingerprint string, size int, document string")


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
