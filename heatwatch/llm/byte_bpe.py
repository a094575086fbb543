"""Byte-level BPE encoding and decoding by a given rank table.

A text is cut into pre-tokens by a pattern and each is encoded on its own. A pre-token that is in
the vocabulary as it stands is found by a minimal perfect hash: one probe, one comparison. Any other
is merged from its single bytes, held as a linked list, always joining the pair of lowest rank,
which a heap gives in logarithmic time whatever the length.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from array import array
from collections.abc import Callable
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pandas as pd
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How texts are cut for the rank tables of the public byte-level vocabularies.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The same cuts in terms of Python's own, faster, patterns. They hold for texts of ASCII and Latin letters.
PLAIN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"""
NOT_PLAIN = re.compile("[^\x00-\x1b\x20-\x7e\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u017f]")
REMEMBERED = 500_000


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines())}


class PerfectHash:
    """A minimal perfect hash of fixed keys: each has a slot of its own and no slot is empty.

    Keys share a bucket by their hash. Buckets are placed from the fullest on, each by the first seed
    (step) whose hashes send all its keys to free slots; a bucket of one key names its slot.
    """

    def __init__(self, values: dict[bytes, int]):
        self.size = len(values)
        buckets: dict[int, list[bytes]] = {}
        for key in values:
            buckets.setdefault(xxhash.xxh3_64_intdigest(key) % self.size, []).append(key)
        self.steps, self.slots = [0] * self.size, [None] * self.size
        alone = []
        for number, members in sorted(buckets.items(), key=lambda b: -len(b[1])):
            if len(members) == 1:
                alone.append((number, members[0]))
                continue
            step = 1
            while len({s for key in members if self.slots[s := xxhash.xxh3_64_intdigest(key, step) % self.size] is None}) < len(members):
                step += 1
            self.steps[number] = step
            for key in members:
                self.slots[xxhash.xxh3_64_intdigest(key, step) % self.size] = (key, values[key])
        free = (i for i, slot in enumerate(self.slots) if slot is None)
        for (number, key), slot in zip(alone, free):
            self.steps[number], self.slots[slot] = -slot, (key, values[key])

    def get(self, key: bytes) -> int | None:
        if not self.size:
            return None
        step = self.steps[xxhash.xxh3_64_intdigest(key) % self.size]
        found, value = self.slots[xxhash.xxh3_64_intdigest(key, step) % self.size if step > 0 else -step]
        return value if found == key else None


class _Remembered(dict):
    """Encodings of the pre-tokens met last. When there are too many, those not met since the last time go."""

    def __init__(self, encode: Callable[[str], bytes], most: int):
        self.encode, self.most, self.older = encode, most, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece) or self.encode(piece)
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
        if len(piece) < 64:
            self[piece] = ids
        return ids


class ByteBpe:
    """Encoder and decoder for one rank table."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        self.ranks = ranks
        self.whole = PerfectHash(ranks)
        tokens = sorted(ranks, key=ranks.get)
        self.spelling = Spelling(dict(zip(map(ranks.get, tokens), tokens)))
        self.numerals = Spelling({i: b"%d " % i for i in ranks.values()})
        self.cut = regex.compile(pattern).findall
        self.cut_plain = re.compile(PLAIN_PATTERN).findall if pattern == SPLIT_PATTERN else self.cut
        self.remembered = _Remembered(self._encode_piece, remembered)

    def split(self, text: str) -> list[str]:
        """The pre-tokens of a text."""
        return self.cut(text) if NOT_PLAIN.search(text) else self.cut_plain(text)

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of a text, special tokens taken as ordinary text; null has none."""
        return np.frombuffer(b"".join(map(self.remembered.__getitem__, self.split(text or ""))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return self.spelling.join(ids)

    def _encode_piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        known = self.whole.get(data)
        return array("i", self._merge(data) if known is None else [known]).tobytes()

    def _merge(self, data: bytes) -> list[int]:
        """after[i] is where the token that begins at i ends and the next begins.

        A heap entry is a pair's rank, where it begins and where it ends. It is out of date if one of
        the two tokens has been merged since; a token that was merged away ends at the end of the data,
        as the last one does, and has no next.
        """
        rank, end = self.ranks.get, len(data)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        heap = [(r, i, i + 2) for i in range(end - 1) if (r := rank(data[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, i, stop = heappop(heap)
            middle = after[i]
            if middle == end or after[middle] != stop:
                continue
            after[middle], after[i], before[stop] = end, stop, i
            if stop < end and (r := rank(data[i : after[stop]])) is not None:
                heappush(heap, (r, i, after[stop]))
            if i and (r := rank(data[before[i] : stop])) is not None:
                heappush(heap, (r, before[i], stop))
        out, i = [], 0
        while i < end:
            out.append(rank(data[i : after[i]]))
            i = after[i]
        return out


class Spelling:
    """Byte strings by number, joined for whole arrays of numbers at once."""

    def __init__(self, strings: dict[int, bytes]):
        self.lengths = np.zeros(max(strings, default=-1) + 1, np.int64)
        self.lengths[list(strings)] = [len(s) for s in strings.values()]
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(strings[i] for i in sorted(strings)), np.uint8)

    def join(self, numbers: np.ndarray, at_once: int = 1 << 18) -> bytes:
        return b"".join(self._join(numbers[i : i + at_once]) for i in range(0, len(numbers), at_once))

    def _join(self, numbers: np.ndarray) -> bytes:
        lengths = self.lengths[numbers]
        shift = self.starts[numbers] - (np.cumsum(lengths) - lengths)
        return self.data[np.arange(lengths.sum()) + np.repeat(shift, lengths)].tobytes()


@lru_cache(maxsize=1)
def codec(lines: bytes, pattern: str, remembered: int) -> ByteBpe:
    """The one encoder that a worker process keeps, with what it remembers, from task to task."""
    return ByteBpe(read_ranks(lines), pattern, remembered)


class Tokenizer:
    """Spark columns of token ids and decoded bytes for the rank table in a file.

    The driver reads the file and sends it, whose size is fixed, to the tasks. A worker remembers up to
    twice `remembered` pre-tokens, some 200 bytes each: more memory, less merging, the same ids.
    """

    def __init__(self, spark: SparkSession, path: str | None = None, pattern: str = SPLIT_PATTERN, remembered: int = REMEMBERED):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        with open(path, "rb") as ranks:
            self.shared = spark.sparkContext.broadcast((ranks.read(), pattern, remembered))

    def encode(self, text: Column) -> Column:
        """array<int> of token ids; empty for a null or empty text."""
        shared = self.shared

        def encode(texts: pd.Series) -> pd.Series:
            return pd.Series(list(map(codec(*shared.value).encode, texts)), dtype=object)

        return F.pandas_udf(encode, "array<int>")(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for; empty for null."""
        shared = self.shared

        def decode(column: pd.Series) -> pd.Series:
            spelled = codec(*shared.value).decode
            return pd.Series([b"" if ids is None else spelled(ids) for ids in column], dtype=object)

        return F.pandas_udf(decode, "binary")(ids)

    def digests(self, text: Column) -> Column:
        """struct(n_tokens, ids_sha256, decoded_sha256) of a text that is encoded and decoded again.

        The digests (hexadecimal) are of the decimal ids joined by one space and of the decoded bytes.
        The ids themselves never leave the task, which spares moving several times the text.
        """
        shared = self.shared

        def digest(texts: pd.Series) -> pd.DataFrame:
            bpe, rows = codec(*shared.value), []
            for text in texts:
                ids = bpe.encode(text)
                rows.append((len(ids), _sha256(bpe.numerals.join(ids)[:-1]), _sha256(bpe.decode(ids))))
            return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

        return F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")(text)


def _sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()
