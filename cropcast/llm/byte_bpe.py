"""Byte-level BPE encoding and decoding of whole texts.

Texts are split into words by the vocabulary's pattern. A word seen for the
first time goes through two tiers: a minimal perfect hash finds words that are
one token, and all others are merged with a heap over their linked bytes.
Word results are remembered up to a limit, since words recur.
"""

from __future__ import annotations

import base64
import re
from array import array
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.memo import Memo

#: Splits a text into words, as the vocabulary's public tokenizer does.
WORDS = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: The same pattern over code points below 256, where its classes are short enough for ``re``, which is faster.
LETTERS, NUMBERS, BLANKS = "A-Za-zªµºÀ-ÖØ-öø-ÿ", "0-9²³¹¼-¾", r"\t-\r \x85\xa0"
LATIN_WORDS = re.compile(
    rf"'(?:[stmd]|re|ve|ll)| ?[{LETTERS}]+| ?[{NUMBERS}]+| ?[^{BLANKS}{LETTERS}{NUMBERS}]+"
    rf"|[{BLANKS}]+(?![^{BLANKS}])|[{BLANKS}]+"
)

#: Words that a ``ByteBpe`` remembers, about 80 MB: each core has a Python worker for encoding and another for decoding.
REMEMBERED_WORDS = 400_000


def split_words(text: str) -> list[str]:
    """The matches of ``WORDS``, which together are the whole text."""
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return WORDS.findall(text)
    return LATIN_WORDS.findall(text)


class WordIds:
    """Ids of whole texts, word by word, as little-endian unsigned 32-bit bytes; remembers up to ``remembered`` words."""

    def __init__(self, encode_word: Callable[[str], list[int]], remembered: int = 1_200_000) -> None:
        self.encode_word = encode_word
        self.words = Memo(self._word_bytes, remembered)

    def _word_bytes(self, word: str) -> bytes:
        return np.array(self.encode_word(word), "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, split_words(text)))


class PerfectHash:
    """Minimal perfect hash of byte strings: n keys take n slots, found with two hashes.

    Keys are dealt into buckets; from the fullest on, each bucket gets the
    first seed that sends all its keys to free slots. A bucket with one key
    stores its slot directly, as -1 - slot.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.size = max(1, len(keys))
        self.seeds = array("i", [0]) * self.size
        self.key_at = array("i", [-1]) * self.size
        buckets: dict[int, list[int]] = {}
        for at, key in enumerate(keys):
            buckets.setdefault(xxhash.xxh32_intdigest(key) % self.size, []).append(at)
        free = iter(range(self.size))
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                slots = [next(slot for slot in free if self.key_at[slot] < 0)]
                self.seeds[bucket] = -1 - slots[0]
            else:
                seed, slots = 0, []
                while len(set(slots)) < len(members) or any(self.key_at[slot] >= 0 for slot in slots):
                    seed += 1
                    slots = [xxhash.xxh32_intdigest(keys[at], seed) % self.size for at in members]
                self.seeds[bucket] = seed
            for slot, at in zip(slots, members, strict=True):
                self.key_at[slot] = at

    def find(self, key: bytes) -> int:
        """The position of ``key`` in the list of keys; any position or -1 for a string that isn't there."""
        seed = self.seeds[xxhash.xxh32_intdigest(key) % self.size]
        return self.key_at[-1 - seed if seed < 0 else xxhash.xxh32_intdigest(key, seed) % self.size]


class ByteBpe:
    """A vocabulary of byte strings whose position is both their id and their merge rank."""

    def __init__(self, tokens: list[bytes], whole_words: PerfectHash | None = None) -> None:
        self.tokens = tokens
        self.ranks = {token: rank for rank, token in enumerate(tokens)}
        self.whole_words = whole_words or PerfectHash(tokens)
        self.words = WordIds(self.encode_word, REMEMBERED_WORDS)

    def encode_word(self, word: str) -> list[int]:
        """One id if the word is in the vocabulary, else the ids of its merged bytes."""
        piece = word.encode("utf-8")
        at = self.whole_words.find(piece)
        return [at] if at >= 0 and self.tokens[at] == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Join neighbouring parts, lowest rank first and then leftmost, until none can be joined.

        ``end[i]`` is where the part that starts at byte i ends, which is where
        the next part starts; 0 marks bytes inside a part. A heap entry is
        stale if its two parts are no longer neighbours of that length.
        """
        ranks, size = self.ranks, len(piece)
        end, before = list(range(1, size + 1)), list(range(-1, size))
        heap = [(rank, i, i + 2) for i in range(size - 1) if (rank := ranks.get(piece[i : i + 2])) is not None]
        heapify(heap)
        while heap:
            _, start, stop = heappop(heap)
            middle = end[start]
            if not middle or middle >= size or end[middle] != stop:
                continue
            end[start], end[middle] = stop, 0
            before[stop] = start
            if stop < size and (rank := ranks.get(piece[start : end[stop]])) is not None:
                heappush(heap, (rank, start, end[stop]))
            left = before[start]
            if left >= 0 and (rank := ranks.get(piece[left:stop])) is not None:
                heappush(heap, (rank, left, stop))
        ids, start = [], 0
        while start < size:
            ids.append(ranks[piece[start : end[start]]])
            start = end[start]
        return ids


def read_ranks(path: str) -> list[bytes]:
    """Tokens by rank from a file of lines "base64 rank"; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        ranked = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranked[rank] for rank in range(len(ranked))]


class BpeCodec:
    """Columns of ids and of decoded bytes for one vocabulary file, which the driver reads and broadcasts.

    A Python worker keeps the broadcast vocabulary, and with it the words it
    remembers, from task to task.
    """

    def __init__(self, spark: SparkSession, ranks_path: str) -> None:
        vocabulary = spark.sparkContext.broadcast(ByteBpe(read_ranks(ranks_path)))

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode_text = vocabulary.value.words.encode
            for texts in batches:
                ids = [encode_text(text.as_py() or "") for text in texts]
                offsets = np.cumsum([0, *map(len, ids)], dtype=np.int64) // 4
                values = np.frombuffer(b"".join(ids), "<i4")
                yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values, pa.int32()))

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            token = vocabulary.value.tokens.__getitem__
            for rows in batches:
                ids = rows.flatten().to_numpy()
                ends = np.cumsum(rows.value_lengths().fill_null(0).to_numpy())
                parts = (ids[start:end].tolist() for start, end in zip([0, *ends[:-1]], ends, strict=True))
                yield pa.array([b"".join(map(token, part)) for part in parts], pa.binary())

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """The ids of each whole text; a null text has none. Special tokens are ordinary text."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that the ids stand for; null ids give no bytes."""
        return self._decode(ids)
