"""Pack tokenized documents into training sequences, in tiers of context sizes.

A document fills as many full windows as it can. What remains is routed to
the smallest context size that holds it. Each tier is packed from the longest
down: a sequence starts with a remainder of its own tier, its gap is filled
with shorter ones, and a last piece is cut to fit. So sequences are full, but
for one in each input partition. Sequences are then dealt into step groups of
about equal token counts. There is no shuffle: every partition packs its own
documents, a bounded pool at a time.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator
from heapq import heapify, heapreplace
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from cropcast.llm.byte_bpe import WordIds

#: Context sizes; each sequence of a tier has exactly that many tokens.
TIERS = (1024, 512, 256, 128)
#: Tokens that a task gathers before it packs them.
POOL_TOKENS = 1 << 20
#: Tokens of one training step.
STEP_TOKENS = 1 << 16
ROWS_A_BATCH = 4096


class Piece(NamedTuple):
    """``length`` tokens of a document from ``start`` on; ``ids`` holds all its tokens, 4 bytes each."""

    document: object
    ids: bytes
    start: int
    length: int


class Remainders:
    """Pieces by length, with the longest that fits found through a bit mask of the lengths in use."""

    def __init__(self) -> None:
        self.by_length: dict[int, deque[Piece]] = {}
        self.lengths = 0

    def add(self, piece: Piece) -> None:
        self.by_length.setdefault(piece.length, deque()).append(piece)
        self.lengths |= 1 << piece.length

    def _take(self, length: int) -> Piece:
        pieces = self.by_length[length]
        piece = pieces.popleft()
        if not pieces:
            self.lengths &= ~(1 << length)
        return piece

    def longest(self, limit: int) -> Piece | None:
        """Take the longest piece of at most ``limit`` tokens."""
        fitting = self.lengths & ((2 << limit) - 1)
        return self._take(fitting.bit_length() - 1) if fitting else None

    def cut(self, length: int) -> Piece | None:
        """Take ``length`` tokens off the shortest longer piece, whose rest stays."""
        longer = self.lengths >> (length + 1)
        if not longer:
            return None
        piece = self._take(length + (longer & -longer).bit_length())
        self.add(piece._replace(start=piece.start + length, length=piece.length - length))
        return piece._replace(length=length)


def fill(remainders: Remainders, first: Piece, size: int) -> tuple[list[Piece], int]:
    """A sequence of ``size`` tokens that begins with ``first``, and the gap left if pieces ran out."""
    sequence, gap = [first], size - first.length
    while gap and (piece := remainders.longest(gap) or remainders.cut(gap)):
        sequence.append(piece)
        gap -= piece.length
    return sequence, gap


def pack_remainders(remainders: Remainders, last: bool) -> Iterator[list[Piece]]:
    """Full sequences, tier by tier. What can't fill one is kept, or comes as one short sequence if ``last``."""
    for size in TIERS:
        shortest = size // 2 if size != TIERS[-1] else 0
        while (piece := remainders.longest(size)) is not None:
            if piece.length <= shortest:
                remainders.add(piece)
                break
            sequence, gap = fill(remainders, piece, size)
            if not gap:
                yield sequence
                continue
            for piece in sequence:
                remainders.add(piece)
            break
    if last:
        rest = []
        while (piece := remainders.longest(TIERS[0])) is not None:
            rest.append(piece)
        yield from whole_windows(rest)


def whole_windows(pieces: list[Piece]) -> Iterator[list[Piece]]:
    """The pieces one after the other, cut wherever a full window ends."""
    sequence, gap = [], TIERS[0]
    for piece in pieces:
        while piece.length:
            part = piece._replace(length=min(gap, piece.length))
            piece = piece._replace(start=piece.start + part.length, length=piece.length - part.length)
            sequence.append(part)
            gap -= part.length
            if not gap:
                yield sequence
                sequence, gap = [], TIERS[0]
    if sequence:
        yield sequence


def step_groups(lengths: list[int]) -> list[int]:
    """A group number per sequence: longest first, each to the group with the fewest tokens so far."""
    groups = [(0, group) for group in range(max(1, round(sum(lengths) / STEP_TOKENS)))]
    heapify(groups)
    chosen = [0] * len(lengths)
    for at in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        tokens, chosen[at] = groups[0]
        heapreplace(groups, (tokens + lengths[at], chosen[at]))
    return chosen


def pack(documents: Iterator[tuple[object, bytes]]) -> Iterator[tuple]:
    """(document, start, ids, document tokens, sequence, offset, context size, step group) of every piece.

    Sequences and step groups are numbered from 0.
    """
    remainders, ready, tokens, sequences, steps = Remainders(), [], 0, 0, 0

    def numbered(last: bool) -> Iterator[tuple]:
        nonlocal sequences, steps
        ready.extend(pack_remainders(remainders, last))
        lengths = [sum(piece.length for piece in sequence) for sequence in ready]
        groups = step_groups(lengths)
        for sequence, length, group in zip(ready, lengths, groups, strict=True):
            offset, size = 0, length if length in TIERS else TIERS[0]
            for document, ids, start, n in sequence:
                part = ids[4 * start : 4 * (start + n)]
                yield document, start, part, len(ids) // 4, sequences, offset, size, steps + group
                offset += n
            sequences += 1
        steps += max(groups, default=-1) + 1
        ready.clear()

    for document, ids in documents:
        full, rest = divmod(len(ids) // 4, TIERS[0])
        ready += [[Piece(document, ids, TIERS[0] * k, TIERS[0])] for k in range(full)]
        if rest:
            remainders.add(Piece(document, ids, TIERS[0] * full, rest))
        tokens += len(ids) // 4
        if tokens >= POOL_TOKENS:
            yield from numbered(last=False)
            tokens = 0
    yield from numbered(last=True)


class TextTokenizer:
    """Ids of whole texts by a byte-level BPE tokenizer file of the ``tokenizers`` library.

    Words are encoded once and remembered. A text that contains a special
    token is encoded as a whole, as that token is one id.
    """

    def __init__(self, definition: str) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token["content"] for token in json.loads(definition).get("added_tokens", [])]
        self.words = WordIds(self.encode_whole)

    def encode_whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, text: str) -> bytes:
        if any(token in text for token in self.special):
            return np.array(self.encode_whole(text), "<u4").tobytes()
        return self.words.encode(text)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    end_id: int = 0,
) -> DataFrame:
    """One row per piece of a document in a training sequence.

    Columns: the id; ``start`` (the document's tokens before the piece);
    ``length``; ``ids`` (little-endian unsigned 32-bit); ``doc_tokens``;
    ``sequence_id``; ``offset`` in the sequence; ``context_size``, to which the
    sequence is padded; ``step_id``. Each document ends with ``end_id``, which
    is all that a null or empty text gives. Repeated rows are packed each.
    """
    with open(tokenizer_path, encoding="utf-8") as definition:
        tokenizer = documents.sparkSession.sparkContext.broadcast(TextTokenizer(definition.read()))
    end = np.array([end_id], "<u4").tobytes()
    schema = T.StructType([
        T.StructField(id_column, documents.schema[id_column].dataType),
        *(T.StructField(name, T.LongType()) for name in ("start", "length")),
        T.StructField("ids", T.BinaryType()),
        *(T.StructField(name, T.LongType()) for name in ("doc_tokens", "sequence_id", "offset")),
        *(T.StructField(name, T.LongType()) for name in ("context_size", "step_id")),
    ])

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokenizer.value.encode
        first = TaskContext.get().partitionId() << 40  # numbers of one partition never meet another's

        kinds = [pa.int64() if name != "ids" else pa.binary() for name in schema.names]

        def encoded() -> Iterator[tuple[object, bytes]]:
            for batch in batches:
                kinds[0] = batch.column(0).type
                for document, text in zip(*batch.columns, strict=True):
                    yield document.as_py(), encode(text.as_py() or "") + end

        for rows in batched(pack(encoded()), ROWS_A_BATCH):
            document, start, ids, total, sequence, offset, size, step = zip(*rows, strict=True)
            lengths = [len(part) // 4 for part in ids]
            sequence, step = ([first + n for n in numbers] for numbers in (sequence, step))
            columns = (document, start, lengths, ids, total, sequence, offset, size, step)
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), names=schema.names)

    return documents.select(id_column, text_column).mapInArrow(pack_partition, schema)
