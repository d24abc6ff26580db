"""Text quality by logistic regression over hashed word n-grams, trained with follow-the-regularised-leader.

N-grams are taken of the words themselves and of their shapes, which tell
running text from tables, shouting and symbol noise. A document is the mean of
its n-grams, so its score is one sparse dot product at any length.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcast.llm.memo import Memo
from cropcast.llm.sampling import sample_labelled

BUCKETS = 1 << 18
#: Labelled documents per class that the model is fitted on.
SAMPLE_DOCUMENTS = 1_000
EPOCHS = 2
#: Learning rate and its offset, and the L1 and L2 penalties.
ALPHA, BETA, L1, L2 = 1.0, 0.02, 1e-4, 1e-4
WORDS_A_BATCH = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
SHAPES = [(re.compile(r"[^\W\d_]*[a-zß-öø-ÿ][^\W\d_]*"), "a"), (re.compile(r"[^\W\d_a]+"), "A"), (re.compile(r"\d+"), "0")]


def word_code(word: str) -> int:
    """A hash of the word in the upper 32 bits and of its shape in the lower."""
    shape = word
    for pattern, symbol in SHAPES:
        shape = pattern.sub(symbol, shape)
    return zlib.crc32(word.encode("utf-8", "replace")) << 32 | zlib.crc32(shape.encode("utf-8", "replace"))


def buckets(*parts: np.ndarray) -> np.ndarray:
    """Bucket numbers of n-grams, given the hashes of their parts."""
    mixed = np.full(len(parts[0]), len(parts), np.uint64)
    for part in parts:
        mixed = (mixed ^ part) * MIX
        mixed ^= mixed >> np.uint64(29)
    return (mixed >> np.uint64(64 - 18)).astype(np.int32)


def features(texts: list[str], codes: Memo) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of some texts, one row per n-gram kind, and where each text starts in a row.

    Each text begins with a mark, so an empty one has features too. N-grams
    lie within one text. A word that repeats the one before it has a shape of
    its own.
    """
    flat, starts = [], []
    for text in texts:
        starts.append(len(flat))
        flat.append(1)
        flat.extend(map(codes.__getitem__, text.split()))
    code = np.array(flat, np.uint64)
    word, shape = code >> np.uint64(32), code & np.uint64(0xFFFFFFFF)
    first = np.zeros(len(flat), bool)
    first[starts] = True

    def before(values: np.ndarray) -> np.ndarray:
        """The value of the word before each one; 0 at the start of a text."""
        return np.where(first, np.uint64(0), np.roll(values, 1))

    shape = np.where(word == before(word), np.uint64(7), shape)
    kinds = [buckets(word), buckets(word, before(word)), buckets(shape, before(shape), before(before(shape)))]
    return np.stack(kinds), np.array(starts)


def _per_document(documents: Iterator[str | None], codes: Memo) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Features of texts in batches of bounded size."""
    texts, size = [], 0
    for text in documents:
        texts.append(text or "")
        size += len(texts[-1])
        if size >= 6 * WORDS_A_BATCH:
            yield features(texts, codes)
            texts, size = [], 0
    if texts:
        yield features(texts, codes)


class FtrlModel:
    """Logistic regression by FTRL-proximal updates with a learning rate of its own for every weight."""

    def __init__(self) -> None:
        self.z, self.n = np.zeros(BUCKETS), np.zeros(BUCKETS)

    def weights(self, at: np.ndarray | slice = slice(None)) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - L1, 0)
        return -shrunk / ((BETA + np.sqrt(self.n[at])) / ALPHA + L2)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = (sigmoid(weights @ values) - label) * values
        squared = self.n[at] + gradient**2
        self.z[at] += gradient - (np.sqrt(squared) - np.sqrt(self.n[at])) / ALPHA * weights
        self.n[at] = squared


def sigmoid(x: np.ndarray | float) -> np.ndarray | float:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


SPARSE = pa.struct([("bucket", pa.list_(pa.int32())), ("value", pa.list_(pa.float32()))])


@F.arrow_udf(
    T.StructType().add("bucket", T.ArrayType(T.IntegerType())).add("value", T.ArrayType(T.FloatType()))
)
def _sparse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Each document as its distinct buckets and their shares."""
    codes = Memo(word_code)
    for texts in batches:
        rows = []
        for grams, _ in (features([text.as_py() or ""], codes) for text in texts):
            bucket, count = np.unique(grams, return_counts=True)
            rows.append({"bucket": bucket, "value": (count / grams.size).astype(np.float32)})
        yield pa.array(rows, SPARSE)


def learn_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> np.ndarray:
    """Weights fitted on about ``SAMPLE_DOCUMENTS`` documents of either label (0 or 1).

    Labels that are null, or whose document is missing, teach nothing; with no
    label at all every score is 0.5. Features are made on the executors; the
    driver gets at most ``BUCKETS`` of them for each sampled document.
    """
    sample = F.broadcast(sample_labelled(labels, id_column, label_column, SAMPLE_DOCUMENTS))
    texts = documents.select(id_column, text_column).join(sample, id_column)
    texts = texts.groupBy(id_column, label_column).agg(F.min(text_column).alias("content"))
    rows = texts.select(id_column, label_column, _sparse("content").alias("features")).toArrow().to_pylist()
    rows.sort(key=lambda row: (zlib.crc32(str(row[id_column]).encode()), row[label_column]))
    examples = [
        (np.array(row["features"]["bucket"], np.int64), np.array(row["features"]["value"]), row[label_column])
        for row in rows
    ]
    model = FtrlModel()
    for _ in range(EPOCHS):
        for bucket, value, label in examples:
            model.learn(bucket, value, label)
    return model.weights().astype(np.float32)


class QualityModel:
    """Scores a text column with fitted weights, which are broadcast (4 bytes for each of ``BUCKETS``)."""

    def __init__(self, documents: DataFrame, weights: np.ndarray) -> None:
        shared = documents.sparkSession.sparkContext.broadcast((weights, Memo(word_code)))

        @F.arrow_udf("double")
        def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights, codes = shared.value
            for texts in batches:
                scores = [np.zeros(0)]
                for grams, starts in _per_document((text.as_py() for text in texts), codes):
                    totals = np.add.reduceat(weights[grams].sum(axis=0, dtype=np.float64), starts)
                    scores.append(sigmoid(totals / (len(grams) * np.diff([*starts, grams.shape[1]]))))
                yield pa.array(np.concatenate(scores), pa.float64())

        self._score = score

    def score(self, text: Column) -> Column:
        """How likely the text is of label 1, from 0 to 1; null counts as empty, which has a score too."""
        return self._score(text)
