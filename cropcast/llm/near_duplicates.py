"""Near-duplicate documents: ProbMinHash signatures, banding, and exact verification.

Two texts are near copies if their sets of five-word shingles have a Jaccard
similarity of 0.8 or more; a class is whatever such links connect.

1. Each text gets two ProbMinHash signatures: every distinct shingle sends
   exponential arrivals to random components, and stops when it can no longer
   be first anywhere. In one signature shingles arrive at a rate that is their
   number in the text, so it estimates the probability Jaccard similarity of
   the weighted shingles. In the other all rates are equal, so it agrees as far
   as the sets do, even where a copy repeats a passage. Exact copies collapse
   into one text.
2. Texts with an equal band of either signature share a bucket. In each bucket
   only the most central text is compared with the others, so a bucket of n
   near copies costs n comparisons.
3. Where that leaves texts of a bucket in different classes, these are compared
   with the whole bucket, so no link is lost for want of a centre.
4. Comparisons pass a signature sketch first, and then the texts decide.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcast.llm.memo import Memo
from cropcast.session import write_interim

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Bands of the signature of sets and of the weighted one, and components in each.
SET_BANDS, WEIGHTED_BANDS, BAND_ROWS = 20, 6, 5
#: Components of either signature; those of sets have four bits each in the sketch.
COMPONENTS, WEIGHTED_COMPONENTS = 512, 32
#: Equal four-bit fields asked of a sketch. Texts of similarity 0.8 have 416 on average, with a deviation of 8.8.
LEAST_EQUAL = 376
FIELD_LOWS = 0x1111111111111111
#: Bits of the filter that keeps texts which no pair needs out of the shuffle.
FILTER_BITS = 1 << 24
CHARACTERS_A_BATCH = 1 << 19
PAIRS_A_BATCH = 256
#: Word hashes that a worker remembers; they are cheap to work out again.
REMEMBERED_WORDS = 200_000
KEY_BITS = np.uint64(44)
MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers."""
    values = (values ^ (values >> np.uint64(30))) * MULTIPLIERS[1]
    values = (values ^ (values >> np.uint64(27))) * MULTIPLIERS[2]
    return values ^ (values >> np.uint64(31))


def shingles(texts: list[str], hashes: Memo) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of some texts: position of the text, 44-bit hash, and number of occurrences.

    Words are lower-cased and separated by white space. A text of fewer than
    five words is one shingle; a text without words has none.
    """
    flat, starts, counts = [], [], []
    for text in texts:
        starts.append(len(flat))
        flat.extend(map(hashes.__getitem__, text.lower().split()))
        size = len(flat) - starts[-1]
        counts.append(max(size - SHINGLE_WORDS + 1, min(size, 1)))
        flat.extend((0,) * (SHINGLE_WORDS - 1))
    words, counts = np.array(flat, np.uint64), np.array(counts)
    text = np.repeat(np.arange(len(texts), dtype=np.uint64), counts)
    first = np.repeat(np.array(starts) - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(text))
    value = np.zeros(len(text), np.uint64)
    for k in range(SHINGLE_WORDS):
        value = (value ^ words[first + k]) * MULTIPLIERS[0]
        value ^= value >> np.uint64(32)
    keys, times = np.unique(text << KEY_BITS | mixed(value) >> (np.uint64(64) - KEY_BITS), return_counts=True)
    return (keys >> KEY_BITS).astype(np.int64), keys & ((np.uint64(1) << KEY_BITS) - np.uint64(1)), times


def signatures(
    size: int, text: np.ndarray, shingle: np.ndarray, rate: np.ndarray | None = None, components: int = COMPONENTS
) -> np.ndarray:
    """ProbMinHash signatures, one row for each of ``size`` texts.

    A shingle's arrivals form a Poisson process of its ``rate`` (1 if not
    given), and each falls on a random component; a component keeps the shingle
    that arrived first. A shingle retires once its next arrival is later than
    the latest component of its text. Signatures with and without rates use
    different random numbers.
    """
    first = np.full(size * components, np.inf)
    chosen = np.zeros(size * components, np.uint64)
    arrival, latest = np.zeros(len(text)), np.full(size, np.inf)
    turn, seed = 0, 0 if rate is None else 1 << 16
    rate = np.ones(len(text)) if rate is None else rate
    while len(text):
        turn += 1
        random = mixed(shingle + np.uint64(seed + turn << 44))
        arrival = arrival - np.log((np.float64(1) + (random >> np.uint64(12))) / 2.0**52) / rate
        component = text * components + (random & np.uint64(components - 1)).astype(np.int64)
        np.minimum.at(first, component, arrival)
        won = first[component] == arrival
        chosen[component[won]] = shingle[won]
        if turn < 8 or turn % 8 == 0:
            latest = first.reshape(size, components).max(axis=1, initial=0)
        active = arrival < latest[text]
        text, shingle, arrival, rate = text[active], shingle[active], arrival[active], rate[active]
    return mixed(chosen).reshape(size, components)


def bands(signature: np.ndarray, first: int, count: int) -> np.ndarray:
    """One 64-bit bucket number for each of ``count`` bands of each signature; bands are numbered from ``first``."""
    value = np.tile(np.arange(first, first + count, dtype=np.uint64), (len(signature), 1))
    for k in range(BAND_ROWS):
        value = mixed((value ^ signature[:, k : count * BAND_ROWS : BAND_ROWS]) * MULTIPLIERS[0])
    return value.view(np.int64)


def sketches(signature: np.ndarray) -> np.ndarray:
    """Four bits of each component, sixteen components to a 64-bit number."""
    fields = (signature & np.uint64(15)).reshape(len(signature), -1, 16)
    return (fields << np.arange(0, 64, 4, dtype=np.uint64)).sum(axis=2, dtype=np.uint64).view(np.int64)


LONGS = pa.list_(pa.int64())


@F.arrow_udf(
    T.StructType().add("bands", T.ArrayType(T.LongType())).add("sketch", T.ArrayType(T.LongType()))
)
def _signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Bands and sketch of each text; both are null for texts without words."""
    hashes = Memo(xxhash.xxh64_intdigest, REMEMBERED_WORDS)
    for texts in batches:
        rows: list[dict] = []
        for part in in_batches(text.as_py() or "" for text in texts):
            text, shingle, times = shingles(part, hashes)
            signature = signatures(len(part), text, shingle)
            weighted = signatures(len(part), text, shingle, times, WEIGHTED_COMPONENTS)
            both = bands(signature, 1, SET_BANDS), bands(weighted, 1 + SET_BANDS, WEIGHTED_BANDS)
            some = np.bincount(text, minlength=len(part)) > 0
            for worded, band, sketch in zip(some, np.hstack(both), sketches(signature), strict=True):
                rows.append({"bands": band, "sketch": sketch} if worded else {})
        yield pa.array(rows, pa.struct([("bands", LONGS), ("sketch", LONGS)]))


def in_batches(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about ``CHARACTERS_A_BATCH`` characters, which bounds a worker's memory."""
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text) + 400
        if size >= CHARACTERS_A_BATCH:
            yield part
            part, size = [], 0
    if part:
        yield part


@F.arrow_udf(T.DoubleType())
def _similarity(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Jaccard similarity of the shingle sets of two texts."""
    hashes = Memo(xxhash.xxh64_intdigest, REMEMBERED_WORDS)
    for left, right in batches:
        found = []
        for start in range(0, len(left), PAIRS_A_BATCH):
            some = (side.slice(start, PAIRS_A_BATCH).to_pylist() for side in (left, right))
            pairs = list(zip(*some, strict=True))
            numbers = {text: number for number, text in enumerate({text: None for pair in pairs for text in pair})}
            sets: list[np.ndarray] = []
            for part in in_batches(numbers):
                text, shingle, _ = shingles(part, hashes)
                sets += np.split(shingle, np.searchsorted(text, np.arange(1, len(part))))
            for one, other in pairs:
                a, b = sets[numbers[one]], sets[numbers[other]]
                common = len(np.intersect1d(a, b, assume_unique=True))
                found.append(common / max(1, len(a) + len(b) - common))
        yield pa.array(found, pa.float64())


def alike(one: Column, other: Column) -> Column:
    """Whether two sketches have ``LEAST_EQUAL`` equal fields or more."""
    different = F.lit(0)
    for k in range(COMPONENTS // 16):
        bits = F.get(one, F.lit(k)).bitwiseXOR(F.get(other, F.lit(k)))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        different = different + F.bit_count(bits.bitwiseAND(F.lit(FIELD_LOWS)))
    return different <= COMPONENTS - LEAST_EQUAL


def only_needed(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """Drop most texts that are not among the ids of a one-column table, before they are shuffled.

    Ids are hashed into a bit map of fixed size, which is broadcast as at most
    ``FILTER_BITS`` / 64 numbers. A text that shares its bit with another stays.
    """

    def bit(column: str) -> tuple[Column, Column]:
        at = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
        return F.floor(at / 64), F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(at, F.lit(64)).cast("int"))

    ids = ids.toDF("id")
    place, mask = bit("id")
    bitmap = ids.groupBy(place.alias("place")).agg(F.bit_or(mask).alias("bits"))
    place, mask = bit("id")
    joined = texts.join(F.broadcast(bitmap), (place == F.col("place")) & (mask.bitwiseAND(F.col("bits")) != 0))
    return joined.select("id", "text")


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose texts are near copies."""
    needed = only_needed(texts, pairs.select("a").union(pairs.select("b")))
    one = needed.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    other = needed.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(one, "a").join(other, "b")
    return both.where(_similarity("text_a", "text_b") >= SIMILARITY).select("a", "b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node that links (a, b) connect each node to.

    Every round, a node takes the smallest label among its neighbours and then
    its label's label, until nothing changes.
    """
    edges = write_interim(links.union(links.select("b", "a")), "edges")
    labels = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label"))
    labels = write_interim(labels.select("node", F.least("node", "label").alias("label")), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b")
        near = near.groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        nearest = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("next"))
        heads = labels.select(F.col("node").alias("next"), F.col("label").alias("head"))
        changed = (F.col("head") != F.col("label")).alias("moved")
        moved = write_interim(nearest.join(heads, "next").select("node", F.col("head").alias("label"), changed), "labels")
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels


def text_key(id_column: str, text_column: str) -> Column:
    """What names a text here: its id and a hash of the text, as ids may repeat. Keys without an id come last."""
    row_id = F.col(id_column)
    return F.struct(row_id.isNull().alias("unnamed"), row_id.alias("id"), F.xxhash64(text_column).alias("hash"))


def classed_texts(documents: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(id, class_id) for every row, both as ``text_key``: the first text that near copies connect it with."""
    texts = documents.select(text_key(id_column, text_column).alias("id"), F.col(text_column).alias("text"))
    signed = texts.select("id", F.unhex(F.md5("text")).alias("digest"), _signed("text").alias("signed"))
    every = write_interim(signed.select("id", "digest", "signed.*"), "signatures")
    signed, wordless = every.where("bands is not null"), every.where("bands is null")

    groups = signed.groupBy("digest").agg(F.min("id").alias("node"))
    groups = write_interim(groups, "texts")
    nodes = signed.join(groups, (signed["digest"] == groups["digest"]) & (F.col("id") == F.col("node")))
    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = write_interim(buckets.join(shared, "bucket"), "shared")
    members = write_interim(shared.join(nodes.select("node", "sketch", "bands"), "node"), "buckets")

    weights = members.groupBy("node").agg(F.sum("size").alias("weight"))
    central = members.join(weights, "node").groupBy("bucket")
    centres = central.agg(F.max(F.struct("weight", "node", "sketch")).alias("centre"))
    centres = write_interim(centres.select("bucket", F.col("centre.node").alias("a"), "centre.sketch"), "centres")
    near = members.alias("m").join(centres.alias("c"), "bucket")
    near = near.where((F.col("a") != F.col("node")) & alike(F.col("m.sketch"), F.col("c.sketch")))
    pairs = write_interim(near.select("a", F.col("node").alias("b")).distinct(), "pairs")
    links = write_interim(verified(pairs, texts), "links")
    labels = connected(links)

    def labelled(rows: DataFrame, node: str, label: str) -> DataFrame:
        joined = rows.join(labels.select(F.col("node").alias(node), F.col("label").alias(label)), node, "left")
        return joined.withColumn(label, F.coalesce(label, node))

    placed = labelled(members.select("bucket", "node", "sketch", "bands"), "node", "label")
    placed = placed.join(labelled(centres.select("bucket", "a"), "a", "central"), "bucket")
    apart = (F.col("label") != F.col("central")).alias("apart")
    placed = write_interim(placed.select("bucket", "node", "sketch", "bands", "label", apart), "placed")
    unseen = F.expr("x.bucket = y.bucket and x.label != y.label and (not y.apart or x.node < y.node)")
    once = F.array_min(F.array_intersect("x.bands", "y.bands")) == F.col("x.bucket")
    both = unseen & alike(F.col("x.sketch"), F.col("y.sketch")) & once
    rest = placed.where("apart").alias("x").join(placed.alias("y"), both)
    rest = rest.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b"))
    more = write_interim(verified(write_interim(rest, "pairs"), texts), "links")
    if not more.isEmpty():
        labels = connected(links.union(more))

    classes = labelled(groups, "node", "label").select("digest", F.col("label").alias("class_id"))
    known = signed.select("id", "digest").join(write_interim(classes, "classes"), "digest").select("id", "class_id")
    return known.union(wordless.select("id", F.col("id").alias("class_id")))


def near_duplicate_classes(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, class_id) for every row: the smallest id among the documents that near copies connect it with.

    A text that is null or has no words is a class of its own. Rows that
    repeat an id are classed each by its text; if the smallest id of two
    classes is the same, so is their class_id. Ids must have an order; a null
    id joins the class of its text but names one only if all its ids are null.
    """
    classes = classed_texts(documents, id_column, text_column)
    return classes.select(F.col("id.id").alias(id_column), F.col("class_id.id").alias("class_id"))


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One document of every class, the one with the smallest id, with all its columns.

    Texts that share an id are told apart. Of rows that repeat id and text one
    stays. Rows without an id all stay.
    """
    classes = classed_texts(documents, id_column, text_column)
    heads = write_interim(classes.where("id = class_id").select(F.col("id").alias("text_key")).distinct(), "kept")
    keyed = documents.withColumn("text_key", text_key(id_column, text_column))
    kept = keyed.join(heads, "text_key", "left_semi").dropDuplicates(["text_key"]).select(documents.columns)
    return kept.where(F.col(id_column).isNotNull()).union(documents.where(F.col(id_column).isNull()))
