"""Mixing of text sources to target weights by a low-discrepancy schedule.

Every source gets a target number of words. Its documents are laid out one
after the other in hashed order, and again from the start if the target
exceeds the source, and this line is cut into blocks of equal length. The mix
is a sequence of slots, one for each block. The van der Corput point of a slot
falls into one source's share of all points, so every stretch of the mix holds
the sources in nearly their target proportions. A source's n-th slot takes its
n-th block.

Everything is built from DataFrame operations. Documents and slots are ordered
within bounded groups, whose totals are then added up, so no task holds a
source. Only the table of sources, with a row for each, passes through one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.session import write_interim

WORD = r"[^ \t-\r]+"
WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 1024
#: Documents that one task puts in order, about, and slots that it ranks, at most.
GROUP_DOCUMENTS, GROUP_SLOTS = 50_000, 1 << 16

EARLIER_ROWS = (Window.unboundedPreceding, -1)


class SourceMix(NamedTuple):
    """What every document gives to a mix, and the mix itself."""

    documents: DataFrame
    pieces: DataFrame


def earlier_sum(value: Column | str, window) -> Column:
    """The sum of ``value`` over the rows before this one in ``window``."""
    return F.coalesce(F.sum(value).over(window.rowsBetween(*EARLIER_ROWS)), F.lit(0))


def word_targets(sources: DataFrame, weights: Sequence[int] = WEIGHTS, most_repeats: int = MOST_REPEATS) -> DataFrame:
    """Adds ``target`` to (source, source_size) rows: a share of all words by weight.

    Weights repeat in the order of the sources. Targets stop at ``most_repeats``
    times the source's size, and what is cut off goes to the others by weight.
    So the sources with the least room for their weight are full, up to the
    first that can take its share of the words left; from there on, all get the
    same number of words per unit of weight.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy("source")
    weight = F.get(F.array(*map(F.lit, weights)), (F.row_number().over(by_name) - 1) % len(weights)).cast("long")
    room = F.col("source_size") * most_repeats
    weighted = sources.withColumn("weight", weight)
    by_room = Window.orderBy(room / F.col("weight"), "source")
    words_left = F.sum("source_size").over(everything) - earlier_sum(room, by_room)
    weight_left = F.sum("weight").over(everything) - earlier_sum("weight", by_room)
    level = words_left / weight_left
    levels = weighted.withColumn("level", F.when(level * F.col("weight") <= room, level))
    target = F.least(room.cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.withColumn("target", target).drop("weight", "level")


def reversed_bits(number: Column, bits: Column) -> Column:
    """The lowest ``bits`` bits of ``number`` in reverse order: the van der Corput sequence in units of 2**-bits."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, F.lit("0"))), 2, 10).cast("long")


def schedule_slots(sources: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source, block, slot): the place in the mix of each of the blocks that hold a source's ``taken`` words.

    Each source owns as many neighbouring points as it has blocks. Points and
    slots are each other's reversal, so a source's slots are found from its
    points. As there are 2**bits points, some belong to no source; their slots
    don't exist.
    """
    owners = sources.select("source", F.ceil(F.col("taken") / block_words).alias("blocks")).where("blocks > 0")
    owners = owners.select(
        "*",
        earlier_sum("blocks", Window.orderBy("source")).alias("first"),
        F.length(F.bin(F.sum("blocks").over(Window.partitionBy()))).alias("bits"),
    )
    parts = F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / GROUP_SLOTS))
    spread = owners.withColumn("part", F.explode(parts)).repartition("source", "part")
    start = F.col("part") * GROUP_SLOTS
    own = F.sequence(start, F.least(start + GROUP_SLOTS, "blocks") - 1)
    points = spread.select("source", "bits", "first", F.explode(own).alias("own"))
    slot = reversed_bits(F.col("first") + F.col("own"), F.col("bits"))
    slots = points.select("source", slot.alias("slot")).withColumn("group", F.floor(F.col("slot") / GROUP_SLOTS))

    sizes = slots.groupBy("source", "group").count()
    earlier = sizes.select("source", "group", earlier_sum("count", Window.partitionBy("source").orderBy("group")).alias("before"))
    rank = F.row_number().over(Window.partitionBy("source", "group").orderBy("slot")) - 1
    ranked = slots.withColumn("rank", rank).join(earlier, ["source", "group"])
    return ranked.select("source", (F.col("before") + F.col("rank")).alias("block"), "slot")


def lay_out(sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds the columns of ``sources`` and ``at``, the words before a document in its source's hashed order."""
    groups = sizes.count() // GROUP_DOCUMENTS + 1
    hashed = sizes.withColumn("order", F.xxhash64("id")).withColumn("group", F.pmod("order", F.lit(groups)))
    totals = hashed.groupBy("source", "group").agg(F.sum("size").alias("words"))
    earlier = totals.select("source", "group", earlier_sum("words", Window.partitionBy("source").orderBy("group")).alias("before"))
    in_group = Window.partitionBy("source", "group").orderBy("order", "id", "size")
    placed = hashed.withColumn("within", earlier_sum("size", in_group)).join(earlier.join(sources, "source"), ["source", "group"])
    return placed.select("id", "size", *sources.columns, (F.col("before") + F.col("within")).alias("at"))


def cut_pieces(documents: DataFrame, most_repeats: int = MOST_REPEATS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(source, at, id, start, length, block, offset): the parts of each document that lie in one block each."""
    passes = F.explode(F.sequence(F.lit(0), F.lit(most_repeats - 1)))
    begin = F.col("pass") * F.col("source_size") + F.col("at")
    laid = documents.withColumn("pass", passes).withColumn("begin", begin)
    laid = laid.withColumn("end", F.least(F.col("begin") + F.col("size"), "taken")).where("end > begin")
    blocks = F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words))
    cut = laid.withColumn("block", F.explode(blocks)).withColumn("block_start", F.col("block") * block_words)
    start, end = F.greatest("begin", "block_start"), F.least("end", F.col("block_start") + block_words)
    return cut.select(
        "source", "at", "id",
        (start - F.col("begin")).alias("start"),
        (end - start).alias("length"),
        "block",
        (start - F.col("block_start")).alias("offset"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[int] = WEIGHTS,
    most_repeats: int = MOST_REPEATS,
    block_words: int = BLOCK_WORDS,
    id_column: str = "doc_id",
    source_column: str = "source",
    text_column: str = "text",
) -> SourceMix:
    """A mix of all documents, in which no document is taken more than ``most_repeats`` times.

    ``documents`` of the result has one row per document: id, size,
    source_size, target, taken (words that the mix takes) and first_slot.
    ``pieces``, sorted by slot and offset, are the mix: id, start and length of
    the words taken, counted from 0.

    A word is a run of anything but ASCII white space. Null and empty texts
    have size 0 and no pieces. Null sources count as one source, which comes
    last. Rows that repeat an id are documents of their own. Other columns are
    not read, an empty table gives an empty mix, and reruns give the same one.
    Texts are read once; their sizes are kept as an interim table.
    """
    # Sorted by this name, sources are in order of code points and the null source is last.
    name = F.coalesce(F.concat(F.lit("s"), F.col(source_column).cast("string")), F.lit("t"))
    size = F.coalesce(F.regexp_count(text_column, F.lit(WORD)), F.lit(0)).cast("long")
    sizes = write_interim(
        documents.select(F.col(id_column).alias("id"), name.alias("source"), size.alias("size")), "document-sizes"
    )
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = word_targets(totals, weights, most_repeats)
    sources = write_interim(targets.withColumn("taken", F.round("target").cast("long")), "mix-sources")

    laid = write_interim(lay_out(sizes, sources), "mix-documents")
    pieces = cut_pieces(laid, most_repeats, block_words).join(schedule_slots(sources, block_words), ["source", "block"])
    row = ["source", "at", "id"]
    given = pieces.groupBy(*row).agg(F.sum("length").alias("taken"), F.min("slot").alias("first_slot"))
    # Documents without words lie at the same place as the next one; they match no pieces.
    full = laid.drop("taken").where("size > 0").join(given, row, "left")
    columns = ["id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "first_slot"]
    blank = laid.where("size = 0").select("id", "size", "source_size", "target", F.lit(0).cast("long").alias("taken"),
                                          F.lit(None).cast("long").alias("first_slot"))
    return SourceMix(
        full.select(*columns).unionByName(blank).withColumnRenamed("id", id_column),
        pieces.select("slot", "offset", F.col("id").alias(id_column), "start", "length"),
    )
