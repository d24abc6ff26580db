"""Source mixing and spelling groups against plain restatements, over small made-up rows and the test tables."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cropcast.llm import source_mixing
from cropcast.llm.source_mixing import mix_sources
from cropcast.llm.spelling_groups import document_words, group_spellings, near_pairs
from cropcast.plans.tables import read_table

WORD = re.compile(r"[^ \t-\r]+")


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Targets by handing out what full sources can't take, again and again, until all of it is placed."""
    names = sorted(sizes, key=lambda name: (name is None, name))
    weight = {name: weights[at % len(weights)] for at, name in enumerate(names)}
    targets, left, open_names = dict.fromkeys(names, 0.0), sum(sizes.values()), set(names)
    while left > 1e-9 and open_names:
        total = sum(weight[name] for name in open_names)
        for name in open_names:
            targets[name] += left * weight[name] / total
        over = {name for name in open_names if targets[name] >= most * sizes[name]}
        left = sum(targets[name] - most * sizes[name] for name in over)
        targets |= {name: most * sizes[name] for name in over}
        open_names -= over
    return targets


def assert_sound_mix(table, mix, block_words):
    sizes, sources = Counter(), {}
    for row in table.select("doc_id", "source", "text").collect():
        sizes[row.source] += len(WORD.findall(row.text or ""))
        sources[row.doc_id] = row.source
    targets = plain_targets(sizes)
    taken = Counter()
    documents = mix.documents.collect()
    assert len(documents) == table.count()
    for row in documents:
        source = sources[row.doc_id]
        assert (row.source_size, row.target) == (sizes[source], pytest.approx(targets[source]))
        assert 0 <= row.taken <= 3 * row.size
        taken[source] += row.taken
    assert all(abs(taken[source] - target) <= 1 for source, target in targets.items())
    # Pieces fill their slots without gaps, and no slot is longer than a block.
    ends = {}
    pieces = mix.pieces.orderBy("slot", "offset").collect()
    for row in pieces:
        assert row.offset == ends.get(row.slot, 0) and row.length > 0
        ends[row.slot] = row.offset + row.length
    assert max(ends.values(), default=0) <= block_words
    assert sum(ends.values()) == sum(taken.values())
    return targets, [(sources[row.doc_id], row.length) for row in pieces]


def test_every_stretch_of_a_mix_holds_the_sources_by_their_targets(spark, sf_medium):
    table = read_table(spark, sf_medium, "documents")
    mix = mix_sources(table, block_words=64)
    targets, pieces = assert_sound_mix(table, mix, 64)
    total, so_far, words = sum(targets.values()), Counter(), 0
    for source, length in pieces:
        so_far[source] += length
        words += length
        # A sequence of a few thousand slots strays from its shares by a few blocks at most.
        assert abs(so_far[source] - words * targets[source] / total) < 8 * 64


def test_documents_and_slots_are_ranked_across_groups(spark, sf_small, monkeypatch):
    table = read_table(spark, sf_small, "documents")
    monkeypatch.setattr(source_mixing, "GROUP_DOCUMENTS", 7)
    monkeypatch.setattr(source_mixing, "GROUP_SLOTS", 16)
    assert_sound_mix(table, mix_sources(table, block_words=50), 50)


def test_odd_documents_in_a_mix(spark):
    # Made-up rows: null, empty and very long texts, a null source, and columns named like results.
    texts = [None, "", " \t", "one", "word " * 30_000, "a b c", "a b c"]
    rows = [(at, text, None if at == 5 else "ab"[at % 2], 1, 2) for at, text in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, block int")
    assert_sound_mix(table, mix_sources(table), 1024)
    repeated = mix_sources(table.union(table)).documents
    assert repeated.count() == 14 and repeated.where("taken > 3 * size").count() == 0
    empty = mix_sources(table.limit(0))
    assert (empty.documents.count(), empty.pieces.count()) == (0, 0)


def one_edit(a, b):
    """Whether exactly one inserted, deleted or replaced character turns one word into the other."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(b[:at] + b[at + 1 :] == a for at in range(len(b)))


def plain_spellings(counts):
    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 3}
    near = {word: [other for other in words if abs(len(word) - len(other)) < 2 and one_edit(word, other)] for word in words}
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-words[other], other), default=None)
        forms[word] = best if best and words[best] >= 2 * words[word] else None

    def root(word):
        return root(forms[word]) if forms[word] else word

    return {(word, forms[word], root(word), n, len(near[word]), words.get(forms[word])) for word, n in words.items()}


def test_pairs_in_a_sorted_list_equal_all_comparisons():
    chance = random.Random(3)
    for backwards in (False, True):
        for _ in range(60):
            words = list({"".join(chance.choices("ab\u00e9", k=chance.choice([4, 5]))) for _ in range(60)})
            found = [tuple(sorted((words[a], words[b]))) for a, b in near_pairs(words, 4, backwards)]
            expected = {(a, b) for a in words for b in words if a < b and one_edit(a, b) and min(len(a), len(b)) == 4}
            assert len(found) == len(set(found)) and set(found) == expected


@pytest.mark.parametrize("largest_group", [20_000, 40])
def test_spelling_groups_equal_all_comparisons(spark, largest_group):
    # Made-up words over few letters, so that many are near each other, and two very long ones.
    chance = random.Random(11)
    words = ["".join(chance.choices("abcd", k=chance.randrange(4, 8))) for _ in range(900)]
    words += ["x" * 40_000, "x" * 39_999] * 3
    counts = {word: int(chance.paretovariate(0.7)) + 2 for word in words}
    table = spark.createDataFrame([(word, n) for word, n in counts.items()], "word string, times int")
    rows = table.selectExpr("word", "explode(sequence(1, times)) AS n")
    assert set(map(tuple, group_spellings(rows, largest_group=largest_group).collect())) == plain_spellings(counts)


def test_words_and_groups_of_odd_documents(spark, sf_small):
    texts = [None, "", "\u00c9t\u00e9 I'M Stra\u00dfe\u00d7x2", "12 \u0101"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    assert [row.word for row in document_words(table).collect()] == ["\u00c9t\u00e9", "i", "m", "stra\u00dfe\u00d7x"]
    assert group_spellings(document_words(table)).count() == 0
    documents = read_table(spark, sf_small, "documents")
    counts = Counter(
        word.translate({code: code + 32 for code in range(65, 91)})
        for row in documents.collect() for word in re.findall("[A-Za-z\u00c0-\u00ff]+", row.text or "")
    )
    assert set(map(tuple, group_spellings(document_words(documents)).collect())) == plain_spellings(counts)
