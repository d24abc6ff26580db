"""The stages of the corpus pipeline on odd documents, and the whole pipeline on a test table."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from cropcast.llm.quality_rules import quality_ledger, rejects
from cropcast.plans.tables import read_table

LONG = " ".join(f"word{n} stands here." for n in range(40_000))


@pytest.fixture(scope="module")
def odd(spark, sf_small):
    """Two sound documents, one of them twice, and null, empty, blank and very long texts, under the columns of documents."""
    table = read_table(spark, sf_small, "documents")
    labels = read_table(spark, sf_small, "labels").where("quality = 1")
    ledger = quality_ledger(table)
    sound = table.join(ledger.where(~rejects(ledger.failures, "v1")), "doc_id", "left_semi").join(labels, "doc_id", "left_semi")
    one, other = sound.where("n_chars > 2000").orderBy("doc_id").limit(2).collect()
    rows = [tuple(one), tuple(one), tuple(other)]
    rows += [(9_000_000 + at, text, None, None, None) for at, text in enumerate([None, "", " \n", LONG])]
    return spark.createDataFrame(rows, table.schema), one.doc_id, other.doc_id


def kept(spark, stage, table, folder):
    result = stage(spark, table, folder)
    assert result.columns == table.columns
    return Counter(row.doc_id for row in result.collect())


def test_filters_on_odd_documents(spark, sf_small, odd):
    table, one, other = odd
    by_rules = kept(spark, corpus_pipeline.apply_quality_rules, table, sf_small)
    assert by_rules == {one: 2, other: 1, 9_000_003: 1}
    by_model = kept(spark, corpus_pipeline.apply_quality_classifier, table, sf_small)
    assert (by_model[one], by_model[other]) == (2, 1)


def test_near_duplicates_on_odd_documents(spark, sf_small, odd):
    table, one, other = odd
    found = kept(spark, corpus_pipeline.remove_near_duplicates, table, sf_small)
    assert found == {one: 1, other: 1, **{9_000_000 + at: 1 for at in range(4)}}


def test_personal_data_on_odd_documents(spark, sf_small, odd):
    table, one, _ = odd
    rows = corpus_pipeline.replace_personal_data(spark, table, sf_small).collect()
    assert len(rows) == 7
    texts = {row.doc_id: (row.text, row.n_chars) for row in rows}
    assert texts[9_000_000] == (None, None) and texts[9_000_001] == ("", 0) and texts[9_000_003] == (LONG, len(LONG))
    assert len({row.text for row in rows if row.doc_id == one}) == 1


def test_packing_on_odd_documents(spark, sf_small, odd):
    table, one, _ = odd
    pieces = corpus_pipeline.pack_sequences(spark, table, sf_small).collect()
    words = Counter()
    for piece in pieces:
        words[piece.doc_id] += piece.length
    totals = {piece.doc_id: piece.doc_tokens for piece in pieces}
    assert words == {doc: total * (2 if doc == one else 1) for doc, total in totals.items()}
    assert totals[9_000_000] == totals[9_000_001] == 1


def test_stages_on_an_empty_table(spark, sf_small, odd):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, odd[0].limit(0), sf_small).count() == 0


def test_every_stage_keeps_a_part_of_what_it_gets(spark, sf_small):
    documents = {row.doc_id for row in read_table(spark, sf_small, "documents").collect()}
    packed = {row.doc_id for row in corpus_pipeline.run(spark, sf_small).select("doc_id").collect()}
    assert packed and packed < documents
