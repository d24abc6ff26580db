"""The training-corpus pipeline: filter, de-duplicate, pseudonymize and pack ``documents``.

Each stage takes (spark, docs, data folder) and works on all documents that
the one before it kept. Between stages the documents are written and read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.near_duplicates import drop_near_duplicates
from cropcast.llm.packing import pack_documents
from cropcast.llm.pseudonyms import pseudonymized
from cropcast.llm.quality_classifier import QualityModel, learn_quality
from cropcast.llm.quality_rules import failure_bits, measurements, rejects
from cropcast.llm.queries import held_out, pseudonym_key, tokenizer_file
from cropcast.plans.tables import read_table
from cropcast.session import write_interim


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fail no quality rule.

    Null and empty texts have too few words and go. Repeated rows are judged alike, and all stay or all go.
    """
    return docs.where(~rejects(failure_bits(measurements(F.col("text"))), "v1"))


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose score is 0.5 or more; the model learns from the labels of all ``documents``.

    Null texts are scored as empty ones. A score depends on the text alone, so repeated rows all stay or all go.
    """
    labels = read_table(spark, sf_dir, "labels").where(~held_out("doc_id", 3, 1))
    weights = learn_quality(read_table(spark, sf_dir, "documents"), labels)
    return docs.where(QualityModel(docs, weights).score(F.col("text")) >= 0.5)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate class.

    Texts that are null or without words are classes of their own. Of repeated rows one stays.
    """
    return drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal data; ``n_chars`` follows the new text.

    Null texts stay null, and so does their ``n_chars``. Repeated rows get the same pseudonyms.
    """
    text = pseudonymized(F.col("text"), pseudonym_key(spark))["text"]
    return docs.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences: one row per piece of a document, with its token ids.

    A null or empty text is one piece that holds only the end mark. Repeated rows are packed each on its own.
    """
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", remove_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_interim(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
