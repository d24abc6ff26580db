"""Jobs over a data folder: each applies one operator of this package to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.byte_bpe import BpeCodec
from cropcast.llm.language_id import learn_languages
from cropcast.llm.near_duplicates import near_duplicate_classes
from cropcast.llm.neighbours import nearest_neighbours
from cropcast.llm.packing import pack_documents
from cropcast.llm.pseudonyms import pseudonymized
from cropcast.llm.quality_classifier import QualityModel, learn_quality
from cropcast.llm.quality_rules import quality_ledger, rejects
from cropcast.llm.secret_scan import BASE_KINDS, find_secrets, spans_text
from cropcast.llm.source_mixing import mix_sources
from cropcast.llm.url_filter import UrlRule, judge_urls
from cropcast.plans.tables import read_table

PSEUDONYM_KEY_CONF = "cropcast.pseudonym.key"
URL_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret key of the session; the default is for trials and protects nothing."""
    return spark.conf.get(PSEUDONYM_KEY_CONF, "trial key")


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from; rows without an id do."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % folds == fold, F.lit(True))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector of ``embeddings``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 100 = 0"))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document, as counts of the basic kinds, their digest and all spans."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    spans = F.col("spans")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter(spans, lambda s: s["kind"].isin(*BASE_KINDS))
    digest = F.sha2(spans_text(base), 256).alias("base_sha256")
    return found.select("doc_id", *map(count, BASE_KINDS), digest, spans_text(spans).alias("spans"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's byte-level BPE ids and the bytes decoded from them, as counts and digests."""
    codec = BpeCodec(spark, tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = read_table(spark, data_dir, "documents").select("doc_id", codec.encode(F.col("text")).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(codec.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and packed into training sequences, one row per piece."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "context_size", "step_id",
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = read_table(spark, data_dir, "documents")
    apart = held_out("doc_id", 5, 0)
    model = learn_languages(documents.where(~apart))
    guessed = documents.select("doc_id", apart.alias("held_out"), model.predict(F.col("text")).alias("guess"))
    return guessed.select("doc_id", "held_out", "guess.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labels."""
    documents = read_table(spark, data_dir, "documents")
    apart = held_out("doc_id", 3, 1)
    weights = learn_quality(documents, read_table(spark, data_dir, "labels").where(~apart))
    score = QualityModel(documents, weights).score(F.col("text"))
    scored = documents.select("doc_id", apart.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def pseudonymous_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text with personal data replaced, and the kinds replaced."""
    documents = read_table(spark, data_dir, "documents")
    replaced = documents.select("doc_id", pseudonymized(F.col("text"), pseudonym_key(spark)).alias("replaced"))
    return replaced.select("doc_id", "replaced.*")


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the allow and block list."""
    return judge_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's measurements, failure bits and verdict under the current policy."""
    ledger = quality_ledger(read_table(spark, data_dir, "documents"))
    return ledger.select(
        "doc_id",
        "measured.*",
        "failures",
        rejects(F.col("failures"), "base").alias("base_failed"),
        (~rejects(F.col("failures"), "v1")).alias("kept"),
    )


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document gives to a mix of all sources by weight, and the first slot that holds a part of it."""
    return mix_sources(read_table(spark, data_dir, "documents")).documents
