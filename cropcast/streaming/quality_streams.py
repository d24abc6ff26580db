"""Streaming quality jobs: row-level rules applied as lines and feed records arrive.

Only the row-level rules run here (trimming, null tokens, allow-list, name
normalisation, aliases, parsing, the missing, non-positive and inverted
rejections). Deduplication and the commodity z-scores need every row and
run in batch. Outputs go to exactly-once file sinks keyed by Spark's
checkpoint, so a restarted stream neither loses nor repeats rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.config import FEED_DATE_FORMATS, RAW_COLUMNS
from cropcast.operators.cleaning import apply_row_rules, file_rule_counts, keep_rows
from cropcast.sources.feed import normalize_feed_records
from cropcast.sources.landing import usable_files
from cropcast.streaming.table_stream import read_table_stream


def clean_feed_records(records: DataFrame) -> DataFrame:
    """Typed quotes of normalised feed records passing the row-level rules (dates day first)."""
    checked = apply_row_rules(records, date_formats=FEED_DATE_FORMATS, keep=("page_id", "record_no"))
    return keep_rows(checked, F.col("reject_reason").isNull(), ["page_id", "record_no", *RAW_COLUMNS])


def stream_clean_feed_records(spark: SparkSession, pages_path: str, out_path: str, checkpoint_dir: str) -> DataFrame:
    """Clean feed records as responses arrive into a Parquet sink; returns the sink's contents."""
    pages = read_table_stream(spark, pages_path)
    cleaned = clean_feed_records(normalize_feed_records(pages))
    query = (
        cleaned.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(cleaned.schema).parquet(out_path)


def stream_file_quality(
    spark: SparkSession, registry_path: str, lines: DataFrame, out_path: str, checkpoint_dir: str
) -> DataFrame:
    """Per landed file, lines passing and failing each row-level rule, as files land.

    The registry is read as a stream of its files and joined to the
    (static) line table; each file's lines arrive with its registry row, so
    each micro-batch aggregates complete files and appends them to the sink.
    """
    files = read_table_stream(spark, registry_path)
    good = usable_files(files)
    staged = lines.join(good, "source_file", "inner")
    checked = apply_row_rules(staged, keep=("source_file", "landed_at"))

    def land(batch: DataFrame, batch_id: int) -> None:
        counts = file_rule_counts(batch)
        counts.write.mode("overwrite").parquet(f"{out_path}/batch_id={batch_id}")

    query = (
        checked.writeStream.foreachBatch(land)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = spark.read.parquet(out_path).drop("batch_id")
    return out.select(
        "source_file", "landed_at",
        *[F.col(c).cast("bigint").alias(c) for c in
          ("lines", "passed", "non_target_commodity", "missing_or_invalid", "non_positive_price", "max_below_min")],
    )
