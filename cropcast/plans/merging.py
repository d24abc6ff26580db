"""The daily update: one published fact from the landed files and the landed feed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.config import FACT_COLUMNS, FEED_DATE_FORMATS, RAW_COLUMNS
from cropcast.operators import cleaning as C
from cropcast.operators import quality as Q
from cropcast.operators.features import enrich_quotes
from cropcast.operators.merging import unite_quotes
from cropcast.plans.feeds import INGEST_FEED_INCREMENTAL_SQL, feed_checked_sql, ingest_feed_incremental
from cropcast.plans.sql import FACT_SQL
from cropcast.plans.tables import checked_lines, read_table
from cropcast.sources import landing, sinks

SOURCE_MARKS = ("in_files", "in_feed")
#: What the cleaning report calls the feed in its list of files read.
FEED_NAME = "price feed"


def run_merge(spark: SparkSession, lines: DataFrame, records: DataFrame, files: DataFrame, out_dir: str) -> str:
    """Clean file lines and feed records into one fact and publish it under ``out_dir``; returns the run's folder.

    ``lines`` are checked lines of landed files (see ``apply_row_rules``),
    ``records`` landed feed records, whose dates are day first, and ``files``
    the usable files, for the report. The run folder gets the distinct quotes,
    the fact with the marks of its sources, and the cleaning report over both
    sources as JSON. A fact that violates a table constraint isn't published.
    """
    run = sinks.new_run_name()
    base = f"{out_dir.rstrip('/')}/{run}"
    fed = C.apply_row_rules(records.withColumn("source_file", F.lit(FEED_NAME)), date_formats=FEED_DATE_FORMATS)
    sinks.write_table(fed, f"{base}/checked_records")
    fed = spark.read.parquet(f"{base}/checked_records")
    quotes = unite_quotes({"files": C.passing_quotes(lines), "feed": C.passing_quotes(fed)})
    sinks.write_table(quotes, f"{base}/quotes")
    fact = enrich_quotes(spark.read.parquet(f"{base}/quotes"), keep=SOURCE_MARKS)
    sinks.write_table(fact, f"{base}/quote_fact", partition_by=["commodity", "year"])

    written = spark.read.parquet(f"{base}/quote_fact").select(*FACT_COLUMNS, *SOURCE_MARKS)
    Q.raise_on_violations(Q.check_constraints(written), "rule")
    registry = files.select("source_file").union(fed.select("source_file").limit(1))
    report = C.cleaning_report(None, written, registry_files=registry, checked=lines.unionByName(fed))
    sinks.write_json_report(report, f"{base}/cleaning_report")
    sinks.publish_run(spark, out_dir, run)
    return base


def merge_feed_into_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new feed records, clean them together with the landed files, and return the published fact.

    ``in_files`` and ``in_feed`` tell which source reported a quote.
    """
    records = ingest_feed_incremental(spark, data_dir)
    files = landing.usable_files(read_table(spark, data_dir, "raw_files"))
    base = run_merge(spark, checked_lines(spark, data_dir), records, files, sinks.output_folder(spark, "merged-fact"))
    return spark.read.parquet(f"{base}/quote_fact").select(*FACT_COLUMNS, *SOURCE_MARKS)


def _merged_sql() -> str:
    """The fact statement over the quotes of both sources, with the marks."""
    quotes = ", ".join(RAW_COLUMNS)
    of_feed = feed_checked_sql(INGEST_FEED_INCREMENTAL_SQL, "NULL", "NULL")
    united = f"""feed_quotes AS (
{of_feed}
SELECT DISTINCT {quotes} FROM checked WHERE reject_reason IS NULL
),
quotes AS (SELECT * FROM file_quotes UNION SELECT * FROM feed_quotes),
daily AS ("""
    sql = FACT_SQL.replace("\nquotes AS (", "\nfile_quotes AS (", 1).replace("daily AS (", united, 1)
    return f"""{sql.rstrip()}
SELECT fact.*, a.marked IS NOT NULL AS in_files, b.marked IS NOT NULL AS in_feed FROM fact
LEFT JOIN (SELECT *, 1 AS marked FROM file_quotes) a USING ({quotes})
LEFT JOIN (SELECT *, 1 AS marked FROM feed_quotes) b USING ({quotes})
"""


MERGE_FEED_INTO_FACT_SQL = _merged_sql()
