"""Cleaning jobs: landing, standardising and enriching quotes, the audit, quarantine and gates.

``run_cleaning`` is the production job: it stages the landed lines as a
table, builds the fact from that table (cutting the lineage back to the raw
files), writes the fact partitioned by commodity and year, the CSV export,
the JSON audit and the quarantine, and publishes the run atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.config import FACT_COLUMNS
from cropcast.operators import cleaning as C
from cropcast.operators import quality as Q
from cropcast.operators.features import enrich_quotes as build_fact
from cropcast.operators.features import sorted_fact
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import checked_lines, fact, read_table, written_quotes
from cropcast.sources import landing
from cropcast.sources import sinks


class NoUsableFileError(ValueError):
    """No landed file has a usable header."""


def write_landed(spark: SparkSession, data_dir: str, base: str) -> DataFrame:
    """Write the lines of usable files and the list of unusable files under ``base``; returns the written lines."""
    files = read_table(spark, data_dir, "raw_files")
    if landing.usable_files(files).isEmpty():
        raise NoUsableFileError("no landed file has a usable header")
    lines = read_table(spark, data_dir, "price_quotes_raw")
    sinks.write_table(landing.stage_lines(files, lines), f"{base}/staged_lines")
    sinks.write_table(landing.unusable_files(files), f"{base}/unusable_files")
    return spark.read.parquet(f"{base}/staged_lines")


def land_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed files with a usable header, with the file's landing time; fails when none is usable.

    The lines are written as a table, next to the list of unusable files.
    """
    return write_landed(spark, data_dir, f"{sinks.output_folder(spark, 'landing')}/{sinks.new_run_name()}")


def unusable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files set aside because of their header, with the reason."""
    return landing.unusable_files(read_table(spark, data_dir, "raw_files"))


def standardize_raw_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid quotes with normalised names, parsed dates and numeric prices."""
    return C.passing_quotes(checked_lines(spark, data_dir)).distinct()


def enrich_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23-column quote fact."""
    return fact(spark, data_dir)


def clean_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole cleaning job run into the output folder; returns the published fact.

    The fact is read back from what the job wrote, so this also checks the
    written table.
    """
    published = run_cleaning(spark, data_dir, sinks.output_folder(spark, "quote-cleaning"))
    return spark.read.parquet(f"{published}/quote_fact").select(*FACT_COLUMNS)


def load_typed_fact_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact loaded from the CSV files that the cleaning job exports; fails if a table constraint is violated."""
    published = run_cleaning(spark, data_dir, sinks.output_folder(spark, "quote-cleaning"))
    loaded = Q.load_typed_fact(sinks.read_csv_export(spark, f"{published}/quote_fact_csv", FACT_COLUMNS))
    Q.raise_on_violations(Q.check_constraints(loaded), "rule")
    return loaded


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row audit of the cleaning run."""
    registry = landing.usable_files(read_table(spark, data_dir, "raw_files")).select("source_file")
    return C.cleaning_report(None, fact(spark, data_dir), registry_files=registry, checked=checked_lines(spark, data_dir))


def quarantine_rejected_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staged line that cleaning rejects, with the first rule it fails, written as a table."""
    path = f"{sinks.output_folder(spark, 'quarantine')}/{sinks.new_run_name()}"
    sinks.write_table(C.quarantine_rejected(None, checked=checked_lines(spark, data_dir)), path)
    return spark.read.parquet(path)


def assign_record_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate ids 1..N of the fact rows in load order."""
    return Q.assign_record_id(fact(spark, data_dir))


def validate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitness checks of the fact for the anomaly and insight jobs (counts only)."""
    return Q.validate_quotes(fact(spark, data_dir))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Table constraints of the fact with violation counts; aborts when any is violated."""
    checks = Q.check_constraints(fact(spark, data_dir))
    Q.raise_on_violations(checks, "rule")
    return checks


def run_cleaning(spark: SparkSession, data_dir: str, out_dir: str, publish: bool = True) -> str:
    """Run the cleaning job from the tables of ``data_dir`` into a new run folder of ``out_dir``.

    Writes, in order: the staged lines and the unusable files, the lines
    with their cleaned values and first failed rule (so the text rules run
    once), the distinct cleaned quotes, the fact (built from the written
    quotes, partitioned by commodity and year),
    the CSV export (gzip files) sorted by date, commodity, state, district and market, the
    one-row JSON audit with its source-file list, and the quarantine. The run
    is then published atomically; the folder of the published run is returned.
    A fact that violates a table constraint stops the job before that.
    """
    run = sinks.new_run_name()
    base = f"{out_dir.rstrip('/')}/{run}"
    staged = write_landed(spark, data_dir, base)
    sinks.write_table(C.apply_row_rules(staged), f"{base}/checked_lines")
    checked = spark.read.parquet(f"{base}/checked_lines")
    with written_quotes(spark, f"{base}/checked_lines", f"{base}/quotes") as quotes:
        sinks.write_table(build_fact(quotes), f"{base}/quote_fact", partition_by=["commodity", "year"])

    written = spark.read.parquet(f"{base}/quote_fact").select(*FACT_COLUMNS)
    Q.raise_on_violations(Q.check_constraints(written), "rule")
    in_order = sorted_fact(written, ["arrival_date", "commodity", "state", "district", "market"])
    sinks.write_csv_export(in_order, f"{base}/quote_fact_csv", compression="gzip")
    registry = landing.usable_files(read_table(spark, data_dir, "raw_files")).select("source_file")
    report = C.cleaning_report(None, written, registry_files=registry, checked=checked)
    sinks.write_json_report(report, f"{base}/cleaning_report")
    sinks.write_table(C.quarantine_rejected(None, checked=checked), f"{base}/quarantine")
    if publish:
        sinks.publish_run(spark, out_dir, run)
    return base


def load_typed_fact(text: DataFrame) -> DataFrame:
    """The typed fact from its all-text export (see ``operators.quality.load_typed_fact``)."""
    return Q.load_typed_fact(text)


LAND_RAW_FILES_SQL = over_fact("SELECT * FROM staged")

STANDARDIZE_RAW_QUOTES_SQL = over_fact("SELECT * FROM quotes")

ENRICH_QUOTES_SQL = over_fact("SELECT * FROM fact")

CLEAN_QUOTES_SQL = ENRICH_QUOTES_SQL

CLEANING_REPORT_COUNTS_SQL = over_fact("""
SELECT (SELECT count(*) FROM checked) AS input_rows,
       (SELECT count(*) FROM checked WHERE reject_reason = 'non_target_commodity') AS rows_removed_non_target_commodity,
       (SELECT count(*) FROM checked WHERE commodity IS NOT NULL AND state_aliased) AS rows_with_canonicalized_state_name,
       (SELECT count(*) FROM checked WHERE reject_reason = 'missing_or_invalid') AS rows_removed_missing_or_invalid_critical_values,
       (SELECT count(*) FROM checked WHERE reject_reason = 'non_positive_price') AS rows_removed_non_positive_prices,
       (SELECT count(*) FROM checked WHERE reject_reason = 'max_below_min') AS rows_removed_max_below_min,
       (SELECT count(*) FROM checked WHERE reject_reason IS NULL) - (SELECT count(*) FROM fact) AS duplicate_rows_removed,
       (SELECT count(*) FROM fact) AS output_rows,
       (SELECT min(arrival_date) FROM fact) AS date_min,
       (SELECT max(arrival_date) FROM fact) AS date_max,
       (SELECT list(DISTINCT commodity ORDER BY commodity) FROM fact) AS commodities,
       (SELECT CAST(sum(anomaly_flag) AS BIGINT) FROM fact) AS anomaly_rows,
       (SELECT CAST(sum(price_volatility_flag) AS BIGINT) FROM fact) AS volatility_flag_rows,
       (SELECT CAST(sum(price_consistency_flag) AS BIGINT) FROM fact) AS modal_outside_min_max_rows_retained,
       (SELECT list(DISTINCT source_file ORDER BY source_file) FROM usable_files) AS source_files
""")

QUARANTINE_REASON_COUNTS_SQL = over_fact("""
SELECT reject_reason, count(*) AS n FROM checked WHERE reject_reason IS NOT NULL GROUP BY 1
UNION ALL
SELECT 'duplicate', (SELECT count(*) FROM checked WHERE reject_reason IS NULL) - (SELECT count(*) FROM quotes)
""")

ASSIGN_RECORD_ID_SQL = over_fact("""
SELECT row_number() OVER (ORDER BY arrival_date, commodity, state, district, market, variety, grade,
                                   min_price, max_price, modal_price) AS price_record_id,
       state, district, market, commodity, variety, grade, arrival_date, min_price, max_price, modal_price
FROM fact
""")

VALIDATE_QUOTES_SQL = over_fact("""
SELECT 'empty_table' AS "check", CAST(CASE WHEN count(*) = 0 THEN 1 ELSE 0 END AS BIGINT) AS violations FROM fact
UNION ALL SELECT 'null_arrival_date', count(*) FILTER (WHERE arrival_date IS NULL) FROM fact
UNION ALL SELECT 'null_modal_price', count(*) FILTER (WHERE modal_price IS NULL) FROM fact
UNION ALL SELECT 'degenerate_commodity', count(*) FILTER (WHERE sd IS NULL OR sd = 0)
          FROM (SELECT commodity, stddev_samp(modal_price) AS sd FROM fact GROUP BY commodity)
""")

CHECK_CONSTRAINTS_SQL = over_fact("""
SELECT 'not_null_state' AS rule, count(*) FILTER (WHERE state IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_district' AS rule, count(*) FILTER (WHERE district IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_market' AS rule, count(*) FILTER (WHERE market IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_commodity' AS rule, count(*) FILTER (WHERE commodity IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_arrival_date' AS rule, count(*) FILTER (WHERE arrival_date IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_modal_price' AS rule, count(*) FILTER (WHERE modal_price IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_price_consistency_flag' AS rule, count(*) FILTER (WHERE price_consistency_flag IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_year' AS rule, count(*) FILTER (WHERE year IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_month_number' AS rule, count(*) FILTER (WHERE month_number IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_month' AS rule, count(*) FILTER (WHERE month IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_year_month' AS rule, count(*) FILTER (WHERE year_month IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_quarter' AS rule, count(*) FILTER (WHERE quarter IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_season' AS rule, count(*) FILTER (WHERE season IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_price_volatility_flag' AS rule, count(*) FILTER (WHERE price_volatility_flag IS NULL) AS violations FROM fact
UNION ALL SELECT 'not_null_anomaly_flag' AS rule, count(*) FILTER (WHERE anomaly_flag IS NULL) AS violations FROM fact
UNION ALL SELECT 'flag_domain_price_consistency_flag', count(*) FILTER (WHERE price_consistency_flag NOT IN (0, 1)) FROM fact
UNION ALL SELECT 'flag_domain_price_volatility_flag', count(*) FILTER (WHERE price_volatility_flag NOT IN (0, 1)) FROM fact
UNION ALL SELECT 'flag_domain_anomaly_flag', count(*) FILTER (WHERE anomaly_flag NOT IN (0, 1)) FROM fact
UNION ALL SELECT 'month_range', count(*) FILTER (WHERE month_number NOT BETWEEN 1 AND 12) FROM fact
UNION ALL SELECT 'quarter_domain', count(*) FILTER (WHERE quarter NOT IN ('Q1', 'Q2', 'Q3', 'Q4')) FROM fact
UNION ALL SELECT 'season_domain', count(*) FILTER (WHERE season NOT IN ('Kharif', 'Rabi', 'Zaid')) FROM fact
""")

UNUSABLE_FILES_SQL = over_fact("""
SELECT source_file, landed_at, header_line,
       CASE WHEN header_line IS NULL THEN 'missing column'
            WHEN greatest(len(list_filter(names, lambda n: n = 'state')), len(list_filter(names, lambda n: n = 'district')),
                          len(list_filter(names, lambda n: n = 'market')), len(list_filter(names, lambda n: n = 'commodity')),
                          len(list_filter(names, lambda n: n = 'variety')), len(list_filter(names, lambda n: n = 'grade')),
                          len(list_filter(names, lambda n: n = 'arrival_date')), len(list_filter(names, lambda n: n = 'min_price')),
                          len(list_filter(names, lambda n: n = 'max_price')), len(list_filter(names, lambda n: n = 'modal_price'))) > 1
                 THEN 'duplicate column'
            ELSE 'missing column' END AS reason
FROM header_std
WHERE source_file NOT IN (SELECT source_file FROM usable_files)
""")
