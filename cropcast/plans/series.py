"""Reports on single market series, read from a table bucketed by series."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from cropcast.operators import series_days as S
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact, input_signature, work_dir


def series_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact's daily series as a bucketed table, written once per session and version of the fact."""
    quotes = fact(spark, data_dir)
    version = repr((sorted(quotes.inputFiles()), input_signature(spark, data_dir)))
    table = f"series_days_{hashlib.sha256(version.encode()).hexdigest()[:24]}"
    if not spark.catalog.tableExists(table):
        S.write_series_days(quotes, table, f"{work_dir(spark, 'series-days', data_dir)}/{uuid.uuid4().hex}")
    return spark.table(table)


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets that stopped or paused reporting a commodity: longest gap and days of silence per series."""
    return S.reporting_gaps(series_table(spark, data_dir))


def price_climbs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest unbroken climb of each market's price, with its dates and extent."""
    return S.price_climbs(series_table(spark, data_dir))


REPORTING_GAPS_SQL = over_fact("""
SELECT commodity, state, district, market, min(arrival_date) AS first_date, max(arrival_date) AS last_date,
       count(*) AS reported_days, max(gap) AS longest_gap,
       CASE WHEN max(gap) > 0 THEN arg_min(arrival_date, (-gap, arrival_date)) END AS gap_start,
       (SELECT max(arrival_date) FROM fact) - max(arrival_date) AS silent_days
FROM (
  SELECT *, coalesce(lead(arrival_date) OVER (PARTITION BY commodity, state, district, market ORDER BY arrival_date)
                     - arrival_date - 1, 0) AS gap
  FROM (SELECT DISTINCT commodity, state, district, market, arrival_date FROM fact)
)
GROUP BY commodity, state, district, market
""")
