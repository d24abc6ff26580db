"""Anomaly jobs over the quote fact of a data folder, and their restating statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.operators import anomalies as A
from cropcast.operators import dashboards as D
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact
from cropcast.sources import sinks


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes over two sample deviations from their commodity mean, typed and explained (strict).

    The report is also written as CSV.
    """
    report = A.anomaly_report(fact(spark, data_dir), strict=True)
    sinks.write_csv_export(report, f"{sinks.output_folder(spark, 'anomaly-report')}/{sinks.new_run_name()}")
    return report


def anomaly_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five commodities and states by anomaly count."""
    return A.anomaly_concentration(fact(spark, data_dir), 5)


def anomaly_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five calendar months with most anomalies, years pooled."""
    return A.anomaly_months(fact(spark, data_dir), 5)


def anomaly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline anomaly figures in one row."""
    return A.anomaly_totals(fact(spark, data_dir))


def anomaly_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most extreme spike and drop."""
    return A.anomaly_extremes(fact(spark, data_dir))


def anomaly_summary_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The anomaly summary as Markdown lines."""
    return A.anomaly_summary_lines(fact(spark, data_dir))


def anomaly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anomaly page cards in one row."""
    return A.anomaly_kpis(fact(spark, data_dir))


def severest_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six flagged quotes with the largest signed z-score, formatted."""
    return D.severest_records(fact(spark, data_dir), 6)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded sample of up to 2,500 normal and 2,500 flagged quotes."""
    return D.scatter_sample(fact(spark, data_dir), 2500, 42)


def investigation_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quote classed as anomaly, volatile or neutral."""
    return D.investigation_detail(fact(spark, data_dir))


_STATS = """
SELECT f.*, s.m AS commodity_mean, s.sd AS commodity_std, s.n AS commodity_observations,
       (f.modal_price - s.m) / NULLIF(s.sd, 0) AS z
FROM fact f JOIN (SELECT commodity, avg(modal_price) AS m, stddev_samp(modal_price) AS sd, count(*) AS n
                  FROM fact GROUP BY commodity) s USING (commodity)
"""

ANOMALY_REPORT_FIGURES_SQL = over_fact(f"""
SELECT arrival_date, monthname(arrival_date) AS month, state, district, market, commodity, variety, grade,
       min_price, max_price, modal_price, commodity_mean, commodity_std, commodity_observations,
       z AS price_z_score, 100 * (modal_price - commodity_mean) / commodity_mean AS deviation_from_commodity_mean_pct,
       CASE WHEN z > 0 THEN 'High Price Spike' ELSE 'Low Price Drop' END AS anomaly_type
FROM ({_STATS}) WHERE abs(z) > 2
""")

_COUNTS = """
SELECT '{dim}' AS dimension, {dim} AS value, CAST(sum(anomaly_flag) AS BIGINT) AS anomalies, count(*) AS quotes,
       100.0 * sum(anomaly_flag) / count(*) AS anomaly_rate_pct
FROM fact GROUP BY {dim} HAVING sum(anomaly_flag) > 0 ORDER BY anomalies DESC, value ASC LIMIT 5
"""

ANOMALY_CONCENTRATION_SQL = over_fact(
    "SELECT * FROM (" + _COUNTS.format(dim="commodity") + ") UNION ALL SELECT * FROM (" + _COUNTS.format(dim="state") + ")"
)

ANOMALY_MONTHS_SQL = over_fact("""
SELECT monthname(arrival_date) AS month, CAST(sum(anomaly_flag) AS BIGINT) AS anomalies, count(*) AS quotes,
       100.0 * sum(anomaly_flag) / count(*) AS anomaly_rate_pct
FROM fact GROUP BY 1 HAVING sum(anomaly_flag) > 0 ORDER BY anomalies DESC, month ASC LIMIT 5
""")

_LEADER = """
(SELECT {key} AS v, count(*) AS n FROM fact WHERE anomaly_flag = 1 GROUP BY 1 ORDER BY n DESC, v ASC LIMIT 1)
"""

ANOMALY_TOTALS_SQL = over_fact(f"""
SELECT t.quotes, t.anomalies, 100.0 * t.anomalies / NULLIF(t.quotes, 0) AS anomaly_rate_pct, t.spikes, t.drops,
       c.v AS top_commodity, coalesce(c.n, 0) AS top_commodity_anomalies,
       s.v AS top_state, coalesce(s.n, 0) AS top_state_anomalies,
       m.v AS top_month, coalesce(m.n, 0) AS top_month_anomalies
FROM (SELECT count(*) AS quotes, count(*) FILTER (WHERE anomaly_flag = 1) AS anomalies,
             count(*) FILTER (WHERE anomaly_flag = 1 AND price_z_score > 0) AS spikes,
             count(*) FILTER (WHERE anomaly_flag = 1 AND price_z_score < 0) AS drops FROM fact) t
LEFT JOIN {_LEADER.format(key="commodity")} c ON TRUE
LEFT JOIN {_LEADER.format(key="state")} s ON TRUE
LEFT JOIN {_LEADER.format(key="monthname(arrival_date)")} m ON TRUE
""")

ANOMALY_EXTREMES_SQL = over_fact("""
SELECT anomaly_type, arrival_date, state, district, market, commodity, variety, grade, modal_price, price_z_score
FROM (
    SELECT CASE WHEN price_z_score > 0 THEN 'High Price Spike' ELSE 'Low Price Drop' END AS anomaly_type, *,
           row_number() OVER (PARTITION BY price_z_score > 0
                              ORDER BY CASE WHEN price_z_score > 0 THEN -price_z_score ELSE price_z_score END,
                                       arrival_date, state, district, market, variety, grade) AS r
    FROM fact WHERE anomaly_flag = 1 AND price_z_score <> 0
) WHERE r = 1
""")

ANOMALY_KPIS_SQL = over_fact("""
SELECT CAST(coalesce(sum(anomaly_flag), 0) AS BIGINT) AS anomalies,
       sum(anomaly_flag) / NULLIF(count(*), 0) AS anomaly_rate,
       count(*) FILTER (WHERE anomaly_flag = 1 AND price_z_score > 0) AS spikes,
       count(*) FILTER (WHERE anomaly_flag = 1 AND price_z_score < 0) AS drops,
       CAST(coalesce(sum(price_consistency_flag), 0) AS BIGINT) AS range_inconsistencies,
       CAST(coalesce(sum(price_volatility_flag), 0) AS BIGINT) AS volatility_flags
FROM fact
""")

SEVEREST_RECORDS_SQL = over_fact("""
SELECT CAST(row_number() OVER (ORDER BY price_z_score DESC, arrival_date, state, district, market, variety, grade) AS INTEGER) AS rank,
       strftime(arrival_date, '%d %b %Y') AS date_label, commodity, state, market,
       'INR ' || format('{:,.0f}', CAST(round(CAST(modal_price AS DECIMAL(38,10)), 0) AS DOUBLE)) AS price_label,
       format('{:.2f}', CAST(round(CAST(price_z_score AS DECIMAL(38,10)), 2) AS DOUBLE)) AS z_label,
       modal_price, price_z_score
FROM fact WHERE anomaly_flag = 1
ORDER BY price_z_score DESC, arrival_date, state, district, market, variety, grade LIMIT 6
""")

INVESTIGATION_DETAIL_SQL = over_fact("""
SELECT arrival_date, state, district, market, commodity, variety, grade, modal_price, rolling_30d_avg,
       price_z_score, anomaly_flag, price_volatility_flag,
       CASE WHEN anomaly_flag = 1 THEN 'anomaly' WHEN price_volatility_flag = 1 THEN 'volatile' ELSE 'neutral' END AS record_class
FROM fact
""")
