"""Dashboard dataset jobs over the quote fact of a data folder, and their restating statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.operators import dashboards as D
from cropcast.operators import measures as M
from cropcast.operators.selection import exact_quantiles
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact


def national_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """National overview cards."""
    return D.national_kpis(fact(spark, data_dir))


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per commodity and month."""
    return D.monthly_trend(fact(spark, data_dir))


def commodity_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, entries and volatility index per commodity."""
    return D.commodity_averages(fact(spark, data_dir))


def season_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity by season mean and entries."""
    return D.season_matrix(fact(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged quotes per commodity and for the eight states with most."""
    return D.anomaly_counts(fact(spark, data_dir), 8)


def state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-state mean, entries, anomalies and bubble size."""
    return D.state_stats(fact(spark, data_dir))


def state_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """State page cards."""
    return D.state_kpis(D.state_stats(fact(spark, data_dir)))


def state_price_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """State means scaled between the 5th and 95th percentiles."""
    return D.state_price_scale(D.state_stats(fact(spark, data_dir)))


def top_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten dearest states, four labelled."""
    return D.top_states(D.state_stats(fact(spark, data_dir)), 10, 4)


def state_commodity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """State by commodity mean, rank, entries and anomalies."""
    return D.state_commodity_matrix(fact(spark, data_dir))


def commodity_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodity deep-dive cards."""
    return D.commodity_kpis(fact(spark, data_dir))


def commodity_season_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price per commodity in all three seasons, in order."""
    return M.season_avg_price(fact(spark, data_dir))


def lowest_supported_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight cheapest well-supported states per commodity."""
    return D.lowest_supported_states(fact(spark, data_dir), 8)


def most_reported_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight most-quoted markets per commodity with display labels."""
    return D.most_reported_markets(fact(spark, data_dir), 8)


def price_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of modal price per state."""
    return D.price_distribution(fact(spark, data_dir))


def market_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price of the ten most-quoted markets."""
    return D.market_comparison(fact(spark, data_dir), 10)


def market_series_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market series: how often quotes stray over 30% from the rolling mean."""
    return D.market_series_volatility(fact(spark, data_dir))


def approx_commodity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate price quantiles per commodity."""
    return D.approx_commodity_quantiles(fact(spark, data_dir))


def commodity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact price quantiles per commodity, however many quotes it has."""
    quantiles = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}
    found = exact_quantiles(fact(spark, data_dir), ["commodity"], "modal_price", quantiles)
    return found.withColumnRenamed("rows", "quotes")


def daily_median_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily median price per commodity with its 30-day mean."""
    return D.daily_median_trend(fact(spark, data_dir))


NATIONAL_KPIS_SQL = over_fact("""
SELECT avg(modal_price) AS avg_modal_price, count(*) AS market_entries, count(DISTINCT market) AS markets_covered,
       CAST(coalesce(sum(anomaly_flag), 0) AS BIGINT) AS anomaly_flags,
       CAST(coalesce(sum(price_volatility_flag), 0) AS BIGINT) AS volatility_flags,
       max(max_price) AS max_price_recorded, min(min_price) AS min_price_recorded
FROM fact
""")

MONTHLY_TREND_SQL = over_fact("""
SELECT commodity, CAST(date_trunc('month', arrival_date) AS DATE) AS month_start, avg(modal_price) AS avg_modal_price
FROM fact GROUP BY 1, 2
""")

COMMODITY_AVERAGES_SQL = over_fact("""
SELECT commodity, avg(modal_price) AS avg_modal_price, count(*) AS market_entries,
       stddev_pop(modal_price) / NULLIF(avg(modal_price), 0) AS price_volatility_index
FROM fact GROUP BY commodity ORDER BY avg_modal_price, commodity
""")

SEASON_MATRIX_SQL = over_fact("""
SELECT commodity,
       avg(modal_price) FILTER (WHERE season = 'Kharif') AS kharif_avg_modal_price,
       avg(modal_price) FILTER (WHERE season = 'Rabi') AS rabi_avg_modal_price,
       avg(modal_price) FILTER (WHERE season = 'Zaid') AS zaid_avg_modal_price,
       NULLIF(count(*) FILTER (WHERE season = 'Kharif'), 0) AS kharif_entries,
       NULLIF(count(*) FILTER (WHERE season = 'Rabi'), 0) AS rabi_entries,
       NULLIF(count(*) FILTER (WHERE season = 'Zaid'), 0) AS zaid_entries
FROM fact GROUP BY commodity
""")

ANOMALY_COUNTS_SQL = over_fact("""
SELECT 'commodity' AS dimension, commodity AS value, count(*) AS anomalies FROM fact WHERE anomaly_flag = 1 GROUP BY commodity
UNION ALL
SELECT * FROM (SELECT 'state' AS dimension, state AS value, count(*) AS anomalies FROM fact WHERE anomaly_flag = 1
               GROUP BY state ORDER BY anomalies DESC, value LIMIT 8)
""")

_STATE_STATS = """
SELECT state, a AS avg_modal_price, n AS market_entries, k AS anomalies,
       25 + 220 * k / greatest(max(k) OVER (), 1) AS bubble_size
FROM (SELECT state, avg(modal_price) AS a, count(*) AS n, CAST(sum(anomaly_flag) AS BIGINT) AS k FROM fact GROUP BY state)
"""

STATE_STATS_SQL = over_fact(_STATE_STATS)

STATE_KPIS_SQL = over_fact(f"""
SELECT (SELECT count(*) FROM ({_STATE_STATS})) AS states,
       d.state AS dearest_state, d.avg_modal_price AS dearest_avg_modal_price,
       a.state AS most_anomalous_state, a.anomalies AS most_anomalous_count
FROM (SELECT * FROM ({_STATE_STATS}) ORDER BY avg_modal_price DESC, state LIMIT 1) d,
     (SELECT * FROM ({_STATE_STATS}) ORDER BY anomalies DESC, state LIMIT 1) a
""")

STATE_PRICE_SCALE_SQL = over_fact(f"""
SELECT s.state, s.avg_modal_price,
       CASE WHEN p.p95 = p.p5 THEN 0.5
            ELSE least(1.0, greatest(0.0, (s.avg_modal_price - p.p5) / (p.p95 - p.p5))) END AS scaled
FROM ({_STATE_STATS}) s,
     (SELECT quantile_cont(avg_modal_price, 0.05) AS p5, quantile_cont(avg_modal_price, 0.95) AS p95
      FROM ({_STATE_STATS})) p
""")

TOP_STATES_SQL = over_fact(f"""
SELECT CAST(row_number() OVER (ORDER BY avg_modal_price DESC, state) AS INTEGER) AS rank, state, avg_modal_price,
       row_number() OVER (ORDER BY avg_modal_price DESC, state) <= 4 AS labelled
FROM ({_STATE_STATS}) ORDER BY avg_modal_price DESC, state LIMIT 10
""")

STATE_COMMODITY_MATRIX_SQL = over_fact("""
SELECT state, commodity, a AS avg_modal_price,
       CAST(dense_rank() OVER (PARTITION BY commodity ORDER BY a DESC) AS INTEGER) AS state_rank,
       n AS market_entries, k AS anomalies
FROM (SELECT state, commodity, avg(modal_price) AS a, count(*) AS n, CAST(sum(anomaly_flag) AS BIGINT) AS k
      FROM fact GROUP BY 1, 2)
""")

COMMODITY_KPIS_SQL = over_fact("""
SELECT commodity, avg(modal_price) AS avg_modal_price, median(modal_price) AS median_modal_price,
       stddev_samp(modal_price) / NULLIF(avg(modal_price), 0) AS volatility_index,
       CAST(sum(anomaly_flag) AS BIGINT) AS anomalies, count(DISTINCT state) AS observed_states
FROM fact GROUP BY commodity
""")

COMMODITY_SEASON_PROFILE_SQL = over_fact("""
SELECT c.commodity, s.season, CAST(s.season_order AS INTEGER) AS season_order, m.a AS avg_modal_price
FROM (SELECT DISTINCT commodity FROM fact) c
CROSS JOIN (VALUES ('Kharif', 1), ('Rabi', 2), ('Zaid', 3)) s(season, season_order)
LEFT JOIN (SELECT commodity, season, avg(modal_price) AS a FROM fact GROUP BY 1, 2) m
  ON m.commodity = c.commodity AND m.season = s.season
""")

LOWEST_SUPPORTED_STATES_SQL = over_fact("""
SELECT commodity, CAST(r AS INTEGER) AS rank, state, a AS avg_modal_price, n AS market_entries
FROM (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY a, state) AS r
      FROM (SELECT commodity, state, avg(modal_price) AS a, count(*) AS n FROM fact GROUP BY 1, 2) WHERE n >= 30)
WHERE r <= 8
""")

MOST_REPORTED_MARKETS_SQL = over_fact("""
SELECT commodity, CAST(r AS INTEGER) AS rank, market,
       CASE WHEN length(market) > 25 THEN substr(market, 1, 22) || '...' ELSE market END AS display_label,
       n AS market_entries
FROM (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY n DESC, market) AS r
      FROM (SELECT commodity, market, count(*) AS n FROM fact GROUP BY 1, 2))
WHERE r <= 8
""")

PRICE_DISTRIBUTION_SQL = over_fact("""
SELECT q.state, q.minimum, q.q1, q.median, q.q3, q.maximum,
       min(f.modal_price) FILTER (WHERE f.modal_price >= q.q1 - 1.5 * (q.q3 - q.q1)) AS lower_whisker,
       max(f.modal_price) FILTER (WHERE f.modal_price <= q.q3 + 1.5 * (q.q3 - q.q1)) AS upper_whisker,
       count(*) FILTER (WHERE f.modal_price < q.q1 - 1.5 * (q.q3 - q.q1)
                           OR f.modal_price > q.q3 + 1.5 * (q.q3 - q.q1)) AS outliers
FROM (SELECT state, min(modal_price) AS minimum, quantile_cont(modal_price, 0.25) AS q1,
             quantile_cont(modal_price, 0.5) AS median, quantile_cont(modal_price, 0.75) AS q3,
             max(modal_price) AS maximum FROM fact GROUP BY state) q
JOIN fact f USING (state)
GROUP BY q.state, q.minimum, q.q1, q.median, q.q3, q.maximum
""")

MARKET_COMPARISON_SQL = over_fact("""
SELECT CAST(row_number() OVER (ORDER BY n DESC, market) AS INTEGER) AS rank, market, n AS market_entries, a AS avg_modal_price
FROM (SELECT market, count(*) AS n, avg(modal_price) AS a FROM fact GROUP BY market)
ORDER BY n DESC, market LIMIT 10
""")

MARKET_SERIES_VOLATILITY_SQL = over_fact("""
SELECT commodity, state, district, market, count(*) AS quotes, CAST(sum(price_volatility_flag) AS BIGINT) AS volatile_quotes,
       sum(price_volatility_flag) / count(*) AS volatile_share, max(price_deviation_pct) AS max_deviation_pct,
       min(arrival_date) AS first_date, max(arrival_date) AS last_date
FROM fact GROUP BY 1, 2, 3, 4
""")

DAILY_MEDIAN_TREND_SQL = over_fact("""
SELECT commodity, arrival_date, daily_median,
       avg(daily_median) OVER (PARTITION BY commodity ORDER BY arrival_date
                               RANGE BETWEEN INTERVAL 29 DAYS PRECEDING AND CURRENT ROW) AS rolling_30d_median_mean
FROM (SELECT commodity, arrival_date, median(modal_price) AS daily_median FROM fact GROUP BY 1, 2)
""")

COMMODITY_QUANTILES_SQL = over_fact("""
SELECT commodity, count(modal_price) AS quotes, quantile_cont(modal_price, 0.05) AS p05,
       quantile_cont(modal_price, 0.25) AS p25, quantile_cont(modal_price, 0.5) AS p50,
       quantile_cont(modal_price, 0.75) AS p75, quantile_cont(modal_price, 0.95) AS p95
FROM fact GROUP BY commodity
""")
