"""Dashboard measure jobs over the quote fact of a data folder, and their restating statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.operators import measures as M
from cropcast.operators import slices
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact
from cropcast.sources import sinks


def basic_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, highest and lowest price, entries and volatility index per commodity and state."""
    return M.basic_measures(fact(spark, data_dir), ("commodity", "state"))


def mom_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean per commodity against exactly one calendar month earlier."""
    return M.mom_price_change(fact(spark, data_dir))


def yoy_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean per commodity against exactly twelve calendar months earlier."""
    return M.yoy_price_change(fact(spark, data_dir))


def rolling_30d_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote-weighted 30-day mean price per commodity on every calendar date."""
    return M.rolling_30d_price(fact(spark, data_dir))


def market_volume_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets by quote count within each commodity, top five ranks with ties."""
    return M.market_volume_rank(fact(spark, data_dir), 5)


def extreme_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheapest and dearest market per commodity with a display label."""
    return M.extreme_markets(fact(spark, data_dir))


def peak_and_low_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dearest and cheapest month of the year per commodity."""
    return M.peak_and_low_months(fact(spark, data_dir))


def anomaly_rate_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of quotes flagged as anomalies per state."""
    return M.anomaly_rate_by(fact(spark, data_dir), "state")


def anomaly_rate_by_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of quotes flagged as anomalies per commodity."""
    return M.anomaly_rate_by(fact(spark, data_dir), "commodity")


def date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar table from the first to the last quote date."""
    return M.date_dimension(fact(spark, data_dir))


def sliced_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows of 2024, Onion or Tomato, Kharif season, not flagged as anomalies."""
    return M.slice_quotes(
        fact(spark, data_dir),
        date_from="2024-01-01",
        date_to="2024-12-31",
        commodities=["Onion", "Tomato"],
        seasons=["Kharif"],
        anomaly_flag=0,
    )


def slicer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard measures for every choice of the global slicers.

    They come from totals per day, commodity and state, which are written as a
    table; ``slice_measures`` gives the measures of any date range from it.
    """
    path = f"{sinks.output_folder(spark, 'daily-totals')}/{sinks.new_run_name()}"
    sinks.write_table(slices.daily_totals(fact(spark, data_dir)), path)
    return slices.slicer_cube(spark.read.parquet(path))


BASIC_MEASURES_SQL = over_fact("""
SELECT commodity, state, avg(modal_price) AS avg_modal_price, max(max_price) AS max_price_recorded,
       min(min_price) AS min_price_recorded, count(*) AS total_market_entries,
       stddev_pop(modal_price) / NULLIF(avg(modal_price), 0) AS price_volatility_index
FROM fact GROUP BY commodity, state
""")


def _period_sql(months: int, out: str) -> str:
    return over_fact(f"""
SELECT c.commodity, strftime(c.m, '%Y-%m') AS year_month, c.a AS avg_modal_price,
       p.a AS prior_avg_modal_price, (c.a - p.a) / NULLIF(p.a, 0) AS {out}
FROM (SELECT commodity, date_trunc('month', arrival_date) AS m, avg(modal_price) AS a FROM fact GROUP BY 1, 2) c
LEFT JOIN (SELECT commodity, date_trunc('month', arrival_date) AS m, avg(modal_price) AS a FROM fact GROUP BY 1, 2) p
  ON c.commodity = p.commodity AND p.m = c.m - INTERVAL {months} MONTH
""")


MOM_PRICE_CHANGE_SQL = _period_sql(1, "mom_price_change")
YOY_PRICE_CHANGE_SQL = _period_sql(12, "yoy_price_change")

ROLLING_30D_PRICE_SQL = over_fact("""
SELECT s.commodity, s.date,
       sum(f.modal_price) / NULLIF(count(f.modal_price), 0) AS rolling_30d_price,
       count(f.modal_price) AS quotes_in_window
FROM (SELECT c.commodity, d.date
      FROM (SELECT DISTINCT commodity FROM fact) c
      CROSS JOIN (SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE) AS date
                  FROM fact) d) s
LEFT JOIN fact f
  ON f.commodity = s.commodity AND f.arrival_date BETWEEN s.date - INTERVAL 29 DAY AND s.date
GROUP BY s.commodity, s.date
""")

MARKET_VOLUME_RANK_SQL = over_fact("""
SELECT commodity, market, market_entries, entry_rank,
       CAST(sum(market_entries) OVER (PARTITION BY commodity) AS BIGINT) AS top5_commodity_entries
FROM (SELECT commodity, market, market_entries,
             CAST(dense_rank() OVER (PARTITION BY commodity ORDER BY market_entries DESC) AS INTEGER) AS entry_rank
      FROM (SELECT commodity, market, count(*) AS market_entries FROM fact GROUP BY commodity, market))
WHERE entry_rank <= 5
""")

EXTREME_MARKETS_SQL = over_fact("""
SELECT commodity, kind, market, a AS avg_modal_price, n AS market_entries,
       market || ' | ' || '₹' || format('{:,.2f}', CAST(round(CAST(a AS DECIMAL(38,10)), 2) AS DOUBLE)) AS label
FROM (
    SELECT commodity, 'cheapest' AS kind, market, a, n,
           row_number() OVER (PARTITION BY commodity ORDER BY a ASC, n DESC, market ASC) AS r
    FROM (SELECT commodity, market, avg(modal_price) AS a, count(*) AS n FROM fact GROUP BY commodity, market)
    UNION ALL
    SELECT commodity, 'dearest' AS kind, market, a, n,
           row_number() OVER (PARTITION BY commodity ORDER BY a DESC, n DESC, market ASC) AS r
    FROM (SELECT commodity, market, avg(modal_price) AS a, count(*) AS n FROM fact GROUP BY commodity, market)
) WHERE r = 1
""")

PEAK_AND_LOW_MONTHS_SQL = over_fact("""
SELECT commodity, kind, month_number, monthname(make_date(2000, month_number, 1)) AS month, a AS avg_modal_price
FROM (
    SELECT commodity, 'peak' AS kind, month_number, a,
           row_number() OVER (PARTITION BY commodity ORDER BY a DESC, month_number) AS r
    FROM (SELECT commodity, month_number, avg(modal_price) AS a FROM fact GROUP BY 1, 2)
    UNION ALL
    SELECT commodity, 'low' AS kind, month_number, a,
           row_number() OVER (PARTITION BY commodity ORDER BY a ASC, month_number) AS r
    FROM (SELECT commodity, month_number, avg(modal_price) AS a FROM fact GROUP BY 1, 2)
) WHERE r = 1
""")

ANOMALY_RATE_BY_STATE_SQL = over_fact("""
SELECT state, count(*) AS quotes, CAST(sum(anomaly_flag) AS BIGINT) AS anomalies,
       sum(anomaly_flag) / count(*) AS anomaly_rate
FROM fact GROUP BY state
""")

ANOMALY_RATE_BY_COMMODITY_SQL = over_fact("""
SELECT commodity, count(*) AS quotes, CAST(sum(anomaly_flag) AS BIGINT) AS anomalies,
       sum(anomaly_flag) / count(*) AS anomaly_rate
FROM fact GROUP BY commodity
""")

DATE_DIMENSION_SQL = over_fact("""
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month_number,
       monthname(date) AS month, strftime(date, '%Y-%m') AS year_month,
       CAST(year(date) * 100 + month(date) AS INTEGER) AS year_month_sort,
       'Q' || CAST(quarter(date) AS VARCHAR) AS quarter,
       CASE WHEN month(date) IN (7, 8, 9, 10) THEN 'Kharif'
            WHEN month(date) IN (11, 12, 1, 2, 3) THEN 'Rabi' ELSE 'Zaid' END AS season
FROM (SELECT CAST(unnest(generate_series(min(arrival_date), max(arrival_date), INTERVAL 1 DAY)) AS DATE) AS date FROM fact)
""")

SLICED_QUOTES_SQL = over_fact("""
SELECT * FROM fact
WHERE arrival_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
  AND commodity IN ('Onion', 'Tomato') AND season = 'Kharif' AND anomaly_flag = 0
""")
