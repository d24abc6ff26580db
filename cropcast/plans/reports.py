"""Report jobs over the quote fact of a data folder, and the statements that restate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.operators import reports as R
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact

R2 = "CAST(round(CAST({x} AS DECIMAL(38,10)), 2) AS DOUBLE)"


def state_commodity_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average modal price and quote count for every state and commodity."""
    return R.state_commodity_prices(fact(spark, data_dir))


def top_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (state, district, market) with the highest average modal price."""
    return R.top_markets(fact(spark, data_dir), 10)


def bottom_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten (state, district, market) with the lowest average modal price."""
    return R.bottom_markets(fact(spark, data_dir), 10)


def monthly_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price statistics per commodity."""
    return R.monthly_prices(fact(spark, data_dir))


def season_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price, mean range and entries per commodity and season."""
    return R.season_prices(fact(spark, data_dir))


def flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes flagged as statistical anomalies, severest first."""
    return R.flagged_records(fact(spark, data_dir))


def state_price_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """States ranked by mean price within each commodity."""
    return R.state_price_rankings(fact(spark, data_dir))


def yearly_price_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly mean price against the previous observed year."""
    return R.yearly_price_change(fact(spark, data_dir))


STATE_COMMODITY_PRICES_SQL = over_fact(f"""
SELECT state, commodity, {R2.format(x="avg(modal_price)")} AS avg_modal_price, count(*) AS market_entries
FROM fact GROUP BY state, commodity
ORDER BY commodity, avg_modal_price DESC, state
""")

_MARKETS = f"""
SELECT state, district, market, {R2.format(x="avg(modal_price)")} AS avg_modal_price, count(*) AS market_entries
FROM fact GROUP BY state, district, market
"""

TOP_MARKETS_SQL = over_fact(_MARKETS + """
ORDER BY avg_modal_price DESC, market_entries DESC, market, state, district LIMIT 10
""")

BOTTOM_MARKETS_SQL = over_fact(_MARKETS + """
ORDER BY avg_modal_price ASC, market_entries DESC, market, state, district LIMIT 10
""")

MONTHLY_PRICES_SQL = over_fact(f"""
SELECT commodity, year, month_number, month, year_month,
       {R2.format(x="avg(min_price)")} AS avg_min_price,
       {R2.format(x="avg(max_price)")} AS avg_max_price,
       {R2.format(x="avg(modal_price)")} AS avg_modal_price,
       min(modal_price) AS lowest_modal_price, max(modal_price) AS highest_modal_price,
       count(*) AS market_entries
FROM fact GROUP BY commodity, year, month_number, month, year_month
""")

SEASON_PRICES_SQL = over_fact(f"""
SELECT commodity, season, {R2.format(x="avg(modal_price)")} AS avg_modal_price,
       {R2.format(x="avg(price_range)")} AS avg_price_range, count(*) AS market_entries
FROM fact GROUP BY commodity, season
""")

FLAGGED_RECORDS_SQL = over_fact("""
SELECT arrival_date, state, district, market, commodity, variety, min_price, max_price, modal_price,
       rolling_30d_avg, price_deviation_pct,
       CAST(round(CAST(price_z_score AS DECIMAL(38,10)), 4) AS DOUBLE) AS price_z_score
FROM fact WHERE anomaly_flag = 1
""")

STATE_PRICE_RANKINGS_SQL = over_fact(f"""
SELECT commodity, state, {R2.format(x="a")} AS avg_modal_price, n AS market_entries,
       CAST(dense_rank() OVER (PARTITION BY commodity ORDER BY a DESC) AS INTEGER) AS state_price_rank
FROM (SELECT commodity, state, avg(modal_price) AS a, count(*) AS n FROM fact GROUP BY commodity, state)
""")

YEARLY_PRICE_CHANGE_SQL = over_fact(f"""
SELECT commodity, year, {R2.format(x="a")} AS avg_modal_price, {R2.format(x="p")} AS previous_year_avg_price,
       {R2.format(x="100 * (a - p) / NULLIF(p, 0)")} AS yoy_price_change_pct
FROM (SELECT commodity, year, a, lag(a) OVER (PARTITION BY commodity ORDER BY year) AS p
      FROM (SELECT commodity, year, avg(modal_price) AS a FROM fact GROUP BY commodity, year))
""")
