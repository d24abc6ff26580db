"""Forecasting jobs over daily median series, mostly of (commodity, state), and their restating statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.operators import forecast as FC
from cropcast.operators import series_forecast as SF
from cropcast.operators import timeseries as TS
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact
from cropcast.sources import sinks

KEYS = ("commodity", "state")


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return TS.daily_median_series(fact(spark, data_dir), KEYS)


def daily_median_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily median price and quote count per commodity and state."""
    return _series(spark, data_dir)


def fill_calendar_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily median series with missing days interpolated."""
    return TS.fill_calendar_gaps(_series(spark, data_dir), KEYS)


def forecast_series_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per series: enough history to backtest, and the train and test sizes."""
    return TS.forecast_series_status(_series(spark, data_dir), KEYS)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed days of eligible series split into train and test."""
    return TS.holdout_split(_series(spark, data_dir), KEYS)


def backtest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MAE, RMSE and MAPE of the trend-plus-season model per eligible series."""
    return FC.backtest(_series(spark, data_dir), KEYS)


def forecast_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """90-day forecast with an 80% band per series, refitted on all history."""
    return FC.forecast_future(_series(spark, data_dir), KEYS)


def history_with_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chart data: the last 364 days of each series, then its forecast and band."""
    series = _series(spark, data_dir)
    return TS.history_with_forecast(series, FC.forecast_future(series, KEYS), KEYS)


def forecast_accuracy_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markdown table of the backtest errors per series."""
    return TS.accuracy_report_lines(FC.backtest(_series(spark, data_dir), KEYS), KEYS)


def market_series_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest and 90-day forecast of every commodity in every single market with enough history.

    The forecasts are written as a table, next to the errors of each series.
    """
    quotes = fact(spark, data_dir)
    run = f"{sinks.output_folder(spark, 'market-forecasts')}/{sinks.new_run_name()}"
    sinks.write_table(SF.forecast_market_series(quotes), f"{run}/forecasts")
    forecasts = spark.read.parquet(f"{run}/forecasts")
    sinks.write_table(SF.series_errors(forecasts, quotes), f"{run}/errors")
    return forecasts


_SERIES = """
SELECT commodity, state, arrival_date AS ds, median(modal_price) AS y, count(*) AS quotes
FROM fact GROUP BY 1, 2, 3
"""

DAILY_MEDIAN_SERIES_SQL = over_fact(_SERIES)

FILL_CALENDAR_GAPS_SQL = over_fact(f"""
SELECT s.commodity, s.state, d.ds,
       CASE WHEN d.ds = s.ds THEN s.y
            ELSE s.y + (s.ny - s.y) * date_diff('day', s.ds, d.ds) / date_diff('day', s.ds, s.nds) END AS y,
       d.ds = s.ds AS observed
FROM (SELECT *, lead(ds) OVER w AS nds, lead(y) OVER w AS ny FROM ({_SERIES})
      WINDOW w AS (PARTITION BY commodity, state ORDER BY ds)) s,
     LATERAL (SELECT CAST(unnest(generate_series(s.ds, coalesce(s.nds - INTERVAL 1 DAY, s.ds), INTERVAL 1 DAY)) AS DATE) AS ds) d
""")

_POSITIONS = f"""
SELECT *, row_number() OVER (PARTITION BY commodity, state ORDER BY ds DESC) AS from_end,
       count(*) OVER (PARTITION BY commodity, state) AS n,
       least(90, greatest(30, CAST(round_even(n_fifth, 0) AS BIGINT))) AS test_size
FROM (SELECT *, count(*) OVER (PARTITION BY commodity, state) / 5.0 AS n_fifth FROM ({_SERIES}))
"""

FORECAST_SERIES_STATUS_SQL = over_fact(f"""
SELECT commodity, state, max(n) AS observations, max(n) - max(test_size) AS train_size, max(test_size) AS test_size,
       CASE WHEN max(n) - max(test_size) >= 90 THEN 'ok' ELSE 'too_short' END AS status,
       CASE WHEN max(n) - max(test_size) >= 90 THEN min(ds) FILTER (WHERE from_end <= test_size) END AS test_start,
       CASE WHEN max(n) - max(test_size) >= 90 THEN max(ds) FILTER (WHERE from_end <= test_size) END AS test_end
FROM ({_POSITIONS}) GROUP BY commodity, state
""")

HOLDOUT_SPLIT_SQL = over_fact(f"""
SELECT commodity, state, ds, y, CASE WHEN from_end <= test_size THEN 'test' ELSE 'train' END AS split
FROM ({_POSITIONS}) WHERE n - test_size >= 90
""")
