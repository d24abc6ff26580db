"""Derived features of cleaned quotes, giving the 23-column fact.

* calendar parts, season and price range (row-local);
* the 30-day rolling mean of a market series: daily means first, then the
  plain mean of the daily means over days d-29..d;
* deviation from that mean and the volatility flag;
* the z-score against the commodity's mean and sample deviation, and the
  anomaly flag.

The rolling window runs over the daily aggregate, partitioned by series, so
a window task holds at most one series' days, never its raw quotes, and the
result joins back on (series, day). Commodity statistics are one row per
commodity (bounded by the allow-list) and are broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import (
    ANOMALY_Z,
    FACT_COLUMNS,
    ROLLING_DAYS,
    SERIES_KEYS,
    VOLATILITY_THRESHOLD,
)
from cropcast.functions.calendar import calendar_columns


def add_calendar(q: DataFrame, date_col: str = "arrival_date") -> DataFrame:
    """year, month_number, month, year_month, quarter, season."""
    return q.withColumns(calendar_columns(F.col(date_col)))


def flag_price_consistency(q: DataFrame) -> DataFrame:
    """price_consistency_flag: 1 when modal_price lies outside [min_price, max_price]."""
    inside = F.col("modal_price").between(F.col("min_price"), F.col("max_price"))
    return q.withColumn("price_consistency_flag", F.when(inside, 0).otherwise(1))


def daily_series_means(q: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Mean modal price per series and observed day."""
    return q.groupBy(*keys, "arrival_date").agg(F.avg("modal_price").alias("daily_mean"))


def rolling_daily_mean(
    daily: DataFrame, value: str, keys: Sequence[str], days: int = ROLLING_DAYS, out: str = "rolling"
) -> DataFrame:
    """Plain mean of ``value`` over observed days d-(days-1)..d within each series."""
    w = (
        Window.partitionBy(*keys)
        .orderBy(F.unix_date(F.col("arrival_date")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.withColumn(out, F.avg(value).over(w))


def mean_of_days_before(
    asked: DataFrame, known: DataFrame, value: str, keys: Sequence[str], days: int = ROLLING_DAYS, out: str = "usual"
) -> DataFrame:
    """(keys, arrival_date, value, out) of every day in either table: its own value and the mean of the ``days`` before.

    ``known`` has one value per series and day; days without one are left out
    of the mean. The days of ``asked`` are put among those of ``known``, so a
    single window serves all of them.
    """
    every = asked.select(*keys, "arrival_date").distinct().join(known, [*keys, "arrival_date"], "full")
    before = Window.partitionBy(*keys).orderBy(F.unix_date("arrival_date")).rangeBetween(-days, -1)
    return every.select(*keys, "arrival_date", value, F.avg(value).over(before).alias(out))


def add_rolling_average(
    q: DataFrame, keys: Sequence[str] = SERIES_KEYS, days: int = ROLLING_DAYS
) -> DataFrame:
    """rolling_30d_avg: mean of the series' daily means over the 30 days ending on the quote's day."""
    daily = rolling_daily_mean(daily_series_means(q, keys), "daily_mean", keys, days, "rolling_30d_avg")
    return q.join(daily.drop("daily_mean"), [*keys, "arrival_date"], "left")


def flag_volatility(q: DataFrame, threshold: float = VOLATILITY_THRESHOLD) -> DataFrame:
    """price_deviation_pct and price_volatility_flag (ratio strictly above ``threshold``)."""
    ratio = F.try_divide(F.abs(F.col("modal_price") - F.col("rolling_30d_avg")), F.col("rolling_30d_avg"))
    return q.withColumn("_ratio", ratio).withColumns(
        {
            "price_deviation_pct": F.col("_ratio") * 100,
            "price_volatility_flag": F.when(F.col("_ratio") > threshold, 1).otherwise(0),
        }
    ).drop("_ratio")


def commodity_stats(q: DataFrame, by: Sequence[str] = ("commodity",)) -> DataFrame:
    """Mean, sample deviation and row count of modal_price per group."""
    return q.groupBy(*by).agg(
        F.avg("modal_price").alias("commodity_mean"),
        F.stddev_samp("modal_price").alias("commodity_std"),
        F.count(F.lit(1)).alias("commodity_observations"),
    )


def zscore_column(threshold: float = ANOMALY_Z):
    z = F.try_divide(
        F.col("modal_price") - F.col("commodity_mean"),
        F.when(F.col("commodity_std") != 0, F.col("commodity_std")),
    )
    return z


def flag_zscore(
    q: DataFrame,
    threshold: float = ANOMALY_Z,
    by: Sequence[str] = ("commodity",),
    stats: DataFrame | None = None,
) -> DataFrame:
    """price_z_score against the group's mean and sample deviation; anomaly_flag when |z| > threshold.

    ``stats`` (from ``commodity_stats``) may be computed on an earlier form of
    the same rows, e.g. before other features are joined on.
    """
    stats = commodity_stats(q, by) if stats is None else stats
    scored = q.join(F.broadcast(stats), list(by), "left").withColumn("price_z_score", zscore_column())
    return scored.withColumn(
        "anomaly_flag", F.when(F.abs(F.col("price_z_score")) > threshold, 1).otherwise(0)
    ).drop("commodity_mean", "commodity_std", "commodity_observations")


#: Columns that ``add_row_features`` derives from the rest of a row.
ROW_FEATURES = (
    "price_consistency_flag", "year", "month_number", "month", "year_month", "quarter", "season",
    "price_range", "price_deviation_pct", "price_volatility_flag",
)


def add_row_features(q: DataFrame, volatility_threshold: float = VOLATILITY_THRESHOLD) -> DataFrame:
    """The columns ``ROW_FEATURES`` of quotes that have their rolling mean."""
    q = add_calendar(flag_price_consistency(q)).withColumn("price_range", F.col("max_price") - F.col("min_price"))
    return flag_volatility(q, volatility_threshold)


def sorted_fact(fact: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """The fact in ``order_by`` order; columns that follow from the row are derived again after the shuffle."""
    return add_row_features(fact.drop(*ROW_FEATURES).orderBy(*order_by)).select(*FACT_COLUMNS)


def enrich_quotes(
    quotes: DataFrame,
    days: int = ROLLING_DAYS,
    volatility_threshold: float = VOLATILITY_THRESHOLD,
    z_threshold: float = ANOMALY_Z,
    keep: Sequence[str] = (),
) -> DataFrame:
    """The 23-column fact from cleaned quotes, one output row per input row, and their columns ``keep``.

    The rows, their daily series means and the commodity statistics all read
    the quotes, so pass a written table where these are costly to compute.
    """
    stats = commodity_stats(quotes)
    # The join comes first: columns derived from the row alone need not be shuffled and sorted with it.
    q = add_row_features(add_rolling_average(quotes, SERIES_KEYS, days), volatility_threshold)
    q = flag_zscore(q, z_threshold, stats=stats)
    return q.select(*FACT_COLUMNS, *keep)
