"""The standard price reports over the quote fact.

Each report aggregates first and sorts or ranks only the aggregated rows, so
the heavy work is a partial (map-side) aggregate plus one small shuffle.
Averages shown in reports are rounded half away from zero to 2 places;
rankings and changes use the unrounded means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.formatting import round_half_up, safe_ratio


def state_commodity_prices(q: DataFrame) -> DataFrame:
    """Average modal price and quote count per (state, commodity)."""
    return (
        q.groupBy("state", "commodity")
        .agg(
            round_half_up(F.avg("modal_price")).alias("avg_modal_price"),
            F.count(F.lit(1)).alias("market_entries"),
        )
        .orderBy("commodity", F.desc("avg_modal_price"), "state")
    )


def _market_means(q: DataFrame) -> DataFrame:
    return q.groupBy("state", "district", "market").agg(
        round_half_up(F.avg("modal_price")).alias("avg_modal_price"),
        F.count(F.lit(1)).alias("market_entries"),
    )


def top_markets(q: DataFrame, k: int = 10) -> DataFrame:
    """The k (state, district, market) with the highest rounded mean price."""
    return (
        _market_means(q)
        .orderBy(F.desc("avg_modal_price"), F.desc("market_entries"), "market", "state", "district")
        .limit(k)
    )


def bottom_markets(q: DataFrame, k: int = 10) -> DataFrame:
    """The k (state, district, market) with the lowest rounded mean price."""
    return (
        _market_means(q)
        .orderBy(F.asc("avg_modal_price"), F.desc("market_entries"), "market", "state", "district")
        .limit(k)
    )


def monthly_prices(q: DataFrame) -> DataFrame:
    """Per commodity and month: mean min/max/modal prices, lowest and highest modal, entries."""
    return q.groupBy("commodity", "year", "month_number", "month", "year_month").agg(
        round_half_up(F.avg("min_price")).alias("avg_min_price"),
        round_half_up(F.avg("max_price")).alias("avg_max_price"),
        round_half_up(F.avg("modal_price")).alias("avg_modal_price"),
        F.min("modal_price").alias("lowest_modal_price"),
        F.max("modal_price").alias("highest_modal_price"),
        F.count(F.lit(1)).alias("market_entries"),
    )


def season_prices(q: DataFrame) -> DataFrame:
    """Per (commodity, season): mean price, mean price range, entries."""
    return (
        q.groupBy("commodity", "season")
        .agg(
            round_half_up(F.avg("modal_price")).alias("avg_modal_price"),
            round_half_up(F.avg("price_range")).alias("avg_price_range"),
            F.count(F.lit(1)).alias("market_entries"),
        )
        .orderBy("commodity", F.desc("avg_modal_price"))
    )


def flagged_records(q: DataFrame) -> DataFrame:
    """Anomalous quotes with rolling mean, deviation and z to 4 places, severest first."""
    return (
        q.where(F.col("anomaly_flag") == 1)
        .select(
            "arrival_date", "state", "district", "market", "commodity", "variety",
            "min_price", "max_price", "modal_price", "rolling_30d_avg", "price_deviation_pct",
            round_half_up(F.col("price_z_score"), 4).alias("price_z_score"),
        )
        .orderBy(F.abs(F.col("price_z_score")).desc(), F.desc("arrival_date"))
    )


def state_price_rankings(q: DataFrame) -> DataFrame:
    """Dense rank of states by unrounded mean price within each commodity (1 is dearest)."""
    means = q.groupBy("commodity", "state").agg(
        F.avg("modal_price").alias("_avg"), F.count(F.lit(1)).alias("market_entries")
    )
    w = Window.partitionBy("commodity").orderBy(F.desc("_avg"))
    return means.select(
        "commodity",
        "state",
        round_half_up(F.col("_avg")).alias("avg_modal_price"),
        "market_entries",
        F.dense_rank().over(w).cast("int").alias("state_price_rank"),
    )


def yearly_price_change(q: DataFrame) -> DataFrame:
    """Yearly mean against the commodity's previous observed year, in percent."""
    yearly = q.groupBy("commodity", "year").agg(F.avg("modal_price").alias("_avg"))
    w = Window.partitionBy("commodity").orderBy("year")
    prev = F.lag("_avg").over(w)
    return yearly.withColumn("_prev", prev).select(
        "commodity",
        "year",
        round_half_up(F.col("_avg")).alias("avg_modal_price"),
        round_half_up(F.col("_prev")).alias("previous_year_avg_price"),
        round_half_up(100 * safe_ratio(F.col("_avg") - F.col("_prev"), F.col("_prev"))).alias(
            "yoy_price_change_pct"
        ),
    )
