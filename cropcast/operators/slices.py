"""Dashboard measures from daily totals that merge, so that no slicer needs the fact.

Counts, sums and extremes merge exactly. Distinct markets and median prices
come from sketches of bounded size (HyperLogLog and KLL), which merge as well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.functions.calendar import calendar_columns
from cropcast.functions.formatting import safe_ratio

SLICERS = ("commodity", "state", "season", "year")
#: 2**14 registers: the number of markets is off by 0.8% in the usual case.
MARKET_SKETCH = 14
#: Sketch size at which a median's rank is off by about 0.4% of the quotes.
PRICE_SKETCH = 800
#: Squared deviations below this share of the squared prices are rounding errors.
ROUNDING = 1e-13


def daily_totals(q: DataFrame) -> DataFrame:
    """One row per day, commodity and state: counts, sums, extremes and the two sketches."""
    return q.groupBy("arrival_date", "commodity", "state").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum("modal_price").alias("price_sum"),
        F.sum(F.col("modal_price") * F.col("modal_price")).alias("price_squares"),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.sum("anomaly_flag").alias("anomalies"),
        F.sum("price_volatility_flag").alias("volatile"),
        F.hll_sketch_agg("market", MARKET_SKETCH).alias("markets"),
        F.call_function("kll_sketch_agg_double", F.col("modal_price"), F.lit(PRICE_SKETCH)).alias("prices"),
    )


def merged_totals() -> list[Column]:
    """Aggregates that merge rows of ``daily_totals`` into one of the same columns."""
    sums = ("entries", "price_sum", "price_squares", "anomalies", "volatile")
    return [
        *(F.sum(name).alias(name) for name in sums),
        F.max("max_price").alias("max_price"),
        F.min("min_price").alias("min_price"),
        F.hll_union_agg("markets").alias("markets"),
        F.call_function("kll_merge_agg_double", F.col("prices")).alias("prices"),
    ]


def slice_measures(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The dashboard measures of merged totals, which keep their columns ``by``."""
    mean = safe_ratio(F.col("price_sum"), F.col("entries"))
    squares = F.col("price_squares") - F.col("price_sum") * F.col("price_sum") / F.col("entries")
    variance = F.when(squares > ROUNDING * F.col("price_squares"), squares).otherwise(0.0) / F.col("entries")
    return totals.where("entries > 0").select(
        *by,
        mean.alias("avg_modal_price"),
        F.col("max_price").alias("max_price_recorded"),
        F.col("min_price").alias("min_price_recorded"),
        F.col("entries").alias("total_market_entries"),
        safe_ratio(F.sqrt(variance), mean).alias("price_volatility_index"),
        F.col("anomalies").cast("bigint").alias("anomaly_count"),
        F.col("volatile").cast("bigint").alias("volatility_count"),
        safe_ratio(F.col("anomalies"), F.col("entries")).alias("anomaly_rate"),
        F.hll_sketch_estimate("markets").alias("markets"),
        F.call_function("kll_sketch_get_quantile_double", F.col("prices"), F.lit(0.5).cast("double")).alias("median_modal_price"),
    )


def slicer_cube(totals: DataFrame) -> DataFrame:
    """The measures for every choice of the slicers, where NULL selects everything.

    Days are merged first, so only one row for each full set of slicer values
    is expanded into the combinations it belongs to.
    """
    calendar = calendar_columns(F.col("arrival_date"))
    dated = totals.withColumns({name: calendar[name] for name in ("season", "year")})
    cells = dated.groupBy(*SLICERS).agg(*merged_totals())
    return slice_measures(cells.cube(*SLICERS).agg(*merged_totals()), SLICERS)
