"""Automated insights: each one a small aggregate plus a sentence built from it.

Minimum support (``min_obs``) keeps thinly quoted groups out of the
comparisons. Arg-max picks use ``min`` over structs with explicit
tie-breakers so results never depend on row order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import MIN_OBSERVATIONS
from cropcast.functions.formatting import grouped_number, inr_whole, safe_ratio
from cropcast.operators.anomalies import anomaly_totals, number_lines, split_lines


class NoQualifyingGroupError(ValueError):
    """No group meets the support threshold the insight needs."""


def monthly_changes(q: DataFrame, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Percent change of the monthly mean per (commodity, state) between adjacent, well-supported months.

    The window runs over monthly aggregates, one row per series and month.
    """
    monthly = q.groupBy("commodity", "state", F.trunc("arrival_date", "month").alias("month_start")).agg(
        F.avg("modal_price").alias("avg_modal_price"), F.count(F.lit(1)).alias("observations")
    )
    w = Window.partitionBy("commodity", "state").orderBy("month_start")
    with_prev = monthly.select(
        "*",
        F.lag("month_start").over(w).alias("_prev_month"),
        F.lag("avg_modal_price").over(w).alias("previous_price"),
        F.lag("observations").over(w).alias("previous_observations"),
    )
    keep = (
        (F.col("_prev_month") == F.add_months("month_start", -1))
        & (F.col("observations") >= min_obs)
        & (F.col("previous_observations") >= min_obs)
        & (F.col("previous_price") > 0)
    )
    return with_prev.where(keep).select(
        "commodity", "state", "month_start", "avg_modal_price", "observations",
        "previous_price", "previous_observations",
        (100 * (F.col("avg_modal_price") - F.col("previous_price")) / F.col("previous_price")).alias("change_pct"),
    )


def top_monthly_spike(q: DataFrame, changes: DataFrame, low_base_ratio: float = 0.25) -> DataFrame:
    """The largest monthly change (ties by commodity, state, month) with the commodity's exact median.

    ``low_base_warning`` is true when the base month's mean is under
    ``low_base_ratio`` times that median. The median is computed only for the
    chosen commodity (a semi-join filters the fact first).
    """
    best = changes.agg(
        F.min(
            F.struct(
                (-F.col("change_pct")).alias("k"), "commodity", "state", "month_start",
                "avg_modal_price", "previous_price", "change_pct",
            )
        ).alias("b")
    ).select("b.*").drop("k").where(F.col("commodity").isNotNull())
    med = (
        q.join(best.select("commodity"), "commodity", "left_semi")
        .groupBy("commodity")
        .agg(F.median("modal_price").alias("commodity_median"))
    )
    return best.join(med, "commodity", "left").select(
        "commodity", "state", "month_start", "avg_modal_price", "previous_price", "change_pct",
        "commodity_median",
        (F.col("previous_price") < low_base_ratio * F.col("commodity_median")).alias("low_base_warning"),
    )


def most_volatile_commodity(q: DataFrame) -> DataFrame:
    """The commodity with the highest coefficient of variation (100 * sample sd / mean)."""
    stats = q.groupBy("commodity").agg(
        F.avg("modal_price").alias("mean_price"), F.stddev_samp("modal_price").alias("std_price")
    ).withColumn("cv_pct", 100 * safe_ratio(F.col("std_price"), F.col("mean_price")))
    best = stats.where(F.col("cv_pct").isNotNull()).agg(
        F.min(F.struct((-F.col("cv_pct")).alias("k"), "commodity", "mean_price", "std_price", "cv_pct")).alias("b")
    )
    return best.select("b.commodity", "b.mean_price", "b.std_price", "b.cv_pct").where(F.col("commodity").isNotNull())


def _state_support(q: DataFrame) -> DataFrame:
    return q.groupBy("commodity", "state").agg(
        F.avg("modal_price").alias("avg_modal_price"), F.count(F.lit(1)).alias("observations")
    )


def cheapest_states(q: DataFrame, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Per commodity, the supported state (>= min_obs quotes) with the lowest mean."""
    best = (
        _state_support(q)
        .where(F.col("observations") >= min_obs)
        .groupBy("commodity")
        .agg(F.min(F.struct("avg_modal_price", "state", "observations")).alias("b"))
    )
    return best.select("commodity", "b.state", "b.avg_modal_price", "b.observations")


def unsupported_groups(q: DataFrame, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Commodities where no state reaches ``min_obs`` quotes, with their best state's count."""
    counts = q.groupBy("commodity", "state").agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy("commodity").agg(F.max("n").alias("max_state_observations"))
    return per.where(F.col("max_state_observations") < min_obs)


def priciest_established_market(q: DataFrame, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """The (state, market) with the highest mean among those with >= min_obs quotes; 0 or 1 row."""
    means = q.groupBy("state", "market").agg(
        F.avg("modal_price").alias("avg_modal_price"), F.count(F.lit(1)).alias("observations")
    )
    best = means.where(F.col("observations") >= min_obs).agg(
        F.min(F.struct((-F.col("avg_modal_price")).alias("k"), "state", "market", "avg_modal_price", "observations")).alias("b")
    )
    return best.select("b.state", "b.market", "b.avg_modal_price", "b.observations").where(F.col("state").isNotNull())


def seasonal_pattern(q: DataFrame) -> DataFrame:
    """Per commodity with two or more observed seasons: high and low season and the premium in percent."""
    means = q.groupBy("commodity", "season").agg(F.avg("modal_price").alias("avg"))
    picks = means.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("_seasons"),
        F.min(F.struct((-F.col("avg")).alias("k"), "season", "avg")).alias("hi"),
        F.min(F.struct(F.col("avg").alias("k"), "season", "avg")).alias("lo"),
    )
    return picks.where(F.col("_seasons") >= 2).select(
        "commodity",
        F.col("hi.season").alias("high_season"),
        F.col("hi.avg").alias("high_avg"),
        F.col("lo.season").alias("low_season"),
        F.col("lo.avg").alias("low_avg"),
        (100 * (F.col("hi.avg") / F.col("lo.avg") - 1)).alias("premium_pct"),
    )


def _pct(c, places: int = 1):
    return F.concat(grouped_number(c, places), F.lit("%"))


def insight_digest(q: DataFrame, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Numbered plain-text digest: coverage, then the monthly spike, volatility, cheapest
    states, priciest market, seasonality and anomalies, one numbered item each.

    Each item is a one-row (or one-row-per-commodity) aggregate; an insight
    with nothing to report says so instead of failing the digest.
    """
    spark = q.sparkSession
    coverage = q.agg(
        F.min("arrival_date").alias("d0"), F.max("arrival_date").alias("d1"), F.count(F.lit(1)).alias("n")
    ).select(
        F.lit(0).alias("section"), F.lit(0).alias("pos"),
        F.concat(
            F.lit("Coverage: "), F.coalesce(F.date_format("d0", "yyyy-MM-dd"), F.lit("-")), F.lit(" to "),
            F.coalesce(F.date_format("d1", "yyyy-MM-dd"), F.lit("-")), F.lit(", "), grouped_number(F.col("n"), 0),
            F.lit(" cleaned quotes."),
        ).alias("text"),
    )

    def item(section: int, df: DataFrame, text, fallback: str) -> DataFrame:
        one = df.agg(F.concat_ws(" ", F.sort_array(F.collect_list(text))).alias("t"))
        return one.select(
            F.lit(section).alias("section"), F.lit(0).alias("pos"),
            F.concat(F.lit(f"{section}. "), F.when(F.col("t") != "", F.col("t")).otherwise(F.lit(fallback))).alias("text"),
        )

    spike = top_monthly_spike(q, monthly_changes(q, min_obs))
    spike_text = F.concat(
        F.lit("Largest month-over-month rise: "), F.col("commodity"), F.lit(" in "), F.col("state"), F.lit(" rose "),
        _pct(F.col("change_pct")), F.lit(" in "), F.date_format("month_start", "MMMM yyyy"), F.lit(" to "),
        inr_whole(F.col("avg_modal_price")), F.lit(" from "), inr_whole(F.col("previous_price")), F.lit("."),
        F.when(F.col("low_base_warning"), F.lit(" The base month was unusually cheap, so the rise looks larger than it is.")).otherwise(F.lit("")),
    )
    vol = most_volatile_commodity(q)
    vol_text = F.concat(
        F.lit("Most volatile commodity: "), F.col("commodity"), F.lit(" with a coefficient of variation of "),
        _pct(F.col("cv_pct")), F.lit(" (mean "), inr_whole(F.col("mean_price")), F.lit(", sd "),
        inr_whole(F.col("std_price")), F.lit(")."),
    )
    cheap = cheapest_states(q, min_obs)
    cheap_text = F.concat(
        F.lit("Cheapest "), F.col("commodity"), F.lit(": "), F.col("state"), F.lit(" at "),
        inr_whole(F.col("avg_modal_price")), F.lit(" ("), grouped_number(F.col("observations"), 0), F.lit(" quotes)."),
    )
    market = priciest_established_market(q, min_obs)
    market_text = F.concat(
        F.lit("Priciest established market: "), F.col("market"), F.lit(", "), F.col("state"), F.lit(" at "),
        inr_whole(F.col("avg_modal_price")), F.lit(" over "), grouped_number(F.col("observations"), 0), F.lit(" quotes."),
    )
    seasons = seasonal_pattern(q)
    season_text = F.concat(
        F.col("commodity"), F.lit(" is dearest in "), F.col("high_season"), F.lit(" and cheapest in "),
        F.col("low_season"), F.lit(", a premium of "), _pct(F.col("premium_pct")), F.lit("."),
    )
    totals = anomaly_totals(q)
    anomaly_text = F.when(
        F.col("anomalies") > 0,
        F.concat(
            grouped_number(F.col("anomalies"), 0), F.lit(" quotes ("), _pct(F.col("anomaly_rate_pct"), 2),
            F.lit(") lie more than two standard deviations from their commodity mean: "),
            grouped_number(F.col("spikes"), 0), F.lit(" spikes and "), grouped_number(F.col("drops"), 0),
            F.lit(" drops. Most affected: "), F.col("top_commodity"), F.lit(" and "), F.col("top_state"), F.lit("."),
        ),
    ).otherwise(F.lit("No quote lies more than two standard deviations from its commodity mean."))
    parts = [
        spark.createDataFrame([(-1, 0, "Automated price insights")], "section int, pos int, text string"),
        coverage,
        item(1, spike, spike_text, "No adjacent, well-supported month pair to compare."),
        item(2, vol, vol_text, "No commodity has a defined price spread."),
        item(3, cheap, cheap_text, "No state has enough quotes for a comparison."),
        item(4, market, market_text, "No market has enough quotes for a comparison."),
        item(5, seasons, season_text, "No commodity is observed in two seasons."),
        item(6, totals, anomaly_text, "No quotes."),
    ]
    return split_lines(number_lines(parts))
