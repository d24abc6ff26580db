"""The tables behind the dashboard visuals (the drawing itself is left to the BI tool).

Top-k per group uses ``row_number``/``dense_rank`` with a rank filter, which
Spark turns into a partial per-task limit (WindowGroupLimit) before the
shuffle, so even a commodity with millions of markets ships only k rows
per task. Exact medians and quartiles use ``percentile``/``median``, whose
buffers hold one count per distinct price, not every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import MIN_OBSERVATIONS, ROLLING_DAYS, SEASON_ORDER
from cropcast.functions.formatting import inr_whole, safe_ratio
from cropcast.functions.text import shorten_label
from cropcast.operators.combine import attach_scalars
from cropcast.operators.features import rolling_daily_mean

FLAG_CAP = 20000.0


def national_kpis(q: DataFrame) -> DataFrame:
    """One row of national cards."""
    return q.agg(
        F.avg("modal_price").alias("avg_modal_price"),
        F.count(F.lit(1)).alias("market_entries"),
        F.count_distinct("market").alias("markets_covered"),
        F.coalesce(F.sum("anomaly_flag"), F.lit(0)).cast("bigint").alias("anomaly_flags"),
        F.coalesce(F.sum("price_volatility_flag"), F.lit(0)).cast("bigint").alias("volatility_flags"),
        F.max("max_price").alias("max_price_recorded"),
        F.min("min_price").alias("min_price_recorded"),
    )


def monthly_trend(q: DataFrame) -> DataFrame:
    """Mean modal price per commodity and month start."""
    return q.groupBy("commodity", F.trunc("arrival_date", "month").alias("month_start")).agg(
        F.avg("modal_price").alias("avg_modal_price")
    )


def commodity_averages(q: DataFrame) -> DataFrame:
    """Mean price, entries and population volatility index per commodity, cheapest first."""
    return (
        q.groupBy("commodity")
        .agg(
            F.avg("modal_price").alias("avg_modal_price"),
            F.count(F.lit(1)).alias("market_entries"),
            safe_ratio(F.stddev_pop("modal_price"), F.avg("modal_price")).alias("price_volatility_index"),
        )
        .orderBy("avg_modal_price", "commodity")
    )


def season_matrix(q: DataFrame, seasons: Sequence[str] = SEASON_ORDER) -> DataFrame:
    """Commodity x season mean price and entries in one pass of conditional aggregates."""
    avgs, counts = [], []
    for s in seasons:
        in_s = F.col("season") == s
        avgs.append(F.avg(F.when(in_s, F.col("modal_price"))).alias(f"{s.lower()}_avg_modal_price"))
        n = F.count(F.when(in_s, F.lit(1)))
        counts.append(F.when(n > 0, n).alias(f"{s.lower()}_entries"))
    return q.groupBy("commodity").agg(*avgs, *counts)


def anomaly_counts(q: DataFrame, k_states: int = 8) -> DataFrame:
    """Flagged quotes per commodity (all) and for the k states with the most."""
    flagged = q.where(F.col("anomaly_flag") == 1)
    by_commodity = flagged.groupBy(F.col("commodity").alias("value")).agg(F.count(F.lit(1)).alias("anomalies"))
    by_state = (
        flagged.groupBy(F.col("state").alias("value")).agg(F.count(F.lit(1)).alias("anomalies"))
        .orderBy(F.desc("anomalies"), "value")
        .limit(k_states)
    )
    return by_commodity.select(F.lit("commodity").alias("dimension"), "value", "anomalies").unionByName(
        by_state.select(F.lit("state").alias("dimension"), "value", "anomalies")
    )


def state_stats(q: DataFrame) -> DataFrame:
    """Per state: mean price, entries, anomalies and bubble size scaled by the largest count."""
    per = q.groupBy("state").agg(
        F.avg("modal_price").alias("avg_modal_price"),
        F.count(F.lit(1)).alias("market_entries"),
        F.sum("anomaly_flag").cast("bigint").alias("anomalies"),
    )
    top = per.agg(F.max("anomalies").alias("_max"))
    return attach_scalars(per, top).select(
        "state", "avg_modal_price", "market_entries", "anomalies",
        (25 + 220 * F.col("anomalies") / F.greatest(F.coalesce(F.col("_max"), F.lit(0)), F.lit(1))).cast("double").alias("bubble_size"),
    )


def state_kpis(stats: DataFrame) -> DataFrame:
    """One row over state_stats: number of states, dearest state, most anomalous state."""
    best = stats.agg(
        F.count(F.lit(1)).alias("states"),
        F.min(F.struct((-F.col("avg_modal_price")).alias("k"), "state", "avg_modal_price")).alias("d"),
        F.min(F.struct((-F.col("anomalies")).alias("k"), "state", "anomalies")).alias("a"),
    )
    return best.select(
        "states",
        F.col("d.state").alias("dearest_state"),
        F.col("d.avg_modal_price").alias("dearest_avg_modal_price"),
        F.col("a.state").alias("most_anomalous_state"),
        F.col("a.anomalies").alias("most_anomalous_count"),
    )


def state_price_scale(stats: DataFrame, low: float = 0.05, high: float = 0.95) -> DataFrame:
    """State means scaled to [0, 1] between the ``low`` and ``high`` percentiles of state means."""
    bounds = stats.agg(F.percentile("avg_modal_price", F.array(F.lit(low), F.lit(high))).alias("_p"))
    p5, p95 = F.col("_p")[0], F.col("_p")[1]
    scaled = F.when(p95 == p5, F.lit(0.5)).otherwise(
        F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.col("avg_modal_price") - p5) / (p95 - p5)))
    )
    return attach_scalars(stats, bounds).select("state", "avg_modal_price", scaled.alias("scaled"))


def top_states(stats: DataFrame, k: int = 10, labelled: int = 4) -> DataFrame:
    """The k dearest states, ranked; the first ``labelled`` marked for map labels."""
    w = Window.orderBy(F.desc("avg_modal_price"), "state")
    # The frame is at most k rows after the limit, so the global window stays small.
    top = stats.orderBy(F.desc("avg_modal_price"), "state").limit(k)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "state", "avg_modal_price"
    ).withColumn("labelled", F.col("rank") <= labelled)


def state_commodity_matrix(q: DataFrame) -> DataFrame:
    """Per (state, commodity): mean, dense rank within the commodity, entries, anomalies."""
    per = q.groupBy("state", "commodity").agg(
        F.avg("modal_price").alias("avg_modal_price"),
        F.count(F.lit(1)).alias("market_entries"),
        F.sum("anomaly_flag").cast("bigint").alias("anomalies"),
    )
    w = Window.partitionBy("commodity").orderBy(F.desc("avg_modal_price"))
    return per.select(
        "state", "commodity", "avg_modal_price",
        F.dense_rank().over(w).cast("int").alias("state_rank"),
        "market_entries", "anomalies",
    )


def commodity_kpis(q: DataFrame) -> DataFrame:
    """Per commodity: mean, exact median, sample volatility, anomalies, states observed."""
    return q.groupBy("commodity").agg(
        F.avg("modal_price").alias("avg_modal_price"),
        F.median("modal_price").alias("median_modal_price"),
        safe_ratio(F.stddev_samp("modal_price"), F.avg("modal_price")).alias("volatility_index"),
        F.sum("anomaly_flag").cast("bigint").alias("anomalies"),
        F.count_distinct("state").alias("observed_states"),
    )


def lowest_supported_states(q: DataFrame, k: int = 8, min_obs: int = MIN_OBSERVATIONS) -> DataFrame:
    """Per commodity, the k cheapest states with at least ``min_obs`` quotes."""
    per = q.groupBy("commodity", "state").agg(
        F.avg("modal_price").alias("avg_modal_price"), F.count(F.lit(1)).alias("market_entries")
    ).where(F.col("market_entries") >= min_obs)
    w = Window.partitionBy("commodity").orderBy("avg_modal_price", "state")
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "commodity", "rank", "state", "avg_modal_price", "market_entries"
    )


def most_reported_markets(q: DataFrame, k: int = 8) -> DataFrame:
    """Per commodity, the k bare market labels with most quotes, with shortened display labels."""
    per = q.groupBy("commodity", "market").agg(F.count(F.lit(1)).alias("market_entries"))
    w = Window.partitionBy("commodity").orderBy(F.desc("market_entries"), "market")
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "commodity", "rank", "market", shorten_label(F.col("market")).alias("display_label"), "market_entries"
    )


def price_distribution(q: DataFrame, by: Sequence[str] = ("state",)) -> DataFrame:
    """Box-plot figures per group: quartiles, whiskers at 1.5 IQR, outlier count.

    Rows are first counted by group and price. Quartiles, whiskers and outliers
    all come from these counts, so no shuffle ever holds a group's raw rows.
    """
    counts = q.where(F.col("modal_price").isNotNull()).groupBy(*by, "modal_price").agg(F.count("*").alias("_rows"))
    at = F.percentile("modal_price", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_rows"))
    quartiles = counts.groupBy(*by).agg(
        F.min("modal_price").alias("minimum"), at.alias("_at"), F.max("modal_price").alias("maximum")
    ).select(*by, "minimum", *(F.col("_at")[k].alias(name) for k, name in enumerate(("q1", "median", "q3"))), "maximum")
    price, reach = F.col("modal_price"), 1.5 * (F.col("q3") - F.col("q1"))
    inside = price.between(F.col("q1") - reach, F.col("q3") + reach)
    figures = ["minimum", "q1", "median", "q3", "maximum"]
    return counts.join(quartiles, list(by)).groupBy(*by, *figures).agg(
        F.min(F.when(inside, price)).alias("lower_whisker"),
        F.max(F.when(inside, price)).alias("upper_whisker"),
        F.coalesce(F.sum(F.when(~inside, F.col("_rows"))), F.lit(0)).alias("outliers"),
    )


def market_comparison(q: DataFrame, k: int = 10) -> DataFrame:
    """Mean price of the k most-quoted bare market labels."""
    top = (
        q.groupBy("market")
        .agg(F.count(F.lit(1)).alias("market_entries"), F.avg("modal_price").alias("avg_modal_price"))
        .orderBy(F.desc("market_entries"), "market")
        .limit(k)
    )
    # At most k rows remain, so the unpartitioned window is tiny.
    w = Window.orderBy(F.desc("market_entries"), "market")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "market", "market_entries", "avg_modal_price")


QUOTE_COLUMNS = (
    "state", "district", "market", "commodity", "variety", "grade", "arrival_date",
    "min_price", "max_price", "modal_price",
)


def scatter_sample(q: DataFrame, n: int = 2500, seed: int = 42, cap: float = FLAG_CAP) -> DataFrame:
    """Up to n normal and n flagged quotes, drawn without replacement in a seed-fixed hash order.

    A row's place in the draw is a hash of the seed and its quote columns, so
    the same seed and input give the same rows on any partitioning. Each class
    is an ordered limit: every task keeps its first n rows, and only those meet.
    """
    place = F.xxhash64(F.lit(seed), *QUOTE_COLUMNS)
    drawn = [q.where(F.col("anomaly_flag") == flag).orderBy(place, *QUOTE_COLUMNS).limit(n) for flag in (0, 1)]
    picked = drawn[0].union(drawn[1])
    flagged = F.col("anomaly_flag") == 1
    return picked.select(
        *QUOTE_COLUMNS[:9],
        F.when(flagged, F.least(F.col("modal_price"), F.lit(cap))).otherwise(F.col("modal_price")).alias("modal_price"),
        F.when(flagged, F.least(F.col("rolling_30d_avg"), F.lit(cap))).otherwise(F.col("rolling_30d_avg")).alias("rolling_30d_avg"),
        "anomaly_flag",
    )


def severest_records(q: DataFrame, k: int = 6) -> DataFrame:
    """The k flagged quotes with the largest signed z, formatted for a table."""
    order = [F.desc("price_z_score"), "arrival_date", "state", "district", "market", "variety", "grade"]
    top = q.where(F.col("anomaly_flag") == 1).orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        F.date_format("arrival_date", "dd MMM yyyy").alias("date_label"),
        "commodity", "state", "market",
        inr_whole(F.col("modal_price")).alias("price_label"),
        F.format_string("%.2f", F.round(F.col("price_z_score"), 2)).alias("z_label"),
        "modal_price", "price_z_score",
    )


def investigation_detail(q: DataFrame) -> DataFrame:
    """Every quote with its class: anomaly, else volatile, else neutral."""
    cls = (
        F.when(F.col("anomaly_flag") == 1, F.lit("anomaly"))
        .when(F.col("price_volatility_flag") == 1, F.lit("volatile"))
        .otherwise(F.lit("neutral"))
    )
    return q.select(
        "arrival_date", "state", "district", "market", "commodity", "variety", "grade",
        "modal_price", "rolling_30d_avg", "price_z_score", "anomaly_flag", "price_volatility_flag",
        cls.alias("record_class"),
    )


def market_series_volatility(q: DataFrame) -> DataFrame:
    """Per market series: quotes, volatile quotes and share, largest deviation, date range."""
    return q.groupBy("commodity", "state", "district", "market").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("price_volatility_flag").cast("bigint").alias("volatile_quotes"),
        (F.sum("price_volatility_flag") / F.count(F.lit(1))).alias("volatile_share"),
        F.max("price_deviation_pct").alias("max_deviation_pct"),
        F.min("arrival_date").alias("first_date"),
        F.max("arrival_date").alias("last_date"),
    )


def approx_commodity_quantiles(q: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5/25/50/75/95th percentiles per commodity (relative rank error 1/accuracy)."""
    probs = [0.05, 0.25, 0.5, 0.75, 0.95]
    agg = q.groupBy("commodity").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.percentile_approx("modal_price", probs, accuracy).alias("_p"),
    )
    names = ["p05", "p25", "p50", "p75", "p95"]
    return agg.select("commodity", "quotes", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


def daily_median_trend(q: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """Daily median price per commodity and the mean of those medians over 30 days."""
    daily = q.groupBy("commodity", "arrival_date").agg(F.median("modal_price").alias("daily_median"))
    return rolling_daily_mean(daily, "daily_median", ["commodity"], days, "rolling_30d_median_mean")
