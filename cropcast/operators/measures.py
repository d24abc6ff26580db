"""Dashboard measures: named aggregates evaluated per grouping, after slicers.

Ratios are fractions, not percentage points. A comparison period without
rows gives NULL, never an older period.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import ROLLING_DAYS, SEASON_ORDER
from cropcast.functions.calendar import calendar_columns
from cropcast.functions.formatting import rupee_label, safe_ratio
from cropcast.operators.combine import attach_scalars


def basic_measures(q: DataFrame, by: Sequence[str] = ("commodity", "state")) -> DataFrame:
    """Mean price, highest and lowest recorded price, entries and population volatility index."""
    return q.groupBy(*by).agg(
        F.avg("modal_price").alias("avg_modal_price"),
        F.max("max_price").alias("max_price_recorded"),
        F.min("min_price").alias("min_price_recorded"),
        F.count(F.lit(1)).alias("total_market_entries"),
        safe_ratio(F.stddev_pop("modal_price"), F.avg("modal_price")).alias("price_volatility_index"),
    )


def monthly_means(q: DataFrame, by: Sequence[str] = ("commodity",)) -> DataFrame:
    """Mean modal price per group and calendar month (month_start is the 1st)."""
    return q.groupBy(*by, F.trunc("arrival_date", "month").alias("month_start")).agg(
        F.avg("modal_price").alias("avg_modal_price")
    )


def period_change(
    q: DataFrame, months_back: int, out: str, by: Sequence[str] = ("commodity",)
) -> DataFrame:
    """Monthly mean against the same group ``months_back`` calendar months earlier.

    Both sides are monthly aggregates (groups x months), so the self-join is
    small whatever the size of the fact.
    """
    cur = monthly_means(q, by)
    prior = cur.select(
        *by,
        F.add_months("month_start", months_back).alias("month_start"),
        F.col("avg_modal_price").alias("prior_avg_modal_price"),
    )
    joined = cur.join(prior, [*by, "month_start"], "left")
    return joined.select(
        *by,
        F.date_format("month_start", "yyyy-MM").alias("year_month"),
        "avg_modal_price",
        "prior_avg_modal_price",
        safe_ratio(
            F.col("avg_modal_price") - F.col("prior_avg_modal_price"), F.col("prior_avg_modal_price")
        ).alias(out),
    )


def mom_price_change(q: DataFrame, by: Sequence[str] = ("commodity",)) -> DataFrame:
    """Change of the monthly mean against exactly one calendar month earlier, as a fraction."""
    return period_change(q, 1, "mom_price_change", by)


def yoy_price_change(q: DataFrame, by: Sequence[str] = ("commodity",)) -> DataFrame:
    """Change of the monthly mean against exactly twelve calendar months earlier, as a fraction."""
    return period_change(q, 12, "yoy_price_change", by)


def date_bounds(q: DataFrame, col: str = "arrival_date") -> DataFrame:
    """One row: the first and last date."""
    return q.agg(F.min(col).alias("first_date"), F.max(col).alias("last_date"))


def date_dimension(q: DataFrame) -> DataFrame:
    """One row per calendar day from the first to the last quote date, with calendar attributes."""
    days = date_bounds(q).select(
        F.explode(F.sequence("first_date", "last_date")).alias("date")
    )
    cal = calendar_columns(F.col("date"))
    return days.select(
        "date",
        cal["year"].alias("year"),
        cal["month_number"].alias("month_number"),
        cal["month"].alias("month"),
        cal["year_month"].alias("year_month"),
        (cal["year"] * 100 + cal["month_number"]).alias("year_month_sort"),
        cal["quarter"].alias("quarter"),
        cal["season"].alias("season"),
    )


def rolling_30d_price(q: DataFrame, by: Sequence[str] = ("commodity",), days: int = ROLLING_DAYS) -> DataFrame:
    """Quote-weighted mean over the ``days`` days ending at every calendar date.

    Daily sums and counts are laid on a (group x day) spine covering the
    fact's whole date range; the window then sums over a range frame. The
    spine has one row per group and day, independent of the number of quotes.
    """
    daily = q.groupBy(*by, "arrival_date").agg(
        F.sum("modal_price").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    groups = q.select(*by).distinct()
    spine = attach_scalars(groups, date_bounds(q)).select(
        *by, F.explode(F.sequence("first_date", "last_date")).alias("date")
    )
    filled = spine.join(
        daily.withColumnRenamed("arrival_date", "date"), [*by, "date"], "left"
    )
    w = Window.partitionBy(*by).orderBy(F.unix_date("date")).rangeBetween(-(days - 1), 0)
    s = F.sum("_sum").over(w)
    n = F.coalesce(F.sum("_n").over(w), F.lit(0))
    return filled.select(
        *by,
        "date",
        F.when(n > 0, s / n).alias("rolling_30d_price"),
        n.cast("bigint").alias("quotes_in_window"),
    )


def market_volume_rank(q: DataFrame, k: int = 5) -> DataFrame:
    """Bare market labels densely ranked by quote count within each commodity; ranks <= k kept."""
    counts = q.groupBy("commodity", "market").agg(F.count(F.lit(1)).alias("market_entries"))
    w = Window.partitionBy("commodity").orderBy(F.desc("market_entries"))
    ranked = counts.withColumn("entry_rank", F.dense_rank().over(w).cast("int")).where(
        F.col("entry_rank") <= k
    )
    total = F.sum("market_entries").over(Window.partitionBy("commodity"))
    return ranked.withColumn("top5_commodity_entries", total.cast("bigint"))


def extreme_markets(q: DataFrame) -> DataFrame:
    """Cheapest and dearest bare market per commodity with a display label.

    Ties go to the market with more quotes, then the alphabetically first.
    Picked with ``min`` over a struct, which aggregates partially per task.
    """
    means = q.groupBy("commodity", "market").agg(
        F.avg("modal_price").alias("avg_modal_price"), F.count(F.lit(1)).alias("market_entries")
    )
    picks = means.groupBy("commodity").agg(
        F.min(F.struct(F.col("avg_modal_price"), (-F.col("market_entries")).alias("neg_n"), "market", "market_entries")).alias("cheapest"),
        F.min(F.struct((-F.col("avg_modal_price")).alias("neg_avg"), (-F.col("market_entries")).alias("neg_n"), "market", "avg_modal_price", "market_entries")).alias("dearest"),
    )
    kinds = picks.select(
        "commodity",
        F.explode(
            F.array(
                F.struct(F.lit("cheapest").alias("kind"), F.col("cheapest.market").alias("market"),
                         F.col("cheapest.avg_modal_price").alias("avg_modal_price"),
                         F.col("cheapest.market_entries").alias("market_entries")),
                F.struct(F.lit("dearest").alias("kind"), F.col("dearest.market").alias("market"),
                         F.col("dearest.avg_modal_price").alias("avg_modal_price"),
                         F.col("dearest.market_entries").alias("market_entries")),
            )
        ).alias("p"),
    ).select("commodity", "p.*")
    return kinds.withColumn(
        "label", F.concat(F.col("market"), F.lit(" | "), rupee_label(F.col("avg_modal_price")))
    )


def peak_and_low_months(q: DataFrame) -> DataFrame:
    """Dearest and cheapest month of the year per commodity (years pooled; earlier month wins ties)."""
    means = q.groupBy("commodity", "month_number").agg(F.avg("modal_price").alias("avg_modal_price"))
    picks = means.groupBy("commodity").agg(
        F.min(F.struct((-F.col("avg_modal_price")).alias("k"), "month_number", "avg_modal_price")).alias("peak"),
        F.min(F.struct(F.col("avg_modal_price").alias("k"), "month_number", "avg_modal_price")).alias("low"),
    )
    rows = picks.select(
        "commodity",
        F.explode(
            F.array(
                F.struct(F.lit("peak").alias("kind"), F.col("peak.month_number").alias("month_number"),
                         F.col("peak.avg_modal_price").alias("avg_modal_price")),
                F.struct(F.lit("low").alias("kind"), F.col("low.month_number").alias("month_number"),
                         F.col("low.avg_modal_price").alias("avg_modal_price")),
            )
        ).alias("p"),
    ).select("commodity", "p.*")
    month = F.date_format(F.make_date(F.lit(2000), F.col("month_number"), F.lit(1)), "MMMM")
    return rows.select("commodity", "kind", "month_number", month.alias("month"), "avg_modal_price")


def anomaly_rate_by(q: DataFrame, col: str) -> DataFrame:
    """Quotes, stored anomaly flags and their share within each value of ``col``."""
    return q.groupBy(col).agg(
        F.count(F.lit(1)).alias("quotes"),
        F.sum("anomaly_flag").cast("bigint").alias("anomalies"),
    ).withColumn("anomaly_rate", safe_ratio(F.col("anomalies"), F.col("quotes")))


def slice_quotes(
    q: DataFrame,
    date_from=None,
    date_to=None,
    commodities: Iterable[str] | None = None,
    seasons: Iterable[str] | None = None,
    states: Iterable[str] | None = None,
    varieties: Iterable[str] | None = None,
    grades: Iterable[str] | None = None,
    anomaly_flag: int | None = None,
    volatility_flag: int | None = None,
) -> DataFrame:
    """Fact rows meeting every given slicer; omitted slicers select everything.

    Plain column predicates, so Catalyst pushes them into the Parquet scan
    (and prunes partitions of a fact stored by commodity and year).
    """
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("arrival_date") >= F.lit(date_from).cast("date"))
        if "year" in q.columns:
            # Implied by the date bound; lets a fact stored by year skip whole partitions.
            cond = cond & (F.col("year") >= F.year(F.lit(date_from).cast("date")))
    if date_to is not None:
        cond = cond & (F.col("arrival_date") <= F.lit(date_to).cast("date"))
        if "year" in q.columns:
            cond = cond & (F.col("year") <= F.year(F.lit(date_to).cast("date")))
    for col, values in (("commodity", commodities), ("season", seasons), ("state", states),
                        ("variety", varieties), ("grade", grades)):
        if values is not None:
            cond = cond & F.col(col).isin(*list(values))
    if anomaly_flag is not None:
        cond = cond & (F.col("anomaly_flag") == anomaly_flag)
    if volatility_flag is not None:
        cond = cond & (F.col("price_volatility_flag") == volatility_flag)
    return q.where(cond)


def season_avg_price(q: DataFrame, by: Sequence[str] = ("commodity",)) -> DataFrame:
    """Mean price per group and season, every season present in the fixed order."""
    seasons = F.array(*[F.struct(F.lit(s).alias("season"), F.lit(i + 1).alias("season_order"))
                        for i, s in enumerate(SEASON_ORDER)])
    groups = q.select(*by).distinct().select(*by, F.explode(seasons).alias("s")).select(*by, "s.*")
    means = q.groupBy(*by, "season").agg(F.avg("modal_price").alias("avg_modal_price"))
    return groups.join(means, [*by, "season"], "left").select(
        *by, "season", F.col("season_order").cast("int").alias("season_order"), "avg_modal_price"
    )
