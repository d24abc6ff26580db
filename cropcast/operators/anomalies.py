"""Anomaly analysis: rescoring, concentration, headline figures and a Markdown summary.

Every figure is an aggregate of the fact; leaders and extremes are picked
with ``min`` over a struct (value first, tie-breakers after), which Spark
aggregates partially per task instead of sorting whole groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import ANOMALY_Z
from cropcast.functions.calendar import month_name
from cropcast.functions.formatting import grouped_number, safe_ratio
from cropcast.operators.combine import attach_scalars
from cropcast.operators.features import commodity_stats

SPIKE = "High Price Spike"
DROP = "Low Price Drop"


class DegenerateSpreadError(ValueError):
    """A commodity has an undefined or zero standard deviation, so z-scores are meaningless."""


def check_spread(stats: DataFrame) -> None:
    """Raise when any group has a NULL or zero sample deviation (one row per commodity)."""
    bad = stats.where(F.col("commodity_std").isNull() | (F.col("commodity_std") == 0))
    names = [r["commodity"] for r in bad.select("commodity").collect()]
    if names:
        raise DegenerateSpreadError(f"undefined or zero price spread for: {', '.join(sorted(names))}")


def anomaly_report(q: DataFrame, threshold: float = ANOMALY_Z, strict: bool = True) -> DataFrame:
    """Quotes more than ``threshold`` sample deviations from their commodity mean, typed and explained.

    With ``strict`` the (one row per commodity) statistics are checked first
    and a commodity with undefined or zero spread raises.
    """
    stats = commodity_stats(q)
    if strict:
        check_spread(stats)
    z = F.try_divide(
        F.col("modal_price") - F.col("commodity_mean"),
        F.when(F.col("commodity_std") != 0, F.col("commodity_std")),
    )
    scored = q.join(F.broadcast(stats), "commodity").withColumn("z", z).where(F.abs(F.col("z")) > threshold)
    kind = F.when(F.col("z") > 0, F.lit(SPIKE)).otherwise(F.lit(DROP))
    dev = 100 * (F.col("modal_price") - F.col("commodity_mean")) / F.col("commodity_mean")
    explanation = F.when(
        F.col("z") > 0,
        F.format_string(
            "Modal price %s is %s%% above the %s mean of %s (z = %s).",
            grouped_number(F.col("modal_price"), 2), grouped_number(F.col("dev"), 1),
            F.col("commodity"), grouped_number(F.col("commodity_mean"), 2), grouped_number(F.col("z"), 2),
        ),
    ).otherwise(
        F.format_string(
            "Modal price %s is %s%% below the %s mean of %s (z = %s).",
            grouped_number(F.col("modal_price"), 2), grouped_number(-F.col("dev"), 1),
            F.col("commodity"), grouped_number(F.col("commodity_mean"), 2), grouped_number(F.col("z"), 2),
        )
    )
    return (
        scored.withColumn("dev", dev)
        .select(
            "arrival_date",
            month_name(F.col("arrival_date")).alias("month"),
            "state", "district", "market", "commodity", "variety", "grade",
            "min_price", "max_price", "modal_price",
            "commodity_mean", "commodity_std", "commodity_observations",
            F.col("z").alias("price_z_score"),
            F.col("dev").alias("deviation_from_commodity_mean_pct"),
            kind.alias("anomaly_type"),
            explanation.alias("anomaly_explanation"),
        )
        .orderBy(F.abs(F.col("price_z_score")).desc(), F.desc("arrival_date"))
    )


def _flag_counts(q: DataFrame, key) -> DataFrame:
    return q.groupBy(key.alias("value")).agg(
        F.sum("anomaly_flag").cast("bigint").alias("anomalies"),
        F.count(F.lit(1)).alias("quotes"),
    ).withColumn("anomaly_rate_pct", 100 * F.col("anomalies") / F.col("quotes"))


def _top_by_anomalies(counts: DataFrame, k: int) -> DataFrame:
    return counts.where(F.col("anomalies") > 0).orderBy(F.desc("anomalies"), F.asc("value")).limit(k)


def anomaly_concentration(q: DataFrame, k: int = 5) -> DataFrame:
    """Top k commodities and top k states by anomaly count, with their within-group rate."""
    parts = [
        _top_by_anomalies(_flag_counts(q, F.col(dim)), k).select(
            F.lit(dim).alias("dimension"), "value", "anomalies", "quotes", "anomaly_rate_pct"
        )
        for dim in ("commodity", "state")
    ]
    return parts[0].unionByName(parts[1])


def anomaly_months(q: DataFrame, k: int = 5) -> DataFrame:
    """The k month names (years pooled) with the most anomalies."""
    return _top_by_anomalies(_flag_counts(q, month_name(F.col("arrival_date"))), k).select(
        F.col("value").alias("month"), "anomalies", "quotes", "anomaly_rate_pct"
    )


def _leader(q: DataFrame, key, name: str) -> DataFrame:
    """One row: the value with most anomalies (alphabetically first on ties) and its count."""
    counts = q.where(F.col("anomaly_flag") == 1).groupBy(key.alias("v")).agg(F.count(F.lit(1)).alias("n"))
    best = counts.agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("v"), F.col("n"))).alias("b"))
    return best.select(
        F.col("b.v").alias(f"top_{name}"),
        F.coalesce(F.col("b.n"), F.lit(0)).cast("bigint").alias(f"top_{name}_anomalies"),
    )


def anomaly_totals(q: DataFrame) -> DataFrame:
    """One row of headline figures: totals, rate, spikes, drops and leading commodity, state, month."""
    flagged = F.col("anomaly_flag") == 1
    totals = q.agg(
        F.count(F.lit(1)).alias("quotes"),
        F.count_if(flagged).alias("anomalies"),
        F.count_if(flagged & (F.col("price_z_score") > 0)).alias("spikes"),
        F.count_if(flagged & (F.col("price_z_score") < 0)).alias("drops"),
    ).withColumn("anomaly_rate_pct", safe_ratio(100 * F.col("anomalies"), F.col("quotes")))
    # Each part is a global aggregate, so exactly one row.
    out = attach_scalars(
        attach_scalars(
            attach_scalars(totals, _leader(q, F.col("commodity"), "commodity")),
            _leader(q, F.col("state"), "state"),
        ),
        _leader(q, month_name(F.col("arrival_date")), "month"),
    )
    return out.select(
        "quotes", "anomalies", "anomaly_rate_pct", "spikes", "drops",
        "top_commodity", "top_commodity_anomalies", "top_state", "top_state_anomalies",
        "top_month", "top_month_anomalies",
    )


_EXTREME_COLS = ("arrival_date", "state", "district", "market", "commodity", "variety", "grade", "modal_price", "price_z_score")
_TIE_COLS = ("arrival_date", "state", "district", "market", "variety", "grade")


def anomaly_extremes(q: DataFrame) -> DataFrame:
    """The flagged quote with the highest z among spikes and the lowest among drops (0-2 rows)."""
    flagged = q.where(F.col("anomaly_flag") == 1)
    signed = F.when(F.col("price_z_score") > 0, -F.col("price_z_score")).otherwise(F.col("price_z_score"))
    kind = F.when(F.col("price_z_score") > 0, F.lit(SPIKE)).otherwise(F.lit(DROP))
    picked = (
        flagged.where(F.col("price_z_score") != 0)
        .groupBy(kind.alias("anomaly_type"))
        .agg(F.min(F.struct(signed.alias("k"), *[F.col(c) for c in _TIE_COLS], *[F.col(c).alias("_" + c) for c in _EXTREME_COLS])).alias("b"))
    )
    return picked.select("anomaly_type", *[F.col("b._" + c).alias(c) for c in _EXTREME_COLS])


def anomaly_kpis(q: DataFrame) -> DataFrame:
    """One row: anomalies, rate (fraction), spikes, drops, out-of-range quotes, volatility flags."""
    flagged = F.col("anomaly_flag") == 1
    return q.agg(
        F.coalesce(F.sum("anomaly_flag"), F.lit(0)).cast("bigint").alias("anomalies"),
        F.try_divide(F.sum("anomaly_flag"), F.count(F.lit(1))).cast("double").alias("anomaly_rate"),
        F.count_if(flagged & (F.col("price_z_score") > 0)).alias("spikes"),
        F.count_if(flagged & (F.col("price_z_score") < 0)).alias("drops"),
        F.coalesce(F.sum("price_consistency_flag"), F.lit(0)).cast("bigint").alias("range_inconsistencies"),
        F.coalesce(F.sum("price_volatility_flag"), F.lit(0)).cast("bigint").alias("volatility_flags"),
    )


def _lines(df: DataFrame, section: int, text, order=None) -> DataFrame:
    """(section, pos, text) rows of a small result, in ``order``."""
    if order is None:
        return df.select(F.lit(section).alias("section"), F.lit(0).alias("pos"), text.alias("text"))
    w = Window.orderBy(*order)
    return df.select(F.lit(section).alias("section"), F.row_number().over(w).alias("pos"), text.alias("text"))


def _const(spark, section: int, texts: list[str]) -> DataFrame:
    return spark.createDataFrame([(section, i, t) for i, t in enumerate(texts)], "section int, pos int, text string")


def number_lines(parts: list[DataFrame]) -> DataFrame:
    """Union of (section, pos, text) parts as ordered (line_no, text) rows."""
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    # The parts are short, bounded lists (headings and top-k tables).
    w = Window.orderBy("section", "pos")
    return allp.select(F.row_number().over(w).cast("int").alias("line_no"), "text")


def _pct(c):
    return F.concat(grouped_number(c, 2), F.lit("%"))


def _table_row(v):
    return F.concat(
        F.lit("| "), v, F.lit(" | "), grouped_number(F.col("anomalies"), 0), F.lit(" | "),
        grouped_number(F.col("quotes"), 0), F.lit(" | "), _pct(F.col("anomaly_rate_pct")), F.lit(" |"),
    )


def split_lines(lines: DataFrame) -> DataFrame:
    """Expand (line_no, text) rows whose text holds newlines into one row per line."""
    parts = lines.select("line_no", F.posexplode(F.split("text", "\n")).alias("sub", "text"))
    w = Window.orderBy("line_no", "sub")
    return parts.select(F.row_number().over(w).cast("int").alias("line_no"), "text")


def anomaly_summary_lines(q: DataFrame, k: int = 5) -> DataFrame:
    """The anomaly summary as ordered Markdown lines (line_no, text); without anomalies it is a single sentence."""
    spark = q.sparkSession
    totals = anomaly_totals(q)
    conc = anomaly_concentration(q, k)
    months = anomaly_months(q, k)
    extremes = anomaly_extremes(q)
    head = _lines(
        totals,
        1,
        F.when(
            F.col("anomalies") == 0,
            F.concat(F.lit("No quotes exceed the anomaly threshold among "), grouped_number(F.col("quotes"), 0), F.lit(" quotes.")),
        ).otherwise(
            F.concat_ws(
                "\n",
                F.concat(F.lit("- Quotes analysed: "), grouped_number(F.col("quotes"), 0)),
                F.concat(F.lit("- Anomalies: "), grouped_number(F.col("anomalies"), 0), F.lit(" ("), _pct(F.col("anomaly_rate_pct")), F.lit(")")),
                F.concat(F.lit("- High price spikes: "), grouped_number(F.col("spikes"), 0)),
                F.concat(F.lit("- Low price drops: "), grouped_number(F.col("drops"), 0)),
            )
        ),
    )
    parts: list[DataFrame] = []
    for i, (title, frame, col) in enumerate(
        (
            ("Commodity", conc.where(F.col("dimension") == "commodity"), "value"),
            ("State", conc.where(F.col("dimension") == "state"), "value"),
            ("Month", months, "month"),
        )
    ):
        sec = 10 + 10 * i
        parts.append(_const(spark, sec, ["", f"## By {title.lower()}", "", f"| {title} | Anomalies | Quotes | Rate |", "|---|---:|---:|---:|"]))
        parts.append(_lines(frame, sec + 1, _table_row(F.col(col)), [F.desc("anomalies"), F.asc(col)]))
    parts.append(_const(spark, 50, ["", "## Extremes", ""]))
    parts.append(
        _lines(
            extremes,
            51,
            F.concat(
                F.lit("- "), F.col("anomaly_type"), F.lit(": "), F.col("commodity"), F.lit(" at "),
                F.col("market"), F.lit(", "), F.col("state"), F.lit(" on "), F.date_format("arrival_date", "yyyy-MM-dd"),
                F.lit(", modal price "), grouped_number(F.col("modal_price"), 2), F.lit(", z = "),
                grouped_number(F.col("price_z_score"), 2),
            ),
            ["anomaly_type"],
        )
    )
    some = totals.where("anomalies > 0").select("anomalies")
    details = [part.join(some, F.lit(True), "left_semi") for part in parts]
    return split_lines(number_lines([_const(spark, 0, ["# Anomaly summary", ""]), head, *details]))
