"""Daily price series for forecasting: medians, gap filling, holdout split, error metrics.

A series is one (commodity, state) by default; any key list works, down to
single markets. Every window here is partitioned by series over daily rows,
so a task holds at most one series' days, never its raw quotes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import FORECAST_HORIZON, HISTORY_DAYS

SERIES = ("commodity", "state")
MIN_TRAIN = 90
MIN_TEST, MAX_TEST, TEST_SHARE = 30, 90, 0.2


def daily_median_series(q: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Exact median modal price and quote count per series and observed day."""
    return q.groupBy(*keys, F.col("arrival_date").alias("ds")).agg(
        F.median("modal_price").alias("y"), F.count(F.lit(1)).alias("quotes")
    )


def fill_calendar_gaps(series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Every day from each series' first to last observation; missing days linearly interpolated.

    Each observed day is paired with the next one (``lead``) and expanded to
    the days up to it, so no series is ever collected in one place.
    """
    w = Window.partitionBy(*keys).orderBy("ds")
    paired = series.select(
        *keys, "ds", "y",
        F.lead("ds").over(w).alias("_next_ds"),
        F.lead("y").over(w).alias("_next_y"),
    )
    last_day = F.coalesce(F.date_sub(F.col("_next_ds"), 1), F.col("ds"))
    expanded = paired.select(
        *keys, F.col("ds").alias("_a"), F.col("y").alias("_ya"), "_next_ds", "_next_y",
        F.explode(F.sequence(F.col("ds"), last_day)).alias("ds"),
    )
    gap = F.datediff("_next_ds", "_a")
    frac = F.datediff("ds", "_a") / gap
    y = F.when(F.col("ds") == F.col("_a"), F.col("_ya")).otherwise(
        F.col("_ya") + (F.col("_next_y") - F.col("_ya")) * frac
    )
    return expanded.select(*keys, "ds", y.alias("y"), (F.col("ds") == F.col("_a")).alias("observed"))


def test_size_column(n):
    """min(90, max(30, round(0.2 n))) with halves to even."""
    return F.least(F.lit(MAX_TEST), F.greatest(F.lit(MIN_TEST), F.bround(n / 5.0, 0))).cast("bigint")


def _with_positions(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    w_desc = Window.partitionBy(*keys).orderBy(F.desc("ds"))
    w_all = Window.partitionBy(*keys)
    return series.select(
        "*",
        F.row_number().over(w_desc).alias("_from_end"),
        F.count(F.lit(1)).over(w_all).alias("_n"),
    ).withColumn("_test_size", test_size_column(F.col("_n")))


def forecast_series_status(series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Per series: observations, train and test sizes, status ok/too_short and the test date range."""
    pos = _with_positions(series, keys)
    in_test = F.col("_from_end") <= F.col("_test_size")
    agg = pos.groupBy(*keys).agg(
        F.first("_n").alias("observations"),
        F.first("_test_size").alias("test_size"),
        F.min(F.when(in_test, F.col("ds"))).alias("_ts"),
        F.max(F.when(in_test, F.col("ds"))).alias("_te"),
    )
    train = F.col("observations") - F.col("test_size")
    ok = train >= MIN_TRAIN
    return agg.select(
        *keys,
        F.col("observations").cast("bigint").alias("observations"),
        train.cast("bigint").alias("train_size"),
        F.col("test_size").cast("bigint").alias("test_size"),
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
        F.when(ok, F.col("_ts")).alias("test_start"),
        F.when(ok, F.col("_te")).alias("test_end"),
    )


def holdout_split(series: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Observed rows of eligible series marked 'train' or 'test' (the last test_size days)."""
    pos = _with_positions(series, keys)
    eligible = (F.col("_n") - F.col("_test_size")) >= MIN_TRAIN
    return pos.where(eligible).select(
        *keys, "ds", "y",
        F.when(F.col("_from_end") <= F.col("_test_size"), F.lit("test")).otherwise(F.lit("train")).alias("split"),
    )


def forecast_errors(scored: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """MAE, RMSE and MAPE (percent, over non-zero actuals) of predictions clipped at 0.

    ``scored`` has the actual ``y`` and the prediction ``yhat`` per series and day.
    """
    pred = F.greatest(F.col("yhat"), F.lit(0.0))
    err = F.col("y") - pred
    return scored.groupBy(*keys).agg(
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        (100 * F.avg(F.abs(F.try_divide(err, F.when(F.col("y") != 0, F.col("y")))))).alias("mape"),
        F.count(F.lit(1)).alias("test_days"),
    )


def history_with_forecast(
    series: DataFrame, forecast: DataFrame, keys: Sequence[str] = SERIES, days: int = HISTORY_DAYS
) -> DataFrame:
    """Observed points within ``days`` of each series' last one, then its forecast and band."""
    last = Window.partitionBy(*keys)
    recent = series.withColumn("_last", F.max("ds").over(last)).where(
        F.col("ds") >= F.date_sub(F.col("_last"), days)
    )
    hist = recent.select(
        *keys, "ds", F.lit("history").alias("kind"), F.col("y").alias("value"),
        F.lit(None).cast("double").alias("lower_80"), F.lit(None).cast("double").alias("upper_80"),
    )
    fut = forecast.select(
        *keys, F.col("forecast_date").alias("ds"), F.lit("forecast").alias("kind"),
        F.col("forecast_modal_price").alias("value"),
        F.col("forecast_lower_80").alias("lower_80"), F.col("forecast_upper_80").alias("upper_80"),
    )
    return hist.unionByName(fut)


def accuracy_report_lines(metrics: DataFrame, keys: Sequence[str] = SERIES) -> DataFrame:
    """Markdown table (line_no, text): one row per series with errors, holdout size and period."""
    from cropcast.operators.anomalies import number_lines
    from cropcast.functions.formatting import grouped_number

    spark = metrics.sparkSession
    label = F.concat_ws(" / ", *[F.col(k) for k in keys])
    header = spark.createDataFrame(
        [(0, 0, "# Forecast accuracy"), (0, 1, ""),
         (0, 2, "| Series | MAE | RMSE | MAPE | Test days | Test period |"),
         (0, 3, "|---|---:|---:|---:|---:|---|")],
        "section int, pos int, text string",
    )
    w = Window.orderBy(*keys)
    body = metrics.select(
        F.lit(1).alias("section"), F.row_number().over(w).alias("pos"),
        F.concat(
            F.lit("| "), label, F.lit(" | "), grouped_number(F.col("mae"), 2), F.lit(" | "),
            grouped_number(F.col("rmse"), 2), F.lit(" | "), grouped_number(F.col("mape"), 2), F.lit("% | "),
            F.col("test_days").cast("string"), F.lit(" | "), F.date_format("test_start", "yyyy-MM-dd"),
            F.lit(" to "), F.date_format("test_end", "yyyy-MM-dd"), F.lit(" |"),
        ).alias("text"),
    )
    return number_lines([header, body])


def future_dates(series: DataFrame, keys: Sequence[str] = SERIES, horizon: int = FORECAST_HORIZON) -> DataFrame:
    """The ``horizon`` days after each series' own last date."""
    last = series.groupBy(*keys).agg(F.max("ds").alias("_last"))
    return last.select(
        *keys, F.explode(F.sequence(F.date_add("_last", 1), F.date_add("_last", horizon))).alias("ds")
    )
