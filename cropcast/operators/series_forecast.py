"""Forecasts of very many short price series, fitted together in vectorised batches.

Each series is one row that holds its days. A task fits a batch of series at
once by stacked least squares, so the cost of a series is that of some small
matrix products. The model is

    price(day) = trend(day) * week(day) * year(day)

fitted to the logarithm of the price: a piecewise linear trend that stays level
after the last known day, and Fourier terms for the week and, if the history
spans 365 days, for the year. Large residuals count less.

The 80% band is calibrated on held-out days instead of the fit: it is as wide,
in relative terms, as four fifths of the series' own earlier forecast errors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcast.config import FORECAST_HORIZON, INTERVAL_WIDTH, SERIES_KEYS
from cropcast.operators.timeseries import MAX_TEST, MIN_TEST, TEST_SHARE, daily_median_series, forecast_errors

MIN_DAYS = 120
YEAR = 365
#: Where the trend may bend, as shares of the history.
BENDS = np.arange(1, 9) / 9
WEEK_TERMS, YEAR_TERMS = 3, 3
#: Ridge penalties of the level, the trend's slope and bends, and the seasons.
LEVEL, SLOPE, SEASON = 1e-6, 10.0, 10.0
#: Residuals beyond this many median residuals count less; fits repeated to find them.
OUTLYING, REFITS = 3.0, 3
#: The median residual that constant prices count as having.
LEAST_RESIDUAL = 1e-3
SERIES_A_FIT = 128

PREDICTED = ("series", "held_out", "day", "actual", "price", "lower", "upper")


def held_out_days(observed: int) -> int:
    """How many of a series' last observed days are held out."""
    return min(MAX_TEST, max(MIN_TEST, round(TEST_SHARE * observed)))


class SeriesFit:
    """The model fitted to several series at once.

    ``days``, ``logs`` and ``known`` have a row for each series: day numbers,
    logarithms of prices, and which places hold a day at all, as shorter
    series are filled up.
    """

    def __init__(self, days: np.ndarray, logs: np.ndarray, known: np.ndarray) -> None:
        self.first = np.where(known, days, np.inf).min(axis=1, keepdims=True)
        self.last = np.where(known, days, -np.inf).max(axis=1, keepdims=True)
        self.least = np.where(known, logs, np.inf).min(axis=1, keepdims=True)
        self.most = np.where(known, logs, -np.inf).max(axis=1, keepdims=True)
        terms = self.terms(days)
        penalty = np.full(terms.shape[2], SEASON)
        penalty[0], penalty[1 : 2 + len(BENDS)] = LEVEL, SLOPE
        weight = known.astype(float)
        for _ in range(REFITS):
            weighted = terms * weight[:, :, None]
            square = weighted.transpose(0, 2, 1) @ terms + np.diag(penalty)
            target = weighted.transpose(0, 2, 1) @ logs[:, :, None]
            self.factors = np.linalg.solve(square, target)
            residual = np.abs(logs - (terms @ self.factors)[:, :, 0])
            usual = np.nanmedian(np.where(known, residual, np.nan), axis=1, keepdims=True)
            limit = OUTLYING * np.maximum(usual, LEAST_RESIDUAL)
            weight = known * limit / np.maximum(residual, limit)

    def terms(self, days: np.ndarray) -> np.ndarray:
        """The model's terms on some days, with a row of days for each series."""
        span = np.maximum(self.last - self.first, 1)
        time = (np.minimum(days, self.last) - self.first) / span
        columns = [np.ones_like(time), time, *(np.maximum(time - bend, 0) for bend in BENDS)]
        for period, count, used in ((7, WEEK_TERMS, True), (YEAR + 0.25, YEAR_TERMS, span >= YEAR)):
            for k in range(1, count + 1):
                angle = 2 * np.pi * k * days / period
                columns += [np.sin(angle) * used, np.cos(angle) * used]
        return np.stack(columns, axis=2)

    def predict(self, days: np.ndarray) -> np.ndarray:
        """Logarithms of the prices on some days, within the range of the known ones; a row of days for each series."""
        return np.clip((self.terms(days) @ self.factors)[:, :, 0], self.least, self.most)


def stacked(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Rows of different lengths as one array, filled up with their last value, and which places are their own."""
    longest = max(map(len, rows))
    known = np.arange(longest) < np.array([len(row) for row in rows])[:, None]
    return np.stack([np.pad(row, (0, longest - len(row)), mode="edge") for row in rows]), known


def held_out_forecast(days: list[np.ndarray], logs: list[np.ndarray], sizes: list[int]) -> list[np.ndarray]:
    """Forecasts of each series' last ``sizes`` days from the days before them."""
    known_days, known = stacked([day[:-size] for day, size in zip(days, sizes)])
    known_logs, _ = stacked([log[:-size] for log, size in zip(logs, sizes)])
    later, _ = stacked([day[-size:] for day, size in zip(days, sizes)])
    predicted = SeriesFit(known_days, known_logs, known).predict(later)
    return [row[:size] for row, size in zip(predicted, sizes)]


def forecast_batch(days: list[np.ndarray], prices: list[np.ndarray], horizon: int) -> dict[str, np.ndarray]:
    """Held-out and future forecasts of several series with their bands, as the columns ``PREDICTED``."""
    logs = [np.log(price) for price in prices]
    tests = [held_out_days(len(day)) for day in days]
    earlier_days = [day[:-size] for day, size in zip(days, tests)]
    earlier_logs = [log[:-size] for log, size in zip(logs, tests)]
    # The band of the held-out days comes from errors on the days before these.
    before = [min(size, len(day) // 3) for day, size in zip(earlier_days, tests)]
    rehearsed = held_out_forecast(earlier_days, earlier_logs, before)
    tested = held_out_forecast(days, logs, tests)
    all_days, known = stacked(days)
    future = np.array([day[-1] for day in days])[:, None] + np.arange(1, horizon + 1)
    coming = SeriesFit(all_days, stacked(logs)[0], known).predict(future)

    rows: dict[str, list[np.ndarray]] = {name: [] for name in PREDICTED}
    for at, size in enumerate(tests):
        early_errors = np.abs(earlier_logs[at][-before[at] :] - rehearsed[at])
        errors = np.concatenate([early_errors, np.abs(logs[at][-size:] - tested[at])])
        widths = [np.quantile(early_errors, INTERVAL_WIDTH), np.quantile(errors, INTERVAL_WIDTH)]
        middle, width = np.concatenate([tested[at], coming[at]]), np.repeat(widths, [size, horizon])
        rows["series"].append(np.full(size + horizon, at))
        rows["held_out"].append(np.arange(size + horizon) < size)
        rows["day"].append(np.concatenate([days[at][-size:], future[at]]))
        rows["actual"].append(np.concatenate([prices[at][-size:], np.full(horizon, np.nan)]))
        rows["price"].append(np.exp(middle))
        rows["lower"].append(np.exp(middle - width))
        rows["upper"].append(np.exp(middle + width))
    return {name: np.concatenate(parts) for name, parts in rows.items()}


def forecast_market_series(
    quotes: DataFrame, keys: Sequence[str] = SERIES_KEYS, horizon: int = FORECAST_HORIZON, min_days: int = MIN_DAYS
) -> DataFrame:
    """Backtest and forecast of every series of ``quotes`` with ``min_days`` observed days or more.

    One row per series and day: its keys, ``part`` ('backtest' for held-out
    days, 'forecast' for the ``horizon`` days after the last one), the day, its
    actual median price (NULL in forecasts), the forecast price and its 80%
    band, all rounded to 2 places. Prices must be above 0. A series is one
    value, of at most a few thousand days.
    """
    observed = daily_median_series(quotes, keys)
    days = F.sort_array(F.collect_list(F.struct("ds", "y"))).alias("days")
    series = observed.groupBy(*keys).agg(days).where(F.size("days") >= min_days)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), SERIES_A_FIT):
                part = batch.slice(start, SERIES_A_FIT)
                packed = part.column("days")
                flat, cuts = packed.flatten(), np.cumsum(packed.value_lengths().to_numpy())[:-1]
                dates, prices = (pc.struct_field(flat, name) for name in ("ds", "y"))
                days = np.split(dates.cast(pa.int32()).to_numpy().astype(float), cuts)
                rows = forecast_batch(days, np.split(prices.to_numpy(), cuts), horizon)
                named = part.select(list(keys)).take(pa.array(rows.pop("series")))
                values = [pa.array(values, from_pandas=True) for values in rows.values()]
                yield pa.RecordBatch.from_arrays([*named.columns, *values], [*keys, *rows])

    schema = T.StructType([series.schema[key] for key in keys])
    for name in PREDICTED[1:]:
        schema = schema.add(name, "boolean" if name == "held_out" else "double")
    money = {"actual_price": "actual", "forecast_modal_price": "price", "forecast_lower_80": "lower", "forecast_upper_80": "upper"}
    return series.mapInArrow(predict, schema).select(
        *keys,
        F.when(F.col("held_out"), "backtest").otherwise("forecast").alias("part"),
        F.date_from_unix_date(F.col("day").cast("int")).alias("forecast_date"),
        *(F.round(column, 2).alias(name) for name, column in money.items()),
    )


def series_errors(forecasts: DataFrame, quotes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """MAE, RMSE and MAPE of each series' held-out days, with the date bounds of its training and test days."""
    tested = forecasts.where("part = 'backtest'").select(
        *keys, F.col("forecast_date").alias("ds"), F.col("actual_price").alias("y"), F.col("forecast_modal_price").alias("yhat")
    )
    bounds = tested.groupBy(*keys).agg(F.min("ds").alias("test_start"), F.max("ds").alias("test_end"))
    days = quotes.select(*keys, "arrival_date").distinct().join(bounds, list(keys))
    earlier = days.where(F.col("arrival_date") < F.col("test_start")).groupBy(*keys, "test_start", "test_end").agg(
        F.min("arrival_date").alias("train_start"), F.max("arrival_date").alias("train_end")
    )
    return forecast_errors(tested, keys).join(earlier, list(keys)).select(
        *keys, "mae", "rmse", "mape", "train_start", "train_end", "test_start", "test_end", "test_days"
    )
