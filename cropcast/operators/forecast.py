"""Per-series trend-plus-seasonality forecasts, fitted in parallel with ``applyInPandas``.

The model follows the decomposable form of Taylor and Letham, "Forecasting
at Scale" (The American Statistician 72(1), 2018):

    y(t) = trend(t) * (1 + weekly(t) + yearly(t))

* trend: piecewise linear with 25 potential changepoints in the first 80%
  of the history; slope changes get a Laplace prior of scale 0.08, fitted as
  an iteratively reweighted ridge (an L1 penalty);
* seasonality: Fourier terms of order 3 (weekly) and order 10 (yearly, only
  when the history spans at least 365 days), multiplicative;
* 80% interval: 10th and 90th percentiles of seeded draws of future slope
  changes (at the historical rate and size) plus residual noise.

Fitting alternates between the trend (given the seasonal factor) and the
seasonality (given the trend). Spark groups the daily rows by series, so
one task fits one series; a series is at most a few thousand days.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.config import CHANGEPOINT_PRIOR_SCALE, FORECAST_HORIZON, FORECAST_SEED, INTERVAL_WIDTH

N_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
WEEKLY_ORDER, YEARLY_ORDER = 3, 10
SEASONALITY_PRIOR_SCALE = 10.0
N_DRAWS = 300
N_ROUNDS = 8


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    k = np.arange(1, order + 1)
    ang = 2.0 * np.pi * np.outer(days, k) / period
    return np.hstack([np.sin(ang), np.cos(ang)])


class TrendSeasonModel:
    """A fitted model for one series; ``predict`` works on any day numbers."""

    def __init__(self, prior_scale: float = CHANGEPOINT_PRIOR_SCALE, interval_width: float = INTERVAL_WIDTH,
                 seed: int = FORECAST_SEED):
        self.prior_scale = prior_scale
        self.interval_width = interval_width
        self.seed = seed

    def _seasonal_design(self, days: np.ndarray) -> np.ndarray:
        parts = [_fourier(days, 7.0, WEEKLY_ORDER)]
        if self.yearly:
            parts.append(_fourier(days, 365.25, YEARLY_ORDER))
        return np.hstack(parts)

    def _trend_design(self, t: np.ndarray) -> np.ndarray:
        hinge = np.maximum(t[:, None] - self.changepoints[None, :], 0.0)
        return np.column_stack([np.ones_like(t), t, hinge])

    def fit(self, days: np.ndarray, y: np.ndarray) -> "TrendSeasonModel":
        days = np.asarray(days, dtype=float)
        y = np.asarray(y, dtype=float)
        self.day0 = days.min()
        self.span = max(days.max() - self.day0, 1.0)
        self.scale = max(np.abs(y).max(), 1e-9)
        self.yearly = self.span >= 365
        t = (days - self.day0) / self.span
        ys = y / self.scale
        n_cp = min(N_CHANGEPOINTS, max(len(t) - 2, 0))
        self.changepoints = np.linspace(0, CHANGEPOINT_RANGE, n_cp + 1)[1:] if n_cp else np.zeros(0)
        xt = self._trend_design(t)
        xs = self._seasonal_design(days)
        season = np.zeros_like(ys)
        beta = np.zeros(xt.shape[1])
        for _ in range(N_ROUNDS):
            # Trend given the seasonal factor: weighted least squares with an L1 prior on slope changes.
            factor = 1.0 + season
            target = ys / np.where(np.abs(factor) < 1e-6, 1e-6, factor)
            w = np.full(xt.shape[1], 1e-6)
            for _ in range(5):
                scale = np.maximum(np.abs(beta[2:]), 1e-4)
                w[2:] = 1.0 / (self.prior_scale * scale)
                a = xt.T @ xt + np.diag(w * 1e-2)
                beta = np.linalg.solve(a, xt.T @ target)
            trend = xt @ beta
            # Seasonality given the trend: ridge regression of the relative residual.
            rel = ys / np.where(np.abs(trend) < 1e-6, 1e-6, trend) - 1.0
            a = xs.T @ xs + np.eye(xs.shape[1]) / SEASONALITY_PRIOR_SCALE**2
            self.gamma = np.linalg.solve(a, xs.T @ rel)
            season = xs @ self.gamma
        self.beta = beta
        fitted = (xt @ beta) * (1.0 + season)
        self.sigma = float(np.std(ys - fitted)) if len(ys) > 1 else 0.0
        deltas = beta[2:]
        self.delta_scale = float(np.mean(np.abs(deltas))) if deltas.size else 0.0
        self.cp_rate = len(self.changepoints) / CHANGEPOINT_RANGE if len(self.changepoints) else 0.0
        return self

    def predict(self, days: np.ndarray) -> pd.DataFrame:
        days = np.asarray(days, dtype=float)
        t = (days - self.day0) / self.span
        trend = self._trend_design(t) @ self.beta
        season = self._seasonal_design(days) @ self.gamma
        yhat = trend * (1.0 + season)
        rng = np.random.default_rng(self.seed)
        sims = np.empty((N_DRAWS, len(days)))
        future = np.maximum(t - 1.0, 0.0)
        for i in range(N_DRAWS):
            extra = np.zeros_like(t)
            if self.cp_rate and self.delta_scale and future.max() > 0:
                n_new = rng.poisson(self.cp_rate * future.max())
                if n_new:
                    at = 1.0 + rng.uniform(0, future.max(), n_new)
                    size = rng.laplace(0.0, self.delta_scale, n_new)
                    extra = (np.maximum(t[:, None] - at[None, :], 0.0) * size[None, :]).sum(axis=1)
            sims[i] = (trend + extra) * (1.0 + season) + rng.normal(0.0, self.sigma, len(days))
        lo_q = (1.0 - self.interval_width) / 2.0
        lower = np.quantile(sims, lo_q, axis=0)
        upper = np.quantile(sims, 1.0 - lo_q, axis=0)
        return pd.DataFrame({
            "yhat": yhat * self.scale,
            "yhat_lower": np.minimum(lower, yhat) * self.scale,
            "yhat_upper": np.maximum(upper, yhat) * self.scale,
        })


_EPOCH = np.datetime64("1970-01-01")


def _day_numbers(ds: pd.Series) -> np.ndarray:
    return ((pd.to_datetime(ds).values.astype("datetime64[D]") - _EPOCH).astype(np.int64)).astype(float)


def _predict_group(keys: Sequence[str]):
    def run(history: pd.DataFrame, targets: pd.DataFrame) -> pd.DataFrame:
        if targets.empty:
            return pd.DataFrame(columns=[*keys, "ds", "yhat", "yhat_lower", "yhat_upper"])
        key_vals = targets.iloc[0][list(keys)].to_dict()
        out = targets[["ds"]].sort_values("ds").reset_index(drop=True)
        hist = history.dropna(subset=["y"]).sort_values("ds")
        if len(hist) < 2:
            pred = pd.DataFrame({"yhat": np.nan, "yhat_lower": np.nan, "yhat_upper": np.nan}, index=out.index)
        else:
            model = TrendSeasonModel().fit(_day_numbers(hist["ds"]), hist["y"].to_numpy())
            pred = model.predict(_day_numbers(out["ds"]))
        for k, v in key_vals.items():
            out[k] = v
        return pd.concat([out, pred], axis=1)[[*keys, "ds", "yhat", "yhat_lower", "yhat_upper"]]

    return run


def fit_predict(history: DataFrame, targets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit one model per series on ``history`` (keys, ds, y) and predict the days in ``targets`` (keys, ds).

    The two inputs are co-grouped by series, so each task receives one
    series' history and target days.
    """
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in targets.schema if f.name in keys])
    schema += ", ds date, yhat double, yhat_lower double, yhat_upper double"
    # Both sides usually derive from the same series; re-aliased columns keep their keys apart.
    hist = history.select(*[F.col(c).alias(c) for c in (*keys, "ds", "y")])
    tgt = targets.select(*[F.col(c).alias(c) for c in (*keys, "ds")])
    return hist.groupBy(*keys).cogroup(tgt.groupBy(*keys)).applyInPandas(_predict_group(list(keys)), schema)


def backtest(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per eligible series: fit on the gap-filled training part, score the held-out days.

    Columns: keys, mae, rmse, mape, train_start, train_end, test_start, test_end, test_days.
    """
    from cropcast.operators.timeseries import fill_calendar_gaps, forecast_errors, holdout_split

    split = holdout_split(series, keys)
    train = split.where(F.col("split") == "train").select(*keys, "ds", "y")
    test = split.where(F.col("split") == "test").select(*keys, "ds", "y")
    filled = fill_calendar_gaps(train, keys)
    pred = fit_predict(filled, test, keys)
    scored = test.join(pred, [*keys, "ds"], "inner")
    errors = forecast_errors(scored, keys)
    bounds = split.groupBy(*keys).agg(
        F.min(F.when(F.col("split") == "train", F.col("ds"))).alias("train_start"),
        F.max(F.when(F.col("split") == "train", F.col("ds"))).alias("train_end"),
        F.min(F.when(F.col("split") == "test", F.col("ds"))).alias("test_start"),
        F.max(F.when(F.col("split") == "test", F.col("ds"))).alias("test_end"),
    )
    return errors.join(bounds, list(keys)).select(
        *keys, "mae", "rmse", "mape", "train_start", "train_end", "test_start", "test_end", "test_days"
    )


def forecast_future(series: DataFrame, keys: Sequence[str], horizon: int = FORECAST_HORIZON) -> DataFrame:
    """Refit each series on all its gap-filled history and forecast ``horizon`` days past its last date.

    Point forecast and band are clipped at 0 and rounded to 2 places.
    """
    from cropcast.operators.timeseries import fill_calendar_gaps, future_dates

    filled = fill_calendar_gaps(series.select(*keys, "ds", "y"), keys)
    pred = fit_predict(filled, future_dates(series, keys, horizon), keys)
    def clip(c):
        return F.round(F.greatest(F.col(c), F.lit(0.0)), 2)

    return pred.select(
        *keys,
        F.col("ds").alias("forecast_date"),
        clip("yhat").alias("forecast_modal_price"),
        clip("yhat_lower").alias("forecast_lower_80"),
        clip("yhat_upper").alias("forecast_upper_80"),
    )
