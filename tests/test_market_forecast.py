"""Forecasts of single market series: accuracy, coverage of the band, and independence of the series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from cropcast.operators.series_forecast import SeriesFit, forecast_batch, forecast_market_series
from cropcast.operators.timeseries import daily_median_series, holdout_split
from cropcast.plans.tables import fact


def made_up_series(count, seed, sizes=(120, 900)):
    """Prices with a drifting level, a weekly and a yearly season, and autocorrelated noise."""
    rng = np.random.default_rng(seed)
    days, prices = [], []
    for _ in range(count):
        day = np.sort(rng.choice(np.arange(1000.0), rng.integers(*sizes), replace=False))
        noise = np.zeros(len(day))
        for at in range(1, len(day)):
            noise[at] = 0.7 * noise[at - 1] + rng.normal(0, 0.05)
        season = 0.1 * np.sin(2 * np.pi * day / 7) + 0.2 * np.cos(2 * np.pi * day / 365.25 + rng.uniform(0, 6))
        days.append(day + 19_000)
        prices.append(1500 * np.exp(season + noise + rng.normal(0, 0.0003) * day))
    return days, prices


def test_the_band_covers_about_four_fifths_of_the_held_out_days():
    rows = forecast_batch(*made_up_series(300, 1), 90)
    inside = (rows["actual"] >= rows["lower"]) & (rows["actual"] <= rows["upper"])
    assert 0.74 < inside[rows["held_out"]].mean() < 0.88


def test_a_regular_series_is_recovered():
    day = np.arange(900.0)
    logs = 7 + 0.2 * np.sin(2 * np.pi * day / 365.25) + 0.1 * np.cos(2 * np.pi * day / 7)
    fit = SeriesFit(day[None, :800], logs[None, :800], np.ones((1, 800), bool))
    assert np.abs(fit.predict(day[None, 800:]) - logs[800:]).max() < 0.05


def test_series_do_not_influence_each_other():
    days, prices = made_up_series(40, 2)
    together = forecast_batch(days, prices, 90)
    for at in (0, 17, 39):
        alone = forecast_batch(days[at : at + 1], prices[at : at + 1], 90)
        own = together["series"] == at
        for name in ("day", "price", "lower", "upper"):
            np.testing.assert_allclose(together[name][own], alone[name], rtol=1e-9)


def test_series_below_the_least_history_and_constant_ones(spark):
    start = dt.date(2024, 1, 1)
    rows = [("Onion", "Goa", "North", f"M{size}", start + dt.timedelta(days=at), 50.0) for size in (119, 120) for at in range(size)]
    quotes = spark.createDataFrame(rows, "commodity string, state string, district string, market string, arrival_date date, modal_price double")
    found = forecast_market_series(quotes).collect()
    assert {row.market for row in found} == {"M120"} and len(found) == 30 + 90
    assert {(row.forecast_lower_80, row.forecast_modal_price, row.forecast_upper_80) for row in found} == {(50.0, 50.0, 50.0)}
    assert forecast_market_series(quotes.limit(0)).count() == 0
