"""Measures from daily totals against the same measures computed from the fact."""

from __future__ import annotations

import itertools
from bisect import bisect_left, bisect_right
from statistics import fmean, pstdev

import pytest
from pyspark.sql import functions as F

from cropcast.operators.slices import SLICERS, daily_totals, merged_totals, slice_measures
from cropcast.plans.measures import slicer_cube
from cropcast.plans.tables import fact


def assert_measures(row, quotes):
    """Exact measures are equal; the two from sketches are within their bounds."""
    prices, n = sorted(q.modal_price for q in quotes), len(quotes)
    assert row.total_market_entries == n
    assert row.avg_modal_price == pytest.approx(fmean(prices))
    assert (row.max_price_recorded, row.min_price_recorded) == (max(q.max_price for q in quotes), min(q.min_price for q in quotes))
    assert row.price_volatility_index == pytest.approx(pstdev(prices) / fmean(prices), abs=1e-6)
    assert (row.anomaly_count, row.volatility_count) == tuple(
        sum(q[flag] for q in quotes) for flag in ("anomaly_flag", "price_volatility_flag")
    )
    assert row.anomaly_rate == pytest.approx(row.anomaly_count / n)
    markets = len({q.market for q in quotes})
    assert abs(row.markets - markets) <= max(1, 0.05 * markets)
    first, last = bisect_left(prices, row.median_modal_price) + 1, bisect_right(prices, row.median_modal_price)
    assert first <= last and first - 0.01 * n - 1 <= n / 2 <= last + 0.01 * n + 1


def test_every_slice_equals_the_selected_quotes(spark, sf_medium):
    selected = {}
    for quote in fact(spark, sf_medium).collect():
        values = [quote[name] for name in SLICERS]
        for chosen in itertools.product((True, False), repeat=len(SLICERS)):
            key = tuple(value if use else None for value, use in zip(values, chosen))
            selected.setdefault(key, []).append(quote)
    rows = {tuple(row[name] for name in SLICERS): row for row in slicer_cube(spark, sf_medium).collect()}
    assert rows.keys() == selected.keys()
    for key, row in rows.items():
        assert_measures(row, selected[key])


def test_any_date_range_from_the_totals(spark, sf_medium):
    days = F.col("arrival_date").between("2024-02-10", "2024-05-03")
    q = fact(spark, sf_medium)
    found = slice_measures(daily_totals(q).where(days).agg(*merged_totals())).collect()
    assert len(found) == 1
    assert_measures(found[0], q.where(days).collect())
    assert slice_measures(daily_totals(q).limit(0).agg(*merged_totals())).count() == 0
