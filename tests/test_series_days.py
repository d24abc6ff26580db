"""Reports on market series: their results, and plans without a shuffle on the series."""

from __future__ import annotations

import datetime as dt
from itertools import groupby

import pytest
from oracle import assert_same_rows, duck_connection

from cropcast.operators import series_days as S
from cropcast.plans.series import REPORTING_GAPS_SQL, price_climbs, reporting_gaps, series_table

FIRST = dt.date(2024, 2, 27)


def series(spark, market, prices):
    """Days of one made-up series from ``FIRST`` on; days with a price of None are not reported."""
    rows = [
        ("Onion", "Goa", "North", market, FIRST + dt.timedelta(day), 1, float(price))
        for day, price in enumerate(prices) if price is not None
    ]
    schema = "commodity string, state string, district string, market string, arrival_date date, quotes long, price double"
    return spark.createDataFrame(rows, schema)


def test_gaps_and_climbs_of_small_series(spark):
    days = series(spark, "a", [5, 6, None, None, 7, 7, 8, None, None, 9, 10, 3])
    days = days.union(series(spark, "b", [4])).union(series(spark, "c", [3, 4, 2, 3]))
    gaps = {row.market: row[4:] for row in S.reporting_gaps(days).collect()}
    assert gaps == {
        "a": (FIRST, FIRST + dt.timedelta(11), 8, 2, FIRST + dt.timedelta(1), 0),
        "b": (FIRST, FIRST, 1, 0, None, 11),
        "c": (FIRST, FIRST + dt.timedelta(3), 4, 0, None, 8),
    }
    climbs = {row.market: row[4:] for row in S.price_climbs(days).collect()}
    assert climbs == {
        "a": (3, FIRST + dt.timedelta(5), FIRST + dt.timedelta(10), 7.0, 10.0, pytest.approx(300 / 7)),
        "c": (1, FIRST, FIRST + dt.timedelta(1), 3.0, 4.0, pytest.approx(100 / 3)),
    }
    assert S.reporting_gaps(days.limit(0)).count() == S.price_climbs(days.limit(0)).count() == 0


def test_gaps_equal_sql(spark, sf_medium):
    assert_same_rows(reporting_gaps(spark, sf_medium), duck_connection(sf_medium), REPORTING_GAPS_SQL)


def test_climbs_equal_a_plain_scan(spark, sf_medium):
    expected = {}
    rows = sorted(series_table(spark, sf_medium).collect(), key=lambda row: (row[:4], row.arrival_date))
    for key, days in groupby(rows, key=lambda row: row[:4]):
        best, climb = [], []
        for day in days:
            climb = [*climb, day] if climb and day.price > climb[-1].price else [day]
            best = max(best, climb, key=len)
        if len(best) > 1:
            expected[key] = (len(best) - 1, best[0].arrival_date, best[-1].arrival_date)
    assert {row[:4]: row[4:7] for row in price_climbs(spark, sf_medium).collect()} == expected


@pytest.mark.parametrize("job", [reporting_gaps, price_climbs])
def test_no_shuffle_on_the_series(spark, sf_medium, job):
    plan = job(spark, sf_medium)._jdf.queryExecution().executedPlan().toString()
    assert "Bucketed: true" in plan
    assert "hashpartitioning" not in plan
