"""Arrivals returns: date orders, misspelt markets, and prices beside tonnes."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from oracle import assert_same_rows, duck_connection

from cropcast.operators import arrivals as AR
from cropcast.plans import arrivals as jobs

JOBS = {
    jobs.file_date_order: jobs.FILE_DATE_ORDER_SQL,
    jobs.match_return_markets: jobs.MATCH_RETURN_MARKETS_SQL,
    jobs.arrival_weighted_prices: jobs.ARRIVAL_WEIGHTED_PRICES_SQL,
    jobs.anomalies_with_arrivals: jobs.ANOMALIES_WITH_ARRIVALS_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_a_job_equals_its_statement(spark, folder, request, job):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), JOBS[job])


def test_date_order_of_a_file(spark):
    """Made-up dates: clear ones of both orders, ambiguous ones, the same in either order, and others."""
    dates = {
        "day": ["31/12/2024", " 13/1/2024\t", "12/25/2024", "01/02/2024", "1/2/2024", "05/05/2024", "2024-01-31", "99/99/2024", None],
        "month": ["12/25/2024", "03/04/2024"],
        "tie": ["31/12/2024", "12/31/2024", "03/04/2024"],
    }
    rows = spark.createDataFrame([(name, date) for name in dates for date in dates[name]], "file string, arrival_date string")
    found = {row.file_name: tuple(row)[1:] for row in AR.date_orders(rows, "file").collect()}
    assert found == {"day": (9, 2, 1, 2, "day_first", 2), "month": (2, 0, 1, 1, "month_first", 0), "tie": (3, 1, 1, 1, "unknown", 0)}


def test_candidates_equal_a_comparison_of_all_names(spark):
    """Made-up labels of one to nine letters, among them each other's near variants."""

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        return row[-1]

    chance = random.Random(4)
    labels = ["".join(chance.choices("abcé", k=chance.randrange(1, 10))) for _ in range(400)]
    known, asked = sorted(set(labels[:250])), sorted(set(labels[250:]) - set(labels[:250]))
    markets = spark.createDataFrame([("Goa", label.upper(), at) for at, label in enumerate(known)], "state string, market string, quotes long")
    names = spark.createDataFrame([("Goa", label) for label in asked] + [("Kerala", known[0])], "state string, market string")
    expected = set()
    for label in asked:
        distances = {other: distance(label, other) for other in known}
        least = min(distances.values())
        expected |= {(label, other.upper(), least) for other, far in distances.items() if far == least <= 2}
    found = AR.match_markets(names, markets).collect()
    assert len(found) == len(expected) and {(row.market, row.candidate_market, row.distance) for row in found} == expected


def test_settled_lines_and_usual_tonnes(spark):
    """Made-up returns: the line received last counts, and days without returns aren't zeros."""
    lines = [
        (1, "f", "goa", "M1", "onion", "13/01/2024", 5.0), (2, "f", "Goa", " m1", "Onion", "13/01/2024", 7.0),
        (3, "f", "Goa", "M1", "Onion", "03/01/2024", 1.0), (4, "f", "Goa", "M1", "Onion", "01/15/2024", 30.0),
        (5, "f", "Goa", "M1", "Maize", "14/01/2024", 1.0), (6, "f", None, "M1", "Onion", "14/01/2024", 1.0),
        (7, "f", "Goa", "M1", "Onion", "NA", 1.0), (8, "f", "Goa", "M1", "Onion", "14/01/2024", float("nan")),
        (9, "f", "Goa", "M1", "Onion", "14/01/2024", -1.0), (10, "f", "Goa", "M1", "Onion", "16/01/2024", None),
    ]
    schema = "return_id long, return_file string, state string, market string, commodity string, arrival_date string, arrivals_tonnes double"
    returns = spark.createDataFrame(lines, schema)
    quote = ("Onion", "Goa", "M1", dt.date(2024, 1, 15), 100.0)
    quotes = spark.createDataFrame([quote, quote, ("Onion", "Goa", "M1", dt.date(2024, 1, 14), 50.0)],
                                   "commodity string, state string, market string, arrival_date date, modal_price double")
    settled = AR.settled_returns(returns, AR.match_return_markets(returns, quotes), AR.date_orders(returns, "return_file"))
    reasons = [row.set_aside for row in settled.orderBy("return_id").collect()]
    assert reasons == [None] * 4 + ["other or no commodity", "no state or market", "no date", *["no tonnes"] * 3]
    counted = AR.counted_arrivals(settled)
    found = [tuple(row)[3:] for row in AR.with_arrivals(quotes, counted).orderBy("arrival_date").collect()]
    assert found == [(dt.date(2024, 1, 14), 50.0, None, 4.0, None), *[(dt.date(2024, 1, 15), 100.0, 30.0, 4.0, 7.5)] * 2]
    month = AR.arrival_weighted_prices(quotes, counted).collect()
    assert [tuple(row) for row in month] == [("Onion", "Goa", dt.date(2024, 1, 1), 2, 75.0, 30.0, 100.0, 8.0)]
