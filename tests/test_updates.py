"""The fact kept current day by day against a full rebuild for every landing day."""

from __future__ import annotations

import datetime as dt
import random
import statistics
import tempfile

import pytest
from oracle import assert_frames_close
from pyspark.sql import functions as F

from cropcast.operators.cleaning import standardize_raw_quotes
from cropcast.operators.features import enrich_quotes
from cropcast.operators.increments import Moments, touched_months
from cropcast.plans.tables import fact, staged_lines, work_dir
from cropcast.plans.updates import FactStore, add_landed_lines, daily_fact_updates
from cropcast.sources.sinks import read_published_fact

LINE = ("state", "district", "market", "commodity", "variety", "grade", "arrival_date", "min_price", "max_price", "modal_price")


def rebuilt_report(lines):
    """The report rows by cleaning everything again for every landing day."""
    days = [row[0] for row in lines.select(F.to_date("landed_at")).distinct().orderBy(F.to_date("landed_at")).collect()]
    known, rows = {}, []
    for day in days:
        landed = lines.where(F.to_date("landed_at") == day)
        q = enrich_quotes(standardize_raw_quotes(lines.where(F.to_date("landed_at") <= day)))
        current = {tuple(row[:10]): (row.anomaly_flag, row.price_volatility_flag) for row in q.collect()}
        changes = [(before, current[key]) for key, before in known.items()]
        rows.append((
            day, landed.select("source_file").distinct().count(), landed.count(), len(current) - len(known), len(current),
            *(sum(flags[k] for flags in current.values()) for k in (0, 1)),
            *(sum((old[k], new[k]) == change for old, new in changes) for k in (0, 1) for change in ((0, 1), (1, 0))),
        ))
        known = current
    return rows


def test_every_landing_day_equals_a_rebuild(spark, sf_small):
    report = daily_fact_updates(spark, sf_small)
    expected = rebuilt_report(staged_lines(spark, sf_small))
    assert [tuple(row) for row in report.orderBy("landing_day").collect()] == expected
    assert daily_fact_updates(spark, sf_small).count() == len(expected)
    published = read_published_fact(spark, work_dir(spark, "daily-fact", sf_small))
    assert_frames_close(published, fact(spark, sf_small))


@pytest.fixture
def landed(spark):
    """Staged lines from made-up (landing day, market, arrival date, price) rows."""

    def lines(rows):
        schema = "source_file string, landed_at timestamp, " + ", ".join(f"{name} string" for name in LINE)
        full = [
            (f"{day}.csv", dt.datetime.fromisoformat(f"{day} 23:59:59"), "Goa", "North", market, "Onion", "V", "G", date, "1", "9999", price)
            for day, market, date, price in rows
        ]
        return spark.createDataFrame(full, schema)

    return lines


def test_a_late_quote_rewrites_only_its_months(spark, landed):
    rows = [("2024-06-01", "M1", f"2024-{month:02d}-15", "100") for month in range(1, 6)]
    store = FactStore(spark, tempfile.mkdtemp(prefix="run-late-", dir="/tmp"))
    add_landed_lines(store, landed(rows))
    before = dict(store.state["months"])
    # The late quote makes that of 15 February stray from the mean of its window by more than 30%.
    late = [("2024-06-02", "M1", "2024-02-01", "900"), ("2024-06-02", "M1", "2024-02-01", "junk"), ("2024-06-02", "M1", "2024-01-15", "100")]
    add_landed_lines(store, landed(rows + late))
    after = store.state["months"]
    assert {name for name in before if before[name] != after[name]} == {"Onion_2024-01", "Onion_2024-02", "Onion_2024-03"}
    last = store.state["days"][-1]
    assert (last["lines"], last["new_quotes"], last["fact_rows"], last["volatility_raised"]) == (3, 1, 6, 1)
    assert_frames_close(store.fact(), enrich_quotes(standardize_raw_quotes(landed(rows + late))))


def test_several_landing_days_take_one_update(spark, landed):
    chance = random.Random(3)
    rows = [
        (f"2024-06-0{chance.randint(1, 5)}", chance.choice(["M1", "M2"]), f"2024-0{chance.randint(1, 2)}-{chance.randint(1, 28):02d}",
         str(chance.choice([100, 110, 120, 170, 900])))
        for _ in range(90)
    ]
    store = FactStore(spark, tempfile.mkdtemp(prefix="run-days-", dir="/tmp"))
    add_landed_lines(store, landed(rows))
    report = [tuple(row) for row in store.report().orderBy("landing_day").collect()]
    assert store.state["updates"] == 1 and report == rebuilt_report(landed(rows))
    assert all(sum(column) for column in list(zip(*report))[-2:])  # flags were raised and cleared


def test_days_without_good_lines_and_an_empty_table(spark, landed):
    rows = [("2024-06-01", "M1", "junk", "100"), ("2024-06-02", "M1", "2024-01-15", "5"), ("2024-06-03", "M1", "2024-01-15", "5")]
    store = FactStore(spark, tempfile.mkdtemp(prefix="run-empty-", dir="/tmp"))
    add_landed_lines(store, landed(rows).limit(0))
    assert store.report().count() == 0
    add_landed_lines(store, landed(rows))
    assert [(day["new_quotes"], day["fact_rows"]) for day in store.state["days"]] == [(0, 0), (1, 1), (0, 1)]


def test_moments_merge_to_those_of_all_prices():
    chance = random.Random(1)
    prices = [chance.uniform(1, 1e5) for _ in range(500)]
    merged = Moments()
    for start in range(0, 500, 70):
        part = prices[start : start + 70]
        merged = merged.merged(Moments(len(part), statistics.fmean(part), statistics.pvariance(part) * len(part)))
    assert merged.count == 500 and merged.mean == pytest.approx(statistics.fmean(prices))
    assert merged.deviation == pytest.approx(statistics.stdev(prices))
    assert Moments().merged(Moments()).deviation is None


def test_months_that_a_quote_touches():
    assert touched_months(["2024-01"]) == ({"2024-01", "2024-02"}, {"2023-12", "2024-01", "2024-02"})
    assert touched_months(["2023-12"])[0] == {"2023-12", "2024-01"}
