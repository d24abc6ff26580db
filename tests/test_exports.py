"""The result files of the daily run, and the figures that the text reports give."""

from __future__ import annotations

import csv
import datetime as dt
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from cropcast.operators import anomalies, insights
from cropcast.operators.features import enrich_quotes
from cropcast.operators.quality import QualityError
from cropcast.plans import exports, forecasts, reports
from cropcast.plans import anomalies as anomaly_jobs
from cropcast.plans.tables import fact
from cropcast.sources.sinks import current_run


@pytest.fixture(scope="module")
def exported(spark, sf_medium):
    out = tempfile.mkdtemp(prefix="run-export-", dir="/tmp")
    folder, manifest = exports.run_export(fact(spark, sf_medium), out)
    assert current_run(spark, out) == folder
    return folder, {row.file_name: row.records for row in manifest.collect()}


def read_rows(path):
    """Header and rows of a CSV file, or of the ordered part files of a folder."""
    files = sorted(os.path.join(path, name) for name in os.listdir(path) if name.startswith("part-")) if os.path.isdir(path) else [path]
    tables = []
    for name in files:
        with open(name, encoding="utf-8", newline="") as part:
            tables.append(list(csv.reader(part)))
    assert len({tuple(table[0]) for table in tables}) == 1
    return tables[0][0], [row for table in tables for row in table[1:]]


def as_text(value):
    return "" if value is None else value.isoformat() if isinstance(value, dt.date) else value


REPORTS = {
    "01_state_commodity_avg_prices.csv": reports.state_commodity_prices,
    "02_top_10_expensive_markets.csv": reports.top_markets,
    "03_bottom_10_cheapest_markets.csv": reports.bottom_markets,
    "04_monthly_price_aggregation.csv": reports.monthly_prices,
    "05_season_price_comparison.csv": reports.season_prices,
    "06_anomaly_flagged_records.csv": reports.flagged_records,
    "07_state_price_rankings.csv": reports.state_price_rankings,
    "08_year_over_year_price_change.csv": reports.yearly_price_change,
    "anomaly_report.csv": anomaly_jobs.anomaly_report,
}
#: How rows are presented: (column, descending), descending by size for scores.
ORDERS = {
    "01_state_commodity_avg_prices.csv": lambda r: (r["commodity"], -float(r["avg_modal_price"]), r["state"]),
    "02_top_10_expensive_markets.csv": lambda r: -float(r["avg_modal_price"]),
    "03_bottom_10_cheapest_markets.csv": lambda r: float(r["avg_modal_price"]),
    "04_monthly_price_aggregation.csv": lambda r: (r["commodity"], int(r["year"]), int(r["month_number"])),
    "05_season_price_comparison.csv": lambda r: (r["commodity"], -float(r["avg_modal_price"])),
    "06_anomaly_flagged_records.csv": lambda r: (-abs(float(r["price_z_score"])), -int(r["arrival_date"].replace("-", ""))),
    "07_state_price_rankings.csv": lambda r: (r["commodity"], int(r["state_price_rank"])),
    "08_year_over_year_price_change.csv": lambda r: (r["commodity"], int(r["year"])),
    "anomaly_report.csv": lambda r: (-abs(float(r["price_z_score"])), -int(r["arrival_date"].replace("-", ""))),
}


@pytest.mark.parametrize("name", REPORTS)
def test_a_report_file_holds_its_query_in_order(spark, sf_medium, exported, name):
    folder, records = exported
    header, rows = read_rows(f"{folder}/{name}")
    query = REPORTS[name](spark, sf_medium)
    assert header == query.columns and records[name] == len(rows)

    def comparable(row):
        return tuple(round(float(v), 6) if re.fullmatch(r"-?\d+(\.\d*)?(E-?\d+)?", str(v)) else v for v in map(as_text, row))

    assert sorted(map(comparable, rows), key=str) == sorted(map(comparable, query.collect()), key=str)
    places = [ORDERS[name](dict(zip(header, row))) for row in rows]
    assert places == sorted(places)


def test_forecast_and_text_files(spark, sf_medium, exported):
    folder, records = exported
    assert len(records) == 14 and set(records) <= set(os.listdir(folder))
    last = fact(spark, sf_medium).groupBy("commodity").agg(F.max("arrival_date")).collect()
    for crop, day in last:
        if crop in exports.FORECAST_CROPS:
            header, rows = read_rows(f"{folder}/{crop.lower()}_forecast.csv")
            days = [row[header.index("forecast_date")] for row in rows]
            assert days == [(day + dt.timedelta(days=ahead)).isoformat() for ahead in range(1, 91)]
    texts = {"anomaly_summary.md": anomaly_jobs.anomaly_summary_lines, "forecast_accuracy.md": forecasts.forecast_accuracy_report}
    for name, job in texts.items():
        with open(f"{folder}/{name}", encoding="utf-8") as lines:
            assert lines.read().splitlines() == [row.text for row in job(spark, sf_medium).orderBy("line_no").collect()]
        assert records[name] is None


def test_nothing_is_written_from_a_faulty_fact(spark, sf_medium):
    out = tempfile.mkdtemp(prefix="run-export-", dir="/tmp")
    with pytest.raises(QualityError):
        exports.run_export(fact(spark, sf_medium).withColumn("month_number", F.lit(13)), out)
    assert os.listdir(out) == []


@pytest.fixture(scope="module")
def made_up_fact(spark):
    """40 onion quotes a month at 100 and at 150, and one at 5,000; the quotes are made up for these tests."""
    rows = [("Goa", "North", "M1", month, day, 100.0 if month == 1 else 150.0) for month in (1, 2) for day in range(1, 21) for _ in range(2)]
    rows = [(*row[:3], "Onion", f"V{at}", "FAQ", dt.date(2024, row[3], row[4]), 90.0, 200.0, row[5]) for at, row in enumerate(rows)]
    rows.append(("Kerala", "South", "M2", "Onion", "V", "FAQ", dt.date(2024, 2, 3), 90.0, 5000.0, 5000.0))
    schema = "state string, district string, market string, commodity string, variety string, grade string, arrival_date date"
    return enrich_quotes(spark.createDataFrame(rows, f"{schema}, min_price double, max_price double, modal_price double"))


def test_figures_in_the_anomaly_summary(made_up_fact):
    text = "\n".join(row.text for row in anomalies.anomaly_summary_lines(made_up_fact).orderBy("line_no").collect())
    for line in ("- Quotes analysed: 81", "- Anomalies: 1 (1.23%)", "- High price spikes: 1", "- Low price drops: 0",
                 "| Onion | 1 | 81 | 1.23% |", "| Kerala | 1 | 1 | 100.00% |", "| February | 1 | 41 | 2.44% |"):
        assert line in text.splitlines()
    assert "Onion at M2, Kerala on 2024-02-03, modal price 5,000.00" in text


def test_a_summary_without_anomalies_is_one_sentence(made_up_fact):
    calm = made_up_fact.where("state = 'Goa'").withColumn("anomaly_flag", F.lit(0))
    lines = [row.text for row in anomalies.anomaly_summary_lines(calm).orderBy("line_no").collect()]
    assert lines == ["# Anomaly summary", "", "No quotes exceed the anomaly threshold among 80 quotes."]


def test_figures_in_the_insight_digest(made_up_fact):
    lines = [row.text for row in insights.insight_digest(made_up_fact).orderBy("line_no").collect()]
    assert lines[1] == "Coverage: 2024-01-01 to 2024-02-20, 81 cleaned quotes."
    assert "Onion in Goa rose 50.0% in February 2024" in lines[2]
    assert lines[2].count("150") == 1 and lines[2].count("100") == 1
    assert "Cheapest Onion: Goa" in lines[4] and "125" in lines[4] and "(80 quotes)" in lines[4]
    assert "M1, Goa" in lines[5] and "over 80 quotes" in lines[5]
    assert lines[7].startswith("6. 1 quotes (1.23%)") and "1 spikes and 0 drops. Most affected: Onion and Kerala." in lines[7]
    assert [line[:2] for line in lines[2:]] == [f"{number}." for number in range(1, 7)]
