"""The united fact of landed files and feed records."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from oracle import assert_same_rows, duck_connection
from cropcast.operators.cleaning import apply_row_rules
from cropcast.operators.quality import QualityError
from cropcast.plans import cleaning, merging

RECORD = ("state", "district", "market", "commodity", "variety", "grade", "arrival_date", "min_price", "max_price", "modal_price")


def line(market, date, price, state="Goa"):
    return (state, "North", market, "onion", "Red", None, date, "10", "90", price)


@pytest.fixture
def merged(spark):
    """Merges made-up file lines and feed records; returns the run's folder and its fact by market and price."""

    def run(lines, records):
        schema = ", ".join(f"{name} string" for name in ("source_file", *RECORD))
        table = spark.createDataFrame([("a.csv", *row) for row in lines], schema)
        fed = spark.createDataFrame(records, ", ".join(f"{name} string" for name in RECORD))
        files = spark.createDataFrame([("a.csv",), ("empty.csv",)], "source_file string")
        base = merging.run_merge(spark, apply_row_rules(table), fed, files, tempfile.mkdtemp(prefix="run-merge-", dir="/tmp"))
        rows = spark.read.parquet(f"{base}/quote_fact").collect()
        return base, {(row.market, row.modal_price, str(row.arrival_date)): row for row in rows}

    return run


def test_overlapping_quotes_count_once_and_shift_features(merged):
    # The feed repeats one file quote in another spelling and adds two; its dates are day first.
    lines = [line("M1", "03/04/2025", "20"), line("M1", "2025-03-05", "30"), line("M1", "2025-03-05", "30.0")]
    records = [
        line(" m1", "05/03/2025", "30", "GOA"), line("M1", "05/03/2025", "30"), line("M1", "04/03/2025", "70"),
        line("M2", "04/03/2025", "40"), line("M2", "2025-03-04", "41"), line("M2", "04/03/2025", "-1"),
    ]
    base, fact = merged(lines, records)
    marks = {key: (row.in_files, row.in_feed) for key, row in fact.items()}
    assert marks == {
        ("M1", 20.0, "2025-03-04"): (True, False), ("M1", 30.0, "2025-03-05"): (True, True),
        ("M1", 70.0, "2025-03-04"): (False, True), ("M2", 40.0, "2025-03-04"): (False, True),
    }
    # The mean of the daily means 45 and 30.
    assert fact["M1", 30.0, "2025-03-05"].rolling_30d_avg == 37.5
    report_dir = f"{base}/cleaning_report"
    name = next(name for name in os.listdir(report_dir) if name.endswith(".json"))
    with open(f"{report_dir}/{name}", encoding="utf-8") as report:
        figures = json.load(report)
    assert (figures["input_rows"], figures["output_rows"], figures["duplicate_rows_removed"]) == (9, 4, 3)
    assert figures["rows_removed_missing_or_invalid_critical_values"] == 1
    assert figures["source_files"] == ["a.csv", "empty.csv", merging.FEED_NAME]


def test_a_faulty_fact_is_not_published(spark, merged, monkeypatch):
    monkeypatch.setattr(merging, "enrich_quotes", lambda quotes, keep: cleaning.build_fact(quotes, keep=keep).replace("Goa", None, "state"))
    with pytest.raises(QualityError):
        merged([line("M1", "2025-03-05", "30")], [])


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
def test_merged_fact_equals_its_statement(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(merging.merge_feed_into_fact(spark, data_dir), duck_connection(data_dir), merging.MERGE_FEED_INTO_FACT_SQL)
