"""Audit jobs checked against DuckDB statements over the same tables."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same_rows, duck_connection

from cropcast.operators.audits import conflicting_quotes
from cropcast.plans import audits, cleaning
from cropcast.sources import sinks
from cropcast.sources.sinks import read_csv_export, write_csv_export

CASES = [
    (audits.conflicting_quotes, audits.CONFLICTING_QUOTES_SQL),
    (audits.diverging_markets, audits.DIVERGING_MARKETS_SQL),
    (audits.feed_cursor_history, audits.FEED_CURSOR_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf_medium", "odd_dir"])
@pytest.mark.parametrize(("job", "sql"), CASES, ids=lambda case: getattr(case, "__name__", ""))
def test_matches_sql(spark, request, job, sql, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, data_dir), duck_connection(data_dir), sql)


def test_fact_loaded_from_export_equals_the_fact(spark, sf_small):
    loaded = cleaning.load_typed_fact_from_export(spark, sf_small)
    assert_same_rows(loaded, duck_connection(sf_small), cleaning.CLEAN_QUOTES_SQL, rel=1e-9)


def test_export_keeps_awkward_text(spark, tmp_path):
    # Made-up values that CSV has to quote.
    rows = [("a,b", 'say "x"'), ("back\\slash\\", 'end\\"'), ("two\nlines", "Ñandú"), (None, "  inner  space")]
    write_csv_export(spark.createDataFrame(rows, "a string, b string"), f"{tmp_path}/out")
    read = read_csv_export(spark, f"{tmp_path}/out", ["a", "b"]).collect()
    assert {tuple(row) for row in read} == set(rows)


def test_exported_fact_is_compressed(spark, sf_small, tmp_path):
    run = cleaning.run_cleaning(spark, sf_small, str(tmp_path))
    parts = [name for name in sinks.list_names(spark, f"{run}/quote_fact_csv") if name.startswith("part-")]
    assert parts and all(name.endswith(".csv.gz") for name in parts)


def test_conflicts_are_found_without_copying_lines(spark, capsys):
    # Made-up quotes: the first market revised its price, the second repeated it in another file.
    days = [dt.datetime(2024, 1, day) for day in (1, 2)]
    place, day = ("Onion", "Local", "FAQ"), dt.date(2024, 1, 1)
    rows = [("Goa", "North", market, *place, day, 10.0, 20.0, modal, file, landed)
            for market, modal, file, landed in [("A", 15.0, "a", days[0]), ("A", 16.0, "b", days[1]), ("A", 16.0, "a", days[0]),
                                                ("B", 15.0, "a", days[0]), ("B", 15.0, "b", days[1])]]
    schema = ("state string, district string, market string, commodity string, variety string, grade string, arrival_date date, "
              "min_price double, max_price double, modal_price double, source_file string, landed_at timestamp")
    found = conflicting_quotes(spark.createDataFrame(rows, schema))
    assert [(r["market"], r["versions"], r["files"], r["revised"]) for r in found.collect()] == [("A", 2, 2, False)]
    found.explain()
    assert "Expand" not in capsys.readouterr().out
