"""Landed CSV folders, increment windows, the cleaning job's outputs and publishing."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tempfile

import pytest
from oracle import assert_frames_close
from pyspark.sql import functions as F
from cropcast.operators.cleaning import apply_row_rules
from cropcast.operators.features import enrich_quotes, sorted_fact
from cropcast.operators.quality import QualityError
from cropcast.plans import anomalies, cleaning, dashboards, forecasts, insights, tables
from cropcast.plans.cleaning import run_cleaning
from cropcast.plans.refresh import CSV_EXPORTS, TEXT_REPORTS, run_refresh
from cropcast.plans.tables import build_fact, checked_lines, staged_lines, written_quotes
from cropcast.sources import landing, sinks


def test_faulty_fact_is_not_published(spark, sf_small, monkeypatch):
    build = cleaning.build_fact
    monkeypatch.setattr(cleaning, "build_fact", lambda quotes: build(quotes).withColumn("quarter", F.lit("Q5")))
    out = tempfile.mkdtemp(prefix="run-faulty-", dir="/tmp")
    with pytest.raises(QualityError, match="quarter_domain"):
        run_refresh(spark, sf_small, out)
    assert sinks.current_run(spark, out) is None


def test_refresh_writes_what_the_jobs_return(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-refresh-", dir="/tmp")
    manifest = {row["output"]: row["rows"] for row in run_refresh(spark, sf_small, out).collect()}
    run = sinks.current_run(spark, out)
    assert set(os.listdir(f"{run}/outputs")) == set(manifest)
    jobs = {
        "monthly_changes": insights.monthly_changes,
        "seasonal_pattern": insights.seasonal_pattern,
        "anomaly_totals": anomalies.anomaly_totals,
        "price_distribution": dashboards.price_distribution,
        "holdout_split": forecasts.holdout_split,
        "forecast_metrics": forecasts.backtest_forecasts,
    }
    for name, job in jobs.items():
        assert_frames_close(spark.read.parquet(f"{run}/outputs/{name}"), job(spark, sf_small))
    for name in TEXT_REPORTS:
        lines = spark.read.parquet(f"{run}/outputs/{name}").orderBy("line_no")
        assert [r["value"] for r in spark.read.text(f"{run}/reports/{name}").collect()] == [r["text"] for r in lines.collect()]
    for name in CSV_EXPORTS:
        assert spark.read.option("header", True).csv(f"{run}/exports/{name}").count() == manifest[name]

    # Another session reads the published fact, and after a rerun only the new one.
    reader = spark.newSession()
    reader.conf.set("cropcast.fact.published", out)
    assert all(path.startswith(f"file://{run}/") for path in tables.fact(reader, sf_small).inputFiles())
    rerun = run_cleaning(spark, sf_small, out)
    assert all(path.startswith(f"file://{rerun}/") for path in tables.fact(reader, sf_small).inputFiles())


def test_jobs_leave_their_tables_in_the_output_folder(spark, sf_small):
    out = tempfile.mkdtemp(prefix="run-outputs-", dir="/tmp")
    session = spark.newSession()
    session.conf.set("cropcast.output.dir", out)
    landed = cleaning.land_raw_files(session, sf_small)
    rejected = cleaning.quarantine_rejected_quotes(session, sf_small)
    report = anomalies.anomaly_report(session, sf_small)
    assert session.read.parquet(f"{out}/landing/*/staged_lines").count() == landed.count()
    bad = cleaning.unusable_files(session, sf_small)
    assert session.read.parquet(f"{out}/landing/*/unusable_files").count() == bad.count()
    assert session.read.parquet(f"{out}/quarantine/*").count() == rejected.count()
    assert session.read.option("header", True).csv(f"{out}/anomaly-report/*").count() == report.count()


def test_quotes_are_shuffled_once_for_the_fact(spark, sf_small, tmp_path, capsys):
    lines = f"{tmp_path}/lines"
    apply_row_rules(staged_lines(spark, sf_small)).write.parquet(lines)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        with written_quotes(spark, lines, f"{tmp_path}/quotes") as quotes:
            built = enrich_quotes(quotes)
            built.explain("formatted")
            rows = built.count()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", part)]
    assert exchanges and not any("variety#" in part for part in exchanges)
    assert rows == spark.read.parquet(f"{tmp_path}/quotes").distinct().count() == build_fact(spark, sf_small).count()


def test_buckets_of_quotes_hold_few_lines_however_well_these_compress(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "LINES_A_BUCKET", 100)
    # Made-up quotes that differ in their market only.
    spark.range(2000).selectExpr(
        "'Goa' state", "'North' district", "concat('M', id) market", "'Onion' commodity", "'Red' variety", "'FAQ' grade",
        "date'2024-01-01' arrival_date", "10D min_price", "20D max_price", "15D modal_price", "cast(null as string) reject_reason",
    ).write.parquet(f"{tmp_path}/lines")
    with written_quotes(spark, f"{tmp_path}/lines", f"{tmp_path}/quotes") as quotes:
        assert quotes.count() == 2000
    a_file = spark.read.parquet(f"{tmp_path}/quotes").groupBy(F.input_file_name()).count()
    assert a_file.agg(F.max("count")).first()[0] < 200


def test_checked_lines_do_not_wait_for_the_fact(spark, sf_small, monkeypatch):
    monkeypatch.setattr(tables, "_PUBLISHED", {})
    monkeypatch.setattr(tables, "enrich_quotes", None)
    assert checked_lines(spark, sf_small).count() == staged_lines(spark, sf_small).count()


def test_columns_derived_from_a_row_are_not_sorted_with_it(spark, sf_small, capsys):
    fact = tables.fact(spark, sf_small)
    in_order = sorted_fact(fact, ["arrival_date", "commodity"])
    in_order.explain("formatted")
    exchanges = [part for part in capsys.readouterr().out.split("\n\n") if re.match(r"\s*\(\d+\) Exchange", part)]
    assert exchanges and not any("year_month#" in part or "price_range#" in part for part in exchanges)
    assert in_order.count() == fact.count() and in_order.exceptAll(fact).isEmpty()
