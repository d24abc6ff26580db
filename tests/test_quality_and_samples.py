"""Audit, quarantine, gates, record ids, samples, quantiles and measure edge cases."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import assert_same_rows, duck_connection, duck_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from cropcast.operators import anomalies as A
from cropcast.operators import dashboards as D
from cropcast.operators import insights as I
from cropcast.operators import measures as M
from cropcast.operators import quality as Q
from cropcast.operators import reports as R
from cropcast.plans import anomalies as PA
from cropcast.plans import cleaning as PC
from cropcast.plans.tables import fact


@pytest.fixture(scope="module")
def medium_fact(spark, sf_medium):
    return fact(spark, sf_medium).cache()


def test_cleaning_report_counts(spark, sf_medium):
    got = PC.cleaning_report(spark, sf_medium).first().asDict()
    cols, rows = duck_rows(duck_connection(sf_medium), PC.CLEANING_REPORT_COUNTS_SQL)
    exp = dict(zip(cols, rows[0]))
    for k, v in exp.items():
        g = got[k]
        assert (list(g) if isinstance(g, list) else g) == (list(v) if isinstance(v, list) else v), k
    removed = sum(got[k] for k in got if k.startswith("rows_removed") or k == "duplicate_rows_removed")
    assert got["input_rows"] == got["output_rows"] + removed
    assert len(got["state_aliases_applied"]) == 7


def test_quarantine_counts_match_report(spark, sf_medium):
    q = PC.quarantine_rejected_quotes(spark, sf_medium)
    got = {r["reject_reason"]: r["count"] for r in q.groupBy("reject_reason").count().collect()}
    _, rows = duck_rows(duck_connection(sf_medium), PC.QUARANTINE_REASON_COUNTS_SQL)
    assert got == {k: v for k, v in rows if v}


def test_constraints_pass_and_abort_on_breach(spark, medium_fact):
    checks = Q.check_constraints(medium_fact)
    assert checks.count() == 21
    assert checks.agg(F.sum("violations")).first()[0] == 0
    bad = medium_fact.limit(3).withColumn("quarter", F.lit("Q9"))
    with pytest.raises(Q.QualityError):
        Q.raise_on_violations(Q.check_constraints(bad), "rule")


def test_anomaly_report_figures(spark, sf_medium):
    got = PA.anomaly_report(spark, sf_medium)
    assert got.where(F.col("anomaly_explanation").isNull()).count() == 0
    assert_same_rows(got.drop("anomaly_explanation"), duck_connection(sf_medium), PA.ANOMALY_REPORT_FIGURES_SQL)


def test_anomaly_report_strict_on_constant_prices(spark, medium_fact):
    flat = medium_fact.withColumn("modal_price", F.lit(100.0))
    with pytest.raises(A.DegenerateSpreadError):
        A.anomaly_report(flat, strict=True)


def test_approx_quantiles_within_rank_error(spark, medium_fact):
    approx = {r["commodity"]: r for r in D.approx_commodity_quantiles(medium_fact).collect()}
    w = Window.partitionBy("commodity").orderBy("modal_price")
    ranked = medium_fact.select("commodity", "modal_price", F.rank().over(w).alias("r_lo"),
                                F.count(F.lit(1)).over(Window.partitionBy("commodity").orderBy("modal_price")
                                                       .rangeBetween(Window.unboundedPreceding, 0)).alias("r_hi"),
                                F.count(F.lit(1)).over(Window.partitionBy("commodity")).alias("n"))
    spans = {}
    for r in ranked.collect():
        spans.setdefault(r["commodity"], {})[r["modal_price"]] = (r["r_lo"], r["r_hi"], r["n"])
    for c, row in approx.items():
        for name, q in (("p05", 0.05), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p95", 0.95)):
            lo, hi, n = spans[c][row[name]]
            assert row["quotes"] == n
            assert min(abs(r - q * n) for r in (lo, hi)) <= 0.01 * n or lo <= q * n <= hi


QUOTE_SCHEMA = (
    "state string, district string, market string, commodity string, variety string, grade string, "
    "arrival_date date, min_price double, max_price double, modal_price double, anomaly_flag int, "
    "price_z_score double, month_number int, season string, price_range double"
)


def _quotes(spark, rows):
    return spark.createDataFrame(rows, QUOTE_SCHEMA)


def test_top_five_ranks_keep_ties(spark):
    rows = []
    for m, n in zip("ABCDEFG", [9, 9, 8, 7, 6, 5, 4]):
        rows += [("Goa", "N", m, "Onion", "v", "g", dt.date(2024, 1, 1), 1.0, 2.0, 1.5, 0, 0.0, 1, "Rabi", 1.0)] * n
    out = M.market_volume_rank(_quotes(spark, rows)).collect()
    assert len(out) == 6
    assert {r["top5_commodity_entries"] for r in out} == {9 + 9 + 8 + 7 + 6 + 5}


def test_previous_year_against_previous_calendar_year(spark):
    rows = [("Goa", "N", "m", "Onion", "v", "g", dt.date(2021, 3, 1), 1.0, 2.0, 100.0, 0, 0.0, 3, "Rabi", 1.0),
            ("Goa", "N", "m", "Onion", "v", "g", dt.date(2023, 3, 1), 1.0, 2.0, 150.0, 0, 0.0, 3, "Rabi", 1.0)]
    q = _quotes(spark, rows).withColumn("year", F.year("arrival_date"))
    yearly = {r["year"]: r for r in R.yearly_price_change(q).collect()}
    assert yearly[2023]["yoy_price_change_pct"] == 50.0
    monthly = {r["year_month"]: r for r in M.yoy_price_change(q).collect()}
    assert monthly["2023-03"]["yoy_price_change"] is None


def test_monthly_changes_need_adjacent_supported_months(spark):
    def month(d, n, price):
        return [("Goa", "N", "m", "Onion", "v", "g", d, 1.0, 2.0, price, 0, 0.0, d.month, "Rabi", 1.0)] * n

    gap = _quotes(spark, month(dt.date(2024, 1, 5), 40, 100.0) + month(dt.date(2024, 3, 5), 40, 120.0))
    assert I.monthly_changes(gap).count() == 0
    thin = _quotes(spark, month(dt.date(2024, 1, 5), 29, 100.0) + month(dt.date(2024, 2, 5), 40, 120.0))
    assert I.monthly_changes(thin).count() == 0
    ok = _quotes(spark, month(dt.date(2024, 1, 5), 30, 100.0) + month(dt.date(2024, 2, 5), 30, 120.0))
    r = I.monthly_changes(ok).first()
    assert r["change_pct"] == pytest.approx(20.0)


def test_single_season_has_no_pattern(spark):
    rows = [("Goa", "N", "m", "Onion", "v", "g", dt.date(2024, 1, 5), 1.0, 2.0, 10.0, 0, 0.0, 1, "Rabi", 1.0)]
    assert I.seasonal_pattern(_quotes(spark, rows)).count() == 0


def test_text_outputs_are_numbered(spark, medium_fact):
    lines = A.anomaly_summary_lines(medium_fact).orderBy("line_no").collect()
    assert [r["line_no"] for r in lines] == list(range(1, len(lines) + 1))
    assert lines[0]["text"].startswith("#")
    digest = [r["text"] for r in I.insight_digest(medium_fact).orderBy("line_no").collect()]
    assert digest[1].startswith("Coverage:")
    assert [t.split(".")[0] for t in digest[2:]] == ["1", "2", "3", "4", "5", "6"]
