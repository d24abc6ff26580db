"""The daily refresh: rebuild the fact and every output from all landed data.

One cleaning run writes the fact once; every report, measure, anomaly,
insight, dashboard, map and forecast output is then computed from that
written table (never by re-cleaning), written next to it, and the run is
published atomically. Text reports and CSV exports are made from the written
outputs.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cropcast.config import FACT_COLUMNS
from cropcast.operators import anomalies as A
from cropcast.operators import dashboards as D
from cropcast.operators import forecast as FC
from cropcast.operators import insights as I
from cropcast.operators import measures as M
from cropcast.operators import quality as Q
from cropcast.operators import reports as R
from cropcast.operators import timeseries as TS
from cropcast.plans.cleaning import run_cleaning
from cropcast.plans.tables import read_table
from cropcast.sources import boundaries, feed, sinks

SERIES = ("commodity", "state")
TEXT_REPORTS = ("anomaly_summary", "insight_digest", "forecast_accuracy")
CSV_EXPORTS = ("anomaly_report", "forecast_metrics", "forecast_future")


def derived_outputs(q: DataFrame, features: DataFrame, pages: DataFrame) -> dict[str, DataFrame]:
    """Every output but the forecasts, computed from the written fact ``q``, keyed by output name."""
    stats = D.state_stats(q)
    changes = I.monthly_changes(q)
    return {
        "state_commodity_prices": R.state_commodity_prices(q),
        "top_markets": R.top_markets(q),
        "bottom_markets": R.bottom_markets(q),
        "monthly_prices": R.monthly_prices(q),
        "season_prices": R.season_prices(q),
        "flagged_records": R.flagged_records(q),
        "state_price_rankings": R.state_price_rankings(q),
        "yearly_price_change": R.yearly_price_change(q),
        "basic_measures": M.basic_measures(q),
        "mom_price_change": M.mom_price_change(q),
        "yoy_price_change": M.yoy_price_change(q),
        "rolling_30d_price": M.rolling_30d_price(q),
        "market_volume_rank": M.market_volume_rank(q),
        "extreme_markets": M.extreme_markets(q),
        "peak_and_low_months": M.peak_and_low_months(q),
        "anomaly_rate_by_state": M.anomaly_rate_by(q, "state"),
        "anomaly_rate_by_commodity": M.anomaly_rate_by(q, "commodity"),
        "date_dimension": M.date_dimension(q),
        "anomaly_report": A.anomaly_report(q, strict=False),
        "anomaly_concentration": A.anomaly_concentration(q),
        "anomaly_months": A.anomaly_months(q),
        "anomaly_totals": A.anomaly_totals(q),
        "anomaly_extremes": A.anomaly_extremes(q),
        "anomaly_summary": A.anomaly_summary_lines(q),
        "anomaly_kpis": A.anomaly_kpis(q),
        "monthly_changes": changes,
        "top_monthly_spike": I.top_monthly_spike(q, changes),
        "most_volatile_commodity": I.most_volatile_commodity(q),
        "cheapest_states": I.cheapest_states(q),
        "unsupported_groups": I.unsupported_groups(q),
        "priciest_established_market": I.priciest_established_market(q),
        "seasonal_pattern": I.seasonal_pattern(q),
        "insight_digest": I.insight_digest(q),
        "national_kpis": D.national_kpis(q),
        "monthly_trend": D.monthly_trend(q),
        "commodity_averages": D.commodity_averages(q),
        "season_matrix": D.season_matrix(q),
        "anomaly_counts": D.anomaly_counts(q),
        "state_stats": stats,
        "state_kpis": D.state_kpis(stats),
        "state_price_scale": D.state_price_scale(stats),
        "top_states": D.top_states(stats),
        "state_commodity_matrix": D.state_commodity_matrix(q),
        "commodity_kpis": D.commodity_kpis(q),
        "commodity_season_profile": M.season_avg_price(q),
        "lowest_supported_states": D.lowest_supported_states(q),
        "most_reported_markets": D.most_reported_markets(q),
        "price_distribution": D.price_distribution(q),
        "market_comparison": D.market_comparison(q),
        "scatter_sample": D.scatter_sample(q),
        "severest_records": D.severest_records(q),
        "investigation_detail": D.investigation_detail(q),
        "approx_commodity_quantiles": D.approx_commodity_quantiles(q),
        "market_series_volatility": D.market_series_volatility(q),
        "daily_median_trend": D.daily_median_trend(q),
        "check_constraints": Q.check_constraints(q),
        "validate_quotes": Q.validate_quotes(q),
        "state_map_values": boundaries.state_map_values(features, q),
        "boundary_rings": boundaries.boundary_rings(features),
        "feed_fetch_audit": feed.audit_feed_fetches(pages),
    }


def series_outputs(series: DataFrame) -> dict[str, DataFrame]:
    """Prepared series and forecasts, computed from the written daily medians."""
    return {
        "fill_calendar_gaps": TS.fill_calendar_gaps(series, SERIES),
        "forecast_series_status": TS.forecast_series_status(series, SERIES),
        "holdout_split": TS.holdout_split(series, SERIES),
        "forecast_metrics": FC.backtest(series, SERIES),
        "forecast_future": FC.forecast_future(series, SERIES),
    }


def run_refresh(spark: SparkSession, data_dir: str, out_dir: str, parallel_writes: int = 4) -> DataFrame:
    """Clean once, write every derived output under the run folder, publish; returns (output, rows).

    Nothing is published if the fact violates a table constraint or any output fails.
    """
    base = run_cleaning(spark, data_dir, out_dir, publish=False)
    q = spark.read.parquet(f"{base}/quote_fact").select(*FACT_COLUMNS)

    def write(item: tuple[str, DataFrame]) -> tuple[str, DataFrame]:
        name, df = item
        path = f"{base}/outputs/{name}"
        sinks.write_table(df, path)
        return name, spark.read.parquet(path)

    _, series = write(("daily_median_series", TS.daily_median_series(q, SERIES)))
    pages, shapes = read_table(spark, data_dir, "feed_pages"), read_table(spark, data_dir, "boundary_features")
    outputs = series_outputs(series) | derived_outputs(q, shapes, pages)
    # The outputs are independent jobs over the same written tables; submitting
    # them from a few threads lets the scheduler overlap their small stages.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        written = {"daily_median_series": series} | dict(pool.map(write, outputs.items()))
    # These read the written forecasts, so each model is fitted once.
    accuracy = TS.accuracy_report_lines(written["forecast_metrics"], SERIES)
    charted = TS.history_with_forecast(series, written["forecast_future"], SERIES)
    written |= map(write, (("forecast_accuracy", accuracy), ("history_with_forecast", charted)))

    for name in TEXT_REPORTS:
        sinks.write_text_lines(written[name], f"{base}/reports/{name}")
    for name in CSV_EXPORTS:
        sinks.write_csv_export(written[name], f"{base}/exports/{name}")
    sinks.publish_run(spark, out_dir, base.rstrip("/").rsplit("/", 1)[-1])
    return sinks.row_count_manifest(spark, written)


def refresh_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily refresh into the output folder; returns the output manifest."""
    return run_refresh(spark, data_dir, sinks.output_folder(spark, "refresh"))
