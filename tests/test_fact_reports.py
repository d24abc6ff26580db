"""Fact-based reports checked against DuckDB statements over the same Parquet tables."""

from __future__ import annotations

import pytest
from oracle import assert_same_rows, duck_connection

from cropcast.plans import anomalies as PA
from cropcast.plans import dashboards as PD
from cropcast.plans import insights as PI
from cropcast.plans import measures as PM
from cropcast.plans import reports as PR
from cropcast.plans.sql import FACT_SQL
from cropcast.plans.tables import fact

CASES = [
    ("state_commodity_prices", PR.state_commodity_prices, PR.STATE_COMMODITY_PRICES_SQL),
    ("top_markets", PR.top_markets, PR.TOP_MARKETS_SQL),
    ("bottom_markets", PR.bottom_markets, PR.BOTTOM_MARKETS_SQL),
    ("monthly_prices", PR.monthly_prices, PR.MONTHLY_PRICES_SQL),
    ("season_prices", PR.season_prices, PR.SEASON_PRICES_SQL),
    ("flagged_records", PR.flagged_records, PR.FLAGGED_RECORDS_SQL),
    ("state_price_rankings", PR.state_price_rankings, PR.STATE_PRICE_RANKINGS_SQL),
    ("yearly_price_change", PR.yearly_price_change, PR.YEARLY_PRICE_CHANGE_SQL),
    ("basic_measures", PM.basic_measures, PM.BASIC_MEASURES_SQL),
    ("mom_price_change", PM.mom_price_change, PM.MOM_PRICE_CHANGE_SQL),
    ("yoy_price_change", PM.yoy_price_change, PM.YOY_PRICE_CHANGE_SQL),
    ("rolling_30d_price", PM.rolling_30d_price, PM.ROLLING_30D_PRICE_SQL),
    ("market_volume_rank", PM.market_volume_rank, PM.MARKET_VOLUME_RANK_SQL),
    ("extreme_markets", PM.extreme_markets, PM.EXTREME_MARKETS_SQL),
    ("peak_and_low_months", PM.peak_and_low_months, PM.PEAK_AND_LOW_MONTHS_SQL),
    ("anomaly_rate_by_state", PM.anomaly_rate_by_state, PM.ANOMALY_RATE_BY_STATE_SQL),
    ("anomaly_rate_by_commodity", PM.anomaly_rate_by_commodity, PM.ANOMALY_RATE_BY_COMMODITY_SQL),
    ("date_dimension", PM.date_dimension, PM.DATE_DIMENSION_SQL),
    ("sliced_quotes", PM.sliced_quotes, PM.SLICED_QUOTES_SQL),
    ("anomaly_concentration", PA.anomaly_concentration, PA.ANOMALY_CONCENTRATION_SQL),
    ("anomaly_months", PA.anomaly_months, PA.ANOMALY_MONTHS_SQL),
    ("anomaly_totals", PA.anomaly_totals, PA.ANOMALY_TOTALS_SQL),
    ("anomaly_extremes", PA.anomaly_extremes, PA.ANOMALY_EXTREMES_SQL),
    ("anomaly_kpis", PA.anomaly_kpis, PA.ANOMALY_KPIS_SQL),
    ("severest_records", PA.severest_records, PA.SEVEREST_RECORDS_SQL),
    ("investigation_detail", PA.investigation_detail, PA.INVESTIGATION_DETAIL_SQL),
    ("monthly_changes", PI.monthly_changes, PI.MONTHLY_CHANGES_SQL),
    ("top_monthly_spike", PI.top_monthly_spike, PI.TOP_MONTHLY_SPIKE_SQL),
    ("most_volatile_commodity", PI.most_volatile_commodity, PI.MOST_VOLATILE_COMMODITY_SQL),
    ("cheapest_states", PI.cheapest_states, PI.CHEAPEST_STATES_SQL),
    ("unsupported_groups", PI.unsupported_groups, PI.UNSUPPORTED_GROUPS_SQL),
    ("priciest_established_market", PI.priciest_established_market, PI.PRICIEST_ESTABLISHED_MARKET_SQL),
    ("seasonal_pattern", PI.seasonal_pattern, PI.SEASONAL_PATTERN_SQL),
    ("national_kpis", PD.national_kpis, PD.NATIONAL_KPIS_SQL),
    ("monthly_trend", PD.monthly_trend, PD.MONTHLY_TREND_SQL),
    ("commodity_averages", PD.commodity_averages, PD.COMMODITY_AVERAGES_SQL),
    ("season_matrix", PD.season_matrix, PD.SEASON_MATRIX_SQL),
    ("anomaly_counts", PD.anomaly_counts, PD.ANOMALY_COUNTS_SQL),
    ("state_stats", PD.state_stats, PD.STATE_STATS_SQL),
    ("state_kpis", PD.state_kpis, PD.STATE_KPIS_SQL),
    ("state_price_scale", PD.state_price_scale, PD.STATE_PRICE_SCALE_SQL),
    ("top_states", PD.top_states, PD.TOP_STATES_SQL),
    ("state_commodity_matrix", PD.state_commodity_matrix, PD.STATE_COMMODITY_MATRIX_SQL),
    ("commodity_kpis", PD.commodity_kpis, PD.COMMODITY_KPIS_SQL),
    ("commodity_season_profile", PD.commodity_season_profile, PD.COMMODITY_SEASON_PROFILE_SQL),
    ("lowest_supported_states", PD.lowest_supported_states, PD.LOWEST_SUPPORTED_STATES_SQL),
    ("most_reported_markets", PD.most_reported_markets, PD.MOST_REPORTED_MARKETS_SQL),
    ("price_distribution", PD.price_distribution, PD.PRICE_DISTRIBUTION_SQL),
    ("market_comparison", PD.market_comparison, PD.MARKET_COMPARISON_SQL),
    ("market_series_volatility", PD.market_series_volatility, PD.MARKET_SERIES_VOLATILITY_SQL),
    ("daily_median_trend", PD.daily_median_trend, PD.DAILY_MEDIAN_TREND_SQL),
]


@pytest.fixture(scope="module")
def medium_duck(sf_medium):
    return duck_connection(sf_medium)


def test_fact_matches_statement(spark, sf_medium, medium_duck):
    assert_same_rows(fact(spark, sf_medium), medium_duck, FACT_SQL + "\nSELECT * FROM fact")


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_matches_statement(spark, sf_medium, medium_duck, name, job, sql):
    assert_same_rows(job(spark, sf_medium), medium_duck, sql)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_report_on_odd_rows(spark, odd_dir, name, job, sql):
    """Nulls, repeated rows and repeated keys give the same answers as the statement."""
    assert_same_rows(job(spark, odd_dir), duck_connection(odd_dir), sql)
