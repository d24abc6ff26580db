"""Insight jobs over the quote fact of a data folder, and their restating statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.config import MIN_OBSERVATIONS
from cropcast.operators import insights as I
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact


def monthly_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change per commodity and state for adjacent, well-supported months."""
    return I.monthly_changes(fact(spark, data_dir), MIN_OBSERVATIONS)


def top_monthly_spike(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest qualifying monthly rise; fails when no month pair qualifies."""
    q = fact(spark, data_dir)
    changes = I.monthly_changes(q, MIN_OBSERVATIONS)
    if changes.isEmpty():
        raise I.NoQualifyingGroupError("no adjacent pair of well-supported months")
    return I.top_monthly_spike(q, changes)


def most_volatile_commodity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The commodity with the highest coefficient of variation."""
    return I.most_volatile_commodity(fact(spark, data_dir))


def cheapest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cheapest supported state per commodity."""
    return I.cheapest_states(fact(spark, data_dir), MIN_OBSERVATIONS)


def unsupported_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commodities without any state of enough quotes."""
    return I.unsupported_groups(fact(spark, data_dir), MIN_OBSERVATIONS)


def priciest_established_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dearest (state, market) with enough quotes; fails when none qualifies."""
    out = I.priciest_established_market(fact(spark, data_dir), MIN_OBSERVATIONS)
    if out.isEmpty():
        raise I.NoQualifyingGroupError(f"no market has {MIN_OBSERVATIONS} or more quotes")
    return out


def seasonal_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """High and low season per commodity and the premium between them."""
    return I.seasonal_pattern(fact(spark, data_dir))


def insight_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered plain-text digest of the insights."""
    return I.insight_digest(fact(spark, data_dir), MIN_OBSERVATIONS)


_MONTHLY = """
SELECT commodity, state, month_start, a AS avg_modal_price, n AS observations, pa AS previous_price,
       pn AS previous_observations, 100 * (a - pa) / pa AS change_pct
FROM (SELECT *, lag(month_start) OVER w AS pm, lag(a) OVER w AS pa, lag(n) OVER w AS pn
      FROM (SELECT commodity, state, CAST(date_trunc('month', arrival_date) AS DATE) AS month_start,
                   avg(modal_price) AS a, count(*) AS n FROM fact GROUP BY 1, 2, 3)
      WINDOW w AS (PARTITION BY commodity, state ORDER BY month_start))
WHERE pm = CAST(month_start - INTERVAL 1 MONTH AS DATE) AND n >= 30 AND pn >= 30 AND pa > 0
"""

MONTHLY_CHANGES_SQL = over_fact(_MONTHLY)

TOP_MONTHLY_SPIKE_SQL = over_fact(f"""
SELECT b.commodity, b.state, b.month_start, b.avg_modal_price, b.previous_price, b.change_pct,
       m.med AS commodity_median, b.previous_price < 0.25 * m.med AS low_base_warning
FROM (SELECT * FROM ({_MONTHLY}) ORDER BY change_pct DESC, commodity, state, month_start LIMIT 1) b
JOIN (SELECT commodity, median(modal_price) AS med FROM fact GROUP BY commodity) m USING (commodity)
""")

MOST_VOLATILE_COMMODITY_SQL = over_fact("""
SELECT commodity, m AS mean_price, sd AS std_price, 100 * sd / NULLIF(m, 0) AS cv_pct
FROM (SELECT commodity, avg(modal_price) AS m, stddev_samp(modal_price) AS sd FROM fact GROUP BY commodity)
WHERE sd IS NOT NULL ORDER BY cv_pct DESC, commodity LIMIT 1
""")

CHEAPEST_STATES_SQL = over_fact("""
SELECT commodity, state, a AS avg_modal_price, n AS observations
FROM (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY a, state) AS r
      FROM (SELECT commodity, state, avg(modal_price) AS a, count(*) AS n FROM fact GROUP BY 1, 2) WHERE n >= 30)
WHERE r = 1
""")

UNSUPPORTED_GROUPS_SQL = over_fact("""
SELECT commodity, max(n) AS max_state_observations
FROM (SELECT commodity, state, count(*) AS n FROM fact GROUP BY 1, 2)
GROUP BY commodity HAVING max(n) < 30
""")

PRICIEST_ESTABLISHED_MARKET_SQL = over_fact("""
SELECT state, market, a AS avg_modal_price, n AS observations
FROM (SELECT state, market, avg(modal_price) AS a, count(*) AS n FROM fact GROUP BY 1, 2)
WHERE n >= 30 ORDER BY a DESC, state, market LIMIT 1
""")

SEASONAL_PATTERN_SQL = over_fact("""
SELECT h.commodity, h.season AS high_season, h.a AS high_avg, l.season AS low_season, l.a AS low_avg,
       100 * (h.a / l.a - 1) AS premium_pct
FROM (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY a DESC, season) AS r,
             count(*) OVER (PARTITION BY commodity) AS k
      FROM (SELECT commodity, season, avg(modal_price) AS a FROM fact GROUP BY 1, 2)) h
JOIN (SELECT *, row_number() OVER (PARTITION BY commodity ORDER BY a ASC, season) AS r
      FROM (SELECT commodity, season, avg(modal_price) AS a FROM fact GROUP BY 1, 2)) l
  ON h.commodity = l.commodity AND l.r = 1
WHERE h.r = 1 AND h.k >= 2
""")
