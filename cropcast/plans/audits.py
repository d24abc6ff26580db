"""Audit jobs over quotes and feed loaders, and the statements that restate them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.operators import audits as A
from cropcast.operators import loader_runs as L
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import checked_lines, fact, read_table


def conflicting_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes of one market and day that contradict each other, and whether a later file revised them."""
    landed = read_table(spark, data_dir, "raw_files").select("source_file", "landed_at")
    return A.conflicting_quotes(checked_lines(spark, data_dir).where("reject_reason is null").join(landed, "source_file"))


def diverging_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Markets by how often their prices stray from other markets of their state on the same day."""
    return A.diverging_markets(fact(spark, data_dir))


def feed_cursor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """All loader runs with the days they requested and the cursor they left."""
    return L.feed_cursor_history(
        read_table(spark, data_dir, "loader_runs"), read_table(spark, data_dir, "loader_failures")
    )


CONFLICTING_QUOTES_SQL = over_fact("""
, lines AS (
    SELECT c.state, c.district, c.market, c.commodity, c.variety, c.grade, c.arrival_date,
           c.min_price, c.max_price, c.modal_price, c.source_file, f.landed_at
    FROM checked c JOIN raw_files f ON f.source_file = c.source_file WHERE c.reject_reason IS NULL
), versions AS (
    SELECT state, district, market, commodity, variety, grade, arrival_date, min_price, max_price, modal_price,
           min(landed_at) AS arrival, list(DISTINCT source_file) AS files
    FROM lines GROUP BY ALL
)
SELECT state, district, market, commodity, variety, grade, arrival_date, count(*) AS versions,
       len(list_distinct(flatten(list(files)))) AS files, min(arrival) AS first_landed_at, max(arrival) AS last_landed_at,
       min(arrival) <> max(arrival) AS revised,
       min(modal_price) AS lowest_modal_price, max(modal_price) AS highest_modal_price,
       100 * (max(modal_price) - min(modal_price)) / min(modal_price) AS spread_pct
FROM versions GROUP BY ALL HAVING count(*) > 1
""")

DIVERGING_MARKETS_SQL = over_fact("""
, days AS (
    SELECT commodity, state, district, market, arrival_date, avg(modal_price) AS price FROM fact GROUP BY ALL
), compared AS (
    SELECT d.commodity, d.state, d.district, d.market, d.arrival_date,
           100 * (any_value(d.price) - median(p.price)) / median(p.price) AS divergence
    FROM days d JOIN days p ON p.commodity = d.commodity AND p.state = d.state AND p.arrival_date = d.arrival_date
                           AND (p.district, p.market) <> (d.district, d.market)
    GROUP BY ALL
), numbered AS (
    SELECT *, abs(divergence) > 30 AS diverges,
           row_number() OVER (PARTITION BY commodity, state, district, market ORDER BY arrival_date)
           - row_number() OVER (PARTITION BY commodity, state, district, market, abs(divergence) > 30
                                ORDER BY arrival_date) AS island
    FROM compared
), streaks AS (
    SELECT *, count(*) FILTER (WHERE diverges) OVER (PARTITION BY commodity, state, district, market, diverges, island) AS streak
    FROM numbered
)
SELECT commodity, state, district, market, count(*) AS days_compared, count(*) FILTER (WHERE diverges) AS diverging_days,
       count(*) FILTER (WHERE diverges) / count(*) AS diverging_share, avg(divergence) AS mean_divergence_pct,
       max(streak) AS longest_streak, max(arrival_date) FILTER (WHERE diverges) AS last_diverging_date
FROM streaks GROUP BY ALL
""")

FEED_CURSOR_HISTORY_SQL = """
WITH RECURSIVE given_up AS (
    SELECT load_id FROM loader_failures WHERE attempt BETWEEN 1 AND 4
    GROUP BY load_id, request_commodity, request_date, page_offset HAVING count(DISTINCT attempt) = 4
), runs AS (
    SELECT *, CAST(started_at AS DATE) AS today, load_id IN (SELECT load_id FROM given_up) AS gave_up,
           row_number() OVER (PARTITION BY feed_id ORDER BY started_at, load_id) AS n
    FROM loader_runs
), replay AS (
    SELECT DISTINCT feed_id, CAST(0 AS BIGINT) AS n, CAST(NULL AS BIGINT) AS load_id, CAST(NULL AS DATE) AS f,
           CAST(NULL AS DATE) AS t, false AS gave_up, CAST(NULL AS DATE) AS day, CAST(NULL AS TIMESTAMP) AS run_at
    FROM runs
    UNION ALL
    SELECT feed_id, n, load_id, f, t, gave_up, CASE WHEN f <= t AND NOT gave_up THEN t ELSE day END,
           CASE WHEN f <= t AND NOT gave_up THEN CAST(started_at AS TIMESTAMP) ELSE run_at END
    FROM (SELECT r.*, p.day, p.run_at, coalesce(r.target_date, r.today) AS t,
                 CAST(CASE WHEN r.target_date IS NOT NULL THEN r.target_date WHEN r.days_back > 0 THEN r.today - r.days_back
                      WHEN r.full_refresh THEN r.today - 365 WHEN p.day IS NULL THEN r.today - 7 ELSE p.day + 1 END AS DATE) AS f
          FROM replay p JOIN runs r ON r.feed_id = p.feed_id AND r.n = p.n + 1)
)
SELECT load_id, feed_id, CASE WHEN f <= t THEN f END AS request_from, CASE WHEN f <= t THEN t END AS request_to,
       gave_up, day AS last_ingested_date, run_at AS last_run_utc
FROM replay WHERE n > 0
"""
