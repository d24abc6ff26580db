"""Jobs that set the tonnes of arrivals beside prices, and their restating statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.config import RAW_COLUMNS
from cropcast.operators import arrivals as AR
from cropcast.plans.feeds import feed_checked_sql
from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact, read_table, staged_lines
from cropcast.sources import sinks


def file_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each file of quotes or arrivals writes its dates day first or month first."""
    quotes = AR.date_orders(staged_lines(spark, data_dir), "source_file").withColumn("source", F.lit("quotes"))
    returns = AR.date_orders(read_table(spark, data_dir, "arrival_returns"), "return_file").withColumn("source", F.lit("arrivals"))
    both = quotes.unionByName(returns)
    return both.select("source", *(name for name in both.columns if name != "source"))


def match_return_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each market name in the arrivals returns that the fact doesn't know, the markets it most likely means."""
    return AR.match_return_markets(read_table(spark, data_dir, "arrival_returns"), fact(spark, data_dir))


def settled_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tonnes per commodity, state, market and day; the returns, settled, and the count of unusable lines are written."""
    returns, q = read_table(spark, data_dir, "arrival_returns"), fact(spark, data_dir)
    folder = f"{sinks.output_folder(spark, 'arrivals')}/{sinks.new_run_name()}"
    settled = AR.settled_returns(returns, AR.match_return_markets(returns, q), AR.date_orders(returns, "return_file"))
    sinks.write_table(settled, f"{folder}/settled_returns")
    settled = spark.read.parquet(f"{folder}/settled_returns")
    unusable = settled.where("set_aside is not null").groupBy("set_aside").agg(F.count(F.lit(1)).alias("lines"))
    sinks.write_json_report(unusable, f"{folder}/set_aside")
    return AR.counted_arrivals(settled)


def arrival_weighted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly price of each crop and state weighted by the tonnes that reached the markets, beside the plain mean."""
    return AR.arrival_weighted_prices(fact(spark, data_dir), settled_arrivals(spark, data_dir))


def anomalies_with_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each flagged quote beside the tonnes that reached its market on the day and in the 30 days before."""
    flagged = fact(spark, data_dir).where("anomaly_flag = 1").select(*RAW_COLUMNS, "price_z_score")
    return AR.with_arrivals(flagged, settled_arrivals(spark, data_dir))


_SPACE = r"[\t\n\v\f\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+"


def _orders_sql(source: str, rows: str) -> str:
    """Date orders of the (file_name, arrival_date) rows of a statement."""
    return f"""
SELECT '{source}' AS source, file_name, count(*) AS lines,
       count(*) FILTER (WHERE d IS NOT NULL AND m IS NULL) AS day_first_only,
       count(*) FILTER (WHERE d IS NULL AND m IS NOT NULL) AS month_first_only,
       count(*) FILTER (WHERE d <> m) AS either_way,
       CASE WHEN day_first_only > month_first_only THEN 'day_first'
            WHEN day_first_only < month_first_only THEN 'month_first' ELSE 'unknown' END AS date_order,
       CASE WHEN day_first_only > month_first_only THEN either_way ELSE 0 END AS changed_dates
FROM (SELECT file_name, CASE WHEN slash THEN try_strptime(t, '%d/%m/%Y') END AS d,
             CASE WHEN slash THEN try_strptime(t, '%m/%d/%Y') END AS m
      FROM (SELECT *, regexp_full_match(t, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AS slash
            FROM (SELECT file_name, regexp_replace(arrival_date, '^{_SPACE}|{_SPACE}$', '', 'g') AS t FROM ({rows}))))
GROUP BY file_name"""


_RETURN_ORDERS = _orders_sql("arrivals", "SELECT return_file AS file_name, arrival_date FROM arrival_returns")

FILE_DATE_ORDER_SQL = over_fact(
    _orders_sql("quotes", "SELECT source_file AS file_name, arrival_date FROM staged") + "\nUNION ALL" + _RETURN_ORDERS
)

# The return lines take the places of quote lines in the cleaning statement; only places and commodity are used.
_CLEAN_RETURNS = feed_checked_sql("""
SELECT return_file, return_id, state, 'd' AS district, market, commodity, NULL AS variety, NULL AS grade, arrival_date,
       '1' AS min_price, '1' AS max_price, '1' AS modal_price
FROM arrival_returns
""", "return_file", "return_id")

_MATCHES = f""", returns AS ({_CLEAN_RETURNS}
SELECT source_file AS return_file, landed_at AS return_id, state, market, commodity, t.arrivals_tonnes,
       regexp_replace(raw_arrival_date, '^{_SPACE}|{_SPACE}$', '', 'g') AS typed
FROM checked JOIN (SELECT return_id, arrivals_tonnes FROM arrival_returns) t ON t.return_id = landed_at
), known AS (
    SELECT state, market, count(*) AS quotes FROM fact GROUP BY ALL
), unknown AS (
    SELECT state, market, count(*) AS return_lines FROM returns
    WHERE state IS NOT NULL AND market IS NOT NULL
      AND NOT EXISTS (SELECT 1 FROM known k WHERE k.state = returns.state AND k.market = returns.market)
    GROUP BY ALL
), near AS (
    SELECT u.state, u.market, k.market AS candidate_market, k.quotes, levenshtein(lower(u.market), lower(k.market)) AS distance
    FROM unknown u JOIN known k ON u.state = k.state
), matches AS (
    SELECT u.state, u.market, return_lines, candidate_market, CAST(distance AS INTEGER) AS distance,
           quotes AS candidate_quotes, count(candidate_market) OVER (PARTITION BY u.state, u.market) AS candidates
    FROM unknown u LEFT JOIN (
        SELECT * FROM near WHERE distance <= 2
        QUALIFY distance = min(distance) OVER (PARTITION BY state, market)
    ) n ON u.state = n.state AND u.market = n.market
)"""

MATCH_RETURN_MARKETS_SQL = over_fact(f"{_MATCHES}\nSELECT * FROM matches")

_COUNTED = f"""{_MATCHES}, orders AS ({_RETURN_ORDERS}
), settled AS (
    SELECT return_id, r.commodity, r.state, coalesce(s.candidate_market, r.market) AS market, arrivals_tonnes AS tonnes,
           CAST(CASE WHEN NOT regexp_full_match(typed, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN NULL
                WHEN date_order = 'day_first' THEN coalesce(try_strptime(typed, '%d/%m/%Y'), try_strptime(typed, '%m/%d/%Y'))
                ELSE coalesce(try_strptime(typed, '%m/%d/%Y'), try_strptime(typed, '%d/%m/%Y')) END AS DATE) AS arrival_date
    FROM returns r JOIN orders o ON r.return_file = o.file_name
    LEFT JOIN (SELECT * FROM matches WHERE candidates = 1) s ON r.state = s.state AND r.market = s.market
), counted AS (
    SELECT commodity, state, market, arrival_date, arg_max(tonnes, return_id) AS tonnes FROM settled
    WHERE commodity IS NOT NULL AND state IS NOT NULL AND market IS NOT NULL AND arrival_date IS NOT NULL
      AND tonnes > 0 AND isfinite(tonnes)
    GROUP BY ALL
)"""

ARRIVAL_WEIGHTED_PRICES_SQL = over_fact(f"""{_COUNTED}
SELECT commodity, state, CAST(date_trunc('month', arrival_date) AS DATE) AS month_start,
       count(price) AS market_days, avg(price) AS mean_price,
       coalesce(sum(tonnes) FILTER (WHERE price IS NOT NULL), 0) AS priced_tonnes,
       sum(tonnes * price) / sum(tonnes) FILTER (WHERE price IS NOT NULL) AS weighted_price,
       coalesce(sum(tonnes) FILTER (WHERE price IS NULL), 0) AS unpriced_tonnes
FROM (SELECT commodity, state, market, arrival_date, avg(modal_price) AS price FROM fact GROUP BY ALL)
FULL JOIN counted USING (commodity, state, market, arrival_date)
GROUP BY ALL
""")

ANOMALIES_WITH_ARRIVALS_SQL = over_fact(f"""{_COUNTED}
SELECT q.*, c.tonnes AS arrivals_tonnes, u.usual AS usual_tonnes, c.tonnes / u.usual AS arrivals_ratio
FROM (SELECT {", ".join(RAW_COLUMNS)}, price_z_score FROM fact WHERE anomaly_flag = 1) q
LEFT JOIN counted c USING (commodity, state, market, arrival_date)
LEFT JOIN (
    SELECT k.*, avg(tonnes) AS usual
    FROM (SELECT DISTINCT commodity, state, market, arrival_date FROM fact WHERE anomaly_flag = 1) k
    JOIN counted c ON c.commodity = k.commodity AND c.state = k.state AND c.market = k.market
     AND c.arrival_date BETWEEN k.arrival_date - 30 AND k.arrival_date - 1
    GROUP BY ALL
) u USING (commodity, state, market, arrival_date)
""")
