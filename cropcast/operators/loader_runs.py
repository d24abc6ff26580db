"""Replay of feed loader runs: what each had to request, and the cursor it left."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A page is given up after this many failed attempts.
ATTEMPTS = 4
FIRST_DAYS_BACK, FULL_DAYS_BACK = 7, 365


def pages_given_up(failures: DataFrame) -> DataFrame:
    """load_id of every run in which all attempts of some page failed; repeated log rows don't count."""
    tries = failures.where(F.col("attempt").between(1, ATTEMPTS))
    pages = tries.groupBy("load_id", "request_commodity", "request_date", "page_offset")
    given_up = pages.agg(F.count_distinct("attempt").alias("tries")).where(F.col("tries") == ATTEMPTS)
    return given_up.select("load_id").distinct()


def feed_cursor_history(runs: DataFrame, failures: DataFrame) -> DataFrame:
    """One row per run: the requested days, whether a page gave up, and the cursor afterwards.

    A run with options requests fixed days and, if it succeeds, sets the
    cursor to the last of them, even backwards. A scheduled run requests the
    days after the cursor and can only move it forward. So the cursor is the
    latest end of range since the last successful run with options, and a
    running maximum replays all runs of a feed in one pass.
    """
    given_up = pages_given_up(failures).withColumn("gave_up", F.lit(True))
    today = F.to_date("started_at")
    fixed_from = (
        F.when(F.col("target_date").isNotNull(), F.col("target_date"))
        .when(F.col("days_back") > 0, F.date_sub(today, F.col("days_back")))
        .when(F.col("full_refresh"), F.date_sub(today, FULL_DAYS_BACK))
    )
    runs = runs.join(given_up, "load_id", "left").select(
        "load_id", "feed_id", "started_at",
        F.coalesce("gave_up", F.lit(False)).alias("gave_up"),
        fixed_from.alias("fixed_from"),
        F.coalesce("target_date", today).alias("until"),
    )
    in_order = Window.partitionBy("feed_id").orderBy("started_at", "load_id")
    resets = (F.col("fixed_from").isNotNull() & ~F.col("gave_up")).cast("int")
    runs = runs.withColumn("reset", F.sum(resets).over(in_order))
    since_reset = Window.partitionBy("feed_id", "reset").orderBy("started_at", "load_id")
    runs = runs.withColumn("cursor", F.max(F.when(~F.col("gave_up"), F.col("until"))).over(since_reset))
    before = F.lag("cursor").over(in_order)
    start = F.coalesce("fixed_from", F.date_add(before, 1), F.date_sub("until", FIRST_DAYS_BACK))
    runs = runs.withColumn("request_from", start).withColumn("requests", F.col("request_from") <= F.col("until"))
    succeeded = F.when(F.col("requests") & ~F.col("gave_up"), F.col("started_at"))
    return runs.select(
        "load_id", "feed_id",
        F.when(F.col("requests"), F.col("request_from")).alias("request_from"),
        F.when(F.col("requests"), F.col("until")).alias("request_to"),
        "gave_up",
        F.col("cursor").alias("last_ingested_date"),
        F.last(succeeded, ignorenulls=True).over(in_order).alias("last_run_utc"),
    )
