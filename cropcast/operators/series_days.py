"""Market series as bucketed tables, and reports that need no shuffle on a series.

A series is one market's quotes of one commodity. The table holds one row per
series and day, so that even the busiest market stays small in its bucket. It
is bucketed by series and sorted by day: windows and groups on the series run
inside each bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import SERIES_KEYS

BUCKETS = 64


def series_days(q: DataFrame) -> DataFrame:
    """(series keys, arrival_date, quotes, price): quote count and mean modal price per series and day."""
    return q.groupBy(*SERIES_KEYS, "arrival_date").agg(
        F.count("*").alias("quotes"), F.avg("modal_price").alias("price")
    )


def write_series_days(q: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> None:
    """Write ``series_days`` of the fact ``q`` as the new bucketed table ``table``, with its files under ``path``.

    Choose ``buckets`` so that one bucket's days fit in a task. Each bucket is
    written as one file.
    """
    days = series_days(q).repartition(buckets, *SERIES_KEYS)
    writer = days.write.bucketBy(buckets, *SERIES_KEYS).sortBy(*SERIES_KEYS, "arrival_date")
    writer.format("parquet").option("path", path).saveAsTable(table)


def reporting_gaps(days: DataFrame) -> DataFrame:
    """Per series: its reported days, its longest gap and how long it has been silent.

    ``longest_gap`` counts the days without a quote between two reported days
    (0: none), ``gap_start`` is the last reported day before the earliest such
    gap (null: no gap). ``silent_days`` runs from the series' last day to the last day of any
    series.
    """
    following = F.lead("arrival_date").over(Window.partitionBy(*SERIES_KEYS).orderBy("arrival_date"))
    gap = F.coalesce(F.datediff(following, "arrival_date") - 1, F.lit(0))
    # Greatest gap first, then the earliest day, as the least of (-gap, day).
    longest = F.min(F.struct((-F.col("gap")).alias("gap"), F.col("arrival_date").alias("day")))
    per_series = days.withColumn("gap", gap).groupBy(*SERIES_KEYS).agg(
        F.min("arrival_date").alias("first_date"), F.max("arrival_date").alias("last_date"),
        F.count("*").alias("reported_days"), longest.alias("longest"),
    )
    latest = days.agg(F.max("arrival_date").alias("latest"))
    return per_series.join(F.broadcast(latest)).select(
        *SERIES_KEYS, "first_date", "last_date", "reported_days",
        (-F.col("longest.gap")).alias("longest_gap"),
        F.when(F.col("longest.gap") < 0, F.col("longest.day")).alias("gap_start"),
        F.datediff("latest", "last_date").alias("silent_days"),
    )


def price_climbs(days: DataFrame) -> DataFrame:
    """Per series, its longest climb: reported days in a row, each with a higher price than the one before.

    Among climbs of equal length the earliest counts. ``rises`` is the number
    of rises; series that never rose give no row.
    """
    series = Window.partitionBy(*SERIES_KEYS).orderBy("arrival_date")
    rose = F.coalesce(F.col("price") > F.lag("price").over(series), F.lit(False))
    climbs = days.withColumn("rose", rose).withColumn("climb", F.sum(F.when(F.col("rose"), 0).otherwise(1)).over(series))
    bounds = climbs.groupBy(*SERIES_KEYS, "climb").agg(
        F.count_if("rose").alias("rises"),
        F.min("arrival_date").alias("start_date"), F.max("arrival_date").alias("end_date"),
        F.min("price").alias("start_price"), F.max("price").alias("end_price"),
    ).where("rises > 0")
    fields = ["start_date", "end_date", "start_price", "end_price"]
    longest = F.min(F.struct((-F.col("rises")).alias("order"), *fields))
    found = bounds.groupBy(*SERIES_KEYS).agg(longest.alias("longest"))
    return found.select(
        *SERIES_KEYS, (-F.col("longest.order")).alias("rises"), *(f"longest.{field}" for field in fields),
        (100 * (F.col("longest.end_price") / F.col("longest.start_price") - 1)).alias("rise_pct"),
    )
