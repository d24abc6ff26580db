"""Worklists for price audits: quotes that contradict each other, and markets that stray from their peers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import PRICE_COLUMNS, SERIES_KEYS

QUOTE_KEYS = ("state", "district", "market", "commodity", "variety", "grade", "arrival_date")
#: A day diverges when its price is further than this from the median of the peers.
DIVERGENCE_PCT = 30.0


def conflicting_quotes(lines: DataFrame) -> DataFrame:
    """Quotes of one market, variety, grade and day that exist with different prices.

    ``lines`` holds cleaned quotes with their ``source_file`` and its
    ``landed_at``. A version is a distinct set of prices and arrives with the
    first file that holds it; ``revised`` tells whether versions arrived at
    different times. The range of each price per hashed market and day tells
    which lines can be in conflict; only these are compared as a whole.
    """
    lines = lines.withColumn("_quote", F.xxhash64(*QUOTE_KEYS))
    ranges = lines.groupBy("_quote").agg(
        *[F.min(p).alias(f"least_{p}") for p in PRICE_COLUMNS], *[F.max(p).alias(f"most_{p}") for p in PRICE_COLUMNS]
    )
    differing = ranges.where(" or ".join(f"least_{p} < most_{p}" for p in PRICE_COLUMNS)).select("_quote")
    once = lines.join(differing, "_quote", "left_semi").groupBy(*QUOTE_KEYS, *PRICE_COLUMNS, "source_file").agg(
        F.min("landed_at").alias("landed_at")
    )
    # Numbered first: rows dealt out by market and day serve all that follows.
    version = F.dense_rank().over(Window.partitionBy(*QUOTE_KEYS).orderBy(*PRICE_COLUMNS))
    arrival = F.min("landed_at").over(Window.partitionBy(*QUOTE_KEYS, *PRICE_COLUMNS))
    groups = once.withColumn("version", version).withColumn("arrival", arrival).groupBy(*QUOTE_KEYS).agg(
        F.max("version").cast("long").alias("versions"),
        F.count_distinct("source_file").alias("files"),
        F.min("arrival").alias("first_landed_at"),
        F.max("arrival").alias("last_landed_at"),
        F.min("modal_price").alias("lowest_modal_price"),
        F.max("modal_price").alias("highest_modal_price"),
    )
    spread = F.col("highest_modal_price") - F.col("lowest_modal_price")
    return groups.where("versions > 1").select(
        *QUOTE_KEYS, "versions", "files", "first_landed_at", "last_landed_at",
        (F.col("first_landed_at") != F.col("last_landed_at")).alias("revised"),
        "lowest_modal_price", "highest_modal_price",
        (100 * spread / F.col("lowest_modal_price")).alias("spread_pct"),
    )


def peer_medians(day_prices: DataFrame) -> DataFrame:
    """``day_prices`` with ``peer_median``: the median price of the state's other markets that day.

    Days on which no other market reported the commodity are left out. A median
    of all rows but one lies among three neighbours at the middle of the sorted
    group, so markets are never paired with each other.
    """
    group = Window.partitionBy("commodity", "state", "arrival_date")
    placed = day_prices.withColumns({
        "place": F.row_number().over(group.orderBy("day_price", "district", "market")),
        "markets": F.count("*").over(group),
    })
    middle = F.floor(F.col("markets") / 2)
    near = placed.withColumns({
        f"price_{k}": F.max(F.when(F.col("place") == middle + k, F.col("day_price"))).over(group) for k in range(3)
    })
    lower = F.when(middle < F.col("place"), F.col("price_0")).otherwise(F.col("price_1"))
    upper = F.when(middle + 1 < F.col("place"), F.col("price_1")).otherwise(F.col("price_2"))
    median = F.when(F.col("markets") % 2 == 0, lower).otherwise((lower + upper) / 2)
    return near.where("markets > 1").select(*day_prices.columns, median.alias("peer_median"))


def diverging_markets(quotes: DataFrame) -> DataFrame:
    """One row per commodity and market: how often its day prices stray from those of its peers.

    A streak is a run of diverging days among the compared ones, so days
    without a peer don't end it.
    """
    days = quotes.groupBy(*SERIES_KEYS, "arrival_date").agg(F.avg("modal_price").alias("day_price"))
    divergence = 100 * (F.col("day_price") - F.col("peer_median")) / F.col("peer_median")
    compared = peer_medians(days).withColumn("divergence", divergence)
    compared = compared.withColumn("diverges", (F.abs("divergence") > DIVERGENCE_PCT).cast("long"))
    so_far = Window.partitionBy(*SERIES_KEYS).orderBy("arrival_date")
    streaks = compared.withColumn("calm_days", F.sum(1 - F.col("diverges")).over(so_far))
    streaks = streaks.groupBy(*SERIES_KEYS, "calm_days").agg(
        F.count("*").alias("days"),
        F.sum("diverges").alias("streak"),
        F.sum("divergence").alias("total"),
        F.max(F.when(F.col("diverges") == 1, F.col("arrival_date"))).alias("last"),
    )
    return streaks.groupBy(*SERIES_KEYS).agg(
        F.sum("days").alias("days_compared"),
        F.sum("streak").alias("diverging_days"),
        (F.sum("streak") / F.sum("days")).alias("diverging_share"),
        (F.sum("total") / F.sum("days")).alias("mean_divergence_pct"),
        F.max("streak").alias("longest_streak"),
        F.max("last").alias("last_diverging_date"),
    )
