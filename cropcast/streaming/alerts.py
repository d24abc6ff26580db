"""Alerts for unusual feed prices, raised as responses arrive and judged against the published fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.config import ANOMALY_Z, FEED_DATE_FORMATS, RAW_COLUMNS, ROLLING_DAYS, SERIES_KEYS, VOLATILITY_THRESHOLD
from cropcast.operators.cleaning import apply_row_rules, keep_rows
from cropcast.operators.features import commodity_stats, daily_series_means, mean_of_days_before, zscore_column
from cropcast.session import write_interim
from cropcast.sources import sinks
from cropcast.sources.feed import normalize_feed_records
from cropcast.streaming.table_stream import read_table_stream

ALERT_COLUMNS = (*RAW_COLUMNS, "first_seen_at", "price_z_score", "recent_price", "deviation_pct")


class PriceWatch:
    """Judges batches of feed pages and keeps the alerts under ``out_dir``.

    Commodity statistics and the daily means of each series are taken from the
    fact once and written, so a batch reads no more than the series it quotes.
    """

    def __init__(self, spark: SparkSession, fact: DataFrame, out_dir: str):
        self.spark = spark
        base = f"{out_dir.rstrip('/')}/{sinks.new_run_name()}"
        sinks.write_table(commodity_stats(fact), f"{base}/commodities")
        sinks.write_table(daily_series_means(fact), f"{base}/series_days")
        self.commodities = spark.read.parquet(f"{base}/commodities")
        self.series_days = spark.read.parquet(f"{base}/series_days")
        self.path = f"{out_dir.rstrip('/')}/alerts"

    def judge(self, quotes: DataFrame) -> DataFrame:
        """The quotes far from their commodity's mean or from their own series' mean of the last 30 days.

        ``quotes`` are read several times, so pass a written table.
        """
        day = F.unix_date("arrival_date")
        first, last = quotes.agg(F.min(day) - ROLLING_DAYS, F.max(day)).first()
        series = self.series_days.where(day.between(F.lit(first), F.lit(last)))
        series = series.join(quotes.select(*SERIES_KEYS).distinct(), list(SERIES_KEYS), "left_semi")
        recent = mean_of_days_before(quotes, series, "daily_mean", SERIES_KEYS, ROLLING_DAYS, "recent_price")
        judged = quotes.join(self.commodities, "commodity", "left").withColumn("price_z_score", zscore_column())
        judged = judged.join(recent.drop("daily_mean"), [*SERIES_KEYS, "arrival_date"], "left")
        change = F.try_divide(100 * (F.col("modal_price") - F.col("recent_price")), F.col("recent_price"))
        judged = judged.withColumn("deviation_pct", change)
        unusual = (F.abs("price_z_score") > ANOMALY_Z) | (F.abs("deviation_pct") > 100 * VOLATILITY_THRESHOLD)
        return judged.where(unusual).select(*ALERT_COLUMNS)

    def watch_batch(self, pages: DataFrame, batch_id: int) -> None:
        """Add the alerts of one batch of pages; a quote that was reported already raises none.

        A page that was fetched earlier but arrives later corrects the time of
        an alert. A batch that runs again replaces its own folder only. Pages are
        spread over the tasks first, as one file may hold them all, and their
        cleaned quotes are written, so that each record is cleaned once.
        """
        records = normalize_feed_records(pages.repartition("page_id"), keep=["fetched_at"])
        checked = apply_row_rules(records, date_formats=FEED_DATE_FORMATS, keep=["fetched_at"])
        good = keep_rows(checked, F.col("reject_reason").isNull(), ["fetched_at", *RAW_COLUMNS])
        quotes = good.groupBy(*RAW_COLUMNS).agg(F.min("fetched_at").alias("first_seen_at"))
        alerts = self.judge(write_interim(quotes, "feed-quotes"))
        earlier = self.sightings(alerts.schema).where(F.col("batch_id") < batch_id)
        known = earlier.groupBy(*RAW_COLUMNS).agg(F.min("first_seen_at").alias("known_at"))
        fresh = alerts.join(known, list(RAW_COLUMNS), "left").where("known_at is null or first_seen_at < known_at")
        fresh.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def sightings(self, schema) -> DataFrame:
        """What every batch added."""
        full = ", ".join(f"{field.name} {field.dataType.simpleString()}" for field in schema if field.name != "batch_id") + ", batch_id int"
        if not sinks.path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(self.path)

    def alerts(self) -> DataFrame:
        """One row per unusual quote, as it was first seen."""
        values = F.min_by(F.struct(*ALERT_COLUMNS[len(RAW_COLUMNS) :]), "first_seen_at").alias("seen")
        return self.spark.read.parquet(self.path).groupBy(*RAW_COLUMNS).agg(values).select(*RAW_COLUMNS, "seen.*")


def watch_feed(spark: SparkSession, pages_path: str, fact: DataFrame, out_dir: str, checkpoint_dir: str) -> DataFrame:
    """Judge all feed responses that have arrived since the last call; returns every alert so far."""
    watch = PriceWatch(spark, fact, out_dir)
    query = (
        read_table_stream(spark, pages_path)
        .writeStream.foreachBatch(watch.watch_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return watch.alerts()
