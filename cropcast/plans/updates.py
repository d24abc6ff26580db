"""Keeping the fact current as files land: each landing day's lines are added, and old ones are never cleaned again."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cropcast.config import FACT_COLUMNS, RAW_COLUMNS
from cropcast.operators import increments as N
from cropcast.operators import quality as Q
from cropcast.operators.cleaning import apply_row_rules, keep_rows
from cropcast.operators.features import add_calendar, flag_price_consistency, flag_volatility, flag_zscore
from cropcast.plans.tables import staged_lines, work_dir
from cropcast.sources import sinks

QUOTE_SCHEMA = (
    "state string, district string, market string, commodity string, variety string, grade string, arrival_date date, "
    "min_price double, max_price double, modal_price double, landed_on string, "
    "flags array<struct<landing_day: string, volatile: boolean>>, rolling_30d_avg double"
)
PRICE_SCHEMA = "commodity string, modal_price double, landed_on string, quotes bigint"
STATS_SCHEMA = "landing_day string, commodity string, old_mean double, old_deviation double, mean double, deviation double"
REPORT_SCHEMA = (
    "landing_day date, files bigint, lines bigint, new_quotes bigint, fact_rows bigint, anomaly_rows bigint, "
    "volatility_rows bigint, anomalies_raised bigint, anomalies_cleared bigint, volatility_raised bigint, "
    "volatility_cleared bigint"
)
REPORT_COLUMNS = [column.split()[0] for column in REPORT_SCHEMA.split(", ")]


class FactStore:
    """The cleaned quotes with their rolling means, one folder per commodity and month, and statistics that merge.

    Every update writes new folders and then one small state file that says
    which folder of each month counts, so an update that stops halfway changes
    nothing and can run again. Superseded folders are left in place. There are
    as many folders as months times commodities on the allow-list.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        names = sorted(n for n in sinks.list_names(spark, f"{self.folder}/state") if n.endswith(".json") and n[0] != ".")
        text = sinks.read_small_file(spark, f"{self.folder}/state/{names[-1]}") if names else None
        self.state = json.loads(text) if text else {"updates": 0, "months": {}, "moments": {}, "prices": None, "days": []}

    def moments(self) -> dict[str, N.Moments]:
        return {commodity: N.Moments(*known) for commodity, known in self.state["moments"].items()}

    def quotes(self, months: set[tuple[str, str]] | None = None) -> DataFrame:
        """Quotes of some (commodity, month) pairs, or all, with their rolling means."""
        names = {f"{commodity}_{month}" for commodity, month in months} if months is not None else set(self.state["months"])
        paths = [f"{self.folder}/{self.state['months'][name]}" for name in sorted(names & set(self.state["months"]))]
        rows = self.spark.read.schema(QUOTE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], QUOTE_SCHEMA)
        return rows.drop("landed_on", "flags")

    def add(self, landed: list[Row], quotes: DataFrame, months: list[Row]) -> None:
        """Add the cleaned ``quotes`` of some landing days, which lie in the given (commodity, month) pairs.

        ``landed`` has landing_day, files and lines of each day, in order.
        Reads and rewrites only months whose rolling means can change, once for
        all days.
        """
        name = f"update-{self.state['updates']:06d}-{uuid.uuid4().hex[:8]}"
        changed, read = set(), set()
        for commodity in {row.commodity for row in months}:
            to_change, to_read = N.touched_months(row.month for row in months if row.commodity == commodity)
            changed |= {(commodity, month) for month in to_change}
            read |= {(commodity, month) for month in to_read}
        part = F.concat_ws("_", "commodity", F.date_format("arrival_date", "yyyy-MM"))
        rows = N.with_added_quotes(self.quotes(read), quotes).withColumn("part", part)
        rewritten = rows.where(F.col("part").isin([f"{commodity}_{month}" for commodity, month in changed]))
        # Few files a month, but several where a month is too much for one task.
        rewritten.hint("rebalance", "part").write.partitionBy("part").parquet(f"{self.folder}/{name}/quotes")
        parts = [n.removeprefix("part=") for n in sinks.list_names(self.spark, f"{self.folder}/{name}/quotes") if n.startswith("part=")]
        paths = [f"{self.folder}/{name}/quotes/part={part}" for part in parts]
        written = self.spark.read.schema(QUOTE_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], QUOTE_SCHEMA)

        # One row for each landing day and commodity of the allow-list at most.
        added = N.added_moments(written).collect()
        moments, stats = self.moments(), []
        for day in landed:
            before = dict(moments)
            for row in added:
                if row.landed_on == day.landing_day:
                    moments[row.commodity] = before.get(row.commodity, N.Moments()).merged(N.Moments(*row[2:5]))
            for commodity, now in moments.items():
                was = before.get(commodity, N.Moments())
                stats.append((day.landing_day, commodity, was.mean, was.deviation, now.mean, now.deviation))
        prices = self.price_counts(written.where(F.col("landed_on") != N.EARLIER), f"{name}/prices")
        anomalies = N.anomaly_changes(prices, self.spark.createDataFrame(stats, STATS_SCHEMA))
        changes = {day.landing_day: {} for day in landed}
        for row in [*anomalies.collect(), *N.volatility_changes(written).collect()]:
            changes[row.landing_day] |= row.asDict()

        days = list(self.state["days"])
        for day in landed:
            last = days[-1] if days else {"fact_rows": 0, "volatility_rows": 0}
            new = sum(row["count"] for row in added if row.landed_on == day.landing_day)
            report = dict.fromkeys(REPORT_COLUMNS, 0) | changes[day.landing_day]
            flags = report.pop("new_flags", 0) + report["volatility_raised"] - report["volatility_cleared"]
            days.append(report | day.asDict() | {
                "new_quotes": new, "fact_rows": last["fact_rows"] + new, "volatility_rows": last["volatility_rows"] + flags,
            })
        state = {
            "updates": self.state["updates"] + 1,
            "months": self.state["months"] | {part: f"{name}/quotes/part={part}" for part in parts},
            "moments": moments, "prices": f"{name}/prices", "days": days,
        }
        sinks.write_small_file(self.spark, f"{self.folder}/state/{state['updates']:06d}.json", json.dumps(state))
        self.state = json.loads(json.dumps(state))

    def price_counts(self, new: DataFrame, name: str) -> DataFrame:
        """Write how many quotes each commodity has at each modal price: earlier ones, and the ``new`` ones by landing day."""
        key = ["commodity", "modal_price", "landed_on"]
        counts = new.groupBy(*key).agg(F.count(F.lit(1)).alias("quotes"))
        if self.state["prices"]:
            known = self.spark.read.schema(PRICE_SCHEMA).parquet(f"{self.folder}/{self.state['prices']}")
            known = known.withColumn("landed_on", F.lit(N.EARLIER)).groupBy(*key).agg(F.sum("quotes").alias("quotes"))
            counts = known.unionByName(counts)
        sinks.write_table(counts, f"{self.folder}/{name}")
        return self.spark.read.schema(PRICE_SCHEMA).parquet(f"{self.folder}/{name}")

    def fact(self) -> DataFrame:
        """The 23-column fact of everything added so far; z-scores come from the merged statistics."""
        stats = [(commodity, known.mean, known.deviation, known.count) for commodity, known in self.moments().items()]
        schema = "commodity string, commodity_mean double, commodity_std double, commodity_observations bigint"
        q = add_calendar(flag_price_consistency(self.quotes())).withColumn("price_range", F.col("max_price") - F.col("min_price"))
        scored = flag_zscore(flag_volatility(q), stats=self.spark.createDataFrame(stats, schema))
        return scored.select(*FACT_COLUMNS)

    def report(self) -> DataFrame:
        """One row per landing day: what was added, and which older quotes changed their flags."""
        rows = [tuple(day[name] for name in REPORT_COLUMNS) for day in self.state["days"]]
        text = self.spark.createDataFrame(rows, REPORT_SCHEMA.replace("landing_day date", "landing_day string"))
        return text.withColumn("landing_day", F.col("landing_day").cast("date"))


def add_landed_lines(store: FactStore, lines: DataFrame) -> None:
    """Add all ``lines`` that landed after the store's last landing day (in UTC), all days together.

    One row per landing day, and one per commodity and month, comes to the driver.
    """
    spark = store.spark
    days = store.state["days"]
    pending = lines.withColumn("landing_day", F.date_format("landed_at", "yyyy-MM-dd"))
    if days:
        pending = pending.where(F.col("landing_day") > days[-1]["landing_day"])
    folder = f"{store.folder}/lines-{uuid.uuid4().hex[:8]}"
    checked = apply_row_rules(pending, keep=("source_file", "landing_day"))
    checked.select("source_file", "landing_day", *RAW_COLUMNS, "reject_reason").write.partitionBy("landing_day").parquet(folder)
    schema = f"source_file string, {QUOTE_SCHEMA.split(', landed_on')[0]}, reject_reason string, landing_day string"
    checked = spark.read.schema(schema).parquet(folder)

    landed = checked.groupBy("landing_day").agg(F.countDistinct("source_file").alias("files"), F.count(F.lit(1)).alias("lines"))
    landed = landed.orderBy("landing_day").collect()
    if not landed:
        return
    good = keep_rows(checked, F.col("reject_reason").isNull(), [*RAW_COLUMNS, "landing_day"])
    months = good.select("commodity", F.date_format("arrival_date", "yyyy-MM").alias("month")).distinct().collect()
    store.add(landed, good, months)


def daily_fact_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring the stored fact up to date with all landed files, publish it, and report on every landing day.

    The store lies in the session's folder for this job and input, so a
    further call adds only what has landed since.
    """
    work = work_dir(spark, "daily-fact", data_dir)
    store = FactStore(spark, f"{work}/store")
    add_landed_lines(store, staged_lines(spark, data_dir))
    run = sinks.new_run_name()
    sinks.write_table(store.fact(), f"{work}/{run}/quote_fact", partition_by=["commodity", "year"])
    written = spark.read.parquet(f"{work}/{run}/quote_fact").select(*FACT_COLUMNS)
    Q.raise_on_violations(Q.check_constraints(written), "rule")
    sinks.publish_run(spark, work, run)
    return store.report()
