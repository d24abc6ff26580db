"""Incremental landing of feed records from the stream of feed responses.

Pages, landed records and the state are kept by request day, so a micro-batch
touches only the days that its own pages were asked for. ``FeedLander.land_batch``:

1. writes the batch's pages, partitioned by request day;
2. audits the fetches of those days over all their pages, earlier ones
   included, so a fetch that straddles batches is still judged whole;
3. lands the records of complete fetches as raw CSV, one folder a day, labelled
   with the request dates it covers. It replaces what the label held before:
   records that a later look-back run adds come in, and records of a fetch that
   has failed since go out;
4. publishes the batch by one small state file: where each label's current
   records lie, and the cursor (``last_ingested_date``, ``last_run_utc``). The
   cursor stays before the first request on which a page gave up, until another
   run completes that request.

Nothing counts before the state file exists, so a batch may stop anywhere and
run again. An empty batch writes nothing, and a batch that was published is not
landed twice. Spark's checkpoint of the source offsets does the rest.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.config import RAW_COLUMNS
from cropcast.sources import sinks
from cropcast.sources.feed import audit_feed_fetches, landed_feed_records
from cropcast.streaming.table_stream import read_table_stream

LANDED_COLUMNS = ("request_commodity", "request_date", *RAW_COLUMNS)
#: How a missing value is written in landed files, where an empty text is a value.
NULL_TEXT = "\\N"
UNREADABLE_DAY = "unknown"


def request_day() -> Column:
    """The request date as ISO text, by which everything is filed."""
    day = F.try_to_date(F.col("request_date"), "dd/MM/yyyy")
    return F.coalesce(F.date_format(day, "yyyy-MM-dd"), F.lit(UNREADABLE_DAY))


class FeedLander:
    """Lands complete fetches from micro-batches of feed attempts under ``out_dir``."""

    def __init__(self, spark: SparkSession, out_dir: str):
        self.spark = spark
        self.out_dir = out_dir.rstrip("/")
        self.pages_path = f"{self.out_dir}/pages"
        self.state_path = f"{self.out_dir}/state"

    def land_batch(self, batch: DataFrame, batch_id: int) -> None:
        state = self.state()
        if batch_id <= state.get("batch_id", -1) or batch.isEmpty():
            return
        name = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        batch.withColumn("day", request_day()).write.partitionBy("day").parquet(f"{self.pages_path}/batch={name}")
        days = state.get("days", {})
        folders = sinks.list_names(self.spark, f"{self.pages_path}/batch={name}")
        touched = [folder.removeprefix("day=") for folder in folders if folder.startswith("day=")]
        for day in touched:
            days.setdefault(day, {"batches": []})["batches"].append(name)
        paths = [f"{self.pages_path}/batch={batch_name}/day={day}" for day in touched for batch_name in days[day]["batches"]]
        self.land(self.spark.read.schema(batch.schema).parquet(*paths), name, days, touched)
        text = json.dumps({"batch_id": batch_id, **cursor_after(days), "days": days})
        sinks.write_small_file(self.spark, f"{self.state_path}/{batch_id:012d}.json", text)

    def land(self, seen: DataFrame, name: str, days: dict, touched: list[str]) -> None:
        """Write the touched days' records anew and note in ``days`` where they lie and how their requests stand.

        ``seen`` holds every page received so far for these days.
        """
        folder = f"{self.out_dir}/landed-{name}"
        day = F.coalesce(F.date_format("request_date", "yyyy-MM-dd"), F.lit(UNREADABLE_DAY))
        records = landed_feed_records(seen).withColumn("label", F.concat_ws("_", day, day))
        sinks.write_csv_export(records, folder, partition_by=["label"], null=NULL_TEXT)
        labels = sinks.list_names(self.spark, folder)

        complete = F.max(F.col("status") == "complete")
        gave_up = F.max(F.col("status") == "failed") & ~complete
        requests = audit_feed_fetches(seen).groupBy("request_commodity", "request_date").agg(
            complete.alias("complete"), gave_up.alias("gave_up")
        )
        by_day = requests.groupBy(request_day().alias("day")).agg(F.max("complete"), F.max("gave_up"))
        # One row for each day that the batch touched.
        standing = {day: (landed, stuck) for day, landed, stuck in by_day.collect()}
        for day in touched:
            days[day]["complete"], days[day]["gave_up"] = standing[day]
            days[day]["records"] = f"landed-{name}/label={day}_{day}" if f"label={day}_{day}" in labels else None

    def state(self) -> dict:
        """The state after the latest published batch, or an empty one."""
        names = sorted(n for n in sinks.list_names(self.spark, self.state_path) if n.endswith(".json") and n[0] != ".")
        return json.loads(sinks.read_small_file(self.spark, f"{self.state_path}/{names[-1]}")) if names else {}

    def landed(self) -> DataFrame:
        """Every landed record once, with the request date parsed."""
        folders = [f"{self.out_dir}/{known['records']}" for known in self.state().get("days", {}).values() if known["records"]]
        if folders:
            rows = sinks.read_csv_export(self.spark, folders, LANDED_COLUMNS, null=NULL_TEXT)
        else:
            rows = self.spark.createDataFrame([], ", ".join(f"{name} string" for name in LANDED_COLUMNS))
        return rows.withColumn("request_date", F.col("request_date").cast("date"))


def cursor_after(days: dict) -> dict:
    """The last request date that is landed with nothing stuck before it, and the time of this run."""
    dated = {day: known for day, known in days.items() if day != UNREADABLE_DAY}
    stuck = min((day for day, known in dated.items() if known["gave_up"]), default=None)
    landed = [day for day, known in dated.items() if known["complete"] and (stuck is None or day < stuck)]
    return {
        "last_ingested_date": max(landed, default=None),
        "last_run_utc": dt.datetime.now(dt.timezone.utc).isoformat(),
        "page_gave_up": stuck is not None,
    }


def ingest_feed(spark: SparkSession, pages_path: str, out_dir: str, checkpoint_dir: str):
    """Run the incremental landing over the feed responses at ``pages_path`` until caught up.

    Uses ``trigger(availableNow=True)``: everything that has arrived is
    processed, the offsets are checkpointed, and the query stops.
    """
    lander = FeedLander(spark, out_dir)
    stream = read_table_stream(spark, pages_path)
    query = (
        stream.writeStream.foreachBatch(lander.land_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return lander
