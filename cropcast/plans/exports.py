"""The result files of the daily run, under the fixed names by which other teams fetch them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import anomalies as A
from cropcast.operators import forecast as FC
from cropcast.operators import insights as I
from cropcast.operators import quality as Q
from cropcast.operators import reports as R
from cropcast.operators import timeseries as TS
from cropcast.plans.tables import fact
from cropcast.sources import sinks

#: Reports with a row for each flagged quote, which grow with the fact.
QUOTE_LISTS = ("06_anomaly_flagged_records.csv", "anomaly_report.csv")
FORECAST_CROPS = ("Onion", "Tomato")


def result_files(q: DataFrame) -> dict[str, DataFrame]:
    """The content of every result file, computed from the fact ``q``: tables for CSV files, numbered lines for texts."""
    tables = {
        "01_state_commodity_avg_prices.csv": R.state_commodity_prices(q),
        "02_top_10_expensive_markets.csv": R.top_markets(q, 10),
        "03_bottom_10_cheapest_markets.csv": R.bottom_markets(q, 10),
        "04_monthly_price_aggregation.csv": R.monthly_prices(q).orderBy("commodity", "year", "month_number"),
        "05_season_price_comparison.csv": R.season_prices(q),
        "06_anomaly_flagged_records.csv": R.flagged_records(q),
        "07_state_price_rankings.csv": R.state_price_rankings(q).orderBy("commodity", "state_price_rank", "state"),
        "08_year_over_year_price_change.csv": R.yearly_price_change(q).orderBy("commodity", "year"),
        "anomaly_report.csv": A.anomaly_report(q, strict=True),
    }
    for crop in FORECAST_CROPS:
        series = TS.daily_median_series(q.where(F.col("commodity") == crop), ["commodity"])
        tables[f"{crop.lower()}_forecast.csv"] = FC.forecast_future(series, ["commodity"]).orderBy("forecast_date")
    states = TS.daily_median_series(q)
    texts = {
        "anomaly_summary.md": A.anomaly_summary_lines(q),
        "automated_insights.txt": I.insight_digest(q),
        "forecast_accuracy.md": TS.accuracy_report_lines(FC.backtest(states, TS.SERIES)),
    }
    return tables | texts


def write_result_file(df: DataFrame, folder: str, name: str) -> tuple[str, int | None]:
    """Write one result file into ``folder``; returns its name and, for tables, the number of records.

    Files are plain ones, but for those in ``QUOTE_LISTS``: a list of quotes is
    a folder of that name, whose part files, each with a header, hold the rows
    in order.
    """
    spark = df.sparkSession
    if not name.endswith(".csv"):
        sinks.write_text_lines(df, f"{folder}/parts/{name}")
        sinks.join_parts(spark, f"{folder}/parts/{name}", f"{folder}/{name}")
        return name, None
    is_list = name in QUOTE_LISTS
    written = f"{folder}/{name}" if is_list else f"{folder}/parts/{name}"
    sinks.write_csv_export(df, written, header=is_list)
    if not is_list:
        sinks.join_parts(spark, written, f"{folder}/{name}", ",".join(df.columns))
    return name, sinks.read_csv_export(spark, f"{folder}/{name}", df.columns).count()


def run_export(q: DataFrame, out_dir: str, parallel_writes: int = 4) -> tuple[str, DataFrame]:
    """Write all result files from the fact ``q`` and publish them together under ``out_dir``.

    Returns the run's folder and (file_name, records). Nothing is written if
    the fact violates a table constraint. Readers of ``out_dir`` take the run
    that was published last, so its files replace those of earlier runs at once.
    """
    spark = q.sparkSession
    Q.raise_on_violations(Q.check_constraints(q), "rule")
    run = sinks.new_run_name()
    folder = f"{out_dir.rstrip('/')}/{run}"
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        rows = list(pool.map(lambda item: write_result_file(item[1], folder, item[0]), result_files(q).items()))
    sinks.publish_run(spark, out_dir, run)
    return folder, spark.createDataFrame(rows, "file_name string, records bigint")


def export_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the result files of the daily run into the output folder; lists them with their number of records."""
    return run_export(fact(spark, data_dir), sinks.output_folder(spark, "result-files"))[1]
