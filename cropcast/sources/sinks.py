"""Writing results: tables, CSV exports, one-row JSON reports, Markdown text, and atomic publishing.

Paths go through Hadoop's FileSystem API, so the same code works on local
disks, HDFS and object stores that Spark can write to.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cropcast.config import FACT_COLUMNS
from cropcast.session import ensure_checkpoint_dir

OUTPUT_DIR_CONF = "cropcast.output.dir"


def output_folder(spark: SparkSession, name: str) -> str:
    """The folder for the runs of the job ``name``, under the one that ``cropcast.output.dir`` names.

    Without that setting it lies in the session's own checkpoint folder, where
    later sessions don't find it.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}"


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.getFileStatus(p).isDirectory())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> None:
    """Parquet table, optionally partitioned (e.g. the fact by commodity and year)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


#: Lines of one CSV file at most: files whose values may hold line breaks are each read by a single task.
ROWS_A_CSV_FILE = 1_000_000


def write_csv_export(
    df: DataFrame,
    path: str,
    order_by: list[str] | None = None,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    null: str = "",
    header: bool = True,
    compression: str = "none",
) -> None:
    """CSV with a header and ISO dates, in ``order_by`` order across files; NULL is written as ``null``.

    Quotation marks are doubled and backslashes are plain text, as ``read_csv_export`` expects.
    """
    out = df.orderBy(*order_by) if order_by else df
    (
        out.write.mode(mode)
        .partitionBy(*partition_by)
        .option("header", header)
        .option("dateFormat", "yyyy-MM-dd")
        .option("nullValue", null)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", ROWS_A_CSV_FILE)
        .option("compression", compression)
        .csv(path)
    )


def read_csv_export(spark: SparkSession, path: str | list[str], columns: Sequence[str], null: str = "") -> DataFrame:
    """All-text rows of ``write_csv_export`` folders; values may hold commas, quotation marks and line breaks."""
    schema = ", ".join(f"`{name}` string" for name in columns)
    return spark.read.schema(schema).options(header=True, multiLine=True, escape='"', nullValue=null).csv(path)


def write_json_report(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """A small report (e.g. the one-row cleaning audit) as JSON lines in one file."""
    df.coalesce(1).write.mode(mode).json(path)


def write_text_lines(lines: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Ordered (line_no, text) rows as one text file (reports are short)."""
    lines.repartition(1).sortWithinPartitions("line_no").select("text").write.mode(mode).text(path)


def join_parts(spark: SparkSession, folder: str, path: str, first_line: str = "") -> None:
    """One plain file from the part files of a written folder, in their order, after an optional first line.

    The bytes pass through the driver, a buffer at a time, so this is for reports of bounded size.
    """
    fs, target = _fs(spark, path)
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    out = fs.create(target, False)
    try:
        if first_line:
            out.write(bytearray(f"{first_line}\n".encode("utf-8")))
        for name in sorted(n for n in list_names(spark, folder) if n.startswith("part-")):
            part = fs.open(jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}"))
            jvm.org.apache.hadoop.io.IOUtils.copyBytes(part, out, conf, False)
            part.close()
    finally:
        out.close()


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically: write a unique temporary name, then rename it.

    The target must not exist yet; nothing is ever overwritten or deleted.
    """
    fs, target = _fs(spark, path)
    jvm = spark._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".{target.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise OSError(f"could not publish {path}")


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """Contents of a small text file, or None when it is absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def publish_run(spark: SparkSession, out_dir: str, run_name: str) -> None:
    """Publish a finished run folder by adding one marker file, created atomically.

    Each run writes into its own folder and is published by a new marker
    ``_published/<run_name>``; readers take the latest marker, so a rerun
    replaces the published outputs all at once or not at all. Run names
    start with a UTC timestamp so that they sort in time order.
    """
    write_small_file(spark, f"{out_dir.rstrip('/')}/_published/{run_name}", json.dumps({"run": run_name}))


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """The folder of the latest published run, if any."""
    names = sorted(n for n in list_names(spark, f"{out_dir.rstrip('/')}/_published") if not n.startswith("."))
    if not names:
        return None
    return f"{out_dir.rstrip('/')}/{names[-1]}"


def new_run_name() -> str:
    """A run folder name that sorts by start time and is unique."""
    return dt.datetime.now(dt.timezone.utc).strftime("run-%Y%m%dT%H%M%S%fZ-") + uuid.uuid4().hex[:8]


def row_count_manifest(spark: SparkSession, outputs: dict[str, DataFrame]) -> DataFrame:
    """(output, rows) for a set of written outputs, counted from what was written."""
    rows = [(name, df.count()) for name, df in outputs.items()]
    return spark.createDataFrame(rows, "output string, rows bigint").orderBy("output")


def read_published_fact(spark: SparkSession, out_dir: str) -> DataFrame:
    """The fact of the latest published cleaning run under ``out_dir``; clear error when none exists."""
    run = current_run(spark, out_dir)
    if run is None:
        raise FileNotFoundError(f"no published cleaning run under {out_dir}")
    return spark.read.parquet(f"{run}/quote_fact").select(*FACT_COLUMNS)
