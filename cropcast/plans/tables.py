"""Reading the input tables of a data folder and building the shared fact from them.

Every job in this package takes ``(spark, data_dir)``: ``data_dir`` holds one
Parquet dataset per table (``<name>.parquet``). The fact, which most jobs
share, is written once per input version as a partitioned Parquet table in
the session's checkpoint folder and read from there (see ``fact``).
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cropcast.config import FACT_COLUMNS, SERIES_KEYS
from cropcast.operators.cleaning import apply_row_rules, passing_quotes, standardize_raw_quotes
from cropcast.operators.features import enrich_quotes
from cropcast.session import ensure_checkpoint_dir
from cropcast.sources.landing import stage_lines
from cropcast.sources.sinks import read_published_fact


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def work_dir(spark: SparkSession, name: str, data_dir: str) -> str:
    """The session's folder for what the job ``name`` keeps between calls about ``data_dir``."""
    source = hashlib.sha256(data_dir.encode()).hexdigest()[:16]
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{source}"


def staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of landed files with a usable header (see ``sources.landing``)."""
    lines = read_table(spark, data_dir, "price_quotes_raw")
    return stage_lines(read_table(spark, data_dir, "raw_files"), lines)


def cleaned_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct valid quotes with normalised names, parsed dates and numeric prices."""
    return standardize_raw_quotes(staged_lines(spark, data_dir))


def build_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23-column quote fact as one plan from the landed lines of ``data_dir``."""
    return enrich_quotes(cleaned_quotes(spark, data_dir))


#: Checked lines for each bucket of quotes; a task holds and sorts one bucket in memory.
LINES_A_BUCKET = 800_000


@contextmanager
def written_quotes(spark: SparkSession, checked_path: str, path: str) -> Iterator[DataFrame]:
    """Write the distinct valid quotes of written checked lines to ``path``, bucketed by series and day.

    The lines are shuffled once, for the removal of duplicates. Inside the
    ``with`` block the quotes are known by their buckets, so that
    ``enrich_quotes`` takes daily means and joins the rolling ones without
    shuffling them again. After it, the table's name is gone; its files stay.
    The number of buckets follows that of the lines, not their written size:
    lines that repeat much take few bytes in files but as much memory as others.
    """
    keys = [*SERIES_KEYS, "arrival_date"]
    checked = spark.read.parquet(checked_path)
    buckets = max(spark.sparkContext.defaultParallelism, -(-checked.count() // LINES_A_BUCKET))
    quotes = passing_quotes(checked).repartition(buckets, *keys).distinct()
    table = f"quotes_{uuid.uuid4().hex}"
    quotes.write.bucketBy(buckets, *keys).format("parquet").option("path", path).saveAsTable(table)
    try:
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


MATERIALIZE_CONF = "cropcast.fact.materialize"
PUBLISHED_CONF = "cropcast.fact.published"
_PUBLISHED: dict[tuple, str] = {}


def input_signature(spark: SparkSession, data_dir: str) -> tuple:
    """Paths, sizes and modification times of the fact's input files (a listing, no data read)."""
    jvm = spark._jvm
    sig = []
    for name in ("raw_files", "price_quotes_raw"):
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            sig.append((st.getPath().toString(), st.getLen(), st.getModificationTime()))
    return tuple(sorted(sig))


def _written_once(spark: SparkSession, data_dir: str, name: str, write: Callable[[str], None]) -> str:
    """The folder that ``write`` filled for this session and the current inputs.

    Written on first use: a failed attempt is forgotten, so the next call tries again.
    """
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), input_signature(spark, data_dir), name)
    if key not in _PUBLISHED:
        path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
        write(path)
        _PUBLISHED[key] = path
    return _PUBLISHED[key]


def _checked_folder(spark: SparkSession, data_dir: str) -> str:
    return _written_once(
        spark, data_dir, "checked-lines", lambda path: apply_row_rules(staged_lines(spark, data_dir)).write.parquet(path)
    )


def _fact_folder(spark: SparkSession, data_dir: str) -> str:
    def write(base: str) -> None:
        with written_quotes(spark, _checked_folder(spark, data_dir), f"{base}/quotes") as quotes:
            enrich_quotes(quotes).write.partitionBy("commodity", "year").parquet(f"{base}/fact")

    return f"{_written_once(spark, data_dir, 'quote-fact', write)}/fact"


def checked_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged lines with their cleaned values and first failed rule (``apply_row_rules``).

    Written once per session and input version; the fact is built from them (see ``fact``).
    """
    if spark.conf.get(MATERIALIZE_CONF, "true").lower() != "true":
        return apply_row_rules(staged_lines(spark, data_dir))
    return spark.read.parquet(_checked_folder(spark, data_dir))


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 23-column quote fact of ``data_dir``, built once per input version and session.

    The first call applies the row rules to the staged lines and writes the
    result, then the distinct valid quotes, then the fact (partitioned by
    commodity and year), all under the session's checkpoint folder. Later
    calls for the same unchanged inputs read those tables, so every report
    gets column pruning, filter pushdown and partition pruning instead of
    re-running the cleaning. Set ``cropcast.fact.materialize`` to ``false``
    to get the single un-materialised plan instead.

    When ``cropcast.fact.published`` names the output folder of a cleaning job
    or refresh over the same data, the fact that it published last is read and
    nothing is built.
    """
    published = spark.conf.get(PUBLISHED_CONF, None)
    if published:
        return read_published_fact(spark, published)
    if spark.conf.get(MATERIALIZE_CONF, "true").lower() != "true":
        return build_fact(spark, data_dir)
    return spark.read.parquet(_fact_folder(spark, data_dir)).select(*FACT_COLUMNS)
