"""SparkSession settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import os
import re
import shutil
import tempfile
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "cropcast",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with UTC time, adaptive execution and no web UI.

    The package itself is sent to the executors, whose Python workers run
    parts of it (forecasts, for example).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    spark.sparkContext.addPyFile(package_archive())
    return spark


def package_archive() -> str:
    """A zip of this package, for ``SparkContext.addPyFile``; returns its path on the driver."""
    package = Path(__file__).resolve().parent
    folder = tempfile.mkdtemp(prefix="cropcast-zip-")
    return shutil.make_archive(os.path.join(folder, package.name), "zip", package.parent, package.name)


def is_single_machine(spark: SparkSession) -> bool:
    """Whether driver and executors share one process, so that local folders are shared too."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from ``spark.checkpoint.dir``.

    Raises ValueError when a cluster session has none: executors cannot share
    a local folder. Only a ``local[...]`` session falls back to a fresh
    temporary folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not is_single_machine(spark):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="cropcast-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def write_interim(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new Parquet table in the shared checkpoint folder and read it back.

    Cuts the lineage and keeps column pruning: a lost executor costs a re-read
    of files, not a recomputation. The schema is passed on, so an empty table
    works too.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
