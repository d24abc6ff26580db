"""Reading a growing Parquet table as a stream of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.sources.sinks import is_folder


def read_table_stream(spark: SparkSession, path: str) -> DataFrame:
    """New files of the table at ``path``, each read once, whatever timestamps its rows carry.

    The table is a folder of Parquet files or a single file, which the stream
    reads through its parent folder.
    """
    stream = spark.readStream.schema(spark.read.parquet(path).schema)
    if is_folder(spark, path):
        return stream.parquet(path)
    folder, _, name = path.rpartition("/")
    return stream.option("pathGlobFilter", name).parquet(folder)
