"""Combining one-row results with other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Append the columns of a one-row aggregate (a global total, maximum, percentile...) to every row.

    ``scalars`` must be a global aggregate, which has exactly one row, so the
    broadcast side is one row whatever the data size. The match is an
    equi-join on a constant key: a broadcast hash join, never a product.
    """
    key = "_scalar_key"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(scalars.withColumn(key, F.lit(0))), key)
        .drop(key)
    )
