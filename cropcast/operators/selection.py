"""Exact quantiles of groups of any size, by distributed selection.

``percentile`` and ``median`` gather all distinct values of a group in one
task. Here the distinct values are spread by range over many tasks instead.
Row counts per range tell which range holds a wanted rank, and only that range
is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.session import write_interim


def value_ranges(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """(group, value, copies, part): the distinct values of each group, written in ranges of similar size.

    ``part`` numbers the ranges upwards. A value's copies are counted before
    the shuffle, so a frequent value is no larger than others. The numbers hold
    for later readers because they are written with the rows.
    """
    # The constant keeps the group from having no fields when there are no keys.
    group = F.struct(F.lit(True).alias("_"), *keys).alias("group")
    known = rows.where(F.col(value).isNotNull()).select(group, F.col(value).alias("value"))
    counts = known.groupBy("group", "value").agg(F.count("*").alias("copies"))
    return write_interim(
        counts.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()), "value-ranges"
    )


def wanted_ranks(ranges: DataFrame, fractions: Sequence[float]) -> DataFrame:
    """(group, part, total, wanted): the ranges that hold a wanted rank, with those ranks counted from the range's start.

    A fraction of a group of n lies at position ``fraction * (n - 1)``, that is
    on one row or between two; both are wanted.
    """
    group = Window.partitionBy("group")
    sizes = ranges.groupBy("group", "part").agg(F.sum("copies").alias("size")).select(
        "group", "part", "size",
        (F.sum("size").over(group.orderBy("part")) - F.col("size")).alias("before"),
        F.sum("size").over(group).alias("total"),
    )
    ranks = [
        F.struct(F.lit(k).alias("fraction"), F.lit(upper).alias("upper"), (end(at) - F.col("before")).alias("rank"))
        for k, at in enumerate((F.col("total") - 1) * fraction for fraction in fractions)
        for upper, end in ((False, F.floor), (True, F.ceil))
    ]
    held = F.filter(F.array(*ranks), lambda wanted: (wanted["rank"] >= 0) & (wanted["rank"] < F.col("size")))
    return sizes.select("group", "part", "total", held.alias("wanted")).where(F.size("wanted") > 0)


def exact_quantiles(rows: DataFrame, keys: Sequence[str], value: str, quantiles: Mapping[str, float]) -> DataFrame:
    """(keys, rows, one column per quantile): exact quantiles of ``value``, interpolated as ``percentile`` does.

    ``quantiles`` maps column names to fractions from 0 to 1. Null values are
    left out, and groups without any other value give no row; null keys form a
    group. ``rows`` counts the values.
    """
    ranges, fractions = value_ranges(rows, keys, value), list(quantiles.values())
    through = F.sum("copies").over(Window.partitionBy("group", "part").orderBy("value"))
    sorted_ranges = ranges.join(wanted_ranks(ranges, fractions), ["group", "part"]).withColumn("through", through)
    here = F.filter(
        "wanted",
        lambda wanted: (wanted["rank"] < F.col("through")) & (wanted["rank"] >= F.col("through") - F.col("copies")),
    )
    found = sorted_ranges.select("group", "total", "value", F.explode(here).alias("hit"))

    def quantile(k: int, fraction: float) -> Column:
        lower, upper = (
            F.max(F.when((F.col("hit.fraction") == k) & (F.col("hit.upper") == side), F.col("value")))
            for side in (False, True)
        )
        position = (F.col("total") - 1) * fraction
        share = position - F.floor(position)
        return F.when(lower == upper, lower).otherwise((1 - share) * lower + share * upper)

    return found.groupBy("group", "total").agg(
        *(quantile(k, fraction).alias(name) for k, (name, fraction) in enumerate(quantiles.items()))
    ).select(*(F.col("group")[key].alias(key) for key in keys), F.col("total").alias("rows"), *quantiles)
