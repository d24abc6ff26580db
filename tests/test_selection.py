"""Exact quantiles against Spark's own, which hold a whole group in one task."""

from __future__ import annotations

from oracle import assert_frames_close, assert_same_rows, duck_connection
from pyspark.sql import functions as F

from cropcast.operators.selection import exact_quantiles, value_ranges
from cropcast.plans.dashboards import COMMODITY_QUANTILES_SQL, commodity_quantiles
from cropcast.session import write_interim

QUANTILES = {"least": 0.0, "q1": 0.25, "middle": 0.5, "p99": 0.99, "most": 1.0}


def plain_quantiles(rows, keys):
    at = {name: F.percentile("price", fraction).alias(name) for name, fraction in QUANTILES.items()}
    return rows.where("price IS NOT NULL").groupBy(*keys).agg(F.count("*").alias("rows"), *at.values())


def test_groups_of_all_sizes(spark):
    """One group holds most rows, one value most of another; some keys and prices are null."""
    n = F.col("id")
    crop = F.when(n % 3 > 0, "hot").when(n % 1000 == 0, "rare").when(n % 7 == 0, F.lit(None)).otherwise("often equal")
    price = F.when(n % 11 == 0, F.lit(None)).when((crop == "often equal") & (n % 10 > 0), 5.0).otherwise(
        F.round(F.exp(F.randn(7) * 3), 3)
    )
    rows = spark.range(60_000).select(crop.alias("crop"), (n % 2).alias("side"), price.alias("price"))
    rows = rows.union(spark.createDataFrame([("single", 0, 3.5), ("unpriced", 1, None)], rows.schema))
    rows = write_interim(rows, "prices")
    for keys in (["crop"], ["crop", "side"], []):
        assert_frames_close(exact_quantiles(rows, keys, "price", QUANTILES), plain_quantiles(rows, keys).where("rows > 0"))
    assert exact_quantiles(rows.limit(0), ["crop"], "price", QUANTILES).count() == 0


def test_no_range_holds_a_whole_large_group(spark):
    rows = spark.range(100_000).select(F.lit("hot").alias("crop"), F.rand(3).alias("price"))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")
    try:
        sizes = [row["count"] for row in value_ranges(rows, ["crop"], "price").groupBy("part").count().collect()]
    finally:
        spark.conf.set(merging, "true")
    assert sum(sizes) == 100_000
    assert max(sizes) < 2 * 100_000 / int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_commodity_quantiles(spark, sf_medium):
    assert_same_rows(commodity_quantiles(spark, sf_medium), duck_connection(sf_medium), COMMODITY_QUANTILES_SQL)
