"""State boundary shapes: exterior rings for drawing and the mean price per shape.

Coordinates arrive as GeoJSON text; they are parsed with ``from_json``
by geometry type, never in Python.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.config import BOUNDARY_ALIASES
from cropcast.functions.text import map_values

_POLYGON = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"


def boundary_rings(features: DataFrame) -> DataFrame:
    """One row per exterior ring: the first ring of a Polygon, of each MultiPolygon part.

    Other geometry types, NULL geometry or empty coordinates give no rows.
    """
    gtype = F.col("geometry.type")
    coords = F.col("geometry.coordinates")
    poly = F.from_json(coords, _POLYGON)
    multi = F.from_json(coords, _MULTI)
    rings = (
        F.when(gtype == "Polygon", F.array(F.try_element_at(poly, F.lit(1))))
        .when(gtype == "MultiPolygon", F.transform(multi, lambda part: F.try_element_at(part, F.lit(1))))
    )
    exploded = features.select(
        "feature_no", F.col("properties.st_nm").alias("st_nm"), F.posexplode_outer(rings).alias("ring_no", "ring")
    )
    return exploded.where(F.col("ring").isNotNull() & (F.size("ring") > 0)).select(
        "feature_no", "st_nm", F.col("ring_no").cast("int").alias("ring_no"), "ring"
    )


def state_map_values(
    features: DataFrame, q: DataFrame, aliases: Mapping[str, str] = BOUNDARY_ALIASES
) -> DataFrame:
    """Each boundary feature with its canonical state name and that state's mean price and quote count.

    The per-state aggregate is joined to the (fixed-size) feature list;
    features with no matching quotes keep NULL price and 0 quotes.
    """
    shapes = features.select(
        "feature_no",
        F.col("properties.st_nm").alias("st_nm"),
        map_values(F.col("properties.st_nm"), aliases).alias("state"),
    )
    per_state = q.groupBy("state").agg(
        F.avg("modal_price").alias("avg_modal_price"), F.count(F.lit(1)).alias("quotes")
    )
    return shapes.join(per_state, "state", "left").select(
        "feature_no", "st_nm", "state", "avg_modal_price",
        F.coalesce(F.col("quotes"), F.lit(0)).cast("bigint").alias("quotes"),
    )
