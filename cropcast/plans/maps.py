"""Map jobs: boundary rings for drawing and the mean quote price per boundary feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropcast.plans.sql import over_fact
from cropcast.plans.tables import fact, read_table
from cropcast.sources import boundaries


def boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exterior rings of the state boundary shapes."""
    return boundaries.boundary_rings(read_table(spark, data_dir, "boundary_features"))


def state_map_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each boundary feature with its canonical state and that state's mean quote price."""
    return boundaries.state_map_values(read_table(spark, data_dir, "boundary_features"), fact(spark, data_dir))


STATE_MAP_VALUES_SQL = over_fact("""
SELECT b.feature_no, b.properties.st_nm AS st_nm, b.state, s.a AS avg_modal_price, coalesce(s.n, 0) AS quotes
FROM (SELECT *, CASE properties.st_nm
                  WHEN 'Andaman & Nicobar Island' THEN 'Andaman and Nicobar Islands'
                  WHEN 'Arunanchal Pradesh' THEN 'Arunachal Pradesh'
                  WHEN 'Jammu & Kashmir' THEN 'Jammu and Kashmir'
                  WHEN 'NCT of Delhi' THEN 'Delhi'
                  WHEN 'Orissa' THEN 'Odisha'
                  WHEN 'Uttaranchal' THEN 'Uttarakhand'
                  ELSE properties.st_nm END AS state
      FROM boundary_features) b
LEFT JOIN (SELECT state, avg(modal_price) AS a, count(*) AS n FROM fact GROUP BY state) s ON s.state = b.state
""")
