"""A bounded, repeatable sample of labelled rows, on which small models are fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HASH_RANGE = 1 << 32


def sample_labelled(rows: DataFrame, id_column: str, label_column: str, per_label: int) -> DataFrame:
    """About ``per_label`` distinct (id, label) pairs of every label, chosen by a hash of the id.

    Rows without an id or label take no part. The labels are counted first and
    must be few, as there is one count for each on the driver. Labels with
    fewer ids are taken whole.
    """
    pairs = rows.select(id_column, label_column).dropna().distinct()
    counts = {row[label_column]: row["count"] for row in pairs.groupBy(label_column).count().collect()}
    share = F.lit(0)
    for label, count in counts.items():
        share = F.when(F.col(label_column) == label, min(HASH_RANGE, HASH_RANGE * per_label // count)).otherwise(share)
    return pairs.where(F.pmod(F.xxhash64(id_column), F.lit(HASH_RANGE)) < share)
