"""Uniting cleaned quotes of several sources, so that each quote counts once and its sources are known."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.config import RAW_COLUMNS


def unite_quotes(sources: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct quote of all sources, with a column ``in_<source>`` for each that tells whether it holds it.

    ``sources`` maps names to tables of the ten cleaned columns. Repeats are
    collapsed before the shuffle, within a source as across them.
    """
    marks = [f"in_{name}" for name in sources]
    rows = None
    for mark, quotes in zip(marks, sources.values(), strict=True):
        marked = quotes.select(*RAW_COLUMNS, *(F.lit(other == mark).alias(other) for other in marks))
        rows = marked if rows is None else rows.union(marked)
    return rows.groupBy(*RAW_COLUMNS).agg(*(F.max(mark).alias(mark) for mark in marks))
