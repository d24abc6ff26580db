"""Rounding and display formats for report values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up(col: Column, places: int = 2) -> Column:
    """Round half away from zero on the value's shortest decimal form (1.005 -> 1.01)."""
    return F.round(col, places)


def grouped_number(col: Column, places: int) -> Column:
    """Comma thousands groups and exactly ``places`` decimals, halves away from zero."""
    return F.format_number(F.round(col, places), places)


def rupee_label(col: Column) -> Column:
    """'₹1,234.50': rupee sign, thousands groups, two decimals."""
    return F.concat(F.lit("₹"), grouped_number(col, 2))


def inr_whole(col: Column) -> Column:
    """'INR 1,235': whole rupees with thousands groups."""
    return F.concat(F.lit("INR "), grouped_number(col, 0))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is NULL or 0."""
    return F.try_divide(num, F.when(den != 0, den))
