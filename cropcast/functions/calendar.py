"""Calendar attributes of a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropcast.config import SEASONS


def month_name(date: Column) -> Column:
    """English full month name, e.g. 'June'."""
    return F.date_format(date, "MMMM")


def year_month(date: Column) -> Column:
    """Month as 'yyyy-MM'."""
    return F.date_format(date, "yyyy-MM")


def quarter_label(date: Column) -> Column:
    """'Q1' .. 'Q4'."""
    return F.concat(F.lit("Q"), F.quarter(date).cast("string"))


def season_of_month(month_number: Column, seasons=SEASONS, default: str = "Unknown") -> Column:
    """Crop-marketing season of a month number."""
    expr = None
    for name, months in seasons:
        cond = month_number.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default))


def calendar_columns(date: Column) -> dict[str, Column]:
    """year, month_number, month, year_month, quarter and season of ``date``."""
    month_no = F.month(date)
    return {
        "year": F.year(date),
        "month_number": month_no,
        "month": month_name(date),
        "year_month": year_month(date),
        "quarter": quarter_label(date),
        "season": season_of_month(month_no),
    }
