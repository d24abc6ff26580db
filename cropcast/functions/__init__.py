"""Reusable column expressions: text cleaning, parsing, calendar and formatting."""

from cropcast.functions.calendar import calendar_columns, month_name, season_of_month
from cropcast.functions.formatting import (
    grouped_number,
    inr_whole,
    round_half_up,
    rupee_label,
    safe_ratio,
)
from cropcast.functions.parsing import parse_date, parse_price
from cropcast.functions.text import (
    blank_to_null,
    canonical_choice,
    collapse_spaces,
    map_values,
    shorten_label,
    strip_text,
    title_case,
)

__all__ = [
    "blank_to_null", "calendar_columns", "canonical_choice", "collapse_spaces",
    "grouped_number", "inr_whole", "map_values", "month_name", "parse_date",
    "parse_price", "round_half_up", "rupee_label", "safe_ratio", "season_of_month",
    "shorten_label", "strip_text", "title_case",
]
