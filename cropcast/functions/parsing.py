"""Parsing of typed values out of free text: dates and prices."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropcast.config import DATE_FORMATS

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Largest finite double; anything beyond it overflowed to infinity.
_MAX_DOUBLE = 1.7976931348623157e308


def _separator(fmt: str) -> str | None:
    return next((ch for ch in fmt if not ch.isalpha()), None)


def parse_date(col: Column, formats: Iterable[str] = DATE_FORMATS) -> Column:
    """The first format that parses the whole value wins; no format gives NULL.

    A format is only tried on values that contain its separator (a value
    without '-' cannot be yyyy-MM-dd), which skips most failing parse attempts.
    """
    tries = []
    for f in formats:
        sep = _separator(f)
        attempt = F.try_to_date(col, f)
        tries.append(F.when(col.contains(sep), attempt) if sep else attempt)
    return F.coalesce(*tries)


def parse_price(col: Column) -> Column:
    """A plain decimal as DOUBLE. Thousands commas, currency signs, NaN and infinities give NULL."""
    value = F.when(col.rlike(DECIMAL_PATTERN), col.try_cast("double"))
    return F.when(F.abs(value) <= F.lit(_MAX_DOUBLE), value)
