"""Tonnes that reached the markets, from offices' returns, matched to the places and days of the fact.

Returns name markets loosely and write dates in either order. Both are settled
by evidence from the data: a misspelt name is matched to the known markets of
its state, and a file's clear dates decide how its ambiguous ones are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import STATE_ALIASES, TARGET_COMMODITIES
from cropcast.functions.formatting import safe_ratio
from cropcast.functions.text import blank_to_null, canonical_choice, collapse_spaces, map_values, strip_text, title_case
from cropcast.operators.features import mean_of_days_before

SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
DAY_FIRST, MONTH_FIRST = "d/M/yyyy", "M/d/yyyy"
#: Edits by which a misspelt market name may differ from the one it means.
MOST_EDITS = 2
#: Days before an arrival over which the usual tonnes are taken.
USUAL_DAYS = 30
PLACE = ("state", "market")
ARRIVAL_KEYS = ("commodity", "state", "market", "arrival_date")


def read_in_order(date: Column, order: str) -> Column:
    """A slash date read day first or month first; NULL where that gives no calendar date."""
    return F.when(date.rlike(SLASH_DATE), F.try_to_date(date, order))


def date_orders(lines: DataFrame, file_column: str, date_column: str = "arrival_date") -> DataFrame:
    """Whether each file writes its dates day first or month first, by the dates that have only one reading.

    (file_name, lines, day_first_only, month_first_only, either_way,
    date_order, changed_dates). Dates like 5 May, which read the same in either
    order, other formats and NULL count as lines only.
    """
    date = strip_text(F.col(date_column))
    read = lines.select(
        F.col(file_column).alias("file_name"),
        read_in_order(date, DAY_FIRST).alias("day_first"),
        read_in_order(date, MONTH_FIRST).alias("month_first"),
    )
    day, month = F.col("day_first"), F.col("month_first")
    counted = read.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(day.isNotNull() & month.isNull()).alias("day_first_only"),
        F.count_if(day.isNull() & month.isNotNull()).alias("month_first_only"),
        F.count_if(day != month).alias("either_way"),
    )
    clear = F.col("day_first_only") - F.col("month_first_only")
    order = F.when(clear > 0, "day_first").when(clear < 0, "month_first").otherwise("unknown")
    return counted.select(
        "*", order.alias("date_order"), F.when(clear > 0, F.col("either_way")).otherwise(0).cast("bigint").alias("changed_dates")
    )


def clean_places(returns: DataFrame) -> DataFrame:
    """``returns`` with state, market and commodity cleaned by the rules for quotes."""

    def place(name: str) -> Column:
        return title_case(collapse_spaces(blank_to_null(F.col(name))))

    return returns.withColumns({
        "state": map_values(place("state"), STATE_ALIASES),
        "market": place("market"),
        "commodity": canonical_choice(blank_to_null(F.col("commodity")), TARGET_COMMODITIES),
    })


def segment(label: Column, length: Column, part: Column, shift: Column | int = 0) -> Column:
    """The ``part``-th of three pieces into which a label of ``length`` is cut, read ``shift`` places further on."""
    pieces = MOST_EDITS + 1
    start, stop = F.floor(part * length / pieces), F.floor((part + 1) * length / pieces)
    begin = start + shift
    return F.when(begin >= 0, F.substring(label, (begin + 1).cast("int"), (stop - start).cast("int")))


def match_markets(names: DataFrame, markets: DataFrame) -> DataFrame:
    """(state, market, candidate_market, distance, candidate_quotes): what each unknown name most likely means.

    ``names`` has distinct (state, market) pairs, ``markets`` (state, market,
    quotes). Candidates are the markets of the state at the smallest edit
    distance, up to ``MOST_EDITS``; names without one are left out. Two edits
    leave one of three pieces of a label whole, moved by two places at most, so
    only labels that share such a piece are compared.
    """
    edits = F.sequence(F.lit(-MOST_EDITS), F.lit(MOST_EDITS))
    parts = F.explode(F.sequence(F.lit(0), F.lit(MOST_EDITS))).alias("part")
    known = markets.select("state", F.col("market").alias("candidate_market"), F.col("quotes").alias("candidate_quotes"))
    known = known.withColumn("label", F.lower("candidate_market")).withColumn("length", F.length("label")).select("*", parts)
    pieces = known.withColumn("piece", segment(F.col("label"), F.col("length"), F.col("part"))).drop("part")

    asked = names.select("state", "market", F.lower("market").alias("asked"))
    asked = asked.select("*", F.explode(F.transform(edits, lambda by: F.length("asked") + by)).alias("length")).where("length > 0")
    asked = asked.select("*", parts).select("*", F.explode(edits).alias("shift"))
    asked = asked.withColumn("piece", segment(F.col("asked"), F.col("length"), F.col("part"), F.col("shift")))
    asked = asked.select("state", "market", "asked", "length", "piece").distinct()

    pairs = asked.join(pieces, ["state", "length", "piece"]).select(
        "state", "market", "candidate_market", "candidate_quotes", "asked", "label"
    ).distinct()
    near = pairs.withColumn("distance", F.levenshtein("asked", "label", MOST_EDITS)).where("distance >= 0")
    nearest = F.min("distance").over(Window.partitionBy(*PLACE))
    return near.withColumn("nearest", nearest).where("distance = nearest").select(
        *PLACE, "candidate_market", "distance", "candidate_quotes"
    )


def match_return_markets(returns: DataFrame, fact: DataFrame) -> DataFrame:
    """Market names of the returns that the fact doesn't know, each with its candidates and their number.

    A name without candidates has one row. Lines without a state or market are ignored.
    """
    markets = fact.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("quotes"))
    named = clean_places(returns).dropna(subset=list(PLACE)).groupBy(*PLACE).agg(F.count(F.lit(1)).alias("return_lines"))
    unknown = named.join(markets, list(PLACE), "left_anti")
    found = unknown.join(match_markets(unknown, markets), list(PLACE), "left")
    candidates = F.count("candidate_market").over(Window.partitionBy(*PLACE)).alias("candidates")
    return found.select(*PLACE, "return_lines", "candidate_market", "distance", "candidate_quotes", candidates)


def settled_returns(returns: DataFrame, matches: DataFrame, orders: DataFrame) -> DataFrame:
    """Cleaned return lines with known market names and parsed dates, and why a line can't be used.

    ``matches`` comes from ``match_return_markets`` and ``orders`` from
    ``date_orders``. A name with exactly one candidate becomes that. A date is
    read in its file's order (month first if that is unknown), or else in the
    other. ``set_aside`` is NULL for usable lines.
    """
    sure = matches.where("candidates = 1").select(*PLACE, "candidate_market")
    day_first = orders.select(F.col("file_name").alias("return_file"), (F.col("date_order") == "day_first").alias("day_first"))
    lines = clean_places(returns).join(sure, list(PLACE), "left").join(day_first, "return_file", "left")
    date = strip_text(F.col("arrival_date"))
    readings = read_in_order(date, DAY_FIRST), read_in_order(date, MONTH_FIRST)
    tonnes = F.col("arrivals_tonnes")
    usable = (tonnes > 0) & ~F.isnan(tonnes) & (tonnes != float("inf"))
    settled = lines.select(
        "return_id", "commodity", "state",
        F.coalesce("candidate_market", "market").alias("market"),
        F.when(F.col("day_first"), F.coalesce(*readings)).otherwise(F.coalesce(*reversed(readings))).alias("arrival_date"),
        F.when(usable, tonnes).alias("tonnes"),
    )
    reason = F.when(F.col("commodity").isNull(), "other or no commodity")
    reason = reason.when(F.col("state").isNull() | F.col("market").isNull(), "no state or market")
    reason = reason.when(F.col("arrival_date").isNull(), "no date").when(F.col("tonnes").isNull(), "no tonnes")
    return settled.withColumn("set_aside", reason)


def counted_arrivals(settled: DataFrame) -> DataFrame:
    """Tonnes per commodity, state, market and day: those of the line received last."""
    latest = F.max_by("tonnes", "return_id").alias("tonnes")
    return settled.where("set_aside is null").groupBy(*ARRIVAL_KEYS).agg(latest)


def arrival_weighted_prices(fact: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Monthly price per commodity and state, as the plain mean of market days and weighted by ``counted_arrivals``."""
    prices = fact.groupBy(*ARRIVAL_KEYS).agg(F.avg("modal_price").alias("price"))
    days = prices.join(arrivals, list(ARRIVAL_KEYS), "full")
    priced = F.when(F.col("price").isNotNull(), F.col("tonnes"))
    months = days.groupBy("commodity", "state", F.trunc("arrival_date", "month").alias("month_start")).agg(
        F.count("price").alias("market_days"),
        F.avg("price").alias("mean_price"),
        F.coalesce(F.sum(priced), F.lit(0.0)).alias("priced_tonnes"),
        F.sum(priced * F.col("price")).alias("value"),
        F.coalesce(F.sum(F.when(F.col("price").isNull(), F.col("tonnes"))), F.lit(0.0)).alias("unpriced_tonnes"),
    )
    return months.select(
        "commodity", "state", "month_start", "market_days", "mean_price", "priced_tonnes",
        safe_ratio(F.col("value"), F.col("priced_tonnes")).alias("weighted_price"), "unpriced_tonnes",
    )


def with_arrivals(quotes: DataFrame, arrivals: DataFrame, days: int = USUAL_DAYS) -> DataFrame:
    """``quotes`` with the tonnes of their market and day, and the mean of the ``days`` before, days without returns left out."""
    usual = mean_of_days_before(quotes, arrivals, "tonnes", ARRIVAL_KEYS[:3], days, "usual_tonnes")
    usual = usual.withColumnRenamed("tonnes", "arrivals_tonnes")
    ratio = safe_ratio(F.col("arrivals_tonnes"), F.col("usual_tonnes")).alias("arrivals_ratio")
    return quotes.join(usual, list(ARRIVAL_KEYS), "left").select(*quotes.columns, "arrivals_tonnes", "usual_tonnes", ratio)
