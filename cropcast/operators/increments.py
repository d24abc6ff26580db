"""Keeping derived features right when quotes are added, without computing the old ones again.

* Commodity statistics are kept as count, mean and sum of squared deviations,
  which merge exactly, so a day's quotes are all that is read for them.
* A z-score depends on nothing but the commodity and the price. Counts per price
  therefore tell how many flags a change of the statistics raises or clears.
* A quote changes the rolling means of its own series only, and only on its day
  and the ``ROLLING_DAYS`` - 1 days after it.

Quotes carry ``landed_on``, the landing day (yyyy-MM-dd) that brought them, or
``EARLIER``. Any number of landing days is thus added together, and what each of
them changed is still told apart.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import ANOMALY_Z, RAW_COLUMNS, ROLLING_DAYS, SERIES_KEYS, VOLATILITY_THRESHOLD

#: ``landed_on`` of quotes that were known already; sorts before every day.
EARLIER = ""


class Moments(NamedTuple):
    """Count, mean and sum of squared deviations of some prices."""

    count: int = 0
    mean: float = 0.0
    squares: float = 0.0

    def merged(self, other: Moments) -> Moments:
        """The moments of the prices of both."""
        count = self.count + other.count
        if not count:
            return self
        gap = other.mean - self.mean
        squares = self.squares + other.squares + gap * gap * self.count * other.count / count
        return Moments(count, self.mean + gap * other.count / count, squares)

    @property
    def deviation(self) -> float | None:
        """The sample standard deviation."""
        return math.sqrt(self.squares / (self.count - 1)) if self.count > 1 else None


def is_outlying(mean: str, deviation: str, threshold: float = ANOMALY_Z) -> Column:
    """Whether the row's modal price lies further from a mean than ``threshold`` deviations; false without these."""
    z = F.try_divide(F.col("modal_price") - F.col(mean), F.col(deviation))
    return F.coalesce(F.abs(z) > threshold, F.lit(False))


def anomaly_changes(price_counts: DataFrame, stats: DataFrame) -> DataFrame:
    """Per landing day: anomaly_rows after it, and how many earlier quotes had their flag raised or cleared.

    ``price_counts`` has the ``quotes`` of each commodity and modal price that a
    landing day brought (``landed_on``). ``stats`` has a row per landing day and
    commodity: mean and deviation before the day (``old_mean``,
    ``old_deviation``) and after it (``mean``, ``deviation``).
    """
    price = ["commodity", "modal_price"]
    every_day = price_counts.select(*price).distinct().join(F.broadcast(stats.select("commodity", "landing_day")), "commodity")
    landed = price_counts.select(*price, F.col("landed_on").alias("landing_day"), "quotes")
    counts = landed.unionByName(every_day.withColumn("quotes", F.lit(0).cast("bigint")))
    counts = counts.groupBy(*price, "landing_day").agg(F.sum("quotes").alias("added"))
    known = F.sum("added").over(Window.partitionBy(*price).orderBy("landing_day"))
    judged = counts.withColumn("known", known).join(F.broadcast(stats), ["commodity", "landing_day"])
    was, now = is_outlying("old_mean", "old_deviation"), is_outlying("mean", "deviation")

    def total(condition: Column, count: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0)).cast("bigint")

    before = F.col("known") - F.col("added")
    return judged.groupBy("landing_day").agg(
        total(now, F.col("known")).alias("anomaly_rows"),
        total(now & ~was, before).alias("anomalies_raised"),
        total(was & ~now, before).alias("anomalies_cleared"),
    )


def months_between(first: dt.date, last: dt.date) -> list[str]:
    """All months, as yyyy-MM, from one day's to another's."""
    return [f"{n // 12:04d}-{n % 12 + 1:02d}" for n in range(first.year * 12 + first.month - 1, last.year * 12 + last.month)]


def touched_months(months: Iterable[str], days: int = ROLLING_DAYS) -> tuple[set[str], set[str]]:
    """Months whose rolling means may change with quotes of ``months``, and those that they are computed from."""
    reach = dt.timedelta(days=days - 1)
    changed: set[str] = set()
    for month in months:
        first = dt.date.fromisoformat(f"{month}-01")
        last = (first + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
        changed.update(months_between(first, last + reach))
    read = set(changed)
    for month in changed:
        first = dt.date.fromisoformat(f"{month}-01")
        read.update(months_between(first - reach, first))
    return changed, read


def averages_by_landing(quotes: DataFrame, days: int = ROLLING_DAYS) -> DataFrame:
    """(series, arrival_date, averages): the rolling mean after every landing day that set or changed it.

    ``averages`` is in order of ``landed_on`` and starts with the first landing
    day of the series' quotes of that date. Its last entry is the mean over all
    quotes (see ``features.add_rolling_average``).
    """
    day = [*SERIES_KEYS, "arrival_date"]
    landed = quotes.groupBy(*day, "landed_on").agg(F.sum("modal_price").alias("total"), F.count("modal_price").alias("quotes"))
    so_far = Window.partitionBy(*day).orderBy("landed_on")
    mean = (F.sum("total").over(so_far) / F.sum("quotes").over(so_far)).alias("mean")
    means = landed.select(*day, F.struct("landed_on", mean).alias("mean"))
    daily = means.groupBy(*day).agg(F.sort_array(F.collect_list("mean")).alias("means"))
    window = Window.partitionBy(*SERIES_KEYS).orderBy(F.unix_date("arrival_date")).rangeBetween(-(days - 1), 0)
    # One entry per observed day of the window, in their order.
    near = daily.withColumn("near", F.collect_list("means").over(window))

    def average(landing: Column) -> Column:
        latest = F.transform("near", lambda means: F.try_element_at(F.filter(means, lambda m: m["landed_on"] <= landing), F.lit(-1)))
        known = F.filter(latest, lambda m: m.isNotNull())
        total = F.aggregate(known, F.lit(0.0), lambda total, m: total + m["mean"])
        return F.struct(landing.alias("landed_on"), (total / F.size(known)).alias("average"))

    landings = F.array_sort(F.array_distinct(F.transform(F.flatten("near"), lambda m: m["landed_on"])))
    changes = F.filter(landings, lambda landing: landing >= F.col("means")[0]["landed_on"])
    return near.withColumn("changes", changes).select(*day, F.transform("changes", average).alias("averages"))


def with_added_quotes(known: DataFrame, candidates: DataFrame) -> DataFrame:
    """Known quotes and those of ``candidates`` that are new, with their rolling mean and ``flags``.

    ``candidates`` have a ``landing_day``; the first one of a new quote becomes
    its ``landed_on``. ``flags`` lists the quote's volatility flag as it first
    was and after every landing day that changed it.
    """
    first = candidates.groupBy(*RAW_COLUMNS).agg(F.min("landing_day").alias("landed_on"))
    new = first.join(known, list(RAW_COLUMNS), "left_anti")
    quotes = known.select(*RAW_COLUMNS, F.lit(EARLIER).alias("landed_on")).unionByName(new)
    joined = quotes.join(averages_by_landing(quotes), [*SERIES_KEYS, "arrival_date"])
    own = F.filter("averages", lambda a: a["landed_on"] >= F.col("landed_on"))
    flags = F.transform(own, lambda a: F.struct(a["landed_on"].alias("landing_day"), is_volatile(a["average"]).alias("volatile")))
    changed = F.filter("every", lambda flag, i: (i == 0) | (flag["volatile"] != F.get("every", i - 1)["volatile"]))
    return joined.withColumn("every", flags).select(
        *RAW_COLUMNS, "landed_on", changed.alias("flags"), F.element_at("averages", -1)["average"].alias("rolling_30d_avg")
    )


def is_volatile(average: Column, threshold: float = VOLATILITY_THRESHOLD) -> Column:
    """Whether the row's modal price strays from an average by more than ``threshold`` of it; false without one."""
    ratio = F.try_divide(F.abs(F.col("modal_price") - average), average)
    return F.coalesce(ratio > threshold, F.lit(False))


def added_moments(quotes: DataFrame) -> DataFrame:
    """Count, mean and squares (see ``Moments``) of the new quotes' modal prices, per landing day and commodity."""
    price = F.col("modal_price")
    return quotes.where(F.col("landed_on") != EARLIER).groupBy("landed_on", "commodity").agg(
        F.count(price).alias("count"), F.avg(price).alias("mean"), (F.var_pop(price) * F.count(price)).alias("squares")
    )


def volatility_changes(quotes: DataFrame) -> DataFrame:
    """Per landing day: volatility flags of its new quotes, and those of earlier quotes raised and cleared."""
    flags = quotes.select("landed_on", F.posexplode("flags").alias("place", "flag")).select("landed_on", "place", "flag.*")
    first, volatile = F.col("place") == 0, F.col("volatile")
    return flags.where(F.col("landing_day") != EARLIER).groupBy("landing_day").agg(
        F.count_if(first & volatile).alias("new_flags"),
        F.count_if(~first & volatile).alias("volatility_raised"),
        F.count_if(~first & ~volatile).alias("volatility_cleared"),
    )
