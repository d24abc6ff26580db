"""Quality gates on the fact: fitness checks, table constraints, typed reload and record ids."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import FACT_COLUMNS, RAW_COLUMNS, SEASON_ORDER
from cropcast.operators.combine import attach_scalars
from cropcast.session import ensure_checkpoint_dir


class QualityError(ValueError):
    """A quality gate found violations."""


def _unpivot_counts(one_row: DataFrame, names: Sequence[str], key: str, value: str) -> DataFrame:
    return one_row.unpivot([], list(names), key, value).select(key, F.col(value).cast("bigint").alias(value))


def validate_quotes(q: DataFrame) -> DataFrame:
    """Four checks (check, violations): empty table, NULL dates, NULL prices, degenerate commodities."""
    base = q.agg(
        F.when(F.count(F.lit(1)) == 0, 1).otherwise(0).alias("empty_table"),
        F.count_if(F.col("arrival_date").isNull()).alias("null_arrival_date"),
        F.count_if(F.col("modal_price").isNull()).alias("null_modal_price"),
    )
    sd = q.groupBy("commodity").agg(F.stddev_samp("modal_price").alias("sd"))
    degenerate = sd.agg(F.count_if(F.col("sd").isNull() | (F.col("sd") == 0)).alias("degenerate_commodity"))
    names = ["empty_table", "null_arrival_date", "null_modal_price", "degenerate_commodity"]
    return _unpivot_counts(attach_scalars(base, degenerate), names, "check", "violations")


NOT_NULL_COLUMNS = (
    "state", "district", "market", "commodity", "arrival_date", "modal_price",
    "price_consistency_flag", "year", "month_number", "month", "year_month", "quarter",
    "season", "price_volatility_flag", "anomaly_flag",
)
FLAG_COLUMNS = ("price_consistency_flag", "price_volatility_flag", "anomaly_flag")


def check_constraints(q: DataFrame) -> DataFrame:
    """One row per table constraint with its violating row count (21 rules), in one scan."""
    rules = {}
    for c in NOT_NULL_COLUMNS:
        rules[f"not_null_{c}"] = F.count_if(F.col(c).isNull())
    for c in FLAG_COLUMNS:
        rules[f"flag_domain_{c}"] = F.count_if(~F.col(c).isin(0, 1))
    rules["month_range"] = F.count_if(~F.col("month_number").between(1, 12))
    rules["quarter_domain"] = F.count_if(~F.col("quarter").isin("Q1", "Q2", "Q3", "Q4"))
    rules["season_domain"] = F.count_if(~F.col("season").isin(*SEASON_ORDER))
    one = q.agg(*[expr.alias(name) for name, expr in rules.items()])
    return _unpivot_counts(one, list(rules), "rule", "violations")


def raise_on_violations(checks: DataFrame, name_col: str, count_col: str = "violations") -> None:
    """Abort when any check counts a violation (the check table is a few rows)."""
    bad = checks.where(F.col(count_col) > 0).collect()
    if bad:
        detail = ", ".join(f"{r[name_col]}={r[count_col]}" for r in bad)
        raise QualityError(f"quality gate failed: {detail}")


def fact_as_text(q: DataFrame) -> DataFrame:
    """The fact as 23 text columns: NULL as empty text, ISO dates, shortest round-trip numbers."""
    cols = []
    for f in q.schema:
        c = F.col(f.name)
        if f.dataType.simpleString() == "date":
            txt = F.date_format(c, "yyyy-MM-dd")
        else:
            txt = c.cast("string")
        cols.append(F.coalesce(txt, F.lit("")).alias(f.name))
    return q.select(*cols)


def load_typed_fact(text: DataFrame, schema_of: DataFrame | None = None) -> DataFrame:
    """Typed fact from its all-text form: trim, empty to NULL, cast; empty flags become 0."""
    types = {
        "arrival_date": "date", "min_price": "double", "max_price": "double", "modal_price": "double",
        "price_consistency_flag": "int", "year": "int", "month_number": "int", "price_range": "double",
        "rolling_30d_avg": "double", "price_deviation_pct": "double", "price_volatility_flag": "int",
        "price_z_score": "double", "anomaly_flag": "int",
    }
    cols = []
    for name in FACT_COLUMNS:
        v = F.nullif(F.trim(F.col(name)), F.lit(""))
        t = types.get(name, "string")
        typed = v if t == "string" else v.cast(t)
        if name in FLAG_COLUMNS:
            typed = F.coalesce(typed, F.lit(0))
        cols.append(typed.alias(name))
    return text.select(*cols)


#: Rows that one sorted range of record ids holds at most, about.
ROWS_A_RANGE = 2_000_000
SORT_KEYS = ("arrival_date", "commodity", "state", "district", "market",
             "variety", "grade", "min_price", "max_price", "modal_price")


def assign_record_id(q: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """price_record_id 1..N in load order (date, commodity, state, district, market, then the rest).

    The fact is range-partitioned and sorted on the full key; each row's id is
    the number of rows in earlier partitions (one count per partition, a
    table as small as the partition count) plus its position in its own
    partition. No task ever sees more than its range of rows. The sort key is
    unique in the fact, so ids do not depend on how rows are partitioned.
    The located rows are checkpointed, so this runs a job when called.
    """
    keys = [F.col(c) for c in SORT_KEYS]
    # A given partition count keeps adaptive execution from re-slicing the ranges.
    least = int(q.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n = num_partitions or max(least, math.ceil(q.count() / ROWS_A_RANGE))
    ranged = q.select(*RAW_COLUMNS).repartitionByRange(n, *keys)
    located = ranged.sortWithinPartitions(*keys).withColumn("_mid", F.monotonically_increasing_id())
    located = located.withColumns({
        "_part": F.shiftright(F.col("_mid"), 33),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)),
    })
    # The positions are read twice (partition sizes, then ids); a reliable
    # checkpoint in the shared checkpoint folder makes both reads see the
    # same rows in the same partitions, even if executors are lost.
    ensure_checkpoint_dir(q.sparkSession)
    located = located.checkpoint(eager=True)
    sizes = located.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    offsets = sizes.select(
        "_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset")
    )
    return located.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias("price_record_id"), *RAW_COLUMNS
    )
