"""Cleaning rules for staged quote lines.

Rules apply in a fixed order and a rejected line counts only under the first
rule it fails:

1. ``non_target_commodity``: commodity not on the allow-list (case-insensitive);
2. ``missing_or_invalid``: no state, district, market, date or a price;
3. ``non_positive_price``: any price <= 0;
4. ``max_below_min``: ``max_price < min_price``;
5. ``duplicate``: the same cleaned quote already seen.

Rules 1-4 look at one line at a time (``apply_row_rules``), so they also run
on streams; rule 5 needs all lines and runs in batch.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.config import (
    CRITICAL_COLUMNS,
    DATE_FORMATS,
    MISSING_VALUE_POLICY,
    PLACE_COLUMNS,
    PRICE_COLUMNS,
    RAW_COLUMNS,
    STATE_ALIASES,
    TARGET_COMMODITIES,
)
from cropcast.functions.parsing import parse_date, parse_price
from cropcast.operators.combine import attach_scalars
from cropcast.functions.text import (
    canonical_choice,
    collapse_spaces,
    map_values,
    null_tokens,
    strip_text,
    title_case,
)
from cropcast.session import write_interim

RAW_PREFIX = "raw_"
#: Hashes of repeated quotes that each executor may hold: about 60 bytes each in memory.
MOST_BROADCAST_HASHES = 4_000_000


def apply_row_rules(
    lines: DataFrame,
    targets: Iterable[str] = TARGET_COMMODITIES,
    aliases: Mapping[str, str] = STATE_ALIASES,
    date_formats: Iterable[str] = DATE_FORMATS,
    keep: Iterable[str] = ("source_file",),
) -> DataFrame:
    """Clean the ten text columns of each line and name the first rule it fails.

    Output: the ``keep`` columns, the original text as ``raw_<column>``, the
    ten cleaned columns (typed), ``state_aliased`` (the normalised state was a
    known variant) and ``reject_reason`` (NULL when the line passes rules 1-4).
    """
    targets = tuple(targets)
    date_formats = tuple(date_formats)
    keep = [c for c in keep if c in lines.columns]
    # One expression goes through all text columns: a copy per column makes generated
    # code too long for the JVM to compile, and cleaning then takes twice the time.
    trimmed = F.transform(F.array(*RAW_COLUMNS), lambda v: strip_text(v))
    texts = lines.select(
        *keep,
        *[F.col(c).alias(RAW_PREFIX + c) for c in RAW_COLUMNS],
        F.transform(trimmed, lambda v: null_tokens(v)).alias("_texts"),
    )
    text = {c: F.col("_texts")[i] for i, c in enumerate(RAW_COLUMNS)}
    places = F.transform(F.array(*[collapse_spaces(text[c]) for c in PLACE_COLUMNS]), lambda v: title_case(v))
    cleaned = {
        "commodity": canonical_choice(text["commodity"], targets),
        "variety": F.coalesce(text["variety"], F.lit("Unknown")),
        "grade": F.coalesce(text["grade"], F.lit("Unknown")),
        "arrival_date": parse_date(text["arrival_date"], date_formats),
        **{p: parse_price(text[p]) for p in PRICE_COLUMNS},
    }
    step2 = texts.select(
        *[c for c in texts.columns if c != "_texts"],
        places.alias("_places"),
        *[column.alias(c) for c, column in cleaned.items()],
    )
    step2 = step2.select(
        *[c for c in texts.columns if c != "_texts"],
        *[F.col("_places")[PLACE_COLUMNS.index(c)].alias(c) if c in PLACE_COLUMNS else c for c in RAW_COLUMNS],
    )
    step3 = step2.withColumns(
        {
            "state_aliased": F.col("state").isin(*aliases.keys()) if aliases else F.lit(False),
            "state": map_values(F.col("state"), aliases),
        }
    )
    missing = None
    for c in CRITICAL_COLUMNS:
        missing = F.col(c).isNull() if missing is None else (missing | F.col(c).isNull())
    reason = (
        F.when(F.col("commodity").isNull(), F.lit("non_target_commodity"))
        .when(missing, F.lit("missing_or_invalid"))
        .when(F.least(*[F.col(p) for p in PRICE_COLUMNS]) <= 0, F.lit("non_positive_price"))
        .when(F.col("max_price") < F.col("min_price"), F.lit("max_below_min"))
    )
    return step3.withColumn("reject_reason", reason)


def keep_rows(df: DataFrame, cond, cols) -> DataFrame:
    """Rows of ``df`` meeting ``cond``, projected to ``cols``.

    Written as a generator (zero or one output row per input row) rather than
    a filter: a filter on a computed column would be pushed below the
    projection that computes it, evaluating every cleaning expression twice
    and before the input is spread over tasks.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*cols)))))


def passing_quotes(checked: DataFrame) -> DataFrame:
    """The ten cleaned columns of lines that pass rules 1-4."""
    return keep_rows(checked, F.col("reject_reason").isNull(), RAW_COLUMNS)


def standardize_raw_quotes(staged: DataFrame, **rule_kwargs) -> DataFrame:
    """One row per distinct valid quote: ten cleaned, typed columns.

    The distinct runs as a partial aggregate before the shuffle, so repeated
    lines (re-landed files, copied rows) collapse map-side even when one quote
    repeats very often.
    """
    return passing_quotes(apply_row_rules(staged, **rule_kwargs)).distinct()


def quarantine_rejected(
    staged: DataFrame | None,
    num_partitions: int | None = None,
    checked: DataFrame | None = None,
    **rule_kwargs,
) -> DataFrame:
    """Every staged line that cleaning rejects, with the first rule it fails.

    Lines failing rules 1-4 pass straight through. For rule 5, hashes of the
    cleaned quotes are counted first, so that only lines whose hash occurs
    again are compared as a whole. Identical ones are counted, the smallest
    line of each cleaned quote is kept, and the remaining copies are emitted
    again. Counts carry a salt (the partition) and are spread over tasks before
    being expanded, so a quote copied millions of times is not written out by a
    single task. The hashes that occur again are written when this is called;
    few of them are sent to the lines, so that the others need no shuffle.
    ``checked`` (the output of ``apply_row_rules``) may be given instead of
    ``staged`` when it has been computed already.
    """
    checked = apply_row_rules(staged, **rule_kwargs) if checked is None else checked
    raw_cols = [RAW_PREFIX + c for c in RAW_COLUMNS]
    out_cols = ["source_file", *[F.col(RAW_PREFIX + c).alias(c) for c in RAW_COLUMNS], "reject_reason"]

    failed = keep_rows(checked, F.col("reject_reason").isNotNull(), out_cols)
    passes, quote = F.col("reject_reason").isNull(), F.xxhash64(*RAW_COLUMNS).alias("_quote")
    repeated = keep_rows(checked, passes, [quote]).groupBy("_quote").count().where("count > 1").select("_quote")
    repeated = write_interim(repeated, "repeated-quotes")
    if repeated.count() <= MOST_BROADCAST_HASHES:
        repeated = F.broadcast(repeated)
    passing = keep_rows(checked, passes, [quote, "source_file", *RAW_COLUMNS, *raw_cols])
    counted = (
        passing.join(repeated, "_quote", "left_semi").withColumn("salt", F.spark_partition_id())
        .groupBy(*RAW_COLUMNS, "source_file", *raw_cols, "salt")
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    smallest_first = Window.partitionBy(*RAW_COLUMNS).orderBy("source_file", *raw_cols, "salt")
    is_kept = F.row_number().over(smallest_first) == 1
    spread = counted.withColumn("extra", F.col("copies") - is_kept.cast("int")).where(F.col("extra") > 0)
    if num_partitions:
        spread = spread.repartition(num_partitions, *RAW_COLUMNS, "salt")
    else:
        spread = spread.repartition(*RAW_COLUMNS, "salt")
    duplicates = (
        spread.withColumn("_n", F.explode(F.sequence(F.lit(1), F.col("extra"))))
        .withColumn("reject_reason", F.lit("duplicate"))
        .select(*out_cols)
    )
    return failed.unionByName(duplicates)


def cleaning_report(
    staged: DataFrame | None,
    fact: DataFrame,
    registry_files: DataFrame | None = None,
    aliases: Mapping[str, str] = STATE_ALIASES,
    checked: DataFrame | None = None,
    **rule_kwargs,
) -> DataFrame:
    """One-row audit: input lines, removals per rule, aliased states, output figures.

    ``input_rows`` equals ``output_rows`` plus all removals. ``source_files``
    lists the files read (the staged lines' files, or ``registry_files`` when
    given, e.g. the usable files of the registry). ``checked`` may replace
    ``staged`` when the rules have been applied already.
    """
    checked = apply_row_rules(staged, aliases=aliases, **rule_kwargs) if checked is None else checked
    per_rule = checked.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reject_reason") == "non_target_commodity").alias("rows_removed_non_target_commodity"),
        F.count_if(F.col("commodity").isNotNull() & F.col("state_aliased")).alias("rows_with_canonicalized_state_name"),
        F.count_if(F.col("reject_reason") == "missing_or_invalid").alias("rows_removed_missing_or_invalid_critical_values"),
        F.count_if(F.col("reject_reason") == "non_positive_price").alias("rows_removed_non_positive_prices"),
        F.count_if(F.col("reject_reason") == "max_below_min").alias("rows_removed_max_below_min"),
        F.count_if(F.col("reject_reason").isNull()).alias("_passing"),
    )
    out = fact.agg(
        F.count(F.lit(1)).alias("output_rows"),
        F.min("arrival_date").alias("date_min"),
        F.max("arrival_date").alias("date_max"),
        F.sort_array(F.collect_set("commodity")).alias("commodities"),
        F.coalesce(F.sum("anomaly_flag"), F.lit(0)).cast("bigint").alias("anomaly_rows"),
        F.coalesce(F.sum("price_volatility_flag"), F.lit(0)).cast("bigint").alias("volatility_flag_rows"),
        F.coalesce(F.sum("price_consistency_flag"), F.lit(0)).cast("bigint").alias("modal_outside_min_max_rows_retained"),
    )
    files_src = registry_files if registry_files is not None else checked
    files = files_src.select("source_file").distinct().agg(
        F.sort_array(F.collect_list("source_file")).alias("source_files")
    )
    alias_map = F.create_map(*[F.lit(x) for kv in aliases.items() for x in kv]) if aliases else F.create_map().cast("map<string,string>")
    policy = F.create_map(*[F.lit(x) for kv in MISSING_VALUE_POLICY.items() for x in kv])
    return (
        attach_scalars(attach_scalars(per_rule, out), files)
        .select(
            "input_rows",
            "rows_removed_non_target_commodity",
            "rows_with_canonicalized_state_name",
            alias_map.alias("state_aliases_applied"),
            "rows_removed_missing_or_invalid_critical_values",
            "rows_removed_non_positive_prices",
            "rows_removed_max_below_min",
            (F.col("_passing") - F.col("output_rows")).alias("duplicate_rows_removed"),
            "output_rows",
            "date_min",
            "date_max",
            "commodities",
            "anomaly_rows",
            "volatility_flag_rows",
            "modal_outside_min_max_rows_retained",
            policy.alias("missing_value_policy"),
            "source_files",
        )
    )


def file_rule_counts(checked: DataFrame, keys: Iterable[str] = ("source_file", "landed_at")) -> DataFrame:
    """Per file: lines, lines passing rules 1-4, and lines failing each rule first."""
    return checked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("reject_reason").isNull()).alias("passed"),
        *[
            F.count_if(F.col("reject_reason") == r).alias(r)
            for r in ("non_target_commodity", "missing_or_invalid", "non_positive_price", "max_below_min")
        ],
    )
