"""Landed quote files: header checks and staging of their lines.

A landed file is described by one registry row (``source_file``, ``landed_at``,
``header_line``); its data lines arrive as all-text rows tagged with
``source_file``. Headers differ between exporters, so each header is
standardised (snake_case plus aliases) and a file is usable only when every
standard column occurs exactly once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.config import HEADER_ALIASES, RAW_COLUMNS


def standardize_header_name(name: Column) -> Column:
    """Trim, turn runs of non-alphanumerics into '_', drop edge '_', lower-case."""
    snake = F.regexp_replace(F.regexp_replace(F.trim(name), r"[^0-9A-Za-z]+", "_"), r"^_+|_+$", "")
    return F.lower(snake)


def header_columns(header_line: Column, aliases: Mapping[str, str] = HEADER_ALIASES) -> Column:
    """The standard column names of a CSV header line, in file order."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(aliases.items())])
    names = F.transform(F.split(header_line, ","), standardize_header_name)
    return F.transform(names, lambda n: F.coalesce(F.try_element_at(lookup, n), n))


def classify_files(
    raw_files: DataFrame,
    required: Sequence[str] = RAW_COLUMNS,
    aliases: Mapping[str, str] = HEADER_ALIASES,
) -> DataFrame:
    """Registry rows plus ``columns``, ``usable`` and ``reason`` (NULL when usable).

    The reason is 'duplicate column' when a standard column occurs twice, else
    'missing column' when one is absent (a NULL header lacks all of them).
    """
    cols = F.coalesce(header_columns(F.col("header_line"), aliases), F.array().cast("array<string>"))
    # Sorted, so that one comparison tells a usable header: a filter on it then standardises each header once.
    found = F.array_sort(F.filter(F.col("columns"), lambda n: n.isin(*required)))
    usable = found == F.array(*[F.lit(r) for r in sorted(required)])
    duplicate = F.size(F.array_distinct(found)) < F.size(found)
    return (
        raw_files.withColumn("columns", cols)
        .withColumn("usable", usable)
        .withColumn(
            "reason",
            F.when(~F.col("usable"), F.when(duplicate, F.lit("duplicate column")).otherwise(F.lit("missing column"))),
        )
        .select(*raw_files.columns, "columns", "reason", "usable")
    )


def unusable_files(raw_files: DataFrame, **kwargs) -> DataFrame:
    """Files set aside because of their header: source_file, landed_at, header_line, reason."""
    return classify_files(raw_files, **kwargs).where(~F.col("usable")).select(
        "source_file", "landed_at", "header_line", "reason"
    )


def usable_files(raw_files: DataFrame, **kwargs) -> DataFrame:
    """source_file and landed_at of files whose header carries every standard column once."""
    return classify_files(raw_files, **kwargs).where(F.col("usable")).select("source_file", "landed_at")


def stage_lines(raw_files: DataFrame, lines: DataFrame, **kwargs) -> DataFrame:
    """Lines of usable files with the file's landed_at; text kept exactly as given.

    Lines of unusable or unregistered files are left out. The registry holds
    one row per file, far fewer than lines, so the planner can broadcast it
    when its measured size is under the broadcast threshold and fall back to
    a shuffle join otherwise.
    """
    files = usable_files(raw_files, **kwargs)
    return lines.join(files, "source_file", "inner").select(
        "source_file", "landed_at", *RAW_COLUMNS
    )


def read_landed_csv(spark, path: str, aliases: Mapping[str, str] = HEADER_ALIASES) -> tuple[DataFrame, DataFrame]:
    """Register and read a folder of landed quote CSV files whose headers differ.

    Returns ``(registry, lines)`` shaped like the ``raw_files`` and
    ``price_quotes_raw`` tables: one registry row per file (path, modification
    time as ``landed_at``, first line as ``header_line``) and one all-text row
    per data line of every file with a usable header, standard columns only.

    The header of each file is its first line, found from the first block of
    the file. Files are then read once per distinct header (a handful of
    export formats), each with the column names its header gives, and the
    readings are unioned by name.
    """
    text = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value"),
    )
    registry = (
        text.where(F.col("_block") == 0)
        .groupBy("source_file", "landed_at")
        .agg(F.min_by("value", "_pos").alias("header_line"))
    )
    checked = classify_files(registry, aliases=aliases).where(F.col("usable"))
    # One row per distinct header: the number of export formats, not of files.
    formats = checked.groupBy("header_line", "columns").agg(F.collect_list("source_file").alias("files")).collect()
    parts = []
    for fmt in formats:
        names = list(fmt["columns"])
        seen: dict[str, int] = {}
        unique = []
        for n in names:
            seen[n] = seen.get(n, 0) + 1
            unique.append(n if seen[n] == 1 else f"_{n}_{seen[n]}")
        schema = ", ".join(f"`{n}` string" for n in unique)
        df = spark.read.option("header", True).option("enforceSchema", True).schema(schema).csv(list(fmt["files"]))
        parts.append(
            df.select(F.col("_metadata.file_path").alias("source_file"), *[F.col(c) for c in RAW_COLUMNS])
        )
    if not parts:
        empty = ", ".join(["source_file string", *[f"{c} string" for c in RAW_COLUMNS]])
        return registry, spark.createDataFrame([], empty)
    lines = parts[0]
    for p in parts[1:]:
        lines = lines.unionByName(p)
    return registry, lines
