"""Quality rules as a ledger: measure once, keep one failure bit per rule, decide later.

Every rule is evaluated once per document. Its bit in ``failures`` tells
whether the document failed it, so another policy (a set of rules) or an
ablation is bit arithmetic over the ledger and never reads texts again.
Everything is built from Spark SQL functions within one row: no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.llm.expressions import let

WINDOW = 5
SPACES = r" \t-\r"
SYMBOLS = r"[#*$%&|<>]"

#: Rule name -> condition on the measurements under which a document fails; bit k is the k-th rule.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_few_words": lambda m: m["n_words"] < 10,
    "repeated_passages": lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"],
    "symbols": lambda m: 10 * m["n_symbols"] > m["n_words"],
    "repeated_lines": lambda m: 100 * m["n_dup_lines"] > 30 * m["n_lines"],
    "capitals": lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"],
    "long_words": lambda m: m["word_chars"] > 30 * m["n_words"],
}

#: Versioned policies: the rules that reject a document.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_passages"),
    "v1": tuple(RULES),
}


def repeated_window_words(words: Column) -> Column:
    """How many words lie in windows of five words that occur twice or more."""
    hashes = F.transform(words, lambda word: F.xxhash64(word))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(h) - WINDOW)
        return F.transform(starts, lambda i: F.xxhash64(*(F.get(h, i + k) for k in range(WINDOW))))

    def covered(keys: Column) -> Column:
        by_key = F.array_sort(F.transform(keys, lambda key, i: F.struct(key.alias("key"), i.alias("at"))))
        return let(by_key, lambda order: let(repeats(order), covered_words))

    def repeats(order: Column) -> Column:
        def same(row: Column, i: Column) -> Column:
            before, after = F.get(order, i - 1)["key"], F.get(order, i + 1)["key"]
            return row["key"].eqNullSafe(before) | row["key"].eqNullSafe(after)

        return F.array_sort(F.transform(F.filter(order, same), lambda row: row["at"]))

    def covered_words(starts: Column) -> Column:
        gaps = F.transform(starts, lambda at, i: F.least(F.get(starts, i + 1) - at, F.lit(WINDOW)))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def count(keys: Column) -> Column:
        return F.when(F.size(F.array_distinct(keys)) == F.size(keys), 0).otherwise(covered(keys))

    return F.when(F.size(words) < WINDOW, 0).otherwise(let(hashes, lambda h: let(windows(h), count)))


def measurements(text: Column) -> Column:
    """The figures that the rules look at, as one struct of longs; a null text counts as empty."""

    def without(value: Column, pattern: str) -> Column:
        return F.length(value) - F.length(F.regexp_replace(value, pattern, ""))

    def figures(value: Column, words: Column, lines: Column) -> Column:
        named = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": without(value, SYMBOLS),
            "n_capitals": without(value, r"\p{Lu}+"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": repeated_window_words(words),
        }
        return F.struct(*(figure.cast("long").alias(name) for name, figure in named.items()))

    def split(value: Column) -> Column:
        words = F.array_remove(F.split(value, f"[{SPACES}]+"), "")
        lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(f"[^{SPACES}]"))
        return let(words, lambda w: let(lines, lambda line: figures(value, w, line)))

    return let(F.coalesce(text, F.lit("")), split)


def failure_bits(measured: Column) -> Column:
    """A long whose bit k is set if the k-th of ``RULES`` fails."""
    bits = F.lit(0).cast("long")
    for k, fails in enumerate(RULES.values()):
        bits = bits.bitwiseOR(F.when(fails(measured), F.lit(1 << k)).otherwise(F.lit(0)).cast("long"))
    return bits


def policy_mask(rules: Sequence[str]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(name) for name in rules)


def rejects(failures: Column, policy: str) -> Column:
    """Whether a document fails any rule of the policy."""
    return failures.bitwiseAND(F.lit(policy_mask(POLICIES[policy])).cast("long")) != 0


def quality_ledger(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, measurements, failures) of every row of ``documents``.

    Null and empty texts measure 0 throughout and fail ``too_few_words``.
    Repeated rows stay repeated; other columns are not read.
    """
    measured = documents.select(F.col(id_column), measurements(F.col(text_column)).alias("measured"))
    return measured.select(id_column, "measured", failure_bits(F.col("measured")).alias("failures"))


def policy_ablation(ledger: DataFrame, policy: str) -> DataFrame:
    """(rule, failed, only_this): documents that fail each rule, and those that would return without it.

    Documents are first counted by failure pattern, of which there are at most
    2 ** len(RULES); an empty ledger gives zero counts.
    """
    mask = policy_mask(POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).count()
    counts = [
        F.struct(
            F.lit(rule).alias("rule"),
            F.coalesce(F.sum(F.when(F.col("bits").bitwiseAND(bit) != 0, F.col("count"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == bit, F.col("count"))), F.lit(0)).alias("only_this"),
        )
        for rule in POLICIES[policy]
        for bit in [F.lit(policy_mask([rule])).cast("long")]
    ]
    return patterns.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))
