"""DuckDB statements that restate what the jobs compute, used to test them.

``FACT_SQL`` builds the quote fact from the ``raw_files`` and
``price_quotes_raw`` views; report statements extend it with a final SELECT.
"""

from __future__ import annotations

from pathlib import Path

FACT_SQL = (Path(__file__).with_name("fact.sql")).read_text(encoding="utf-8")


def over_fact(select: str) -> str:
    """A complete statement: the fact CTEs followed by ``select``."""
    return FACT_SQL.rstrip() + "\n" + select.strip() + "\n"
