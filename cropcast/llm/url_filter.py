"""Allow and block lists for URLs, as a trie over reversed host labels and path segments.

The list is small and known to the driver, so its trie is broadcast; pages are
judged where they lie, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The trie is sent to every executor, so a longer list is refused (about 300 bytes a rule).
MAX_RULES = 1_000_000
JUDGEMENT = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


class UrlRule(NamedTuple):
    """Covers ``host`` and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


class RuleTrie:
    """Rules by reversed host labels, then by path segments.

    A rule's last path segment may be cut short ("/ne" covers "/news"), so it
    is kept as a prefix at the node of the segments before it.
    """

    def __init__(self, rules: Sequence[UrlRule]) -> None:
        self.root: dict = {}
        for rule in rules:
            node = self.root
            for label in reversed(rule.host.split(".")):
                node = node.setdefault("labels", {}).setdefault(label, {})
            *segments, last = rule.path.split("/")
            for segment in segments:
                node = node.setdefault("segments", {}).setdefault(segment, {})
            node.setdefault("ends", {}).setdefault(last, rule)

    def longest_match(self, host: str, path: str) -> UrlRule | None:
        """The fitting rule with the most host labels and, among those, the longest path."""
        best, node = None, self.root
        for label in reversed(host.split(".")):
            node = node.get("labels", {}).get(label)
            if node is None:
                break
            best = self._longest_path(node, path) or best
        return best

    @staticmethod
    def _longest_path(node: dict, path: str) -> UrlRule | None:
        best = None
        for segment in path.split("/"):
            ends = [end for end in node.get("ends", ()) if segment.startswith(end)]
            if ends:
                best = node["ends"][max(ends, key=len)]
            node = node.get("segments", {}).get(segment)
            if node is None:
                break
        return best


def url_host(url: Column) -> Column:
    """Text after the first "://" up to "/", "?" or "#", with A-Z lowered; empty without "://"."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """Text after the host up to "?" or "#"; empty without "://"."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    id_column: str = "page_id",
    url_column: str = "url",
    default: str = "allow",
) -> DataFrame:
    """(id, host, path, rule, verdict) of every page.

    Where no rule fits, also for null or malformed URLs, ``rule`` is null and
    the verdict is ``default``. Of two equal rules the first counts. Raises
    ValueError for more than ``MAX_RULES`` rules.
    """
    if len(rules) > MAX_RULES:
        raise ValueError(f"{len(rules)} rules; the broadcast trie takes up to {MAX_RULES}")
    trie = pages.sparkSession.sparkContext.broadcast(RuleTrie(rules))

    @F.arrow_udf("struct<rule:string,verdict:string>")
    def judge(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for hosts, paths in batches:
            rows = []
            for host, path in zip(hosts.to_pylist(), paths.to_pylist(), strict=True):
                rule = trie.value.longest_match(host, path)
                rows.append({"rule": rule and rule.host + rule.path, "verdict": rule.verdict if rule else default})
            yield pa.array(rows, JUDGEMENT)

    url = F.col(url_column)
    parts = pages.select(F.col(id_column), url_host(url).alias("host"), url_path(url).alias("path"))
    judged = parts.select("*", judge("host", "path").alias("judgement"))
    return judged.select(id_column, "host", "path", "judgement.rule", "judgement.verdict")
