"""Find credentials in whole texts: keyword prefilter, anchored patterns near hits, checksums.

An Aho-Corasick automaton walks each text once and reports every keyword. Only
there is the kind's regular expression tried, anchored at the keyword. Kinds
whose tokens carry their own checksum are kept only if it holds. Runs of
hexadecimal digits have no keyword, so one linear pattern finds them.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CHECKSUMMED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----")

BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "checksummed", "private_key")
#: Lower-case keyword -> the kind whose pattern starts there.
KEYWORDS = {
    **dict.fromkeys(("password", "passwd", "secret", "token", "apikey", "api_key"), "assign"),
    "akia": "access",
    **dict.fromkeys(("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"), "checksummed"),
    "-----begin ": "private_key",
}
PATTERNS = {"assign": ASSIGN, "access": ACCESS, "checksummed": CHECKSUMMED, "private_key": PRIVATE_KEY}
BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
ASCII_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}

SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def checksum_holds(body: str, checksum: str) -> bool:
    """Whether the last six characters are the CRC-32 of the rest, in base 62."""
    value = zlib.crc32(body.encode("ascii"))
    digits = ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = BASE62[digit] + digits
    return digits == checksum


def _is_secret(kind: str, match: re.Match) -> bool:
    if kind == "assign":
        return len(match[2]) >= 12
    if kind == "access":
        return len(match[0]) >= 18
    return kind != "checksummed" or checksum_holds(match[1], match[2])


@cache
def _keywords() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for word, kind in KEYWORDS.items():
        automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def secret_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of every secret, in code points, by start and then kind.

    Per kind, matches are the leftmost ones that don't overlap; a match that
    fails its length or checksum still blocks the text that it covers.
    """
    lowered = text.lower()
    if len(lowered) != len(text):  # a few letters grow when lowered, which would shift positions
        lowered = text.translate(ASCII_LOWER)
    found = [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    free_from = dict.fromkeys(KINDS, 0)
    hits = sorted((end - length + 1, kind) for end, (kind, length) in _keywords().iter(lowered))
    for start, kind in hits:
        if start >= free_from[kind] and (match := PATTERNS[kind].match(text, start)):
            free_from[kind] = match.end()
            if _is_secret(kind, match):
                found.append((start, kind, match.end()))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[1])))


@F.arrow_udf(
    T.ArrayType(T.StructType().add("kind", T.StringType()).add("start", T.IntegerType()).add("end", T.IntegerType()))
)
def _find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        rows = [
            [{"kind": kind, "start": start, "end": end} for start, kind, end in secret_spans(text.as_py() or "")]
            for text in texts
        ]
        yield pa.array(rows, SPANS)


def find_secrets(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, spans) of every document; a null or empty text has no spans.

    Repeated rows stay repeated, and other columns are not read.
    """
    return documents.select(F.col(id_column), _find(text_column).alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
