"""Column expressions for cleaning text values. All run inside the JVM."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropcast.config import NULL_TOKENS

# Unicode white space: tab, line breaks, space, next-line, no-break space and the
# typographic spaces U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
# A letter run that starts after a character other than a letter or a space.
_RUN_START = r"(?<=[^\p{L} ])(?=\p{L})"
_MARK = "\u0001 "


def strip_text(col: Column) -> Column:
    """Remove leading and trailing white space, tabs and no-break spaces included."""
    return F.btrim(col, F.lit(WHITESPACE))


def null_tokens(trimmed: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL for empty text and null tokens (NA, None, ...); the value itself otherwise."""
    return F.when(~trimmed.isin(*tokens), trimmed)


def blank_to_null(col: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Trim a value and turn empty text and null tokens into NULL."""
    return null_tokens(strip_text(col), tokens)


def collapse_spaces(col: Column) -> Column:
    """Replace every inner run of white space by one space.

    Each white-space character becomes a space by a plain character
    translation; the regular expression runs only on values that then
    contain a double space.
    """
    spaced = F.translate(col, WHITESPACE, " " * len(WHITESPACE))
    return F.when(spaced.contains("  "), F.regexp_replace(spaced, " {2,}", " ")).otherwise(spaced)


def title_case(col: Column) -> Column:
    """Upper-case the first letter of each run of letters and lower-case the rest.

    ``initcap`` alone starts words only after spaces; a letter run that
    follows a bracket, digit or ampersand gets a temporary marker and space
    first, so ``narwal(f&v)`` becomes ``Narwal(F&V)``. Values are expected to
    have their white space collapsed to single spaces.
    """
    marked = F.regexp_replace(F.lower(col), _RUN_START, _MARK)
    return F.replace(F.initcap(marked), F.lit(_MARK), F.lit(""))


def map_values(col: Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values found in ``mapping``; other values pass unchanged."""
    if not mapping:
        return col
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.coalesce(F.try_element_at(lookup, col), col)


def canonical_choice(col: Column, allowed: Iterable[str]) -> Column:
    """Case-insensitive allow-list: the canonical spelling, or NULL when not allowed."""
    lookup = F.create_map(*[F.lit(x) for a in allowed for x in (a.lower(), a)])
    return F.try_element_at(lookup, F.lower(col))


def shorten_label(col: Column, max_chars: int = 25, keep: int = 22) -> Column:
    """Labels over ``max_chars`` code points become their first ``keep`` plus '...'."""
    return F.when(
        F.char_length(col) > max_chars, F.concat(F.substring(col, 1, keep), F.lit("..."))
    ).otherwise(col)
