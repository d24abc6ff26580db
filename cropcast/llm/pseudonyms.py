"""Format-preserving pseudonyms for personal data in texts, as plain column expressions.

Card and phone numbers, IPv4 addresses and dates are permuted within their own
format by a keyed Feistel network, so a value keeps its form and validity, and
equal values stay linked across documents. With the key the permutation can be
undone; e-mail addresses get a keyed digest instead, which can't.

A value counts only if it is valid: card numbers pass the Luhn check, dates
exist, and address parts are at most 255. Anything else stays as it is.

Supported forms:

* cards of 13 to 19 digits in one piece, or grouped 4-4-4-4 or 4-6-5;
* phone numbers with a plus sign and country code in any grouping, and without
  one grouped 3-3-4 (437 555 0689) or in pairs after a zero (06 12 34 56 78);
* dates from 1900 to 2099 as 1999-12-31, 31/12/1999, 31.12.1999 or 12/31/1999.
  With slashes the day comes first wherever that gives a date.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cropcast.llm.expressions import let

ROUNDS = 8
WORD = r"[\p{L}\p{N}._%+-]"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
FORMATS = {
    "email": rf"(?<!{WORD}){WORD}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "date": r"(?<![\d/.-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d(?:/[0-3]\d/|\.[01]\d\.)(?:19|20)\d\d)(?![\d/-])",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\d|\.\d)",
    "phone": r"(?<![\d.(])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
    r"|(?<!\d)\+[1-9](?:[ ./()-]{0,2}\d){7,14}(?!\d)|(?<![\d.+-])0\d(?:[ .-]\d\d){4}(?!\d)",
    "card": r"(?<![\p{L}\d])(?:\d{4}([ -])(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{5})|\d{13,19})(?![\p{L}\d])",
}
ANY = "|".join(FORMATS[kind] for kind in ("email", "date", "ip", "card", "phone"))
#: Dates are permuted within these 73,049 days, which are 17 times 4,297.
FIRST_DAY, DAY_PARTS = "1900-01-01", (17, 4297)
ISO, DAY_FIRST, DOTTED, MONTH_FIRST = "yyyy-MM-dd", "dd/MM/yyyy", "dd.MM.yyyy", "MM/dd/yyyy"
#: Permutations tried for a date with the month first; four in ten give a day that could be a month.
MOST_WALKS = 60
#: Country codes of one and two digits; all others have three.
COUNTRY = r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"


def permuted(left: Column, right: Column, sizes: tuple[Column, Column], key: Column) -> Column:
    """A keyed permutation of pairs (left, right) with left < sizes[0] and right < sizes[1].

    An alternating Feistel network: in each round, one part is shifted by a
    keyed hash of the other.
    """

    def shifted(part: Column, other: Column, size: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, turn, other), 256)
        return F.pmod(part + F.conv(F.substring(digest, 1, 14), 16, 10).cast("long"), size)

    def one_round(pair: Column, turn: Column) -> Column:
        left = shifted(pair["left"], pair["right"], sizes[0], turn * 2)
        return let(left, lambda new: F.struct(
            new.alias("left"), shifted(pair["right"], new, sizes[1], turn * 2 + 1).alias("right")
        ))

    start = F.struct(left.cast("long").alias("left"), right.cast("long").alias("right"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def permuted_digits(digits: Column, key: Column) -> Column:
    """Another string of as many digits (up to 19)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = tuple(F.pow(F.lit(10), size).cast("long") for size in (half, rest))
    pair = permuted(digits.substr(F.lit(1), half), digits.substr(half + 1, rest), sizes, key)
    return let(pair, lambda p: F.concat(
        F.lpad(p["left"].cast("string"), half, F.lit("0")), F.lpad(p["right"].cast("string"), rest, F.lit("0"))
    ))


def luhn_digit(digits: Column) -> Column:
    """The check digit that makes ``digits`` plus this digit pass the Luhn check."""

    def value(digit: Column, at: Column) -> Column:
        doubled = digit.cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return F.when(doubled > 9, doubled - 9).otherwise(doubled)

    values = F.transform(F.split(F.reverse(digits), ""), value)
    return F.pmod(-F.aggregate(values, F.lit(0), lambda total, x: total + x), F.lit(10)).cast("string")


def in_form(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced, in order, by ``digits``."""

    def character(old: Column, at: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(form, F.lit(1), at + 1), r"\D", ""))
        return F.when(old.rlike(r"\d"), F.substring(digits, place, F.lit(1))).otherwise(old)

    return F.array_join(F.transform(F.split(form, ""), character), "")


def _card(value: Column, key: Column) -> Column:
    def other(digits: Column) -> Column:
        body = digits.substr(F.lit(1), F.length(digits) - 1)
        new = let(permuted_digits(body, key), lambda other: F.concat(other, luhn_digit(other)))
        return F.when(luhn_digit(body) == F.right(digits, F.lit(1)), in_form(value, new))

    return let(F.regexp_replace(value, r"\D", ""), other)


def _phone(value: Column, key: Column) -> Column:
    def other(digits: Column) -> Column:
        kept = F.when(value.startswith("+"), F.regexp_extract(digits, COUNTRY, 0))
        kept = kept.when(value.rlike(r"^0\d\D"), "0").otherwise("")
        return let(kept, lambda kept: in_form(
            value, F.concat(kept, permuted_digits(F.right(digits, F.length(digits) - F.length(kept)), key))
        ))

    return let(F.regexp_replace(value, r"\D", ""), other)


def _ip(value: Column, key: Column) -> Column:
    def pair(parts: Column) -> tuple[Column, Column]:
        return parts[0].cast("long") * 256 + parts[1].cast("long"), parts[2].cast("long") * 256 + parts[3].cast("long")

    sizes = (F.lit(1 << 16), F.lit(1 << 16))
    new = let(F.split(value, r"\."), lambda parts: permuted(*pair(parts), sizes, key))
    return let(new, lambda p: F.concat_ws(".", *(
        part for side in ("left", "right") for part in (F.floor(p[side] / 256), p[side] % 256)
    )))


def _date(value: Column, key: Column) -> Column:
    first = F.lit(FIRST_DAY).cast("date")

    def other(at: Column) -> Column:
        sizes = tuple(F.lit(size) for size in DAY_PARTS)
        pair = permuted(F.floor(at / DAY_PARTS[1]), at % DAY_PARTS[1], sizes, key)
        return let(pair, lambda p: p["left"] * DAY_PARTS[1] + p["right"]).cast("int")

    def walked(at: Column) -> Column:
        """The next day in the permutation's cycle that only reads as a date with the month first."""

        def step(day: Column, turn: Column) -> Column:
            return F.when((turn > 0) & (F.dayofmonth(F.date_add(first, day)) > 12), day).otherwise(other(day))

        return F.aggregate(F.sequence(F.lit(0), F.lit(MOST_WALKS)), at, step)

    def in_pattern(pattern: str, permute: Callable[[Column], Column] = other) -> Column:
        day = F.date_diff(F.try_to_date(value, pattern), first)
        return let(day, lambda at: F.when(at.isNotNull(), F.date_format(F.date_add(first, permute(at)), pattern)))

    slashed = F.coalesce(in_pattern(DAY_FIRST), in_pattern(MONTH_FIRST, walked))
    return F.when(value.contains("/"), slashed).when(value.contains("."), in_pattern(DOTTED)).otherwise(in_pattern(ISO))


def _email(value: Column, key: Column) -> Column:
    digest = F.sha2(F.concat_ws("|", key, F.lower(value)), 256)
    return F.concat(F.lit("user."), F.substring(digest, 1, 16), F.lit("@mail.invalid"))


PSEUDONYMS: dict[str, Callable[[Column, Column], Column]] = {
    "email": _email, "date": _date, "ip": _ip, "card": _card, "phone": _phone,
}


def pseudonym(value: Column, key: Column) -> Column:
    """(kind, value) that replaces one match of ``FORMATS``; the value is null if the match is not valid."""
    chosen = F.when(value.contains("@"), F.lit("email"))
    for kind in ("date", "ip", "card"):
        chosen = chosen.when(value.rlike(f"^(?:{FORMATS[kind]})$"), F.lit(kind))

    def replaced(kind: Column) -> Column:
        new = F.lit(None).cast("string")
        for name, replace in PSEUDONYMS.items():
            new = F.when(kind == name, replace(value, F.concat_ws("|", key, kind))).otherwise(new)
        return F.struct(kind.alias("kind"), new.alias("value"))

    return let(chosen.otherwise(F.lit("phone")), replaced)


def pseudonymized(text: Column, secret_key: str) -> Column:
    """(text, kinds): the text with personal data replaced, and the kind of each replacement in order.

    A null text stays null and has no kinds.
    """

    def rebuilt(found: Column) -> Column:
        new = F.transform(found, lambda value: pseudonym(value, F.lit(secret_key)))

        def joined(pairs: Column) -> Column:
            def piece(between: Column, at: Column) -> Column:
                value = F.coalesce(F.get(pairs, at)["value"], F.get(found, at), F.lit(""))
                return F.concat(between, value)

            kinds = F.transform(F.filter(pairs, lambda p: p["value"].isNotNull()), lambda p: p["kind"])
            pieces = F.transform(F.split(text, ANY, -1), piece)
            return F.struct(F.array_join(pieces, "").alias("text"), kinds.alias("kinds"))

        return let(new, joined)

    none = F.struct(text.alias("text"), F.array().cast("array<string>").alias("kinds"))
    matches = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    return let(matches, lambda found: F.when(F.size(found) > 0, rebuilt(found)).otherwise(none))
