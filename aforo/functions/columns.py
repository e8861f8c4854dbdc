"""Built-in column expressions (JVM side, inside whole-stage codegen).

Anchors use ``\\z`` rather than ``$`` so that a trailing newline never passes:
in Java regular expressions ``$`` also matches before a final line break.
"""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# An email: local part of ASCII letters, digits or ._%+-, '@', a domain of ASCII
# letters, digits, dots or hyphens, then a dot and two or more ASCII letters.
EMAIL_PATTERN = r"^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}\z"

# A phone number: exactly nine ASCII digits.
PHONE_PATTERN = r"^[0-9]{9}\z"

# A clock time H:MM, HH:MM, H:MM:SS or HH:MM:SS with hours 0-23.
TIME_PATTERN = r"^([01]?[0-9]|2[0-3]):([0-5][0-9])(:([0-5][0-9]))?\z"


def start_seconds(text: Column) -> Column:
    """Seconds after midnight of a start-time text, or null when it is not a time."""
    t = F.trim(text)
    ok = t.rlike(TIME_PATTERN)
    h = F.regexp_extract(t, TIME_PATTERN, 1)
    m = F.regexp_extract(t, TIME_PATTERN, 2)
    s = F.regexp_extract(t, TIME_PATTERN, 4)
    secs = (
        h.cast("int") * 3600
        + m.cast("int") * 60
        + F.when(s == "", F.lit(0)).otherwise(s.cast("int"))
    )
    return F.when(ok, secs).cast("int")


def date_of(text: Column) -> Column:
    """The calendar day that a YYYY-MM-DD text names (years 1000 to 9999), or null."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[1-9][0-9]{3}-[0-9]{2}-[0-9]{2}\z"), t.try_cast("date"))


def amount_of(text: Column, precision: int, scale: int = 2) -> Column:
    """The amount that a text of digits, with a point before its one or two decimals, names; null if it is none or too wide."""
    t = F.trim(text)
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z"), t.try_cast(DecimalType(precision, scale)))


def utc_day(time: Column) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(time) / F.lit(86_400_000_000)).cast("int"))


def is_valid_email(email: Column) -> Column:
    return email.rlike(EMAIL_PATTERN)


def is_valid_phone(phone: Column) -> Column:
    return phone.rlike(PHONE_PATTERN)


@cache
def _accented_letters() -> tuple[str, str]:
    """Every letter that is another letter with accents, by Unicode's canonical decomposition, and those letters."""
    accented, plain = [], []
    for letter in map(chr, range(0x80, 0x110000)):
        parts = unicodedata.normalize("NFD", letter)
        if len(parts) > 1 and all(unicodedata.category(c) == "Mn" for c in parts[1:]):
            accented.append(letter)
            plain.append(parts[0])
    return "".join(accented), "".join(plain)


def fold_name(name: Column) -> Column:
    """The name in lower case without accents: Sofía and SOFIA, Dvořák and DVORAK are equal.

    Letters that are no accented form of another one stay: Straße differs from Strasse.
    """
    return F.regexp_replace(F.translate(F.lower(name), *_accented_letters()), r"\p{Mn}+", "")


def normalize_type(text: Column) -> Column:
    """Trim, collapse inner white space to one space, lower-case; empty becomes null."""
    t = F.lower(F.regexp_replace(F.regexp_replace(text, r"(?U)\s+", " "), r"^ | \z", ""))
    return F.when(t == "", F.lit(None)).otherwise(t)


def clean_rating(rating: Column) -> Column:
    """A rating from 0 to 5, or null (not rated, or out of range)."""
    return F.when(rating.between(0, 5), rating)


def positive_fee(fee: Column) -> Column:
    """A fee above zero, or null (missing, zero or negative fees count as unknown)."""
    return F.when(fee > 0, fee)


def round_ratio_half_up(num: Column, den: Column, places: int, precision: int = 20) -> Column:
    """Exact ``num / den`` rounded half away from zero to ``places`` decimals.

    Integer arithmetic only, so nothing is rounded twice:
    ``floor((2 * 10^k * |n| + |d|) / (2 * |d|))`` with the sign of ``n / d``.
    Null when ``den`` is 0 or null.
    """
    scale = 10**places
    n = F.abs(num.cast("long"))
    d = F.abs(den.cast("long"))
    a = n * (2 * scale) + d
    b = d * 2
    whole = (a - F.pmod(a, b)).cast(DecimalType(38, 0)) / b.cast(DecimalType(38, 0))
    mag = whole.cast(DecimalType(38, 0)) / F.lit(scale).cast(DecimalType(38, 0))
    negative = (num < 0) != (den < 0)
    signed = F.when(negative & (mag != 0), -mag).otherwise(mag)
    return F.when(den != 0, signed.cast(DecimalType(precision, places)))


def exact_ratio_key(num: Column, den: Column) -> Column:
    """``num / den`` as a 22-place decimal, for ranking fractions.

    Equal fractions (5/15 and 4/12) give the same value; null when ``den`` is 0.
    """
    n = num.cast(DecimalType(16, 0))
    d = den.cast(DecimalType(21, 0))
    return F.try_divide(n, F.when(d != 0, d))
