"""Column expressions for the load's parsing rules and the calendar labels.

All rules are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

# A number: optional sign, ASCII digits with an optional fraction (or a bare
# fraction), optional decimal exponent; surrounding white space allowed.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# A sale date: month/day/four-digit year at the start; anything after the year is ignored.
US_DATE_PATTERN = r"^([0-9]{1,2}/[0-9]{1,2}/[0-9]{4})(?![0-9])"

_INT_MIN, _INT_MAX = -2147483648, 2147483647


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c) -> Column:
    """The load's number rule: text to a 32-bit integer, or null.

    Surrounding white space is ignored; decimal and exponent forms are truncated
    toward zero ('70.9' -> 70, '-12.9' -> -12, '1e3' -> 1000); any other text,
    and values outside the 32-bit range, give null.
    """
    c = _col(c)
    dec = c.try_cast(T.DecimalType(38, 18))  # the cast itself ignores surrounding spaces
    ok = c.rlike(NUMBER_PATTERN) & (dec > F.lit(_INT_MIN - 1)) & (dec < F.lit(_INT_MAX + 1))
    return F.when(ok, dec.cast("int")).cast("int")


def parse_us_date(c) -> Column:
    """The load's date rule: 'M/D/YYYY' (one or two digit month and day) at the
    start of the text, a real calendar date; trailing text such as a time is
    ignored.  Anything else gives null."""
    prefix = F.regexp_extract(_col(c), US_DATE_PATTERN, 1)
    return F.when(prefix != "", F.try_to_date(prefix, "M/d/yyyy"))


def strip_rep_prefix(c) -> Column:
    """Remove one leading lowercase 'r' from a roster rID."""
    return F.regexp_replace(_col(c), "^r", "")


def parse_roster_id(c) -> Column:
    """Roster rID to its integer: strip one leading 'r', then decimal digits
    (leading zeros allowed, 'r0123' -> 123); anything else gives null."""
    t = strip_rep_prefix(c)
    return F.when(t.rlike(r"^[0-9]+$"), t.try_cast("int"))


def quarter_label(date_col) -> Column:
    """'Q1'..'Q4' from a date: 'Q' followed by the ceiling of month / 3."""
    return F.concat(F.lit("Q"), F.quarter(_col(date_col)).cast("string"))


def month_start(year_col, month_col) -> Column:
    """The first day of a month."""
    return F.make_date(_col(year_col), _col(month_col), F.lit(1))


def month_label(date_col) -> Column:
    """English three-letter month and four-digit year, e.g. 'Jan 2020'."""
    return F.date_format(_col(date_col), "MMM yyyy")


def fill_zero(c) -> Column:
    """A missing measure counts as 0."""
    return F.coalesce(_col(c), F.lit(0))


def glob_to_regex(pattern: str) -> str:
    """A whole-name, case-sensitive glob ('*' any characters, '?' one) as a regex."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
    return "^" + "".join(out) + "$"


def matches_glob(c, pattern: str) -> Column:
    return _col(c).rlike(glob_to_regex(pattern))
