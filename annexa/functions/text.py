"""Text helpers for spreadsheet cells and indicator names, as JVM-side Column expressions.

Spreadsheet text arrives padded with spaces, tabs and no-break spaces, and numbers are
stored as text next to placeholders such as ``-`` or ``n.d.``.  These helpers keep all of
that inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by ``strip``: the characters Python's ``str.isspace`` accepts
# (ASCII controls 9-13 and 28-31, space, NEL, no-break space and the Unicode space
# separators).  Written as a regex class understood by both Java and RE2.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

STRIP_PATTERN = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# A number as spreadsheets and CSV exports write it: optional sign, digits with an
# optional point and decimals (or a point and decimals), optional exponent.
NUMERIC_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space, Unicode spaces included; null stays null."""
    return F.regexp_replace(col_of(c), STRIP_PATTERN, "")


def is_numeric(c: Column | str) -> Column:
    """True when the stripped text is a plain decimal number; false for null."""
    return F.coalesce(strip(c).rlike(NUMERIC_PATTERN), F.lit(False))


def to_number(c: Column | str) -> Column:
    """The cell's numeric value as a double, or null when the text is not a number."""
    s = strip(c)
    return F.when(s.rlike(NUMERIC_PATTERN), s.cast("double"))


def integer_part(c: Column | str) -> Column:
    """Integer part (toward zero) of a numeric cell, null when not numeric or out of range."""
    return to_number(c).try_cast("int")


def nan_to_null(c: Column | str) -> Column:
    """A double column with NaN turned into null, so NaN counts as missing everywhere."""
    x = col_of(c)
    return F.when(~F.isnan(x), x)


def contains_ignore_case(c: Column | str, needle: Column | str) -> Column:
    """Case-insensitive containment that also folds accented capitals; null gives false."""
    hay = F.lower(col_of(c))
    pat = F.lower(col_of(needle))
    return F.coalesce(hay.contains(pat), F.lit(False))
