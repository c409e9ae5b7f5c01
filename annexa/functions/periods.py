"""Period labels and period dates.

Quarterly series are dated on the last day of the quarter and monthly series on the first
day of the month; both anchors are kept as the published tables use them.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from annexa.functions.text import col_of, strip

# Quarter labels in the annex headers (Roman numerals, exact case) and their numbers.
QUARTER_LABELS = {"I": 1, "II": 2, "III": 3, "IV": 4}

# Spanish month abbreviations in the annex headers (exact case) and their numbers.
MONTH_LABELS = {
    "Ene": 1, "Feb": 2, "Mar": 3, "Abr": 4, "May": 5, "Jun": 6,
    "Jul": 7, "Ago": 8, "Sep": 9, "Oct": 10, "Nov": 11, "Dic": 12,
}


def _lookup(labels: dict[str, int], c: Column) -> Column:
    mapping = F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in labels.items()))
    return F.try_element_at(mapping, c)


def quarter_number(c: Column | str) -> Column:
    """1-4 for a stripped label I, II, III or IV (case-sensitive), else null."""
    return _lookup(QUARTER_LABELS, strip(c))


def month_number(c: Column | str) -> Column:
    """1-12 for a stripped label Ene ... Dic (case-sensitive), else null."""
    return _lookup(MONTH_LABELS, strip(c))


def _valid_year(y: Column) -> Column:
    return y.between(1, 9999)


def quarter_end(year: Column | str, quarter: Column | str) -> Column:
    """Last day of a calendar quarter; null when year or quarter is missing or out of range."""
    y, q = col_of(year), col_of(quarter)
    return F.when(_valid_year(y) & q.between(1, 4), F.last_day(F.make_date(y, q * 3, F.lit(1))))


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a month; null when year or month is missing or out of range."""
    y, m = col_of(year), col_of(month)
    return F.when(_valid_year(y) & m.between(1, 12), F.make_date(y, m, F.lit(1)))


def period_date(layout: Column | str, year: Column | str, period: Column | str) -> Column:
    """Quarter end for quarterly layouts, month start for the monthly one."""
    lay = col_of(layout)
    return F.when(lay == "months_across", month_start(year, period)).otherwise(quarter_end(year, period))


def is_quarter_end(d: Column | str) -> Column:
    """True on 31 March, 30 June, 30 September and 31 December."""
    d = col_of(d)
    return (F.month(d) % 3 == 0) & (d == F.last_day(d))


def is_month_start(d: Column | str) -> Column:
    return F.dayofmonth(col_of(d)) == 1


def period_label(year: Column | str, quarter: Column | str) -> Column:
    """``2005Q1`` from a year and a quarter, both truncated to integers."""
    return F.concat(col_of(year).cast("int").cast("string"), F.lit("Q"), col_of(quarter).cast("int").cast("string"))


def coerce_date(c: Column | str) -> Column:
    """A date, or a text holding one (``YYYY-MM-DD``, optionally with a time), else null."""
    return F.to_date(col_of(c).try_cast("timestamp"))
