"""Calendar expressions: keys, week numbers and Spanish month names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.functions.text import col_

# Lower-case Spanish month names, January to December.
SPANISH_MONTHS = [
    "enero", "febrero", "marzo", "abril", "mayo", "junio",
    "julio", "agosto", "septiembre", "octubre", "noviembre", "diciembre",
]

# Sentinel the source systems use for a missing date.
MISSING_DATE = "1900-01-01"

# Open end of a validity interval.
OPEN_END = "9999-12-31"


def yyyymmdd(c: Column | str) -> Column:
    return F.date_format(col_(c), "yyyyMMdd")


def yyyymm(c: Column | str) -> Column:
    return F.date_format(col_(c), "yyyyMM")


def real_date(c: Column | str) -> Column:
    """The date, or null for null and the 1900-01-01 placeholder."""
    x = col_(c)
    return F.when(x == F.lit(MISSING_DATE).cast("date"), F.lit(None).cast("date")).otherwise(x)


def monday_of(c: Column | str) -> Column:
    """Monday on or before the date."""
    return F.date_trunc("week", col_(c)).cast("date")


def week_of_year_jan1(c: Column | str) -> Column:
    """Week number where week 1 holds 1 January and weeks start on Monday (not ISO)."""
    d = col_(c)
    w = F.weekday(F.trunc(d, "year"))
    return (F.floor((F.dayofyear(d) - 1 + w) / 7) + 1).cast("int")


def spanish_month_name(c: Column | str) -> Column:
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    return F.element_at(names, F.month(col_(c)))


def month_number_from_spanish(c: Column | str) -> Column:
    """1-12 for a Spanish month name (case and outer blanks ignored), else null."""
    names = F.array(*[F.lit(m) for m in SPANISH_MONTHS])
    pos = F.array_position(names, F.lower(F.trim(col_(c))))
    return F.when(pos > 0, pos.cast("int"))


def valid_on(day: Column, start: Column, end: Column) -> Column:
    """``start <= day <= end`` with a null end open."""
    return (start <= day) & (end.isNull() | (day <= end))


def descending_time_key(c: Column | str) -> Column:
    """A number that orders timestamps (with or without zone) latest first.

    Minus the microseconds since 1970-01-01, computed without any time-zone
    conversion, so it can sit inside a ``min(struct(...))`` pick.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", col_(c).cast("timestamp_ntz"), epoch)
