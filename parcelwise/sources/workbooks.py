"""Typed tables from the sheets of many workbooks.

A library of workbooks arrives as one row per sheet: folder, file name, sheet
name and the sheet's rows, each a list of cell texts. People add, move and
rename things: columns come in any order, headers and cells carry blanks, dates
are serial numbers or typed text. :func:`read_sheets` picks the sheets of one kind
and lines their cells up by each sheet's own header, so a column's place never
matters. Everything runs on Spark's array functions; a sheet is unpacked in the
task that reads it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelwise.functions.text import blank_to_null, parse_money, to_double, trim_or_null, trim_ws

# Workbooks count days from this date.
FIRST_DAY = "1899-12-30"
_LAST_SERIAL = 2_958_465


def text_cell(cell: Column) -> Column:
    """The cell's text without outer blanks; blank and a lone dash are missing."""
    return F.nullif(trim_or_null(cell), F.lit("-"))


def number_cell(cell: Column) -> Column:
    """A number as the workbook stores it, with a decimal point."""
    return to_double(trim_ws(cell))


def count_cell(cell: Column) -> Column:
    """A whole number; a fraction or text gives null."""
    x = number_cell(cell)
    return F.when(x == F.floor(x), x.cast("long"))


def money_cell(cell: Column) -> Column:
    """An amount stored as a number, or typed like ``$ 45.123,50``."""
    return F.coalesce(number_cell(cell), parse_money(cell))


def date_cell(cell: Column) -> Column:
    """A day stored as a serial number (its fraction is the time of day) or typed day first; impossible days give null."""
    serial = number_cell(cell)
    stored = F.when(serial.between(1, _LAST_SERIAL), F.date_add(F.lit(FIRST_DAY).cast("date"), F.floor(serial).cast("int")))
    return F.coalesce(stored, F.try_to_date(trim_ws(cell), "d/M/yyyy"))


@dataclass(frozen=True)
class SheetKind:
    """Which sheets belong together, and their columns: ``{name: (header, type of cell)}``."""

    file_prefix: str
    sheet: str
    columns: Mapping[str, tuple[str, Callable[[Column], Column]]]
    extension: str = ".xlsx"


def select_sheets(sheets: DataFrame, kind: SheetKind) -> DataFrame:
    """Sheets with rows, of files whose names begin and end as asked. Copies begin otherwise and stay out."""
    return sheets.where(F.col("nombre").startswith(kind.file_prefix) & F.col("nombre").endswith(kind.extension)
                        & (trim_ws("hoja") == kind.sheet) & (F.size("filas") > 1))


def read_sheets(sheets: DataFrame, kind: SheetKind) -> DataFrame:
    """One typed row for each filled row below a header: the sheet's id, the row's number in it, then the columns.

    Headers are compared without outer blanks and case; of a repeated header the
    first counts. A missing column, a short row and an unreadable cell give null.
    Rows without any text are left out.
    """
    titles = F.transform(F.get("filas", F.lit(0)), lambda h: F.lower(trim_ws(h)))
    place = {name: F.array_position("titles", F.lit(header.lower())).cast("int") for name, (header, _) in kind.columns.items()}
    rows = (select_sheets(sheets, kind).withColumn("titles", titles)
            .select("hoja_id", "filas", F.struct(*[p.alias(name) for name, p in place.items()]).alias("place"))
            .select("hoja_id", "place", F.posexplode("filas").alias("fila", "cells"))
            .where((F.col("fila") > 0) & F.exists("cells", lambda c: blank_to_null(trim_ws(c)).isNotNull())))
    cell = lambda name: F.get("cells", F.coalesce(F.col(f"place.{name}"), F.lit(0)) - 1)
    return rows.select("hoja_id", (F.col("fila") + 1).alias("fila"), *[read(cell(name)).alias(name) for name, (_, read) in kind.columns.items()])
