"""Sheets of workbooks; all cells are made up."""

import datetime as dt
import os
import tempfile

from parcelwise.plans.workbooks import WORKBOOKS, route_workbook_ingest
from parcelwise.sources.tables import Lakehouse, read_table
from parcelwise.sources.workbooks import read_sheets

SCHEMA = "hoja_id long, carpeta string, nombre string, modificado timestamp, hoja string, filas array<array<string>>"
HEADER = ["PATENTE", " FECHA ", "Q SHP", "route_id", "SUBCA", "TURNO_DESPACHO"]


def sheet(i, name, rows, sheet="Tabla1"):
    return i, "/x/", name, dt.datetime(2026, 5, 1), sheet, rows


def dispatch(spark, *sheets):
    rows = read_sheets(spark.createDataFrame(list(sheets), SCHEMA), WORKBOOKS["workbook_dispatch"]).collect()
    return sorted(tuple(r) for r in rows)


def test_columns_follow_each_sheet_s_own_header(spark):
    one = sheet(1, "Despacho A.xlsx", [HEADER, [" AB1 ", "46101", "69", "7", "SBA1", "AM"]])
    other = sheet(2, "Despacho B.xlsx", [["route_id", "q shp", "fecha", "route_id"], ["8 ", "12", "20/3/2026", "9"], ["10"]])
    day = dt.date(2026, 3, 20)
    assert dispatch(spark, one, other) == [(1, 2, 7, day, "AB1", "SBA1", "AM", 69), (2, 2, 8, day, None, None, None, 12),
                                           (2, 3, 10, None, None, None, None, None)]


def test_dates_by_serial_number_and_text(spark):
    typed = {"46101": dt.date(2026, 3, 20), "46101.75": dt.date(2026, 3, 20), "01/02/2026": dt.date(2026, 2, 1), " 9/7/2026 ": dt.date(2026, 7, 9),
             "31/2/2026": None, "-": None, " ": None, "soon": None, "0": None, "99999999": None, None: None}
    rows = [HEADER] + [["AB1", cell, "Q SHP", "1.5", "-", None] for cell in typed]
    got = dispatch(spark, sheet(1, "Despacho A.xlsx", rows))
    assert [r[3] for r in got] == list(typed.values())
    assert {(r[2], *r[5:]) for r in got} == {(None, None, None, None)}


def test_money_as_number_and_as_typed(spark):
    typed = {"46692.61": 46692.61, "$ 37.755,88": 37755.88, " $60700 ": 60700.0, "$ 51.115": 51115.0, "-": None, "": None}
    rows = [["CORTA ", "ta"]] + [[cell, "CEN"] for cell in typed]
    sheets = spark.createDataFrame([sheet(1, "Tarifario 1.xlsx", rows, "TARIFARIO")], SCHEMA)
    got = read_sheets(sheets, WORKBOOKS["workbook_rates"]).orderBy("fila").collect()
    assert [r.corta for r in got] == list(typed.values())


def test_copies_notes_and_empty_sheets_stay_out(spark):
    rows = [HEADER, ["AB1"] * 6]
    assert dispatch(spark, sheet(1, "Copia de Despacho A.xlsx", rows), sheet(2, "Despacho A.xlsm", rows), sheet(3, "Despacho A.xlsx", rows, "Notas"),
                    sheet(4, "Despacho A.xlsx", []), sheet(5, "Despacho A.xlsx", [HEADER]), sheet(6, "Despacho A.xlsx", [HEADER, [None, " "], []])) == []


def test_every_filled_row_of_the_library_is_loaded(spark, sf_dir):
    lake = Lakehouse(spark, tempfile.mkdtemp(prefix="pw-lake-", dir="/tmp"))
    sheets = read_table(spark, sf_dir, "workbook_sheets")
    loads = route_workbook_ingest(lake, sheets).collect()
    plain = sheets.collect()
    for table, kind in WORKBOOKS.items():
        wanted = {s.hoja_id: sum(any((c or "").strip() for c in row) for row in s.filas[1:]) for s in plain
                  if s.nombre.startswith(kind.file_prefix) and os.path.splitext(s.nombre)[1] == ".xlsx" and s.hoja == kind.sheet and len(s.filas) > 1}
        assert {r.hoja_id: r.filas for r in loads if r.tabla == table} == wanted
        assert lake.read("bronze", table).count() == sum(wanted.values())
    assert all(r.sin_fecha < r.filas / 2 for r in loads if r.sin_fecha is not None and r.filas > 10)
