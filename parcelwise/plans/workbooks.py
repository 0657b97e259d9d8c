"""Load the workbooks that the routes team keeps in its document library.

Four kinds of workbook feed route settlement: the client's route reports, the
dispatch sheets, the rate cards (with the sites of each branch on a second sheet)
and the requests to pay vehicles that stood by unused.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.sources.tables import Lakehouse, read_table
from parcelwise.sources.workbooks import (
    SheetKind, count_cell, date_cell, money_cell, number_cell, read_sheets, select_sheets, text_cell,
)

WORKBOOKS = {
    "workbook_routes": SheetKind("Reporte de Operaciones", "Tabla1", {
        "route_id": ("Id de la ruta", count_cell), "fecha": ("Fecha", date_cell), "patente": ("Patente", text_cell),
        "svc": ("Service Center", text_cell), "ciclo": ("Ciclo", text_cell), "km_recorridos": ("Kilómetros recorridos", number_cell),
        "envios_despachados": ("Envíos despachados", count_cell), "envios_entregados": ("Envíos entregados", count_cell)}),
    "workbook_dispatch": SheetKind("Despacho", "Tabla1", {
        "route_id": ("route_id", count_cell), "fecha": ("FECHA", date_cell), "patente": ("PATENTE", text_cell),
        "svc": ("SUBCA", text_cell), "turno_despacho": ("TURNO_DESPACHO", text_cell), "q_shp": ("Q SHP", count_cell)}),
    "workbook_rates": SheetKind("Tarifario", "TARIFARIO", {
        "ta": ("ta", text_cell), "distancia": ("Distancia", count_cell), "vigencia": ("Vigencia", date_cell), "fin": ("Fin", date_cell),
        "corta": ("CORTA", money_cell), "larga": ("LARGA", money_cell)}),
    "workbook_sites": SheetKind("Tarifario", "SUCURSALES", {"svc": ("SVC", text_cell), "sucursal": ("SUCURSAL", text_cell)}),
    "workbook_requests": SheetKind("PNU", "Tabla1", {
        "request_id": ("id", text_cell), "fecha": ("Fecha", date_cell), "patente": ("Patente", text_cell),
        "tipo_unidad": ("Tipo de unidad", text_cell), "aprobado": ("Aprobado", date_cell)}),
}


def route_workbook_ingest(lake: Lakehouse, sheets: DataFrame) -> DataFrame:
    """Replace a bronze table for each kind of sheet; returns one row per sheet that was read.

    ``filas`` counts the rows a sheet gave, ``sin_fecha`` those whose date is
    missing or impossible (null where the kind has no date), so a workbook that
    was filled in badly is found at once.
    """
    loads = []
    for table, kind in WORKBOOKS.items():
        rows = lake.replace(read_sheets(sheets, kind), "bronze", table)
        date = next((c for c in ("fecha", "vigencia") if c in kind.columns), None)
        missing = F.count_if(F.col(date).isNull()) if date else F.lit(None).cast("long")
        counts = rows.groupBy("hoja_id").agg(F.count("*").alias("filas"), missing.alias("sin_fecha"))
        files = select_sheets(sheets, kind).select("hoja_id", "carpeta", "nombre", "modificado", "hoja")
        loads.append(files.join(counts, "hoja_id", "left").select(
            F.lit(table).alias("tabla"), "hoja_id", "carpeta", "nombre", "modificado", "hoja",
            F.coalesce("filas", F.lit(0)).alias("filas"), F.expr(f"coalesce(sin_fecha, {0 if date else 'null'})").alias("sin_fecha")))
    return reduce(DataFrame.unionByName, loads)


def route_workbook_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_workbook_ingest(Lakehouse.for_session(spark), read_table(spark, data_dir, "workbook_sheets"))
