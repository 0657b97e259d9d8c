"""Gaps in attendance, days worked without valid documents and shares typed as percentages; all rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from parcelwise.plans import attendance as at
from parcelwise.plans.sla import data_calendar, holidays_frame

DAY = dt.date


def days(month, *numbers):
    return [DAY(2026, month, n) for n in numbers]


def gaps(spark, attended, as_of):
    rows = [(p, d) for p, some in attended.items() for d in some]
    ranking = spark.createDataFrame(rows, "persona string, fecha date")
    every_day = spark.createDataFrame([(DAY(2026, 1, 1),), (DAY(2026, 12, 31),)], "fecha date")
    found = at.attendance_gaps(ranking, data_calendar(every_day, holidays_frame(spark), "fecha"), as_of)
    return sorted(tuple(r) for r in found.collect())


def test_a_gap_ends_with_the_next_attendance(spark):
    # Friday, then Wednesday: Monday and Tuesday are missing.
    assert gaps(spark, {"P1": days(6, 5, 10)}, "2026-06-10") == [("P1", DAY(2026, 6, 8), DAY(2026, 6, 9), 2, False)]


def test_an_absence_may_still_be_open(spark):
    attended = {"P1": days(6, 5), "P2": days(6, 11, 12), None: days(6, 1), "PATENTE: AB1": days(6, 1), "P3": days(7, 1)}
    assert gaps(spark, attended, "2026-06-14") == [("P1", DAY(2026, 6, 8), DAY(2026, 6, 12), 5, True)]


def test_holidays_and_weekends_are_no_working_days(spark):
    # May 1 is a holiday, a Friday; attendance on Sunday ends a gap like any other.
    attended = {"P1": days(4, 30) + days(5, 4), "P2": days(4, 29) + days(5, 3, 5)}
    assert gaps(spark, attended, "2026-05-05") == [
        ("P1", DAY(2026, 5, 5), DAY(2026, 5, 5), 1, True), ("P2", DAY(2026, 4, 30), DAY(2026, 4, 30), 1, False),
        ("P2", DAY(2026, 5, 4), DAY(2026, 5, 4), 1, False)]


def test_documents_cover_their_last_day(spark):
    ranking = spark.createDataFrame([(p, d, "CEN") for p in ("P1", "P2", "P3") for d in days(3, 9, 10)], "persona string, fecha date, sucursal string")
    drivers = spark.createDataFrame([("C1", "P1"), ("C2", "P1"), ("C3", None), ("C4", "P3")], "clave string, legajo string")
    documents = [("C1", "Choferes", "Licencia", DAY(2026, 3, 9), "TRUE"), ("C2", "Choferes", "ART/AP", DAY(2026, 1, 1), "TRUE"),
                 ("C1", "Choferes", "ART/AP", DAY(2026, 3, 9), "TRUE"), ("C1", "Choferes", "Ruta", None, "FALSE"),
                 ("C1", "Camiones", "VTV", None, "TRUE"), ("C3", "Choferes", "Licencia", None, "TRUE"), ("C4", "Choferes", "Licencia", None, "TRUE")]
    requirements = spark.createDataFrame(documents, "clave string, entidad string, descripcion_documentacion string, fecha_vto date, obligatorio string")
    got = sorted((tuple(r) for r in at.expired_document_workdays(ranking, requirements, drivers).collect()), key=str)
    assert got == [("P1", DAY(2026, 3, 10), "CEN", 2, DAY(2026, 3, 9)), ("P3", DAY(2026, 3, 10), "CEN", 1, None), ("P3", DAY(2026, 3, 9), "CEN", 1, None)]


def test_each_productivity_is_scaled_before_the_highest_is_taken(spark):
    headers = spark.createDataFrame([("P1", DAY(2026, 9, 1), "CEN", "AUTO", 1, 0, p) for p in (0.95, 20.0)],
                                    "legajo_nro string, fecha_caratula date, prov_codigo string, tipo_vehiculo string, entregadas long, devueltas long, productividad double")
    staff = spark.createDataFrame([(1, "P1", "AG", "N N", "AC", "CEN")], "id_legajo long, legajo_nro string, empresa string, apellido_y_nombre string, ref_estado string, sucursal string")
    assert at.manifest_attendance(headers, staff).first().productividad == 0.95


def test_pay_uses_the_rate_of_the_day(spark):
    history = spark.createDataFrame([(DAY(2026, 7, 2), DAY(2026, 7, 19), 100.0, 1.0, 64.0), (DAY(2026, 7, 20), DAY(9999, 12, 31), 200.0, 2.0, 128.0)],
                                    "desde date, hasta date, tarifa double, unidad double, minimo double")
    worked = spark.createDataFrame([(DAY(2026, 7, 1), 70), (DAY(2026, 7, 2), 70), (DAY(2026, 7, 19), 10), (DAY(2026, 7, 20), 65), (DAY(2026, 9, 9), None), (None, 80)],
                                   "fecha date, entregadas long").select(F.lit("VIAJES").alias("fuente"), F.lit("P2").alias("legajo_nro"), "fecha", F.lit("CEN").alias("sucursal"), "entregadas")
    got = {r.fecha: r.pago for r in at.guaranteed_pay(worked, history).collect()}
    assert got == {DAY(2026, 7, 1): None, DAY(2026, 7, 2): 70.0, DAY(2026, 7, 19): 64.0, DAY(2026, 7, 20): 130.0, DAY(2026, 9, 9): None, None: None}
