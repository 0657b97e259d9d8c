"""Payment runs, deliveries paid twice and rate changes; all rows are made up."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from parcelwise.plans import payments as pay
from parcelwise.plans import routes as rt
from parcelwise.sources.tables import Lakehouse

DAY = dt.date
HEADERS = "legajo_nro string, fecha_caratula date, prov_codigo string, tot_a_pagar double"
ROUTES = "legajo_nro string, fecha date, monto double"


@pytest.fixture()
def lake(spark):
    return Lakehouse(spark, tempfile.mkdtemp(prefix="pw-lake-", dir="/tmp"))


def sources(spark):
    trips = [("P1", DAY(2026, 7, 1), "CEN", 100.0)] * 2 + [
        ("P1", DAY(2026, 7, 1), "NOR", 50.0), ("P1", DAY(2026, 8, 1), "CEN", 0.0), ("P1", DAY(2026, 8, 2), "CEN", None),
        ("P2", DAY(2026, 7, 15), "CEN", 10.0), ("P2", DAY(2026, 7, 16), "CEN", 20.0), (None, DAY(2026, 7, 16), "CEN", 30.0), (None, DAY(2026, 7, 16), "SUR", None)]
    runs = [("P1", DAY(2026, 7, 9), 7.0), ("P1", DAY(2026, 7, 9), 7.0), ("P2", DAY(2026, 9, 9), 8.0), ("P3", DAY(2026, 9, 9), 9.0)]
    return spark.createDataFrame(trips, HEADERS), spark.createDataFrame(runs, ROUTES)


PAID = [("P1", "202607", 4, 150.0, 14.0, 164.0), ("P1", "202608", 1, 0.0, 0.0, 0.0), ("P2", "202607", 1, 10.0, 0.0, 10.0), ("P3", "202609", 1, 0.0, 9.0, 9.0)]


def test_a_run_pays_what_it_can_and_holds_the_rest(spark, lake):
    got = pay.carrier_payment_run(lake, *sources(spark))
    assert sorted(map(tuple, got.collect())) == PAID
    held = lake.read("gold", "payments_held").select("motivo", "monto").collect()
    assert sorted(map(str, held)) == ["Row(motivo='SIN IMPORTE', monto=None)", "Row(motivo='SIN LEGAJO', monto=30.0)", "Row(motivo='SIN LEGAJO', monto=None)"]


def test_a_mismatch_publishes_nothing(spark, lake):
    pay.carrier_payment_run(lake, *sources(spark))
    lines = pay.pay_lines(*sources(spark))
    paid, held = pay.payments(pay.held_back(lines)), pay.held_back(lines).where("motivo is not null")
    for wrong in (paid.where("legajo_nro <> 'P3'"), paid.withColumn("total", F.col("total") + 1)):
        with pytest.raises(pay.TotalsMismatch):
            pay.publish_run(lake, lines, wrong, held)
    assert lake.read("gold", "payments").agg(F.sum("total")).first()[0] == sum(r[5] for r in PAID)


def test_a_run_without_lines(spark, lake):
    headers, runs = sources(spark)
    assert pay.carrier_payment_run(lake, headers.limit(0), runs.limit(0)).count() == 0


def test_payments_after_the_first(spark):
    rows = [(1, 10, "P1", DAY(2026, 3, 2), "DL", 100.0, 1.0), (1, 11, "P1", DAY(2026, 3, 3), "DV", 90.0, 1.0), (1, 12, "P2", DAY(2026, 3, 5), "DL", 160.0, 0.5),
            (1, 13, "P2", DAY(2026, 3, 6), "DL", 50.0, None), (2, 14, "P1", DAY(2026, 3, 2), "DL", 10.0, 1.0), (2, 14, "P1", DAY(2026, 3, 1), "DL", 20.0, 1.0)]
    lines = spark.createDataFrame(rows * 2, "gui_numero long, nro_caratula long, legajo_nro string, fecha_caratula date, chk_codigo string, costo_paq double, p_pagado double")
    assert [tuple(r) for r in pay.double_paid_deliveries(lines).collect()] == [(1, 12, "P2", DAY(2026, 3, 5), 80.0, 2, "P1")]


def test_only_the_rates_come_from_the_old_card(spark):
    card = [("CEN", None, 0, DAY(2026, 1, 1), DAY(2026, 3, 31), 100.0), ("CEN", None, 0, DAY(2026, 4, 1), None, 115.0), ("NOR", None, 0, DAY(2026, 4, 1), None, 70.0)]
    card = spark.createDataFrame(card, "sucursal string, turno string, distancia long, vigencia date, fin date, corta double")
    card = card.select("*", *[F.lit(None).cast("double").alias(c) for c in rt.RATE_COLUMNS[1:]])
    # Route 2 was hardly delivered and is not paid; 4 lies before the change; 5 has no old rate.
    runs = [(1, DAY(2026, 4, 2), "CEN", 0.0), (2, DAY(2026, 4, 3), "CEN", 50.0), (3, DAY(2026, 5, 3), "CEN", 0.0), (4, DAY(2026, 3, 3), "CEN", 0.0), (5, DAY(2026, 4, 3), "NOR", 0.0)]
    enriched = spark.createDataFrame(runs, "route_id long, fecha date, sucursal string, no_visitado double").select(
        "*", F.lit("AB1").alias("patente"), F.lit(1).alias("zona"), F.lit("AM").alias("turno"), F.lit("NORMAL").alias("tipo_ruta"), F.lit("AG").alias("empresa"),
        F.lit("P1").alias("legajo_nro"), F.lit("CAMIONETA").alias("clase"), F.lit(9.0).alias("km_recorridos"), F.lit(50).alias("envios_despachados"), F.lit(50).alias("envios_entregados"))
    got = rt.rate_change_impact(rt.route_rate_match(enriched, card), card)
    assert sorted(map(tuple, got.collect())) == [("CEN", "202604", 2, 2, 115.0, 100.0, 15.0), ("CEN", "202605", 1, 1, 115.0, 100.0, 15.0), ("NOR", "202604", 1, 0, 0.0, 0.0, 0.0)]
