import datetime as dt

from parcelwise.plans.claims import branch_monthly_figures, branch_unit_economics, damage_incidents
from parcelwise.plans.reports import corporate_calendar, overlapping_pairs, parcel_dimensions_job, weekly_vehicle_needs

DAY = dt.date(2026, 3, 2)
HEADER = ("legajo_nro string, prov_codigo string, fecha_caratula date, tipo_vehiculo string, entregadas long, "
          "devueltas long, tot_a_pagar double")


def test_corporate_calendar_weeks_and_working_days(spark):
    holidays = spark.createDataFrame([(dt.date(2026, 12, 25),), (dt.date(2026, 12, 25),)], "fecha date")
    days = {str(r.fecha): r for r in corporate_calendar(spark, holidays).collect()}
    assert len(days) == 3652
    weeks = {d: days[d].anio_semana for d in ("2026-01-04", "2026-01-05", "2027-01-03", "2027-01-04", "2029-01-01")}
    assert weeks == {"2026-01-04": "202552", "2026-01-05": "202601", "2027-01-03": "202652", "2027-01-04": "202701",
                     "2029-01-01": "202901"}
    assert [days[f"2026-12-{d}"].dia_habil for d in (24, 25, 26)] == [1, 0, 0]
    assert (days["2026-12-16"].anio_mes_quincena, str(days["2026-12-16"].inicio_semana)) == ("2026-12 Q2", "2026-12-14")


def test_unit_economics_counts_repeated_headers_once(spark):
    van = ("P1", "AAA", DAY, "AUTO", 8, 2, 100.0)
    headers = spark.createDataFrame([van, van, (None, "AAA", DAY, "MOTO", 4, None, 50.0), (None, "AAA", DAY, "AUTO", 6, 0, 30.0),
                                     ("P2", "AAA", DAY, "CHASIS", 500, 0, 900.0)], HEADER)
    parcels = spark.createDataFrame([("AAA", DAY, 10.0, 0.5), ("AAA", DAY, 15.0, 1.0)],
                                    "prov_codigo string, fecha_caratula date, costo_paq double, p_pagado double")
    row = branch_unit_economics(branch_monthly_figures(parcels, headers)).first()
    assert (row.viajes, row.corridas_mm, row.paquetes_ruteados, row.ingreso_por_viaje, row.ingreso_por_corrida) == (3, 1, 20, 60.0, 900.0)
    assert row.paquetes_por_viaje == 20 / 3 and row.ingreso_por_paquete == 10.0


def test_void_and_open_cases_are_no_incidents(spark):
    claims = spark.createDataFrame(
        [("1", DAY, "Enviado a facturacion", DAY, 5.0, "SBA1"), ("2", DAY, "Anulado", DAY, 5.0, "SBA1"),
         ("3", DAY, "Con penalidad", DAY, 5.0, "SBA1"), ("4", DAY, "Enviado a facturacion", DAY, 5.0, "elsewhere")],
        "id_del_caso string, fecha_caso date, estado string, fecha_estado date, valor_compra double, estacion_de_origen string")
    branches = spark.createDataFrame([("AAA", "Norte", "SBA1")], "cod_suc string, nombre string, svc string")
    assert [(r.id_del_caso, r.nombre_sitio) for r in damage_incidents(claims, branches).collect()] == [("1", "Norte")]


def test_unknown_vehicle_type_is_neither_small_nor_large(spark):
    headers = spark.createDataFrame([(p, "AAA", DAY, t, 1, 0, 1.0) for p, t in (("P1", "MOTO"), ("P2", "CHASIS"), ("P3", None))], HEADER)
    row = weekly_vehicle_needs(headers).first()
    assert (row.moviles_chicos, row.moviles_grandes, row.clave) == (1, 1, "202609")


def test_stored_dimensions_come_back_under_their_own_names(spark, small_dir):
    assert parcel_dimensions_job(spark, small_dir).columns[:4] == ["gui_numero", "sucursal", "id_shipper", "fecha_proc"]


def test_interval_that_ends_before_it_starts_overlaps_nothing(spark):
    rows = spark.sql("""select 'a' as g, date(s) as s, date(e) as e from values
        ('2026-01-01', '2026-01-10'), ('2026-01-05', null), ('2026-01-04', '2026-01-02') as t(s, e)""")
    assert [tuple(r) for r in overlapping_pairs(rows, ["g"], "s", "e").collect()] == [("a", 3, 1)]
