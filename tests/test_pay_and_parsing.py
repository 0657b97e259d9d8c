"""Pay rules, typed numbers and plate clusters on rows with known answers."""

import datetime as dt

from pyspark.sql import functions as F

from parcelwise.functions.text import parse_money, split_part_or_null, to_double
from parcelwise.operators.graph import bipartite_components
from parcelwise.plans.attendance import guaranteed_pay
from parcelwise.plans.routes import unused_vehicle_pay
from parcelwise.streaming.feeds import feed


def test_guaranteed_pay_needs_a_delivery_count(spark):
    day = dt.date(2026, 3, 2)
    days = spark.createDataFrame([("x", str(n), day, "AAA", n) for n in (64, 70, 3)] + [("x", "none", day, "AAA", None)],
                                 "fuente string, legajo_nro string, fecha date, sucursal string, entregadas long")
    history = spark.createDataFrame([(day, day, 1000.0, 510.0, 32640.0)], "desde date, hasta date, tarifa double, unidad double, minimo double")
    paid = {r.legajo_nro: r.pago for r in guaranteed_pay(days, history).collect()}
    assert paid == {"64": 32640.0, "70": 35700.0, "3": 32640.0, "none": None}


def test_unused_vehicle_request_is_paid_once(spark):
    day = lambda d: dt.date(2026, 3, d)
    requests = spark.createDataFrame([(1, day(10), "AA1", "auto"), (2, day(1), "AA1", "auto")],
                                     "request_id long, fecha date, patente string, tipo_unidad string")
    routes = spark.createDataFrame([("AA1", day(5), "AAA", "E1"), ("AA1", day(8), "BBB", "E2"), ("AA1", day(20), "CCC", "E3")],
                                   "patente string, fecha date, sucursal string, legajo_nro string")
    card = spark.createDataFrame([(s, None, 0, day(1), None, 100.0) for s in ("AAA", "BBB", "CCC")],
                                 "sucursal string, turno string, distancia long, vigencia date, fin date, corta double")
    paid = unused_vehicle_pay(requests, routes, card).collect()
    assert [(r.request_id, r.sucursal, r.legajo_nro, r.pago) for r in paid] == [(1, "BBB", "E2", 40.0)]


def test_only_plain_numbers_parse(spark):
    rows = spark.createDataFrame([(t,) for t in ("45", "-4.5", "45d", "NaN", "inf", "1e3", "")], "t string")
    assert [r[0] for r in rows.select(to_double(F.col("t"))).collect()] == [45.0, -4.5, None, None, None, 1000.0, None]
    typed = spark.createDataFrame([("$ 45.123,50", "-34.6, -58.4, x")], "m string, p string")
    money, second = typed.select(parse_money("m"), to_double(split_part_or_null("p", ", ", 1))).first()
    assert money == 45123.5 and second is None


def test_long_chain_of_plates_is_one_cluster(spark):
    links = [(i, i) for i in range(300)] + [(i + 1, i) for i in range(299)] + [(900, 900), (None, 5)]
    found = bipartite_components(spark.createDataFrame(links, "l long, r long"), "l", "r").collect()
    assert {r.l: r.component for r in found} == {**{i: 0 for i in range(300)}, 900: 900}


def test_feed_reads_a_table_stored_as_a_folder(spark, tmp_path):
    spark.range(50).repartition(4).write.parquet(f"{tmp_path}/things.parquet")
    stream = feed(spark, str(tmp_path), "things").writeStream.format("memory").queryName("things_seen").trigger(availableNow=True)
    stream.option("checkpointLocation", f"{tmp_path}/at").start().awaitTermination()
    assert spark.table("things_seen").count() == 50
