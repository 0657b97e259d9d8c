"""Parcel claim cases and branch economics for the marketplace client.

Claim updates are typed (ids as text, dates, purchase value parsed from the
typed money text), enriched with the origin site's branch and the carrier's
name, and reduced to each case's most advanced status by a fixed precedence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.dates import month_number_from_spanish, yyyymm
from parcelwise.functions.text import parse_money
from parcelwise.operators.ranking import best_row, top_ties
from parcelwise.plans.routes import branch_by_site
from parcelwise.sources.tables import Lakehouse, read_table

# Claim status precedence: rank 1 (waiting for proof) to 4 (closed: voided or invoiced).
STATUS_RANK = {
    "Esperando comprobante": 1, "Sin comprobante cargado": 1,
    "Pendiente de revision": 2, "Comprobante cargado": 2,
    "Revision en curso": 3, "Con penalidad": 3,
    "Anulado": 4, "Enviado a facturacion": 4,
}
CLOSED_RANK = 4
VOIDED = "Anulado"


def status_rank(c: Column | str = "estado") -> Column:
    """Precedence rank of a status (exact match), null for any other value."""
    x = F.col(c) if isinstance(c, str) else c
    expr = None
    for status, rank in STATUS_RANK.items():
        expr = F.when(x == status, F.lit(rank)) if expr is None else expr.when(x == status, F.lit(rank))
    return expr.cast("int")


def clean_claims(raw: DataFrame) -> DataFrame:
    """Ids to text, timestamps to dates, typed purchase value to a number."""
    return raw.select(
        F.col("id_del_caso").cast("string").alias("id_del_caso"),
        F.to_date("fecha_del_caso").alias("fecha_caso"),
        "estado",
        F.to_date("fecha_estado").alias("fecha_estado"),
        parse_money("valor_de_la_compra").alias("valor_compra"),
        "estacion_de_origen",
        F.col("id_del_conductor").cast("string").alias("id_del_conductor"),
    )


def carrier_names(routes: DataFrame) -> DataFrame:
    """Distinct (carrier id as text, carrier name) pairs from the route report."""
    return routes.select(F.col("id_transportista").cast("string").alias("__id"),
                         F.col("nombre_transportista").alias("nombre_conductor")).distinct()


def enrich_claims(claims: DataFrame, branches: DataFrame, routes: DataFrame) -> DataFrame:
    """Attach the origin site's branch and every known name of the carrier."""
    site = branch_by_site(branches).select(F.col("svc").alias("__svc"), "sucursal")
    c = claims.join(site, claims.estacion_de_origen == site.__svc, "left").drop("__svc")
    names = carrier_names(routes)
    c = c.join(names, c.id_del_conductor == names.__id, "left").drop("__id")
    return c.select("id_del_caso", "fecha_caso", "estado", "fecha_estado", "valor_compra", "estacion_de_origen",
                    "id_del_conductor", "sucursal", "nombre_conductor")


def claim_final_state(claims: DataFrame) -> DataFrame:
    """Each case's rows at its highest status rank, ties included; all rows if none is ranked."""
    r = claims.withColumn("rango", status_rank("estado"))
    return top_ties(r, ["id_del_caso"], "rango").select(
        "id_del_caso", "estado", "fecha_estado", "valor_compra", "id_del_conductor", "rango")


def claim_cost_by_driver(claims: DataFrame) -> DataFrame:
    """Cases, open cases and total purchase value per carrier.

    One aggregation per case (value, latest carrier, highest rank), then one per
    carrier; both are partial aggregations, so a carrier with a third of the
    cases costs one pre-aggregated row per partition.
    """
    c = claims.withColumn("rango", status_rank("estado"))
    per_case = c.groupBy("id_del_caso").agg(
        F.max("valor_compra").alias("valor"),
        F.min(F.struct(
            F.datediff(F.lit("2000-01-01").cast("date"), F.col("fecha_estado")).alias("a"),
            F.col("id_del_conductor").isNull().alias("b"),
            F.col("id_del_conductor").alias("c"),
        )).alias("pick"),
        F.max("rango").alias("top"),
    )
    per_case = per_case.select(
        F.col("pick.c").alias("id_del_conductor"), "valor",
        (F.col("top").isNull() | (F.col("top") < CLOSED_RANK)).alias("abierto"))
    return per_case.groupBy("id_del_conductor").agg(
        F.count(F.lit(1)).alias("casos"),
        F.count(F.when(F.col("abierto"), 1)).alias("abiertos"),
        F.sum("valor").alias("valor_total"))


def damage_incidents(claims: DataFrame, branches: DataFrame) -> DataFrame:
    """Closed claim cases that began at a service centre, with the site's branch name.

    The source has no damage field, so every closed case counts. A case is
    closed when its final status has the closing rank and is not void; it began at a
    service centre when its origin station is a site served by a branch.
    One row per case, from its latest status row.
    """
    r = claims.withColumn("rango", status_rank("estado"))
    final = best_row(r, ["id_del_caso"], [F.col("rango").desc_nulls_last(), F.col("fecha_estado").desc_nulls_last(),
                                          F.col("estado").asc_nulls_last(), F.col("valor_compra").desc_nulls_last()])
    closed = final.filter((F.col("rango") == CLOSED_RANK) & (F.col("estado") != VOIDED))
    sites = branches.filter(F.col("svc").isNotNull()).groupBy("svc").agg(
        F.min(F.struct("cod_suc", "nombre")).alias("b"))
    sites = sites.select(F.col("svc").alias("__svc"), F.col("b.cod_suc").alias("sucursal"),
                         F.col("b.nombre").alias("nombre_sitio"))
    return closed.join(sites, closed.estacion_de_origen == sites.__svc, "inner").select(
        "id_del_caso", "fecha_caso", F.col("estado").alias("estado_final"), F.col("fecha_estado").alias("fecha_cierre"),
        "valor_compra", "estacion_de_origen", "sucursal", "nombre_sitio")


def monthly_volume(sheet: DataFrame) -> DataFrame:
    """Type the monthly branch volume sheet: Spanish month name and year to month, start and yyyyMM.

    ``sheet`` has ``mes`` (month name), ``anio`` and ``sucursal`` plus the
    volume columns, carried unchanged.
    """
    m = month_number_from_spanish("mes")
    y = F.col("anio").cast("int")
    start = F.when(m.isNotNull() & y.isNotNull(), F.make_date(y, m, F.lit(1)))
    return sheet.withColumn("mes_num", F.lpad(m.cast("string"), 2, "0")).withColumn(
        "inicio_mes", start).withColumn("periodo", yyyymm(start))


def branch_monthly_figures(parcels: DataFrame, headers: DataFrame) -> DataFrame:
    """Monthly figures per branch from the carrier settlement data.

    Parcels handled (all lines), trips (non-chassis manifests), the parcels
    routed on them, middle-mile runs (chassis manifests) and
    three revenues: handling (real parcel cost), route (amount due on
    non-chassis manifests) and middle mile (amount due on chassis manifests).
    """
    p = parcels.groupBy("prov_codigo", yyyymm("fecha_caratula").alias("periodo")).agg(
        F.count(F.lit(1)).alias("paquetes"),
        F.sum(F.col("costo_paq") * F.col("p_pagado")).alias("ingreso_manejo"))
    chassis = F.coalesce(F.col("tipo_vehiculo").startswith("CHASIS"), F.lit(False))
    pieces = F.coalesce("entregadas", F.lit(0)) + F.coalesce("devueltas", F.lit(0))
    # Headers repeat exactly; each different one is a manifest.
    h = headers.distinct().groupBy("prov_codigo", yyyymm("fecha_caratula").alias("periodo")).agg(
        F.sum(F.when(~chassis, pieces)).alias("paquetes_ruteados"),
        F.count(F.when(~chassis, 1)).alias("viajes"),
        F.count(F.when(chassis, 1)).alias("corridas_mm"),
        F.sum(F.when(~chassis, F.col("tot_a_pagar"))).alias("ingreso_ruta"),
        F.sum(F.when(chassis, F.col("tot_a_pagar"))).alias("ingreso_mm"))
    return p.join(h, ["prov_codigo", "periodo"], "full").withColumnRenamed("prov_codigo", "sucursal")


def branch_unit_economics(monthly: DataFrame) -> DataFrame:
    """Parcels per trip and revenue per parcel, trip and run; each null on a zero or null divisor."""
    m = monthly.filter(F.col("periodo").isNotNull())
    return m.select(
        "sucursal", "periodo", "paquetes", "paquetes_ruteados", "viajes", "corridas_mm",
        F.try_divide(F.col("paquetes_ruteados"), F.col("viajes")).alias("paquetes_por_viaje"),
        F.try_divide(F.col("ingreso_manejo"), F.col("paquetes")).alias("ingreso_por_paquete"),
        F.try_divide(F.col("ingreso_ruta"), F.col("viajes")).alias("ingreso_por_viaje"),
        F.try_divide(F.col("ingreso_mm"), F.col("corridas_mm")).alias("ingreso_por_corrida"),
        (F.coalesce(F.col("ingreso_manejo"), F.lit(0.0)) + F.coalesce(F.col("ingreso_ruta"), F.lit(0.0))
         + F.coalesce(F.col("ingreso_mm"), F.lit(0.0))).alias("ingreso_total"),
    )


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def clean_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lakehouse.for_session(spark)
    raw = lake.replace(read_table(spark, data_dir, "claim_updates"), "bronze", "claim_updates")
    return lake.replace(clean_claims(raw), "silver", "claims")


def enrich_claims_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = enrich_claims(clean_claims(read_table(spark, data_dir, "claim_updates")),
                        read_table(spark, data_dir, "branches"), read_table(spark, data_dir, "route_runs"))
    return Lakehouse.for_session(spark).replace(out, "gold", "claims")


def claim_final_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = claim_final_state(clean_claims(read_table(spark, data_dir, "claim_updates")))
    return Lakehouse.for_session(spark).replace(out, "gold", "claim_final_state")


def claim_cost_by_driver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return claim_cost_by_driver(clean_claims(read_table(spark, data_dir, "claim_updates")))


def damage_incidents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return damage_incidents(clean_claims(read_table(spark, data_dir, "claim_updates")),
                            read_table(spark, data_dir, "branches"))


def branch_unit_economics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    monthly = branch_monthly_figures(read_table(spark, data_dir, "trip_parcels"),
                                     read_table(spark, data_dir, "trip_headers"))
    return branch_unit_economics(monthly)
