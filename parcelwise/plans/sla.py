"""Delivery SLAs for a health client, calendars and tracking status.

Shipments in scope get their SLA target days; tracking checkpoints are pivoted
into one milestone row per waybill (one shuffle on the waybill, partial
aggregation before it). Verdicts are computed in calendar days; lead times in
working days use a running count of working days over the reporting calendar,
which is bounded by the calendar's length and is broadcast to the facts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import (
    MISSING_DATE, descending_time_key, real_date, spanish_month_name, week_of_year_jan1, yyyymm,
)
from parcelwise.functions.logic import first_match, in_set, is_
from parcelwise.operators.ranking import best_row
from parcelwise.operators.temporal import day_sequence
from parcelwise.sources.tables import Lakehouse, read_table

# Public holidays that the reporting calendar excludes from working days.
HOLIDAYS = (
    "2025-12-08", "2025-12-25", "2026-01-01", "2026-03-24", "2026-04-03", "2026-05-01",
    "2026-05-25", "2026-07-09", "2026-12-25",
)


@dataclass(frozen=True)
class SlaRules:
    as_of: str = "2026-09-30"
    window_days: int = 100
    delivery_window_days: int = 180
    services: tuple = (4, 5, 17)
    shippers: tuple = (4201,)
    targets: dict = field(default_factory=lambda: {4: 2, 5: 3, 17: 5})
    visit_codes_using_delivery: tuple = ("NT", "ST")


RULES = SlaRules()


def sla_shipments(shipments: DataFrame, rules: SlaRules = RULES) -> DataFrame:
    """Recent in-scope shipments with their SLA target days."""
    as_of = F.lit(rules.as_of).cast("date")
    s = shipments.filter(
        (F.col("vl_fecha_ge") >= F.date_sub(as_of, rules.window_days)) & (F.col("vl_fecha_ge") <= as_of)
        & (in_set("servicio_urbano", rules.services) | in_set("shipper", rules.shippers))
    )
    target = first_match([(F.col("servicio_urbano") == k, v) for k, v in sorted(rules.targets.items())], None)
    return s.withColumn("sla", target.cast("int")).withColumn(
        "clave_sla", F.concat(F.col("servicio_urbano").cast("string"), F.lit(" - "), F.col("cp")))


def shipment_milestones(checkpoints: DataFrame, rules: SlaRules = RULES) -> DataFrame:
    """One row per waybill: latest RC, AS, DV dates and the earliest delivery date."""
    as_of = F.lit(rules.as_of).cast("date")
    d = F.to_date("chk_fecha")
    code = F.col("chk_codigo")
    recent = (d >= F.date_sub(as_of, rules.window_days)) & (d <= as_of)
    delivered = code.isin("DL", "EI") & (d >= F.date_sub(as_of, rules.delivery_window_days)) & (d <= as_of)
    c = checkpoints.filter((code.isin("RC", "AS", "DV") & recent) | delivered).select(
        "gui_numero", code.alias("c"), d.alias("d"), recent.alias("recent"))
    return c.groupBy("gui_numero").agg(
        F.max(F.when((F.col("c") == "RC") & F.col("recent"), F.col("d"))).alias("fecha_rc"),
        F.max(F.when((F.col("c") == "AS") & F.col("recent"), F.col("d"))).alias("fecha_as"),
        F.max(F.when((F.col("c") == "DV") & F.col("recent"), F.col("d"))).alias("fecha_dv"),
        F.min(F.when(F.col("c").isin("DL", "EI"), F.col("d"))).alias("fecha_entrega"),
    )


def with_milestones(ship: DataFrame, milestones: DataFrame) -> DataFrame:
    return ship.join(milestones, "gui_numero", "left")


def delivery_days(rules: SlaRules = RULES) -> Column:
    dias = F.datediff(F.col("fecha_entrega"), F.col("vl_fecha_ge"))
    return F.when(dias < 0, F.lit(0)).otherwise(dias)


def sla_compliance(joined: DataFrame, rules: SlaRules = RULES) -> DataFrame:
    """First-visit and delivery verdicts, one row per shipper and client code."""
    pv = F.col("primer_visita")
    visita = F.when(pv.isNull() | (pv == F.lit(MISSING_DATE).cast("date"))
                    | in_set("chk_primer_visita", rules.visit_codes_using_delivery),
                    F.col("fecha_entrega")).otherwise(pv)
    dv = F.datediff(visita, F.col("vl_fecha_ge"))
    j = joined.withColumn("dias_visita", F.when(dv >= 0, dv)).withColumn("dias_entrega", delivery_days(rules))
    one = best_row(j, ["shipper", "cli_codigo"], [
        F.col("vl_fecha_ge").desc_nulls_last(), F.col("gui_numero").desc(), F.col("dias_visita").asc_nulls_last(),
        F.col("dias_entrega").asc_nulls_last(), F.col("sla").asc_nulls_last()])

    def verdict(days: str, label: str) -> Column:
        return (F.when(F.col("sla").isNull(), F.lit("CP sin SLA"))
                .when(F.col(days) <= F.col("sla"), F.lit(f"CUMPLE {label}"))
                .otherwise(F.lit(f"NO CUMPLE {label}")))

    return one.select("shipper", "cli_codigo", "gui_numero", "vl_fecha_ge", "sla",
                      F.col("dias_visita").cast("int").alias("dias_visita"),
                      F.col("dias_entrega").cast("int").alias("dias_entrega"),
                      verdict("dias_visita", "VISITA").alias("cumple_visita"),
                      verdict("dias_entrega", "ENTREGA").alias("cumple_entrega"))


def holidays_frame(spark: SparkSession, days=HOLIDAYS) -> DataFrame:
    return spark.createDataFrame([(d,) for d in days], "d string").select(F.col("d").cast("date").alias("fecha"))


def data_calendar(start_dates: DataFrame, holidays: DataFrame, date_col: str = "vl_fecha_ge") -> DataFrame:
    """Every day from the earliest to the latest real start date, with working days and labels."""
    d = real_date(date_col)
    bounds = start_dates.agg(F.min(d).alias("lo"), F.max(d).alias("hi"))
    days = day_sequence(bounds)
    hol = holidays.select(F.col("fecha").alias("__h")).distinct()
    days = days.join(F.broadcast(hol), days.fecha == hol.__h, "left")
    anio = F.year("fecha")
    mes = F.month("fecha")
    semana = week_of_year_jan1("fecha")

    def txt(c: Column) -> Column:
        return c.cast("string")

    return days.select(
        "fecha",
        ((F.weekday("fecha") < 5) & F.col("__h").isNull()).alias("habil"),
        anio.cast("int").alias("anio"), mes.cast("int").alias("mes"),
        spanish_month_name("fecha").alias("nombre_mes"), semana.alias("semana"),
        F.concat(txt(anio), F.lit(" - "), txt(semana)).alias("etiqueta_semana"),
        F.concat(F.lit("Tri"), txt(F.quarter("fecha")), F.lit(" - "), txt(anio)).alias("trimestre"),
        F.concat(F.lit("Sem "), txt(F.when(mes <= 6, 1).otherwise(2)), F.lit(" - "), txt(anio)).alias("semestre"),
        F.concat(F.lit("Bi "), txt(F.ceil(mes / 2)), F.lit(" - "), txt(anio)).alias("bimestre"),
        F.concat(F.lit("Cu "), txt(F.ceil(mes / 4)), F.lit(" - "), txt(anio)).alias("cuatrimestre"),
    )


def working_day_index(calendar: DataFrame) -> DataFrame:
    """H(d): working days in the calendar up to and including d.

    The calendar has one row per day, so this unpartitioned running sum is
    bounded by the calendar's length.
    """
    c = calendar.select("fecha", F.col("habil").cast("int").alias("__w"))
    w = Window.orderBy("fecha").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return c.select("fecha", F.sum("__w").over(w).alias("h"))


def business_day_lead_times(joined: DataFrame, calendar: DataFrame) -> DataFrame:
    """Pick-up to sorting and last-mile lead times in working days, interval (start, end]."""
    h = F.broadcast(working_day_index(calendar))
    out = joined
    for role in ("fecha_pi", "fecha_as", "fecha_entrega"):
        hr = h.select(F.col("fecha").alias(f"__d_{role}"), F.col("h").alias(f"__h_{role}"))
        out = out.join(hr, out[role] == hr[f"__d_{role}"], "left")

    def span(a: str, b: str) -> Column:
        x = F.col(f"__h_{b}") - F.col(f"__h_{a}")
        return F.when(x >= 0, x).cast("int")

    return out.select("gui_numero", "fecha_pi", "fecha_as", "fecha_entrega",
                      span("fecha_pi", "fecha_as").alias("lead_as"),
                      span("fecha_as", "fecha_entrega").alias("last_mile"))


def sla_monthly_scorecard(joined: DataFrame, rules: SlaRules = RULES) -> DataFrame:
    """Per branch and month: shipments, with target, on time, delivered and on-time share."""
    j = joined.withColumn("__dias", delivery_days(rules))
    g = j.groupBy("sucursal", yyyymm("vl_fecha_ge").alias("mes")).agg(
        F.count(F.lit(1)).alias("envios"),
        F.count("sla").alias("con_sla"),
        F.count(F.when(F.col("sla").isNotNull() & (F.col("__dias") <= F.col("sla")), 1)).alias("a_tiempo"),
        F.count("fecha_entrega").alias("entregados"),
    )
    return g.withColumn("pct_a_tiempo", F.when(F.col("con_sla") > 0, F.col("a_tiempo") / F.col("con_sla")))


def latest_shipment_status(checkpoints: DataFrame) -> DataFrame:
    """Each waybill's most recent checkpoint, and how many distinct checkpoint rows it has.

    One shuffle by waybill serves both steps: exact repeats are removed, then an
    aggregation per waybill picks the latest row through an ordered struct.
    """
    d = checkpoints.repartition("gui_numero").distinct()
    pick = F.min(F.struct(
        descending_time_key("chk_fecha").alias("a"), descending_time_key("loaded_at").alias("b"),
        F.col("chk_codigo").alias("c"), F.col("sucursal").isNull().alias("d"), F.col("sucursal").alias("e"),
        F.col("chk_fecha").alias("f"),
    ))
    g = d.groupBy("gui_numero").agg(pick.alias("p"), F.count(F.lit(1)).alias("eventos"))
    return g.select("gui_numero", F.col("p.c").alias("chk_codigo"), F.col("p.f").alias("chk_fecha"),
                    F.col("p.e").alias("sucursal"), "eventos")


def lead_time_quantiles(joined: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, p90 and p99 of calendar days to delivery per branch.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at most
    n / accuracy), merged across partitions, so skewed branches cost no more
    memory than small ones.
    """
    d = joined.filter(F.col("fecha_entrega").isNotNull()).withColumn(
        "dias", F.datediff("fecha_entrega", "vl_fecha_ge")).filter(F.col("dias") >= 0)
    g = d.groupBy("sucursal").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("dias", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return g.select("sucursal", "n", F.col("q")[0].cast("int").alias("p50"),
                    F.col("q")[1].cast("int").alias("p90"), F.col("q")[2].cast("int").alias("p99"))


def sorter_weight(checkpoints: DataFrame) -> DataFrame:
    """Billable weight per waybill from its latest sorter scan (by time, then larger weight)."""
    so = checkpoints.filter(F.col("chk_codigo") == "SO")
    g = so.groupBy("gui_numero").agg(
        F.max(F.struct(F.col("chk_fecha"), F.col("peso_final_cubi"))).alias("p"))
    return g.select("gui_numero", F.col("p.peso_final_cubi").alias("peso_so"))


def sla_volume(shipments: DataFrame, checkpoints: DataFrame, parcels: DataFrame,
               postal_from: str = "2025-12-01", parcel_product: int = 148) -> DataFrame:
    """Daily SLA volume by branch for parcels and postal items, with billable weight."""
    s = shipments.filter(real_date("vl_fecha_ge").isNotNull())
    s = s.join(sorter_weight(checkpoints), "gui_numero", "left")
    peso = F.when(F.col("peso_so").isNull() | (F.col("peso_so") == 0), F.lit(1.0)).otherwise(F.col("peso_so"))
    parcel_side = s.select(F.lit("Paquetería").alias("tipo"), "sucursal", F.col("vl_fecha_ge").alias("fecha"),
                           peso.alias("peso"))
    postal = parcels.filter(F.col("id_producto").isNotNull() & (F.col("id_producto") != parcel_product)
                            & (F.col("fecha_caratula") >= F.lit(postal_from).cast("date"))).select(
        F.lit("Postal").alias("tipo"), F.col("prov_codigo").alias("sucursal"),
        F.col("fecha_caratula").alias("fecha"), F.lit(1.0).alias("peso"))
    return parcel_side.unionByName(postal).groupBy("tipo", "sucursal", "fecha").agg(
        F.count(F.lit(1)).alias("envios"), F.sum("peso").alias("peso"))


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def _joined(spark, data_dir):
    ship = sla_shipments(read_table(spark, data_dir, "shipments"))
    return with_milestones(ship, shipment_milestones(read_table(spark, data_dir, "checkpoints")))


def sla_shipments_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sla_shipments(read_table(spark, data_dir, "shipments"))
    return Lakehouse.for_session(spark).replace(out, "silver", "sla_shipments")


def shipment_milestones_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = shipment_milestones(read_table(spark, data_dir, "checkpoints"))
    return Lakehouse.for_session(spark).replace(out, "silver", "shipment_milestones")


def sla_compliance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(sla_compliance(_joined(spark, data_dir)), "gold", "sla_compliance")


def data_calendar_job(spark: SparkSession, data_dir: str) -> DataFrame:
    cal = data_calendar(read_table(spark, data_dir, "shipments"), holidays_frame(spark))
    return Lakehouse.for_session(spark).replace(cal, "silver", "data_calendar")


def business_day_lead_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ship = sla_shipments(read_table(spark, data_dir, "shipments"))
    cal = data_calendar(ship, holidays_frame(spark))
    joined = with_milestones(ship, shipment_milestones(read_table(spark, data_dir, "checkpoints")))
    out = business_day_lead_times(joined, cal)
    return Lakehouse.for_session(spark).replace(out, "gold", "business_day_lead_times")


def sla_monthly_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sla_monthly_scorecard(_joined(spark, data_dir))


def latest_shipment_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_shipment_status(read_table(spark, data_dir, "checkpoints"))


def approx_lead_time_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return lead_time_quantiles(_joined(spark, data_dir))


def sla_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = sla_volume(read_table(spark, data_dir, "shipments"), read_table(spark, data_dir, "checkpoints"),
                     read_table(spark, data_dir, "trip_parcels"))
    return Lakehouse.for_session(spark).replace(out, "gold", "sla_volume")


def shipper_dimension(shippers: DataFrame, scope: DataFrame, paper_ids: DataFrame, groups: DataFrame) -> DataFrame:
    """In-scope shippers with label, cleaned address, paper-waybill flag and commercial group.

    ``shippers`` has ``id_shipper``, ``razon_social``, ``representante`` and
    ``direccion``; ``scope`` the shipper ids of the SLA shipments (column
    ``shipper``); ``paper_ids`` the ids that still use paper waybills;
    ``groups`` maps ``id_shipper`` to ``grupo``. The address is upper-cased and
    trimmed, with the whole word ``AV`` and every ``.`` removed.
    """
    ids = scope.select(F.col("shipper").alias("id_shipper")).distinct()
    s = shippers.join(ids, "id_shipper", "left_semi")
    paper = paper_ids.select("id_shipper").distinct().withColumn("__p", F.lit(True))
    grp = groups.groupBy("id_shipper").agg(F.min("grupo").alias("grupo"))
    s = s.join(paper, "id_shipper", "left").join(grp, "id_shipper", "left")
    addr = F.upper(F.regexp_replace(F.col("direccion"), r"^\s+|\s+$", ""))
    addr = F.replace(F.regexp_replace(addr, r"\bAV\b", ""), F.lit("."), F.lit(""))
    addr = F.regexp_replace(F.regexp_replace(addr, r"\s+", " "), r"^\s+|\s+$", "")
    return s.select(
        "id_shipper", F.concat(F.col("id_shipper").cast("string"), F.lit(" - "), F.col("razon_social")).alias("etiqueta"),
        "representante", addr.alias("direccion"), F.col("__p").isNotNull().alias("papel"),
        F.coalesce(F.col("grupo"), F.lit("Sin Agrupar")).alias("grupo"))
