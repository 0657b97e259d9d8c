"""Guaranteed pay for own-vehicle-less drivers and daily attendance scoring.

Guaranteed pay: the base rate is observed on the drivers' parcel lines; its
dated history is collapsed into validity intervals and each driver day is paid
a daily minimum plus unit pay above a delivery threshold, at the rate in force.

Attendance: manifests, marketplace routes and trip headers are unioned into
staff-days and scored on volume and quality; the best score per staff-day is
kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import yyyymmdd
from parcelwise.functions.logic import first_match, in_set, is_
from parcelwise.functions.logic import nz
from parcelwise.operators.ranking import best_row
from parcelwise.operators.temporal import change_points, value_by_day
from parcelwise.plans import fleet
from parcelwise.plans import routes as rt
from parcelwise.plans.sla import data_calendar, holidays_frame, working_day_index
from parcelwise.sources.tables import Lakehouse, read_table, staged


@dataclass(frozen=True)
class PayRules:
    """Guaranteed-pay parameters (values are the business's defaults)."""

    driver_prefix: str = "P2"
    history_from: str = "2026-07-01"
    pay_from: str = "2026-07-15"
    unit_factor: float = 0.51
    minimum_units: int = 64


@dataclass(frozen=True)
class AttendanceRules:
    as_of: str = "2026-09-30"
    window_days: int = 60
    excluded_employers: tuple = ("SIN DATO", "MONOTRIBUTISTA")
    trips_from: str = "2026-01-01"


PAY = PayRules()
ATTENDANCE = AttendanceRules()


def scaled_productivity(c: Column | str) -> Column:
    """Productivity as a 0-1 fraction; values above 1 were typed as percentages."""
    x = F.col(c) if isinstance(c, str) else c
    return F.when(x > 1, x / 100).otherwise(x)


def rate_history(parcels: DataFrame, rules: PayRules = PAY) -> DataFrame:
    """Dated history of the guaranteed-pay base rate, with unit pay and daily minimum.

    The per-date series is bounded by the calendar; the change-point window
    runs on that small frame only.
    """
    obs = parcels.filter(
        F.col("legajo_nro").startswith(rules.driver_prefix) & F.col("tarifa_base").isNotNull()
        & (F.col("fecha_caratula") > F.lit(rules.history_from).cast("date"))
    ).groupBy("fecha_caratula").agg(F.max("tarifa_base").alias("tarifa"))
    h = change_points(obs, "fecha_caratula", "tarifa")
    unidad = F.lit(rules.unit_factor) * F.col("tarifa")
    return h.select("desde", "hasta", "tarifa", unidad.alias("unidad"),
                    (F.lit(rules.minimum_units) * unidad).alias("minimo"))


def driver_days(headers: DataFrame, enriched_routes: DataFrame, rules: PayRules = PAY) -> DataFrame:
    """Driver days of own-vehicle-less drivers from trip headers and marketplace routes."""
    after = F.lit(rules.pay_from).cast("date")
    trips = headers.filter(F.col("legajo_nro").startswith(rules.driver_prefix)
                           & (F.col("fecha_caratula") > after)).select(
        F.lit("VIAJES").alias("fuente"), "legajo_nro", F.col("fecha_caratula").alias("fecha"),
        F.col("prov_codigo").alias("sucursal"), "entregadas")
    runs = enriched_routes.filter(F.col("legajo_nro").startswith(rules.driver_prefix)
                                  & (F.col("fecha") > after)).select(
        F.lit("RUTAS").alias("fuente"), "legajo_nro", "fecha", "sucursal",
        F.col("envios_entregados").alias("entregadas"))
    return trips.unionByName(runs)


def guaranteed_pay(days: DataFrame, history: DataFrame, rules: PayRules = PAY) -> DataFrame:
    """Daily minimum plus unit pay above the threshold, at the rate in force that day.

    The rate of each distinct day is found first, so driver days join by date.
    """
    j = days.join(F.broadcast(value_by_day(history, days, "fecha", ["tarifa", "unidad", "minimo"])), "fecha", "left")
    over = F.col("entregadas") - F.lit(rules.minimum_units)
    extra = F.when(over > 0, over).when(over <= 0, F.lit(0))  # no count, no pay
    return j.select("fuente", "legajo_nro", "fecha", "sucursal", "entregadas", "tarifa",
                    (F.col("minimo") + extra * F.col("unidad")).alias("pago"))


def staff_by_number(staff: DataFrame) -> DataFrame:
    """One staff row per staff number: active first, then higher id, then lower branch."""
    return best_row(staff, ["legajo_nro"], [
        F.when(is_("ref_estado", "AC"), 0).otherwise(1), F.col("id_legajo").desc(),
        F.col("sucursal").asc_nulls_last(), F.col("empresa").asc_nulls_last(),
        F.col("apellido_y_nombre").asc_nulls_last(),
    ])


def manifest_attendance(headers: DataFrame, staff: DataFrame, rules: AttendanceRules = ATTENDANCE) -> DataFrame:
    """Staff present on manifests in the trailing window, one row per staff, day and branch."""
    as_of = F.lit(rules.as_of).cast("date")
    m = headers.filter(
        (F.col("fecha_caratula") >= F.date_sub(as_of, rules.window_days)) & (F.col("fecha_caratula") <= as_of)
        & F.col("tipo_vehiculo").isNotNull()
    ).distinct()
    s = staff_by_number(staff).select("legajo_nro", "apellido_y_nombre", "empresa")
    j = m.join(s, "legajo_nro", "inner").filter(~in_set("empresa", rules.excluded_employers))
    g = j.groupBy("legajo_nro", F.col("fecha_caratula").alias("fecha"), F.col("prov_codigo").alias("sucursal")).agg(
        F.first("apellido_y_nombre").alias("apellido_y_nombre"),
        F.first("empresa").alias("empresa"),
        F.sum(nz("entregadas") + nz("devueltas")).cast("long").alias("piezas"),
        F.max(scaled_productivity("productividad")).alias("productividad"),
    )
    clave = F.concat(F.col("legajo_nro"), F.lit("_"), yyyymmdd("fecha"), F.lit("_U3_"), F.col("sucursal"))
    return g.select("legajo_nro", "fecha", "sucursal", "apellido_y_nombre", "empresa", clave.alias("clave"),
                    "piezas", "productividad")


def attendance_points(piezas: Column, prod: Column) -> Column:
    volume = first_match([(piezas.isNull(), 0), (piezas >= 70, 3), (piezas >= 50, 2)], 1)
    quality = first_match([(prod.isNull(), 0), (prod >= 0.95, 5), (prod >= 0.9, 4), (prod >= 0.8, 3),
                           (prod >= 0.7, 2)], 1)
    return (F.lit(5) + volume + quality).cast("int")


def attendance_ranking(manifests: DataFrame, dispatch: DataFrame, headers: DataFrame,
                       rules: AttendanceRules = ATTENDANCE) -> DataFrame:
    """Union the three attendance sources, score them, keep each staff-day's best score."""
    u3 = manifests.select(F.col("legajo_nro").alias("persona"), "fecha", "sucursal", F.lit("U3").alias("fuente"),
                          "piezas", "productividad")
    routes = dispatch.select(
        F.coalesce(F.col("legajo_nro"), F.concat(F.lit("PATENTE: "), F.col("patente"))).alias("persona"),
        "fecha", "sucursal", F.lit("CARRITOS").alias("fuente"), F.col("q_shp").alias("piezas"),
        F.col("delivery_success").alias("productividad"))
    trips = headers.filter((F.col("fecha_caratula") > F.lit(rules.trips_from).cast("date"))
                           & F.col("legajo_nro").startswith("P")).select(
        F.col("legajo_nro").alias("persona"), F.col("fecha_caratula").alias("fecha"),
        F.col("prov_codigo").alias("sucursal"), F.lit("VIAJES").alias("fuente"),
        (nz("entregadas") + nz("devueltas")).cast("long").alias("piezas"),
        scaled_productivity("productividad").alias("productividad"))
    allrows = u3.unionByName(routes).unionByName(trips).withColumn(
        "puntos", attendance_points(F.col("piezas"), F.col("productividad")))
    best = best_row(allrows, ["persona", "fecha", "sucursal"], [
        F.col("puntos").desc(), F.col("fuente").asc(), F.col("piezas").desc_nulls_last(),
        F.col("productividad").desc_nulls_last()])
    return best.select("persona", "fecha", "sucursal", "puntos", "fuente", "piezas", "productividad")


def attendance_gaps(ranking: DataFrame, calendar: DataFrame, as_of: str = ATTENDANCE.as_of) -> DataFrame:
    """Each person's runs of working days without attendance, the one still open included.

    Working days are numbered along the calendar, so a gap is the difference of two
    numbers and no missing day is ever written out. ``calendar`` has a row for
    each day (``fecha``, ``habil``) from the first attendance to ``as_of``. Plates
    without a known driver are no persons and drop out.
    """
    last = F.lit(as_of).cast("date")
    attended = ranking.where((F.col("fecha") <= last) & ~F.col("persona").startswith("PATENTE: ")).select("persona", "fecha").distinct()
    following = F.lead("fecha").over(Window.partitionBy("persona").orderBy("fecha"))
    spans = attended.withColumn("siguiente", following).withColumn("hasta_dia", F.coalesce(F.date_sub("siguiente", 1), last))
    numbers = working_day_index(calendar)
    workday = numbers.groupBy("h").agg(F.min("fecha").alias("dia"))
    for date, number in (("fecha", "antes"), ("hasta_dia", "al_final")):
        spans = spans.join(F.broadcast(numbers.select(F.col("fecha").alias(date), F.col("h").alias(number))), date)
    gaps = spans.where("al_final > antes").withColumn("primero", F.col("antes") + 1)
    for number, date in (("primero", "desde"), ("al_final", "hasta")):
        gaps = gaps.join(F.broadcast(workday.select(F.col("h").alias(number), F.col("dia").alias(date))), number)
    return gaps.select("persona", "desde", "hasta", (F.col("al_final") - F.col("antes")).cast("long").alias("dias"),
                       F.col("siguiente").isNull().alias("abierta"))


def expired_document_workdays(ranking: DataFrame, requirements: DataFrame, drivers: DataFrame) -> DataFrame:
    """Days on which staff worked while a mandatory driver document of theirs was missing or had expired.

    A renewal replaces earlier documents of its kind, and a document covers its
    last day. Each staff number keeps a short sorted list of expiry dates (one for each
    kind of document), which is searched for every day worked.
    """
    owners = drivers.where("legajo is not null").select("clave", "legajo")
    latest = (requirements.where((F.col("entidad") == fleet.DRIVERS) & (F.col("obligatorio") == "TRUE")).join(owners, "clave")
              .groupBy("legajo", "descripcion_documentacion").agg(F.max("fecha_vto").alias("fecha_vto")))
    held = latest.groupBy(F.col("legajo").alias("persona")).agg(
        F.sort_array(F.collect_list("fecha_vto")).alias("vencimientos"), F.count_if(F.col("fecha_vto").isNull()).alias("faltantes"))
    expired = F.filter("vencimientos", lambda day: day < F.col("fecha"))
    return (ranking.select("persona", "fecha", "sucursal").join(held, "persona").withColumn("vencidos", expired)
            .select("persona", "fecha", "sucursal", (F.size("vencidos") + F.col("faltantes")).alias("descubiertos"),
                    F.get("vencidos", F.lit(0)).alias("vencido_desde"))
            .where("descubiertos > 0"))


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def rate_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_history(read_table(spark, data_dir, "trip_parcels"))


def guaranteed_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    history = rate_history(read_table(spark, data_dir, "trip_parcels"))
    days = driver_days(read_table(spark, data_dir, "trip_headers"), rt._enriched(spark, data_dir))
    return Lakehouse.for_session(spark).replace(guaranteed_pay(days, history), "gold", "guaranteed_pay")


def manifest_attendance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = manifest_attendance(read_table(spark, data_dir, "trip_headers"), read_table(spark, data_dir, "staff_jobs"))
    return Lakehouse.for_session(spark).replace(out, "bronze", "manifest_attendance")


def _ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = read_table(spark, data_dir, "trip_headers")
    manifests = manifest_attendance(headers, read_table(spark, data_dir, "staff_jobs"))
    return attendance_ranking(manifests, rt._attendance(spark, data_dir), headers)


def attendance_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(_ranking(spark, data_dir), "gold", "attendance_ranking")


def attendance_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ranking = staged(_ranking(spark, data_dir))
    today = spark.range(1).select(F.lit(ATTENDANCE.as_of).cast("date").alias("fecha"))
    calendar = data_calendar(ranking.select("fecha").unionByName(today), holidays_frame(spark), "fecha")
    return attendance_gaps(ranking, calendar)


def expired_document_workdays_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, drivers, _ = fleet._masters(spark, data_dir)
    return expired_document_workdays(_ranking(spark, data_dir), fleet._requirements(spark, data_dir), drivers)
