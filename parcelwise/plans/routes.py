"""Marketplace route settlement: one row per route run of a contracted driver.

Inputs are the client's route report (joined with its dispatch sheet), the HR
staff roster, the branch sheet (site to branch) and the typed route rate card.
Routes are enriched with branch, distance zone, shift and driver, matched to
the rate card row valid that day, and settled.

Plan notes: the roster, the branch sheet and the rate card are lookups whose
size does not grow with route volume; they are reduced to one row per join key
before joining, so joins never multiply routes. The rate search runs on the
distinct (branch, day, zone, shift) keys of the routes - a set bounded by the
calendar - and the chosen rate is joined back on that key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import yyyymm, yyyymmdd
from parcelwise.functions.logic import band, first_match, in_set, is_, is_not
from parcelwise.functions.text import (
    between_delimiters, blank_to_null, is_all_digits, parse_money, parse_percent,
    remove_literal, trim_or_null, trim_ws,
)
from parcelwise.functions.dates import valid_on
from parcelwise.operators.ranking import best_row
from parcelwise.sources.tables import Lakehouse, read_table, staged


@dataclass(frozen=True)
class RouteRules:
    """Parameters of route settlement (values are the business's defaults)."""

    plate_marker: str = "SDD-"
    attendance_from: str = "2026-01-01"
    excluded_staff_ids: tuple = ()
    own_company: str = "MOVIL EXPRESS"
    km_bounds: tuple = (50, 100, 150, 200, 250)
    default_shift: str = "AM"
    default_route_type: str = "NORMAL"
    rescue_type: str = "AMBULANCIA"
    rescue_paid_from: str = "2026-07-01"
    low_performance_pct: float = 10.0
    rescue_full_pct: float = 10.0
    rescue_half_pct: float = 20.0
    employee_company: str = "EMPLEADO"
    employee_factor: float = 0.53
    unused_vehicle_factor: float = 0.4


RULES = RouteRules()

RATE_COLUMNS = ["corta", "larga", "moto", "auto", "chasis_8_pos", "chasis_10_pos"]


def strip_marker(c: Column | str, rules: RouteRules = RULES) -> Column:
    return remove_literal(c, rules.plate_marker)


# ----------------------------------------------------------------------------
# Roster and reports
# ----------------------------------------------------------------------------

def driver_roster(staff: DataFrame, rules: RouteRules = RULES) -> DataFrame:
    """One job record per staff number, shared plates resolved in favour of active holders."""
    s = staff
    if rules.excluded_staff_ids:
        s = s.filter(~in_set("id_legajo", rules.excluded_staff_ids))
    s = s.withColumn("plate", trim_or_null("patente"))
    active = is_("ref_estado", "AC")
    one = best_row(s, ["legajo_nro"], [
        F.when(active, 0).otherwise(1), F.col("plate").isNull(), F.col("id_legajo").desc(),
        F.col("plate").asc_nulls_last(), F.col("sucursal").asc_nulls_last(),
        F.col("tipo_vehiculo").asc_nulls_last(),
    ]).filter(F.col("legajo_nro").startswith("P"))
    w = Window.partitionBy("plate")
    one = one.withColumn("__n", F.count(F.lit(1)).over(w)).withColumn(
        "__ac", F.sum(F.when(active, 1).otherwise(0)).over(w)
    )
    kept = one.filter(~((F.col("__n") > 1) & (F.col("__ac") > 0)) | active)
    return kept.filter(is_not("empresa", rules.own_company)).select(
        "legajo_nro", "id_legajo", "empresa", "apellido_y_nombre", "ref_estado", "sucursal",
        "tipo_vehiculo", F.upper(F.col("plate")).alias("patente"), "fecha_ingreso",
    )


def roster_by_plate(roster: DataFrame) -> DataFrame:
    """One roster row per exact plate: active first, then lowest staff number."""
    return best_row(roster.filter(F.col("patente").isNotNull()), ["patente"], [
        F.when(is_("ref_estado", "AC"), 0).otherwise(1), F.col("legajo_nro").asc_nulls_last(),
        F.col("id_legajo").asc_nulls_last(),
    ])


def branch_by_site(branches: DataFrame) -> DataFrame:
    """One branch per client site: the lowest branch code."""
    b = branches.filter(F.col("svc").isNotNull()).groupBy("svc").agg(F.min("cod_suc").alias("sucursal"))
    return b


ROUTE_REPORT_COLUMNS = [
    "route_id", "fecha", "id_transportista", "nombre_transportista", "vehiculo", "patente",
    "km_recorridos", "ciclo", "envios_despachados", "envios_entregados", "no_visitado", "svc",
    "turno_despacho", "tipo_ruta",
]


def route_report(routes: DataFrame, rules: RouteRules = RULES) -> DataFrame:
    """The typed route report with the dispatch shift and rescue flag; plate marker removed."""
    return routes.withColumn("patente", strip_marker("patente", rules)).select(*ROUTE_REPORT_COLUMNS)


def dispatch_attendance(routes: DataFrame, roster: DataFrame, branches: DataFrame,
                        rules: RouteRules = RULES) -> DataFrame:
    """Daily route attendance: parsed percentages, unvisited counts, driver, branch and key."""
    q_text = trim_ws("q_shp")
    d = routes.filter(is_all_digits(q_text)).withColumn("q", q_text.try_cast("long")).filter(
        (F.col("fecha") > F.lit(rules.attendance_from).cast("date")) & (F.col("q") >= 1)
    )
    d = d.select(
        "route_id", "fecha", "svc",
        strip_marker("patente", rules).alias("patente"),
        F.col("q").alias("q_shp"),
        parse_percent("delivery_success").alias("delivery_success"),
        parse_percent("pct_visitados").alias("pct_visitados"),
    ).withColumn("no_visitados", (F.col("q_shp") - F.bround(F.col("pct_visitados") * F.col("q_shp"))).cast("long"))
    drivers = roster_by_plate(roster).select(
        F.col("patente").alias("__plate"), "legajo_nro", "apellido_y_nombre")
    d = d.join(drivers, d.patente == drivers.__plate, "left").drop("__plate")
    d = d.join(branch_by_site(branches), "svc", "left")
    clave = F.concat(F.coalesce(F.col("legajo_nro"), F.lit("SIN LEGAJO")), F.lit("_"), yyyymmdd("fecha"),
                     F.lit("_CARRITOS_"), F.col("sucursal"))
    return d.select(
        "route_id", "fecha", "patente", "legajo_nro", "apellido_y_nombre", "sucursal", "q_shp",
        "delivery_success", "pct_visitados", "no_visitados", clave.alias("clave"),
    )


def rate_card(raw: DataFrame) -> DataFrame:
    """Parse the typed rate card: branch and shift from the label, zone default, money columns."""
    return raw.select(
        F.substring("ta", 1, 3).alias("sucursal"),
        blank_to_null(between_delimiters("ta")).alias("turno"),
        F.coalesce(F.col("distancia"), F.lit(0)).cast("long").alias("distancia"),
        "vigencia", "fin",
        *[parse_money(c).alias(c) for c in RATE_COLUMNS],
    )


def plate_home_branch(attendance: DataFrame) -> DataFrame:
    """Each plate's branch with the most distinct dispatch days (ties: lowest code, null last)."""
    counts = attendance.filter(F.col("patente").isNotNull()).groupBy("patente", "sucursal").agg(
        F.countDistinct("fecha").alias("dias"))
    return best_row(counts, ["patente"], [F.col("dias").desc(), F.col("sucursal").asc_nulls_last()]).select(
        "patente", "sucursal", "dias")


ENRICHED_COLUMNS = [
    "route_id", "fecha", "patente", "sucursal", "zona", "turno", "tipo_ruta", "empresa", "legajo_nro",
    "clase", "km_recorridos", "envios_despachados", "envios_entregados", "no_visitado",
]


def route_enrichment(report: DataFrame, attendance: DataFrame, roster: DataFrame,
                     rules: RouteRules = RULES) -> DataFrame:
    """Branch, distance zone, shift, route class and the driver's employer and vehicle class."""
    r = report.filter(
        (F.col("fecha") > F.lit(rules.attendance_from).cast("date"))
        & (F.col("envios_despachados").isNull() | (F.col("envios_despachados") != 0))
    )
    # One row per plate: the days it served each branch (bounded by the calendar), and its home branch.
    served = (attendance.filter(F.col("patente").isNotNull()).groupBy("patente", "sucursal")
              .agg(F.collect_set("fecha").alias("days"))
              .groupBy(F.col("patente").alias("__p"))
              .agg(F.collect_list(F.struct("sucursal", "days")).alias("__served"),
                   F.min(F.struct((-F.size("days")).alias("n"), F.col("sucursal").isNull().alias("none"), "sucursal")).alias("__home")))
    that_day = F.filter("__served", lambda s: F.array_contains(s["days"], F.col("fecha")))
    drivers = roster_by_plate(roster).select(
        F.col("patente").alias("__rp"), "empresa", "legajo_nro", trim_ws("tipo_vehiculo").alias("clase"))
    r = (r.join(served, F.col("patente") == F.col("__p"), "left")
         .join(drivers, F.col("patente") == F.col("__rp"), "left"))
    zona = band("km_recorridos", rules.km_bounds, [1, 2, 3, 4, 5], 6).cast("int")
    return r.select(
        "route_id", "fecha", "patente",
        F.coalesce(F.array_min(F.transform(that_day, lambda s: s["sucursal"])), F.col("__home.sucursal")).alias("sucursal"),
        zona.alias("zona"),
        F.substring(F.coalesce(F.col("turno_despacho"), F.lit(rules.default_shift)), 1, 2).alias("turno"),
        F.coalesce(F.col("tipo_ruta"), F.lit(rules.default_route_type)).alias("tipo_ruta"),
        "empresa", "legajo_nro", "clase", "km_recorridos", "envios_despachados", "envios_entregados",
        "no_visitado",
    )


_RATE_KEY = ["sucursal", "fecha", "zona", "turno"]


def _best_rates(enriched: DataFrame, card: DataFrame) -> DataFrame:
    """Best valid rate row per distinct (branch, day, zone, shift) key of the routes."""
    keys = enriched.select(*_RATE_KEY).filter(
        F.col("sucursal").isNotNull() & F.col("zona").isNotNull()).distinct()
    c = card.select(F.col("sucursal").alias("c_suc"), F.col("turno").alias("c_turno"), "distancia",
                    "vigencia", "fin", *RATE_COLUMNS)
    valid = keys.join(c, (keys.sucursal == c.c_suc) & valid_on(keys.fecha, c.vigencia, c.fin))
    wk = Window.partitionBy(*_RATE_KEY)
    valid = valid.withColumn("__cap", F.max(F.when(F.col("distancia") > 0, F.col("distancia"))).over(wk))
    valid = valid.withColumn(
        "zona_tarifa",
        F.when(F.col("__cap").isNull(), F.col("zona")).otherwise(F.least(F.col("zona"), F.col("__cap"))).cast("int"),
    )
    cand = valid.filter(
        ((F.col("distancia") == F.col("zona_tarifa")) | (F.col("distancia") == 0))
        & (F.col("c_turno").isNull() | (F.col("c_turno") == F.col("turno")))
    )
    order = [
        F.when(F.col("distancia") == F.col("zona_tarifa"), 0).otherwise(1),
        F.when(F.col("c_turno").isNotNull(), 0).otherwise(1),
        F.col("vigencia").desc(),
        *[F.col(x).desc_nulls_last() for x in RATE_COLUMNS],
        F.col("fin").desc_nulls_first(),
    ]
    return best_row(cand, _RATE_KEY, order).select(*_RATE_KEY, "zona_tarifa", "vigencia", *RATE_COLUMNS)


MATCH_COLUMNS = [
    "route_id", "fecha", "patente", "sucursal", "zona", "zona_tarifa", "turno", "tipo_ruta", "empresa",
    "legajo_nro", "clase", "envios_despachados", "envios_entregados", "no_visitado", "vigencia",
    *RATE_COLUMNS,
]


def route_rate_match(enriched: DataFrame, card: DataFrame) -> DataFrame:
    """Each enriched route with the rate row valid that day for its branch, capped zone and shift.

    Routes without a candidate rate have no row (see :func:`unmatched_routes`).
    """
    best = _best_rates(enriched, card)
    return enriched.join(best, _RATE_KEY, "inner").select(*MATCH_COLUMNS)


def unmatched_routes(enriched: DataFrame, card: DataFrame) -> DataFrame:
    """Enriched routes without a valid rate row, with the first reason that applies."""
    best = _best_rates(enriched, card).select(*_RATE_KEY, F.lit(True).alias("__matched"))
    day_keys = enriched.select("sucursal", "fecha").filter(F.col("sucursal").isNotNull()).distinct()
    c = card.select(F.col("sucursal").alias("c_suc"), "vigencia", "fin")
    has_card = day_keys.join(c, (day_keys.sucursal == c.c_suc) & valid_on(day_keys.fecha, c.vigencia, c.fin),
                             "left_semi").withColumn("__card", F.lit(True))
    u = enriched.join(best, _RATE_KEY, "left").filter(F.col("__matched").isNull())
    u = u.join(has_card, ["sucursal", "fecha"], "left")
    motivo = first_match([
        (F.col("sucursal").isNull(), "SIN SUCURSAL"),
        (F.col("zona").isNull(), "SIN ZONA"),
        (F.col("__card").isNull(), "SIN TARIFA VIGENTE"),
    ], "SIN ZONA O TURNO")
    return u.select("route_id", "fecha", "patente", "sucursal", "zona", "turno", motivo.alias("motivo"))


def settled_routes(matched: DataFrame) -> DataFrame:
    """The matched row that settles each route, driver and delivery count, with all its columns."""
    return best_row(matched, ["route_id", "legajo_nro", "envios_entregados"], [
        F.col("vigencia").desc_nulls_last(), *[F.col(x).desc_nulls_last() for x in RATE_COLUMNS],
        F.col("fecha").desc_nulls_last(), F.col("patente").asc_nulls_last(), F.col("sucursal").asc_nulls_last(),
        F.col("clase").asc_nulls_last(), F.col("no_visitado").asc_nulls_last(),
        F.col("envios_despachados").asc_nulls_last(), F.col("tipo_ruta").asc_nulls_last(),
        F.col("empresa").asc_nulls_last(),
    ])


def priced(routes: DataFrame, rules: RouteRules = RULES) -> DataFrame:
    """Payable verdict, rate by vehicle class and amount of each route, from the rates on its row."""
    nv = F.col("no_visitado")
    bajo = F.coalesce(nv > rules.low_performance_pct, F.lit(False))
    rescue = is_("tipo_ruta", rules.rescue_type)
    paga = (
        F.when(rescue & (F.col("fecha") >= F.lit(rules.rescue_paid_from).cast("date")), F.lit(rules.rescue_type))
        .when(rescue, F.lit("NO"))
        .when(bajo, F.lit("NO"))
        .otherwise(F.lit("SI"))
    )
    clase = F.col("clase")
    by_class = first_match([
        (clase == "MOTO", F.col("moto")),
        (clase == "AUTO", F.col("auto")),
        (clase == "CAMIONETA GRANDE", F.col("larga")),
        (clase.isin("CHASIS 6/8 PALLETS", "IDEM CHASIS CON PALA"), F.col("chasis_8_pos")),
        (clase == "CHASIS 10/12 PALLETS", F.col("chasis_10_pos")),
    ], F.col("corta"))
    tarifa = F.coalesce(by_class, F.col("corta"))
    factor = F.when(nv <= rules.rescue_full_pct, 1.0).when(nv <= rules.rescue_half_pct, 0.5).otherwise(0.0)
    monto = (
        F.when(F.col("paga") == "NO", F.lit(0.0))
        .when(F.col("paga") == "SI", F.col("tarifa"))
        .otherwise(F.col("tarifa") * factor)
    )
    monto = F.when(is_("empresa", rules.employee_company), monto * F.lit(rules.employee_factor)).otherwise(monto)
    return (routes.withColumn("bajo_rendimiento", bajo).withColumn("paga", paga).withColumn("tarifa", tarifa)
            .withColumn("monto", monto))


def route_settlement(matched: DataFrame, rules: RouteRules = RULES) -> DataFrame:
    """Payable verdict, rate by vehicle class, rescue scaling, employee factor, unvisited count."""
    unvisited = F.bround(F.col("no_visitado") * F.col("envios_despachados") / 100).cast("long")
    return priced(settled_routes(matched), rules).select(
        "route_id", "legajo_nro", "envios_entregados", "fecha", "sucursal", "patente", "clase", "tipo_ruta", "no_visitado",
        "bajo_rendimiento", "paga", "tarifa", "monto", unvisited.alias("no_visitados"))


def rate_change_impact(matched: DataFrame, card: DataFrame, since: str = "2026-04-01", old_day: str = "2026-03-31",
                       rules: RouteRules = RULES) -> DataFrame:
    """What the routes settled since a rate change cost more than on the card of ``old_day``, by branch and month.

    Every route keeps its own date for all other rules; only its rates and the
    highest priced zone come from the old card. Routes without a rate on both
    cards, or without an amount, are counted but not compared.
    """
    settled = settled_routes(matched).where(F.col("fecha") >= F.lit(since).cast("date"))
    place = ["sucursal", "zona", "turno"]
    # The rate search runs on the distinct places of the routes, all priced on the old day.
    asked = settled.select(*place).distinct().withColumn("fecha", F.lit(old_day).cast("date"))
    old = _best_rates(asked, card).select(*place, *RATE_COLUMNS, F.lit(True).alias("con_tarifa"))
    now = priced(settled, rules).withColumnRenamed("monto", "nuevo").drop(*RATE_COLUMNS)
    both = priced(now.join(old, place, "left"), rules)
    compared = F.col("con_tarifa") & F.col("nuevo").isNotNull() & F.col("monto").isNotNull()
    total = lambda c: F.coalesce(F.sum(F.when(compared, F.col(c))), F.lit(0.0))
    return (both.groupBy("sucursal", yyyymm("fecha").alias("mes"))
            .agg(F.count("*").alias("rutas"), F.count_if(compared).alias("comparables"), total("nuevo").alias("monto_nuevo"), total("monto").alias("monto_viejo"))
            .withColumn("diferencia", F.col("monto_nuevo") - F.col("monto_viejo")))


def unused_vehicle_requests(report: DataFrame) -> DataFrame:
    """Unused-vehicle requests: route runs dispatched with zero parcels.

    A vehicle that was made available and dispatched empty is the client's
    unused-vehicle case. One request per route id (the latest run), with a
    lower-cased unit type; rows without a date drop out.
    """
    req = report.filter((F.col("envios_despachados") == 0) & F.col("fecha").isNotNull()).select(
        F.col("route_id").alias("request_id"), "fecha", "patente", F.lower("vehiculo").alias("tipo_unidad"))
    return best_row(req, ["request_id"], [F.col("fecha").desc(), F.col("patente").asc_nulls_last(),
                                          F.col("tipo_unidad").asc_nulls_last()])


def unused_vehicle_pay(requests: DataFrame, settlement: DataFrame, card: DataFrame,
                       rules: RouteRules = RULES) -> DataFrame:
    """Pay a share of the short-route rate for each unused-vehicle request.

    Driver and branch come from the plate's latest settled route up to the day
    of the request, so each request is paid once at most. The rate is the branch's card row valid on the request day, in zone
    1 when the branch prices zones that day, else zone 0; the latest validity
    wins, a shift-less row first. One row per day, plate and branch.
    """
    served = (settlement.filter(F.col("patente").isNotNull() & F.col("sucursal").isNotNull())
              .select(F.col("patente").alias("__p"), F.col("fecha").alias("__day"), "sucursal", "legajo_nro").distinct())
    r = requests.join(served, (requests.patente == served.__p) & (served.__day <= requests.fecha), "inner")
    r = best_row(r, ["request_id"], [F.col("__day").desc(), F.col("sucursal").asc(), F.col("legajo_nro").asc_nulls_last()]).drop("__p", "__day")
    keys = r.select("sucursal", "fecha").distinct()
    c = card.select(F.col("sucursal").alias("c_suc"), "turno", "distancia", "vigencia", "fin", "corta")
    valid = keys.join(c, (keys.sucursal == c.c_suc) & valid_on(keys.fecha, c.vigencia, c.fin))
    wk = Window.partitionBy("sucursal", "fecha")
    valid = valid.withColumn("zona", F.when(F.max(F.col("distancia")).over(wk) > 0, 1).otherwise(0))
    best = best_row(valid.filter(F.col("distancia") == F.col("zona")), ["sucursal", "fecha"], [
        F.col("vigencia").desc(), F.col("turno").asc_nulls_first(), F.col("corta").desc_nulls_last()])
    out = r.join(best.select("sucursal", "fecha", "zona", "corta"), ["sucursal", "fecha"], "inner")
    out = best_row(out, ["fecha", "patente", "sucursal"], [F.col("request_id").asc(), F.col("legajo_nro").asc_nulls_last()])
    return out.select(
        "fecha", "patente", "sucursal", "legajo_nro", "tipo_unidad", "request_id", "zona", "corta",
        (F.lit(rules.unused_vehicle_factor) * F.col("corta")).alias("pago"), yyyymm("fecha").alias("periodo"),
    )


def unused_vehicle_credits(billing: DataFrame, concept: str = "unused_vehicles (+)") -> DataFrame:
    """The client's billing credits for unused vehicles, typed.

    ``billing`` has the sheet's text columns ``periodo``, ``entity_id``,
    ``concepto_billing``, ``total_a_pagar``, ``vehiculo``, ``sucursal``, ``svc``
    and ``fecha`` (day-first text). The entity id column holds the quantity.
    """
    b = billing.filter(F.col("concepto_billing") == concept)
    return b.select(
        F.col("periodo"),
        F.substring("periodo", 1, 4).try_cast("int").alias("anio"),
        F.substring("periodo", 5, 2).try_cast("int").alias("mes"),
        F.col("entity_id").try_cast("long").alias("cantidad"),
        parse_money("total_a_pagar").alias("total_a_pagar"),
        "vehiculo", "sucursal", "svc",
        F.try_to_date(F.col("fecha"), "dd/MM/yyyy").alias("fecha"),
    )


def settlement_export_rows(settlement: DataFrame) -> DataFrame:
    """The four columns the legacy settlement database takes, date as a midnight timestamp."""
    return settlement.select(
        F.col("fecha").cast("timestamp_ntz").alias("fecha"), "legajo_nro", "patente", "sucursal")


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def _roster(spark, data_dir):
    return driver_roster(read_table(spark, data_dir, "staff_jobs"))


def _attendance(spark, data_dir, roster=None):
    return dispatch_attendance(read_table(spark, data_dir, "route_runs"),
                               roster if roster is not None else _roster(spark, data_dir),
                               read_table(spark, data_dir, "branches"))


def _enriched(spark, data_dir):
    roster = _roster(spark, data_dir)
    return route_enrichment(route_report(read_table(spark, data_dir, "route_runs")),
                            _attendance(spark, data_dir, roster), roster)


def _card(spark, data_dir):
    return rate_card(read_table(spark, data_dir, "route_rates"))


def _operations(spark, data_dir):
    """The enriched routes, computed once for the rate search and the join that follows it."""
    return staged(_enriched(spark, data_dir))


def _settlement(spark, data_dir):
    return route_settlement(route_rate_match(_operations(spark, data_dir), _card(spark, data_dir)))


def driver_roster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(_roster(spark, data_dir), "bronze", "driver_roster")


def route_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    rep = route_report(read_table(spark, data_dir, "route_runs"))
    return Lakehouse.for_session(spark).replace_mapped(
        rep, "bronze", "route_report", {c: c for c in ROUTE_REPORT_COLUMNS}, schema=rep.schema)


def dispatch_attendance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(_attendance(spark, data_dir), "silver", "dispatch_attendance")


def rate_card_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(_card(spark, data_dir), "bronze", "rate_card")


def plate_home_branch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plate_home_branch(_attendance(spark, data_dir))


def route_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(_enriched(spark, data_dir), "silver", "route_operations")


def route_rate_match_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return route_rate_match(_operations(spark, data_dir), _card(spark, data_dir))


def route_settlement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(_settlement(spark, data_dir), "gold", "route_settlement")


def unmatched_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return unmatched_routes(_operations(spark, data_dir), _card(spark, data_dir))


def unused_vehicle_pay_job(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = unused_vehicle_requests(route_report(read_table(spark, data_dir, "route_runs")))
    pay = unused_vehicle_pay(requests, _settlement(spark, data_dir), _card(spark, data_dir))
    return Lakehouse.for_session(spark).replace(pay, "gold", "unused_vehicle_pay")


def route_settlement_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the settlement, append its route-days to the legacy settlement table and return the rows sent."""
    from parcelwise.sources.sinks import export_rows

    rows = settlement_export_rows(route_settlement_job(spark, data_dir))
    export_rows(spark, rows, "settlement_routes")
    return rows


def rate_change_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    card = _card(spark, data_dir)
    return rate_change_impact(route_rate_match(_operations(spark, data_dir), card), card)


def route_settlement_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route settlement without publishing it."""
    return _settlement(spark, data_dir)
