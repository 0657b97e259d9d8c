"""Operational reports over the raw extracts: volumes, rankings, audits and checks.

All of these are aggregations that Spark evaluates partially before the
shuffle (map-side combine), so a hot key - a marketplace shipper holding a
tenth of the parcels, a site holding a third of the routes - reaches the
reducer as one pre-aggregated row per partition. Rankings run on the
aggregated rows, never on raw facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import descending_time_key, monday_of, yyyymm
from parcelwise.functions.logic import in_set, starts
from parcelwise.functions.text import remove_all_ws, remove_literal, split_part_or_null, to_double, trim_ws
from parcelwise.operators.graph import bipartite_components
from parcelwise.operators.ranking import best_row, top_k
from parcelwise.plans.routes import rate_card
from parcelwise.sources.tables import Lakehouse, read_table

SETTLED = ("DL", "DV")
KNOWN_CODES = ("DL", "DV", "CA", "BA", "GE", "PI", "AS", "RC")
GROWING_TABLES = ("trip_headers", "trip_parcels", "route_runs", "staff_jobs", "fleet_units", "fleet_documents",
                  "shipments", "checkpoints", "claim_updates")


def branch_daily_volume(parcels: DataFrame) -> DataFrame:
    """Daily lines, delivered, returned, distinct waybills, weight and real cost per branch."""
    return parcels.groupBy("prov_codigo", "fecha_caratula").agg(
        F.count(F.lit(1)).alias("lineas"),
        F.count(F.when(F.col("chk_codigo") == "DL", 1)).alias("entregadas"),
        F.count(F.when(F.col("chk_codigo") == "DV", 1)).alias("devueltas"),
        F.countDistinct("gui_numero").alias("waybills"),
        F.sum("peso_utiliza").alias("peso"),
        F.sum(F.col("costo_paq") * F.col("p_pagado")).alias("costo"),
    )


def shipper_top_k(parcels: DataFrame, k: int = 10) -> DataFrame:
    """Top shippers by lines in each month, with their share of the month."""
    p = parcels.filter(F.col("id_shipper").isNotNull()).withColumn("mes", yyyymm("fecha_caratula"))
    counts = p.groupBy("mes", "id_shipper").agg(F.count(F.lit(1)).alias("lineas"))
    total = counts.groupBy(F.col("mes").alias("__m")).agg(F.sum("lineas").alias("__t"))
    ranked = top_k(counts, ["mes"], [F.col("lineas").desc(), F.col("id_shipper").asc()], k)
    return ranked.join(total, F.col("mes").eqNullSafe(F.col("__m"))).select("mes", F.col("rango").cast("int").alias("rango"), "id_shipper", "lineas",
                         (F.col("lineas") / F.col("__t")).alias("share"))


def carrier_cost_ranking(parcels: DataFrame, k: int = 5) -> DataFrame:
    """The most expensive carriers per branch by real parcel cost."""
    costo = F.col("costo_paq") * F.col("p_pagado")
    g = parcels.groupBy("prov_codigo", "legajo_nro").agg(
        F.sum(costo).alias("costo"), F.count(costo).alias("__valid"), F.count(F.lit(1)).alias("lineas"))
    g = g.filter(F.col("__valid") > 0)
    ranked = top_k(g, ["prov_codigo"], [F.col("costo").desc(), F.col("legajo_nro").asc_nulls_last()], k)
    return ranked.select("prov_codigo", F.col("rango").cast("int").alias("rango"), "legajo_nro", "costo", "lineas")


def shipper_running_volume(parcels: DataFrame) -> DataFrame:
    """Daily lines per shipper and the running total since its first day.

    The window runs over per-day aggregates, so a shipper's partition holds at
    most one row per calendar day whatever its volume.
    """
    d = parcels.filter(F.col("id_shipper").isNotNull()).groupBy("id_shipper", "fecha_caratula").agg(
        F.count(F.lit(1)).alias("lineas"))
    w = Window.partitionBy("id_shipper").orderBy("fecha_caratula").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return d.withColumn("acumulado", F.sum("lineas").over(w))


def approx_distinct_waybills(parcels: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct waybills per branch and month (bounded memory per group)."""
    return parcels.groupBy("prov_codigo", yyyymm("fecha_caratula").alias("mes")).agg(
        F.approx_count_distinct("gui_numero", rsd).alias("waybills"))


def redelivered_waybills(parcels: DataFrame) -> DataFrame:
    """Waybills on more than one manifest, with first and last dates and the latest status."""
    epoch = F.lit("1970-01-01").cast("date")
    pick = F.min(F.struct(
        (-F.datediff(F.col("fecha_caratula"), epoch)).alias("a"), (-F.col("nro_caratula")).alias("b"),
        F.col("chk_codigo").isNull().alias("c"), F.col("chk_codigo").alias("d")))
    g = parcels.groupBy("gui_numero").agg(
        F.countDistinct("nro_caratula").alias("intentos"), F.min("fecha_caratula").alias("primera"),
        F.max("fecha_caratula").alias("ultima"), pick.alias("p"))
    return g.filter(F.col("intentos") >= 2).select("gui_numero", "intentos", "primera", "ultima",
                                                   F.col("p.d").alias("ultimo_estado"))


def late_arrival_report(checkpoints: DataFrame, max_delay_hours: float = 24.0) -> DataFrame:
    """Checkpoints that reached the lake more than a day late, by arrival day and branch."""
    delay = F.timestamp_diff("MICROSECOND", F.col("chk_fecha").cast("timestamp_ntz"),
                             F.col("loaded_at").cast("timestamp_ntz"))
    late = delay > F.lit(int(max_delay_hours * 3600 * 1_000_000))
    g = checkpoints.groupBy(F.to_date("loaded_at").alias("llegada"), "sucursal").agg(
        F.count(F.lit(1)).alias("filas"), F.count(F.when(late, 1)).alias("tardias"),
        (F.max(F.when(late, delay)) / F.lit(3_600_000_000.0)).alias("max_horas"))
    return g.filter(F.col("tardias") > 0)


def table_audit(df: DataFrame, name: str) -> DataFrame:
    """Rows, distinct rows, repeats, distinct and null first-column values of one table.

    One grouping by the whole row (partial aggregation collapses repeats before
    the shuffle) followed by one global aggregation over the distinct rows.
    """
    first = df.columns[0]
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__c"))
    return rows.agg(
        F.sum("__c").alias("filas"), F.count(F.lit(1)).alias("distintas"),
        F.countDistinct(first).alias("claves"),
        F.coalesce(F.sum(F.when(F.col(first).isNull(), F.col("__c"))), F.lit(0)).alias("nulas"),
    ).select(F.lit(name).alias("tabla"), F.col("filas").cast("long").alias("filas"), "distintas",
             (F.col("filas") - F.col("distintas")).cast("long").alias("repetidas"), "claves",
             F.col("nulas").cast("long").alias("nulas"))


def duplicate_row_audit(tables: dict[str, DataFrame]) -> DataFrame:
    out = None
    for name, df in tables.items():
        a = table_audit(df, name)
        out = a if out is None else out.unionByName(a)
    return out


def overlapping_pairs(intervals: DataFrame, group: list[str], start: str, end: str) -> DataFrame:
    """Per group: rows and pairs of rows whose inclusive intervals share a day (null end open).

    A sweep over start and end events: at each start, the number of intervals
    already open is the number of earlier rows it overlaps. No pairs are ever
    materialised; each group is sorted once. An interval that ends before it
    starts holds no day: it counts as a row and overlaps nothing.
    """
    keyed = intervals.select(*group, F.col(start).alias("__s"), F.col(end).alias("__e")).withColumn(
        "__any", F.coalesce(F.col("__e") >= F.col("__s"), F.lit(True)))
    starts_ = keyed.select(*group, F.col("__s").alias("__d"), F.lit(1).alias("__t"), F.col("__any").cast("int").alias("__delta"))
    ends = keyed.filter(F.col("__e").isNotNull() & F.col("__any")).select(
        *group, F.date_add("__e", 1).alias("__d"), F.lit(0).alias("__t"), F.lit(-1).alias("__delta"))
    ev = starts_.unionByName(ends)
    w = Window.partitionBy(*group).orderBy("__d", "__t").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("__open", F.sum("__delta").over(w))
    return ev.groupBy(*group).agg(
        F.sum(F.when(F.col("__t") == 1, 1).otherwise(0)).alias("filas"),
        F.sum(F.when(F.col("__delta") == 1, F.col("__open") - 1).otherwise(0)).alias("pares"))


def rate_card_overlap_check(card: DataFrame, zones: DataFrame) -> DataFrame:
    """Groups of both dated rate cards whose validity intervals overlap."""
    rutas = card.select(F.lit("rutas").alias("card"), "sucursal", F.col("distancia").alias("zona"), "turno",
                        F.col("vigencia").alias("desde"), F.col("fin").alias("hasta"))
    zonas = zones.select(F.lit("zonas").alias("card"), F.col("prov_codigo").alias("sucursal"),
                         F.col("zona_max").alias("zona"), F.lit(None).cast("string").alias("turno"),
                         F.col("vigencia_desde").alias("desde"), F.col("vigencia_hasta").alias("hasta"))
    o = overlapping_pairs(rutas.unionByName(zonas), ["card", "sucursal", "zona", "turno"], "desde", "hasta")
    return o.filter(F.col("pares") > 0).select("card", "sucursal", F.col("zona").cast("long").alias("zona"), "turno",
                                                F.col("filas").cast("long").alias("filas"),
                                                F.col("pares").cast("long").alias("pares"))


def plate_key(c: Column | str, marker: str = "SDD-") -> Column:
    k = F.upper(remove_all_ws(remove_literal(c, marker)))
    return F.nullif(k, F.lit(""))


def plate_driver_clusters(staff: DataFrame) -> DataFrame:
    """Staff linked through shared plates, transitively (connected components)."""
    s = staff.select("legajo_nro", plate_key("patente").alias("plate"))
    people = s.select("legajo_nro").distinct()
    edges = s.filter(F.col("plate").isNotNull()).select("legajo_nro", "plate")
    comp = bipartite_components(edges, "legajo_nro", "plate")
    labeled = people.join(comp, "legajo_nro", "left").withColumn(
        "cluster", F.coalesce(F.col("component"), F.col("legajo_nro")))
    staff_n = labeled.groupBy("cluster").agg(F.count(F.lit(1)).alias("staff"))
    plates_n = edges.join(comp, "legajo_nro").groupBy(F.col("component").alias("cluster")).agg(
        F.countDistinct("plate").alias("plates"))
    return labeled.join(staff_n, "cluster").join(plates_n, "cluster", "left").select(
        "legajo_nro", "cluster", "staff", F.coalesce(F.col("plates"), F.lit(0)).cast("long").alias("plates"))


def parcel_quarantine(parcels: DataFrame, headers: DataFrame) -> DataFrame:
    """Route each parcel line to the clean table (null reason) or quarantine (first failed rule).

    Among identical rows one carries the verdict and the others are ``DUPLICADO``.
    """
    keys = headers.select("legajo_nro", "prov_codigo", "fecha_caratula").distinct().withColumn("__h", F.lit(True))
    p = parcels.join(keys, ["legajo_nro", "prov_codigo", "fecha_caratula"], "left")
    w = Window.partitionBy(*parcels.columns).orderBy(F.lit(1))
    p = p.withColumn("__rn", F.row_number().over(w))
    motivo = (
        F.when(F.col("__rn") > 1, F.lit("DUPLICADO"))
        .when(F.col("__h").isNull(), F.lit("SIN CABECERA"))
        .when(~in_set("chk_codigo", KNOWN_CODES), F.lit("ESTADO DESCONOCIDO"))
        .when(F.col("tarifa_base").isNull() | (F.col("tarifa_base") <= 0), F.lit("SIN TARIFA"))
        .when(F.col("peso_utiliza").isNull() | (F.col("peso_utiliza") < 0), F.lit("SIN PESO"))
    )
    return p.withColumn("motivo", motivo).select(*parcels.columns, "motivo")


def parcel_dimensions(checkpoints: DataFrame, as_of: str = "2026-09-30", days: int = 365,
                      excluded_shippers: tuple = (4202, 4203)) -> DataFrame:
    """Latest sorter weight and dimensions per waybill and branch in the trailing year."""
    a = F.lit(as_of).cast("date")
    d = F.to_date("chk_fecha")
    so = checkpoints.filter((F.col("chk_codigo") == "SO") & (d >= F.date_sub(a, days)) & (d <= a)
                            & ~in_set("id_shipper", excluded_shippers)).withColumn("equipo", trim_ws("equipo"))
    best = best_row(so, ["gui_numero", "sucursal"], [
        F.col("chk_fecha").desc(), F.col("loaded_at").desc(), F.col("equipo").asc_nulls_last(),
        F.col("peso_final_cubi").desc_nulls_last(), F.col("id_shipper").asc_nulls_last()])
    return best.select("gui_numero", "sucursal", "id_shipper", F.col("chk_fecha").alias("fecha_proc"), "equipo",
                       F.col("peso_final_cubi").alias("peso"), "aforado", F.col("alto_cu").alias("alto"),
                       F.col("largo_cu").alias("largo"), F.col("ancho_cu").alias("ancho"))


DIMENSION_MAPPING = {
    "codigo": "gui_numero", "ciu_codigo": "sucursal", "id_shipper": "id_shipper", "aud_fecha_proc": "fecha_proc",
    "equipo": "equipo", "peso_final_cubi": "peso", "aforado": "aforado", "alto_cu": "alto", "largo_cu": "largo",
    "ancho_cu": "ancho",
}


def linehaul_trips(headers: DataFrame, parcels: DataFrame, client: int = 4777, as_of: str = "2026-09-30",
                   days: int = 365) -> DataFrame:
    """Line-haul (chassis) manifests of the trailing year that carry a delivery note for one client.

    A manifest carries the client's note when one of its parcel lines belongs
    to the client; the match is a semi-join on the manifest key.
    """
    a = F.lit(as_of).cast("date")
    trips = headers.filter(starts("tipo_vehiculo", "CHASIS") & (F.col("fecha_caratula") >= F.date_sub(a, days))
                           & (F.col("fecha_caratula") <= a))
    notes = parcels.filter(F.col("id_shipper") == client).select("legajo_nro", "prov_codigo", "fecha_caratula")
    return trips.join(notes, ["legajo_nro", "prov_codigo", "fecha_caratula"], "left_semi")


def branch_dimension(branches: DataFrame) -> DataFrame:
    """Branches with coordinates parsed from the typed ``lat, long`` text."""
    return branches.select(
        F.col("cod_suc").alias("sucursal"), "nombre",
        to_double(split_part_or_null("lat_long", ", ", 0)).alias("latitud"),
        to_double(split_part_or_null("lat_long", ", ", 1)).alias("longitud"),
        "region")


def site_to_branch(branches: DataFrame) -> DataFrame:
    """Client site to branch (lowest branch code when a site is served twice)."""
    return branches.filter(F.col("svc").isNotNull()).groupBy("svc").agg(F.min("cod_suc").alias("sucursal"))


def corporate_week_key(c: Column | str) -> tuple[Column, Column]:
    """Week of the corporate calendar: weeks start Monday and week 1 starts on the year's first Monday.

    Returns ``(year, week)`` of the Monday starting the date's week.
    """
    m = monday_of(c)
    return F.year(m), (F.floor((F.dayofyear(m) - 1) / 7) + 1).cast("int")


def corporate_calendar(spark: SparkSession, holidays: DataFrame, first: str = "2026-01-01", last: str = "2035-12-31") -> DataFrame:
    """One row per day with working-day flags, week bounds, half-month and ``yyyyWW``.

    ``holidays`` has a date column ``fecha``. The week belongs to the year of its
    Monday, so the days before a year's first Monday close the year before.
    """
    days = spark.range(1).select(F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))).alias("fecha"))
    free = holidays.select(F.col("fecha").alias("_free")).distinct()
    year, week = corporate_week_key("fecha")
    weekend, month = F.weekday("fecha") >= 5, F.date_format("fecha", "yyyy-MM")
    half = F.when(F.dayofmonth("fecha") <= 15, 1).otherwise(2)
    return days.join(free, F.col("fecha") == F.col("_free"), "left").select(
        "fecha", F.year("fecha").alias("anio"), F.month("fecha").alias("mes"), F.dayofmonth("fecha").alias("dia"),
        week.alias("semana"), (F.weekday("fecha") + 1).alias("dia_semana"), weekend.cast("int").alias("es_fin_semana"),
        F.col("_free").isNotNull().cast("int").alias("es_feriado"),
        (~weekend & F.col("_free").isNull()).cast("int").alias("dia_habil"),
        F.concat(year.cast("string"), F.lpad(week.cast("string"), 2, "0")).alias("anio_semana"),
        monday_of("fecha").alias("inicio_semana"), F.date_add(monday_of("fecha"), 6).alias("fin_semana"),
        month.alias("anio_mes"), half.alias("quincena"), F.concat(month, F.lit(" Q"), half.cast("string")).alias("anio_mes_quincena"))


SMALL_VEHICLES = ("MOTO", "AUTO", "CAMIONETA CHICA", "NO APLICA")


def weekly_vehicle_needs(headers: DataFrame) -> DataFrame:
    """Weekly vehicle demand per branch, keyed ``yyyyWW`` on the corporate calendar.

    Demand is the number of distinct carriers that ran small and large
    vehicles in the branch that week; an unknown vehicle type is neither.
    """
    y, w = corporate_week_key("fecha_caratula")
    small = in_set("tipo_vehiculo", SMALL_VEHICLES)
    h = headers.filter(F.col("legajo_nro").isNotNull()).withColumn("anio", y.cast("int")).withColumn("semana", w)
    g = h.groupBy(F.col("prov_codigo").alias("sucursal"), "anio", "semana").agg(
        F.countDistinct(F.when(small, F.col("legajo_nro"))).alias("moviles_chicos"),
        F.countDistinct(F.when(~small & F.col("tipo_vehiculo").isNotNull(), F.col("legajo_nro"))).alias("moviles_grandes"))
    return g.withColumn("moviles_total", F.col("moviles_chicos") + F.col("moviles_grandes")).withColumn(
        "clave", F.concat(F.col("anio").cast("string"), F.lpad(F.col("semana").cast("string"), 2, "0")))


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def branch_daily_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_daily_volume(read_table(spark, data_dir, "trip_parcels"))


def shipper_top_k_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipper_top_k(read_table(spark, data_dir, "trip_parcels"))


def carrier_cost_ranking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_cost_ranking(read_table(spark, data_dir, "trip_parcels"))


def shipper_running_volume_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return shipper_running_volume(read_table(spark, data_dir, "trip_parcels"))


def approx_distinct_waybills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_waybills(read_table(spark, data_dir, "trip_parcels"))


def redelivered_waybills_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return redelivered_waybills(read_table(spark, data_dir, "trip_parcels"))


def late_arrival_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_arrival_report(read_table(spark, data_dir, "checkpoints"))


def duplicate_row_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_row_audit({t: read_table(spark, data_dir, t) for t in GROWING_TABLES})


def rate_card_overlap_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_card_overlap_check(rate_card(read_table(spark, data_dir, "route_rates")),
                                   read_table(spark, data_dir, "zone_surcharges"))


def plate_driver_clusters_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return plate_driver_clusters(read_table(spark, data_dir, "staff_jobs"))


def parcel_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the checked parcel lines, partitioned by verdict (null: clean); return each line's verdict."""
    checked = Lakehouse.for_session(spark).replace(
        parcel_quarantine(read_table(spark, data_dir, "trip_parcels"), read_table(spark, data_dir, "trip_headers")),
        "silver", "parcel_lines_checked", partition_by=["motivo"])
    return checked.select("gui_numero", "nro_caratula", "motivo")


def parcel_dimensions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    dims = parcel_dimensions(read_table(spark, data_dir, "checkpoints"))
    stored = Lakehouse.for_session(spark).replace_mapped(dims, "gold", "parcel_dimensions", DIMENSION_MAPPING)
    return stored.select([F.col(target).alias(source) for target, source in DIMENSION_MAPPING.items()])


def linehaul_trips_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return linehaul_trips(read_table(spark, data_dir, "trip_headers"), read_table(spark, data_dir, "trip_parcels"))


def branch_dimension_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lakehouse.for_session(spark)
    branches = read_table(spark, data_dir, "branches")
    lake.replace(site_to_branch(branches), "gold", "site_to_branch")
    return lake.replace(branch_dimension(branches), "gold", "branches")


def weekly_vehicle_needs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_vehicle_needs(read_table(spark, data_dir, "trip_headers"))
