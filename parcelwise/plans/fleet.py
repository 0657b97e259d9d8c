"""Line-haul fleet document compliance.

Drivers, trucks, trailers and carriers share one key space
(``<kind> - <id>``). Documents are keyed to their entity, their mandatory
flag is overridden by document rules, and each document gets a status as of a
date; an entity is ``NO OK`` when a mandatory document is missing or expired.
Trucks may run when both their driver and the truck itself are ``OK``.

Fleet tables are master data (thousands of rows); the document table grows
with the fleet. Lookups are reduced to one row per key before every join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.functions.dates import monday_of
from parcelwise.functions.logic import first_match, in_set, is_, starts
from parcelwise.functions.text import trim_ws
from parcelwise.operators.ranking import best_row, preferred_or_first
from parcelwise.sources.tables import Lakehouse, read_table

DRIVERS, TRUCKS, TRAILERS, CARRIERS = "Choferes", "Camiones", "Semis", "Transportistas"


@dataclass(frozen=True)
class FleetRules:
    as_of: str = "2026-09-30"
    warning_days: int = 10
    # Branches where the satellite-tracking certificate stays mandatory.
    satellite_branches: tuple = ("CEN", "NOR", "SUR", "OES", "EST", "FAR", "CDO", "MZA", "RSO", "MDP",
                                 "LPT", "BBL", "TUQ", "SLT", "JJY", "CTS")
    satellite_document: str = "Certificado satelital "
    expiry_horizon_days: int = 90


RULES = FleetRules()


def entity_key(kind: Column | str, ident: Column | str) -> Column:
    k = F.lit(kind) if isinstance(kind, str) and kind in (DRIVERS, TRUCKS, TRAILERS, CARRIERS) else (
        F.col(kind) if isinstance(kind, str) else kind)
    i = F.col(ident) if isinstance(ident, str) else ident
    return F.concat(k, F.lit(" - "), i.cast("string"))


def branch_aliases(branches: DataFrame) -> DataFrame:
    """Free-text notes that name a branch: ``cen``, ``SUC CEN``, ``Base Cen``, ``CEN `` map to ``CEN``."""
    codes = branches.select("cod_suc").filter(F.col("cod_suc").isNotNull()).distinct()
    c = F.col("cod_suc")
    notes = F.array(
        F.lower(c), F.concat(F.lit("SUC "), c),
        F.concat(F.lit("Base "), F.upper(F.substring(c, 1, 1)), F.lower(F.expr("substring(cod_suc, 2)"))),
        F.concat(c, F.lit(" ")),
    )
    a = codes.select(F.explode(notes).alias("nota"), c.alias("alias_suc"))
    return a.groupBy("nota").agg(F.min("alias_suc").alias("alias_suc"))


def _with_branch(units: DataFrame, aliases: DataFrame) -> DataFrame:
    return units.join(aliases, units.observaciones == aliases.nota, "left").drop("nota")


def driver_master(units: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per driver id: entity key, branch from the note via aliases, driver class."""
    d = _with_branch(units.filter(F.col("entidad") == DRIVERS), aliases)
    d = best_row(d, ["id_tabla"], [
        F.col("inhabilitado").asc_nulls_last(), F.col("legajo").asc_nulls_last(),
        F.col("nombre").asc_nulls_last(), F.col("observaciones").asc_nulls_last(),
        F.col("cod_transp").asc_nulls_last(),
    ])
    return d.select(
        F.col("id_tabla").alias("cod_chofer"), entity_key(DRIVERS, "id_tabla").alias("clave"), "nombre", "legajo",
        F.coalesce(F.col("alias_suc"), F.col("observaciones")).alias("sucursal"), "inhabilitado",
        F.when(starts("legajo", "P2"), F.lit("P20")).otherwise(F.lit("P10")).alias("tipo"), "cod_transp",
    )


def truck_master(units: DataFrame, drivers: DataFrame, aliases: DataFrame) -> DataFrame:
    """Trucks with their driver's name, flag and class; branch from the note, else the driver's."""
    t = _with_branch(units.filter(F.col("entidad") == TRUCKS), aliases)
    d = drivers.select(F.col("cod_chofer").alias("__d"), F.col("nombre").alias("chofer_nombre"),
                       F.col("inhabilitado").alias("chofer_inhabilitado"), F.col("tipo").alias("chofer_tipo"),
                       F.col("sucursal").alias("__dsuc"))
    j = t.join(d, t.cod_chofer == d.__d, "left")
    return j.select(
        F.col("id_tabla").alias("nro_camion"), entity_key(TRUCKS, "id_tabla").alias("clave"), "patente",
        "cod_tipo_vehiculo", "cod_chofer", "nro_semi", "cod_transp", "inhabilitado", "chofer_nombre",
        "chofer_inhabilitado", "chofer_tipo",
        F.coalesce(F.col("alias_suc"), F.col("observaciones"), F.col("__dsuc")).alias("sucursal"),
    )


def document_requirements(docs: DataFrame, trucks: DataFrame, rules: FleetRules = RULES) -> DataFrame:
    """Key documents to their entity, attach truck type and branch, override the mandatory flag."""
    t = best_row(trucks, ["clave"], [F.col("nro_camion").asc(), F.col("cod_tipo_vehiculo").asc_nulls_last(),
                                      F.col("sucursal").asc_nulls_last()]).select(
        F.col("clave").alias("__tk"), "cod_tipo_vehiculo", "sucursal")
    d = docs.withColumn("clave", entity_key("entidad", "id_tabla"))
    d = d.join(t, d.clave == t.__tk, "left")
    desc = F.col("descripcion_documentacion")
    suc = F.col("sucursal")
    obligatorio = first_match([
        (desc == "Ruta", "FALSE"),
        (desc == "ART/AP", "TRUE"),
        ((desc == rules.satellite_document) & suc.isNotNull() & ~in_set(suc, rules.satellite_branches), "FALSE"),
        (desc == "Form 005 (DDJJ)", "TRUE"),
    ], F.col("obligatorio"))
    return d.select("clave", "entidad", "id_tabla", "descripcion_documentacion", "fecha_vto",
                    obligatorio.alias("obligatorio"), "cod_tipo_vehiculo", "sucursal")


def document_status(req: DataFrame, rules: FleetRules = RULES) -> DataFrame:
    """Status, criticality and severity of each document as of a date."""
    as_of = F.lit(rules.as_of).cast("date")
    vto = F.col("fecha_vto")
    status = first_match([
        (is_("obligatorio", "FALSE"), F.array(F.lit("NO OBLIGATORIO"), F.lit("OK"), F.lit("1"))),
        (vto.isNull(), F.array(F.lit("NO CARGADO"), F.lit("ALTA"), F.lit("3"))),
        (vto < as_of, F.array(F.lit("VENCIDO"), F.lit("ALTA"), F.lit("3"))),
        (vto <= F.date_add(as_of, rules.warning_days), F.array(F.lit("POR_VENCER"), F.lit("MEDIA"), F.lit("2"))),
    ], F.array(F.lit("OK"), F.lit("OK"), F.lit("1")))
    return req.withColumn("__s", status).select(
        "clave", "descripcion_documentacion", "fecha_vto", "obligatorio",
        F.col("__s")[0].alias("estado"), F.col("__s")[1].alias("criticidad"),
        F.col("__s")[2].cast("int").alias("severidad"))


def entity_compliance(status: DataFrame) -> DataFrame:
    """Worst severity of an entity's mandatory documents: 3 is ``NO OK``, else ``OK``."""
    g = status.filter(F.col("obligatorio") == "TRUE").groupBy("clave").agg(F.max("severidad").alias("severidad"))
    return g.withColumn("estado", F.when(F.col("severidad") == 3, "NO OK").otherwise("OK"))


def trailer_carrier_master(units: DataFrame, compliance: DataFrame) -> DataFrame:
    """Enabled trailers and carriers with entity keys; carriers carry their compliance verdict."""
    u = units.filter(F.col("entidad").isin(TRAILERS, CARRIERS) & (F.col("inhabilitado") == F.lit(False)))
    u = u.withColumn("clave", entity_key("entidad", "id_tabla"))
    c = compliance.select(F.col("clave").alias("__c"), F.col("estado").alias("__e"))
    j = u.join(c, u.clave == c.__c, "left")
    etiqueta = F.upper(trim_ws(F.when(F.col("entidad") == TRAILERS, F.col("patente")).otherwise(F.col("nombre"))))
    return j.select("entidad", "id_tabla", "clave", etiqueta.alias("etiqueta"), "cod_transp",
                    F.when(F.col("entidad") == CARRIERS, F.col("__e")).alias("estado"))


def truck_readiness(trucks: DataFrame, compliance: DataFrame, units: DataFrame) -> DataFrame:
    """Enabled trucks: driver, truck and trailer status, readiness verdict and carrier name."""
    t = trucks.filter(F.col("inhabilitado") == F.lit(False))
    c = compliance.select("clave", "estado")

    def status_of(df: DataFrame, key: Column, out: str) -> DataFrame:
        cc = c.select(F.col("clave").alias(f"__k_{out}"), F.col("estado").alias(out))
        return df.join(cc, key == cc[f"__k_{out}"], "left").drop(f"__k_{out}")

    t = status_of(t, entity_key(DRIVERS, "cod_chofer"), "__ch")
    t = status_of(t, F.col("clave"), "estado_camion")
    t = status_of(t, entity_key(TRAILERS, "nro_semi"), "__se")
    carriers = units.filter((F.col("entidad") == CARRIERS) & (F.col("inhabilitado") == F.lit(False))).groupBy(
        F.col("id_tabla").alias("__tr")).agg(F.min("nombre").alias("transportista"))
    t = t.join(carriers, t.cod_transp == carriers.__tr, "left")
    estado_chofer = F.when(F.col("cod_chofer").isNull(), F.lit("Sin Chofer Asignado")).otherwise(F.col("__ch"))
    estado_semi = F.when(F.col("nro_semi").isNull(), F.lit("Sin Semi")).otherwise(F.col("__se"))
    listo = F.when(is_(estado_chofer, "OK") & is_("estado_camion", "OK"), "OK").otherwise("NO OK")
    return t.select("nro_camion", "patente", estado_chofer.alias("estado_chofer"), "estado_camion",
                    estado_semi.alias("estado_semi"), listo.alias("listo"), "transportista")


def driver_truck_assignment(drivers: DataFrame, trucks: DataFrame) -> DataFrame:
    """Each enabled driver's enabled trucks, else its lowest-numbered truck, else a no-truck marker."""
    d = drivers.filter(F.col("inhabilitado") == F.lit(False)).select("cod_chofer", "nombre")
    t = trucks.select(F.col("cod_chofer").alias("__d"), "nro_camion", "patente",
                      F.col("inhabilitado").alias("__ti"))
    j = d.join(t, d.cod_chofer == t.__d, "left")
    preferred = F.col("nro_camion").isNotNull() & (F.col("__ti") == F.lit(False))
    keep = preferred_or_first(j, ["cod_chofer"], preferred,
                              [F.col("nro_camion").asc_nulls_last(), F.col("patente").asc_nulls_last()])
    return keep.select("cod_chofer", "nombre",
                       F.coalesce(F.col("nro_camion").cast("string"), F.lit("SIN CAMION ASIGNADO")).alias("camion"),
                       "patente")


def vehicle_types(units: DataFrame) -> DataFrame:
    """Distinct truck vehicle types with the number of truck rows having each."""
    return units.filter((F.col("entidad") == TRUCKS) & F.col("cod_tipo_vehiculo").isNotNull()).groupBy(
        "cod_tipo_vehiculo").agg(F.count(F.lit(1)).alias("camiones"))


def typed_documents(docs: DataFrame) -> DataFrame:
    """Documents with a date-typed expiry and the mandatory flag as ``TRUE``/``FALSE`` text."""
    flag = F.col("obligatorio").cast("string")
    flag = F.when(F.upper(flag).isin("TRUE", "1", "SI", "S"), "TRUE").when(
        F.upper(flag).isin("FALSE", "0", "NO", "N"), "FALSE")
    return docs.withColumn("fecha_vto", F.col("fecha_vto").cast("date")).withColumn("obligatorio", flag)


def document_expiry_weekly(req: DataFrame, rules: FleetRules = RULES) -> DataFrame:
    """Mandatory documents expiring in each coming week, by entity kind."""
    as_of = F.lit(rules.as_of).cast("date")
    d = req.filter((F.col("obligatorio") == "TRUE") & (F.col("fecha_vto") >= as_of)
                   & (F.col("fecha_vto") <= F.date_add(as_of, rules.expiry_horizon_days)))
    return d.groupBy("entidad", monday_of("fecha_vto").alias("semana")).agg(
        F.count(F.lit(1)).alias("documentos"), F.countDistinct("clave").alias("entidades"))


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def _masters(spark, data_dir):
    units = read_table(spark, data_dir, "fleet_units")
    aliases = branch_aliases(read_table(spark, data_dir, "branches"))
    drivers = driver_master(units, aliases)
    trucks = truck_master(units, drivers, aliases)
    return units, drivers, trucks


def _requirements(spark, data_dir):
    _, _, trucks = _masters(spark, data_dir)
    return document_requirements(read_table(spark, data_dir, "fleet_documents"), trucks)


def _compliance(spark, data_dir):
    return entity_compliance(document_status(_requirements(spark, data_dir)))


def fleet_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the five bronze fleet tables and return the vehicle-type table."""
    lake = Lakehouse.for_session(spark)
    units = read_table(spark, data_dir, "fleet_units")
    for kind, name in ((DRIVERS, "fleet_drivers"), (TRUCKS, "fleet_trucks"), (TRAILERS, "fleet_trailers"),
                       (CARRIERS, "fleet_carriers")):
        lake.replace(units.filter(F.col("entidad") == kind), "bronze", name)
    lake.replace(typed_documents(read_table(spark, data_dir, "fleet_documents")), "bronze", "fleet_documents")
    trucks = lake.read("bronze", "fleet_trucks")
    return lake.replace(vehicle_types(trucks), "bronze", "fleet_vehicle_types")


def driver_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, drivers, _ = _masters(spark, data_dir)
    return Lakehouse.for_session(spark).replace(drivers, "silver", "fleet_driver_master")


def truck_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, trucks = _masters(spark, data_dir)
    return Lakehouse.for_session(spark).replace(trucks, "silver", "fleet_truck_master")


def trailer_carrier_master_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lakehouse.for_session(spark)
    out = trailer_carrier_master(read_table(spark, data_dir, "fleet_units"), _compliance(spark, data_dir))
    out = lake.replace(out, "silver", "fleet_trailer_carrier_master")
    lake.replace(out.filter(F.col("entidad") == TRAILERS), "silver", "fleet_trailers")
    lake.replace(out.filter(F.col("entidad") == CARRIERS), "silver", "fleet_carriers")
    return out


def document_requirements_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(_requirements(spark, data_dir), "silver", "fleet_documents")


def document_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    out = document_status(_requirements(spark, data_dir))
    return Lakehouse.for_session(spark).replace(out, "gold", "fleet_document_status")


def entity_compliance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return Lakehouse.for_session(spark).replace(_compliance(spark, data_dir), "gold", "fleet_entity_status")


def truck_readiness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    units, _, trucks = _masters(spark, data_dir)
    out = truck_readiness(trucks, _compliance(spark, data_dir), units)
    return Lakehouse.for_session(spark).replace(out, "gold", "fleet_truck_readiness")


def driver_truck_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    _, drivers, trucks = _masters(spark, data_dir)
    out = driver_truck_assignment(drivers, trucks)
    return Lakehouse.for_session(spark).replace(out, "gold", "fleet_driver_assignment")


def document_expiry_weekly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_expiry_weekly(_requirements(spark, data_dir))
