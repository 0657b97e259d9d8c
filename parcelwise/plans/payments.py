"""The monthly payment run for staff numbers, and deliveries that were paid twice.

A payment table is only replaced after its totals are checked: what is paid plus
what is held back must equal the sources. When it does not, the run fails and
the table of the last good run stays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import yyyymm
from parcelwise.functions.logic import first_match
from parcelwise.plans import routes
from parcelwise.sources.tables import Lakehouse, read_table, staged


@dataclass(frozen=True)
class PaymentRules:
    """Whose work another job pays: guaranteed pay covers these staff numbers after this day."""

    guaranteed_prefix: str = "P2"
    guaranteed_after: str = "2026-07-15"


RULES = PaymentRules()


class TotalsMismatch(RuntimeError):
    """Paid and held amounts don't add up to the sources; nothing was published."""


def pay_lines(headers: DataFrame, settlement: DataFrame, rules: PaymentRules = RULES) -> DataFrame:
    """``(fuente, legajo_nro, fecha, monto)``: each manifest (exact repeats once) and settled route that this run must pay or hold."""
    trips = headers.distinct().select(F.lit("VIAJES").alias("fuente"), "legajo_nro", F.col("fecha_caratula").alias("fecha"), F.col("tot_a_pagar").alias("monto"))
    runs = settlement.select(F.lit("RUTAS").alias("fuente"), "legajo_nro", "fecha", "monto")
    guaranteed = F.col("legajo_nro").startswith(rules.guaranteed_prefix) & (F.col("fecha") > F.lit(rules.guaranteed_after).cast("date"))
    return trips.unionByName(runs).where(~F.coalesce(guaranteed, F.lit(False)))


def held_back(lines: DataFrame) -> DataFrame:
    """Each line with ``motivo``: why it can't be paid, null if it can."""
    return lines.withColumn("motivo", first_match([(F.col("legajo_nro").isNull(), "SIN LEGAJO"), (F.col("monto").isNull(), "SIN IMPORTE")], None))


def payments(lines: DataFrame) -> DataFrame:
    """What each staff number is owed by month, for manifests and routes."""
    part = lambda source: F.coalesce(F.sum(F.when(F.col("fuente") == source, F.col("monto"))), F.lit(0.0))
    return (lines.where("motivo is null").groupBy("legajo_nro", yyyymm("fecha").alias("mes"))
            .agg(F.count("*").alias("lineas"), part("VIAJES").alias("viajes"), part("RUTAS").alias("rutas"))
            .withColumn("total", F.col("viajes") + F.col("rutas")))


def check_totals(sources: DataFrame, paid: DataFrame, held: DataFrame) -> None:
    """Raise unless lines and amounts of ``paid`` and ``held`` together equal those of ``sources``."""
    total = lambda df, n, amount: df.agg(n, F.coalesce(F.sum(amount), F.lit(0.0)), F.coalesce(F.sum(F.abs(amount)), F.lit(0.0))).first()
    n, amount, size = total(sources, F.count("*"), "monto")
    n_paid, amount_paid, _ = total(paid, F.coalesce(F.sum("lineas"), F.lit(0)), "total")
    n_held, amount_held, _ = total(held, F.count("*"), "monto")
    # Sums of floating-point amounts depend on their order; a cent in ten million is no mismatch.
    if n != n_paid + n_held or abs(amount - amount_paid - amount_held) > 0.01 + 1e-9 * size:
        raise TotalsMismatch(f"{n} lines of {amount:.2f} in the sources, but {n_paid} of {amount_paid:.2f} paid and {n_held} of {amount_held:.2f} held")


def publish_run(lake: Lakehouse, sources: DataFrame, paid: DataFrame, held: DataFrame) -> DataFrame:
    """Write a run aside, check what was written against the sources, then replace the payment and held tables."""
    paid, held = staged(paid), staged(held)
    check_totals(sources, paid, held)
    lake.replace(held, "gold", "payments_held")
    return lake.replace(paid, "gold", "payments", partition_by=["mes"])


def carrier_payment_run(lake: Lakehouse, headers: DataFrame, settlement: DataFrame, rules: PaymentRules = RULES) -> DataFrame:
    """Pay what can be paid, hold the rest with its reason; returns the published payments."""
    sources = staged(pay_lines(headers, settlement, rules))
    lines = held_back(sources)
    return publish_run(lake, sources, payments(lines), lines.where("motivo is not null"))


def double_paid_deliveries(parcels: DataFrame) -> DataFrame:
    """Every payment for a waybill's delivery after its first, with who was paid first."""
    payment = ["gui_numero", "nro_caratula", "legajo_nro"]
    paid = parcels.where(F.col("chk_codigo") == "DL").withColumn("importe", F.col("costo_paq") * F.col("p_pagado")).where("importe > 0")
    once = paid.groupBy(*payment).agg(F.min("fecha_caratula").alias("fecha_caratula"), F.max("importe").alias("importe"))
    w = Window.partitionBy("gui_numero").orderBy("fecha_caratula", "nro_caratula", "legajo_nro")
    return (once.withColumn("orden", F.row_number().over(w).cast("long")).withColumn("primer_legajo", F.first("legajo_nro").over(w))
            .where("orden > 1").select(*payment, "fecha_caratula", "importe", "orden", "primer_legajo"))


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def carrier_payment_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return carrier_payment_run(Lakehouse.for_session(spark), read_table(spark, data_dir, "trip_headers"), routes.route_settlement_view(spark, data_dir))


def double_paid_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return double_paid_deliveries(read_table(spark, data_dir, "trip_parcels"))
