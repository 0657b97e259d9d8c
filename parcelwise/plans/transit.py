"""Where shipments travel and wait, from their tracking scans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parcelwise.operators.quantiles import values_at_ranks
from parcelwise.sources.tables import read_table, staged

_HOUR = 3_600_000_000


def branch_moves(checkpoints: DataFrame) -> DataFrame:
    """``(gui_numero, origen, destino, micros)``: each time a waybill's next scan was at another branch.

    Scans at one time and branch count once; ties in time go by branch. One
    shuffle by waybill serves both the removal of repeats and the ordering.
    """
    scans = (checkpoints.where("sucursal is not null").select("gui_numero", "chk_fecha", "sucursal")
             .repartition("gui_numero").distinct())
    w = Window.partitionBy("gui_numero").orderBy("chk_fecha", "sucursal")
    moves = scans.select("gui_numero", F.lag("sucursal").over(w).alias("origen"), F.col("sucursal").alias("destino"),
                         F.timestamp_diff("MICROSECOND", F.lag("chk_fecha").over(w), F.col("chk_fecha")).alias("micros"))
    return moves.where("origen <> destino")


def branch_transit_times(checkpoints: DataFrame) -> DataFrame:
    """Moves, waybills, exact median and 90th percentile of hours for each two branches."""
    moves = staged(branch_moves(checkpoints))
    pair = ["origen", "destino"]
    n = F.col("n")
    hours = values_at_ranks(moves, pair, "micros", {"low": F.floor((n + 1) / 2), "high": F.floor(n / 2) + 1, "p90": F.ceil(n * 9 / 10)}, _HOUR // 60)
    waybills = moves.groupBy(*pair, "gui_numero").agg(F.lit(1)).groupBy(*pair).agg(F.count("*").alias("envios"))
    return hours.join(waybills, pair).select(
        *pair, n.alias("movimientos"), "envios", ((F.col("low") + F.col("high")) / 2 / _HOUR).alias("mediana_horas"),
        (F.col("p90") / _HOUR).alias("p90_horas"))


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def branch_transit_times_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return branch_transit_times(read_table(spark, data_dir, "checkpoints"))
