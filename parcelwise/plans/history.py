"""Bronze extracts and the manifest and parcel history tables.

The history keeps every manifest header and parcel line with the time it was
loaded. Late corrections are absorbed by reloading a trailing window of
manifest dates on every run; the table is partitioned by manifest date, so a
reload rewrites only the window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelwise.sources.history import compact, first_load, reload_by_column, reload_window, write_by_date
from parcelwise.sources.tables import Lakehouse, path_exists, read_table

DATE_COL = "fecha_caratula"
SETTLED_COL = "fecha_liquidacion"


def settlement_extract(lake: Lakehouse, headers: DataFrame, parcels: DataFrame,
                       cutoff: str = "2026-01-01") -> DataFrame:
    """Replace four bronze copies (full and from the cutoff) and report rows written per target."""
    spark = lake.spark
    since = F.col(DATE_COL) >= F.lit(cutoff).cast("date")
    targets = [("headers_full", headers), ("parcels_full", parcels),
               ("headers_2026", headers.filter(since)), ("parcels_2026", parcels.filter(since))]
    rows = []
    for name, df in targets:
        written = lake.replace(df, "bronze", name)
        rows.append((name, written.count()))
    return spark.createDataFrame(rows, "target string, rows long")


def rolling_load(spark: SparkSession, source: DataFrame, target: str, as_of: str, loaded_at: str,
                 days: int = 35, date_col: str = DATE_COL, compact_rows: int = 1_000_000) -> DataFrame:
    """First load when the target is absent, else reload the trailing window and compact it."""
    if not path_exists(spark, target):
        return first_load(spark, source, target, date_col, loaded_at)
    out = reload_window(spark, source, target, date_col, days, as_of, loaded_at)
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    window_dates = [r[0] for r in out.filter(F.col(date_col) >= start).select(date_col).distinct().collect()]
    return compact(spark, target, date_col, compact_rows, dates=window_dates)


def settlement_load(spark: SparkSession, source: DataFrame, target: str, as_of: str, loaded_at: str, days: int = 30) -> DataFrame:
    """First load when the target is absent, else replace what was settled in the last days, whatever its manifest date."""
    if not path_exists(spark, target):
        return first_load(spark, source, target, DATE_COL, loaded_at)
    return reload_by_column(spark, source, target, DATE_COL, SETTLED_COL, days, as_of, loaded_at)


# ----------------------------------------------------------------------------
# Jobs over a folder of raw extracts
# ----------------------------------------------------------------------------

def carrier_settlement_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return settlement_extract(Lakehouse.for_session(spark), read_table(spark, data_dir, "trip_headers"),
                              read_table(spark, data_dir, "trip_parcels"))


def rolling_history_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs: a first load up to 2026-08-31, then a 35-day reload as of 2026-09-30 (headers and parcels)."""
    lake = Lakehouse.for_session(spark)
    out = None
    for table in ("trip_parcels", "trip_headers"):
        src = read_table(spark, data_dir, table)
        target = lake.path("history", table)
        rolling_load(spark, src.filter(F.col(DATE_COL) <= F.lit("2026-08-31").cast("date")), target,
                     as_of="2026-08-31", loaded_at="2026-08-31 23:00:00")
        out = rolling_load(spark, src, target, as_of="2026-09-30", loaded_at="2026-09-30 23:00:00")
        out = out.select(*src.columns, "fecha_carga")
    return out


def settlement_history_reload_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two runs for headers and parcel lines: what was known on 2026-08-31, then a 30-day reload as of 2026-09-30."""
    lake = Lakehouse.for_session(spark)
    first, second = "2026-08-31", "2026-09-30"
    until = lambda c: F.col(c) <= F.lit(first).cast("date")
    out = None
    for table in ("trip_headers", "trip_parcels"):
        source, target = read_table(spark, data_dir, table), lake.path("history", f"{table}_by_settlement")
        known = source.where(until(DATE_COL) & (F.col(SETTLED_COL).isNull() | until(SETTLED_COL)))
        settlement_load(spark, known, target, first, f"{first} 23:00:00")
        out = settlement_load(spark, source, target, second, f"{second} 23:00:00").select(*source.columns, "fecha_carga")
    return out


def history_first_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    lake = Lakehouse.for_session(spark)
    src = read_table(spark, data_dir, "trip_parcels")
    return first_load(spark, src, lake.path("history", "trip_parcels"), DATE_COL, "2026-09-30 23:00:00")


def history_compaction_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the parcel lines as a history table, kept by manifest day, and compact it."""
    lake = Lakehouse.for_session(spark)
    src = read_table(spark, data_dir, "trip_parcels")
    target = lake.path("history", "trip_parcels_compaction")
    write_by_date(src, target, DATE_COL, "overwrite")
    return compact(spark, target, DATE_COL, 1_000_000).select(*src.columns)
