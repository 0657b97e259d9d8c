"""History tables: first load, trailing-window reload and compaction.

A history table is Parquet partitioned by a date column, so a reload touches
only the partitions of its window and readers prune by date.

* :func:`first_load` copies the whole source with a load timestamp when the
  target does not exist yet.
* :func:`reload_window` replaces the partitions of a trailing window with the
  source's rows. It refuses an empty window (the target stays untouched),
  admits new source columns (readers merge schemas) and empties window dates
  that vanished from the source. Only the window's partitions are written.
* :func:`reload_by_column` replaces a trailing window of another date, such as the
  day of settlement. It finds the partitions that hold rows of the window and
  rewrites only these.
* :func:`compact` rewrites partitions into as few files as a row-per-file
  limit allows.

Every write gathers a date's rows first, so small dates take one file each;
Spark splits a date that is too large for one task over several.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from parcelwise.sources.tables import path_exists, staged

LOAD_COLUMN = "fecha_carga"


class EmptyWindowError(RuntimeError):
    """The source has no rows in the reload window; nothing was changed."""


def read_history(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read.option("mergeSchema", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def _stamped(source: DataFrame, loaded_at: str) -> DataFrame:
    return source.withColumn(LOAD_COLUMN, F.lit(loaded_at).cast("timestamp"))


def write_by_date(rows: DataFrame, target: str, date_col: str, mode: str, max_rows_per_file: int = 0) -> None:
    """Write partitions of ``date_col``; an overwrite replaces only the dates that ``rows`` holds."""
    (rows.hint("rebalance", date_col).write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .option("maxRecordsPerFile", max_rows_per_file).partitionBy(date_col).parquet(target))


def first_load(spark: SparkSession, source: DataFrame, target: str, date_col: str, loaded_at: str) -> DataFrame:
    """Copy every source row with a load timestamp when the target does not exist.

    When it exists nothing is copied. Returns the target's rows.
    """
    stamped = _stamped(source, loaded_at)
    if not path_exists(spark, target):
        write_by_date(stamped, target, date_col, "errorifexists")
    return read_history(spark, target).select(*stamped.columns)


def reload_window(spark: SparkSession, source: DataFrame, target: str, date_col: str, days: int, as_of: str,
                  loaded_at: str) -> DataFrame:
    """Replace the trailing window ``date_col >= as_of - days`` (no upper bound) with the source's rows."""
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    stage = _stamped(source.filter(F.col(date_col) >= start), loaded_at)
    if stage.isEmpty():
        raise EmptyWindowError(f"no source rows with {date_col} >= {as_of} - {days} days")
    current = read_history(spark, target)
    # Both date sets are bounded by the calendar (one value per day of the window).
    new_dates = {r[0] for r in stage.select(date_col).distinct().collect()}
    old_dates = {r[0] for r in current.filter(F.col(date_col) >= start).select(date_col).distinct().collect()}
    write_by_date(stage, target, date_col, "overwrite")
    _empty_dates(stage, target, date_col, old_dates - new_dates)
    return read_history(spark, target)


def _empty_dates(rows: DataFrame, target: str, date_col: str, dates: set) -> None:
    """Leave partitions without rows. Spark can't delete a Parquet partition, so an empty file replaces its files."""
    nothing = rows.drop(date_col).limit(0)
    for day in dates:
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day
        nothing.write.mode("overwrite").parquet(f"{target}/{date_col}={name}")


def reload_by_column(spark: SparkSession, source: DataFrame, target: str, date_col: str, window_col: str, days: int, as_of: str,
                     loaded_at: str, max_rows_per_file: int = 1_000_000) -> DataFrame:
    """Replace all rows with ``window_col >= as_of - days`` (no upper bound) by the source's, in a table kept by ``date_col``.

    Rows outside the window, those without a ``window_col`` among them, stay as
    they are. Only dates that have or get rows of the window are written, in as
    few files as ``max_rows_per_file`` allows; the files of all other dates are not
    touched. Refuses a window without source rows.
    """
    start = F.date_sub(F.lit(as_of).cast("date"), days)
    in_window = F.coalesce(F.col(window_col) >= start, F.lit(False))
    fresh = _stamped(source.where(in_window), loaded_at)
    if fresh.isEmpty():
        raise EmptyWindowError(f"no source rows with {window_col} >= {as_of} - {days} days")
    current = read_history(spark, target)
    # Bounded by the calendar: one value for each day.
    touched = {r[0] for rows in (fresh, current.where(in_window)) for r in rows.select(date_col).distinct().collect()}
    of_touched = F.col(date_col).isin([d for d in touched if d is not None]) | (F.col(date_col).isNull() & F.lit(None in touched))
    # Staged, because Spark may not read and overwrite the same files in one job.
    rows = staged(current.where(of_touched & ~in_window).unionByName(fresh, allowMissingColumns=True))
    left = {r[0] for r in rows.select(date_col).distinct().collect()}
    write_by_date(rows, target, date_col, "overwrite", max_rows_per_file)
    _empty_dates(rows, target, date_col, touched - left)
    return read_history(spark, target)


def compact(spark: SparkSession, target: str, date_col: str, max_rows_per_file: int = 1_000_000,
            dates: Sequence | None = None) -> DataFrame:
    """Rewrite partitions so each date sits in about ``ceil(rows / max_rows_per_file)`` files.

    Rows are unchanged. They are staged first, because Spark may not read and
    overwrite the same files in one job.
    """
    df = read_history(spark, target)
    cols = df.columns
    if dates is not None:
        df = df.filter(F.col(date_col).isin(list(dates)))
    write_by_date(staged(df), target, date_col, "overwrite", max_rows_per_file)
    return read_history(spark, target).select(*cols)


def files_per_partition(spark: SparkSession, target: str) -> dict[str, int]:
    """Number of data files under each partition folder (a listing, no data read)."""
    jvm = spark._jvm
    root = jvm.org.apache.hadoop.fs.Path(target)
    fs = root.getFileSystem(spark._jsc.hadoopConfiguration())
    out = {}
    for st in fs.listStatus(root):
        if st.isDirectory():
            n = sum(1 for f in fs.listStatus(st.getPath()) if f.getPath().getName().endswith(".parquet"))
            out[st.getPath().getName()] = n
    return out
