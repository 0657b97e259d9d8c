"""Day sequences, change points and dated lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions.dates import OPEN_END


def day_sequence(spark_df_bounds: DataFrame, lo: str = "lo", hi: str = "hi", out: str = "fecha") -> DataFrame:
    """One row per day between ``lo`` and ``hi`` inclusive, from a one-row frame.

    An inverted range gives no rows (``sequence`` would count down).
    """
    return spark_df_bounds.filter(F.col(lo) <= F.col(hi)).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("interval 1 day"))).alias(out)
    )


def change_points(df: DataFrame, date_col: str, value_col: str, start: str = "desde",
                  end: str = "hasta") -> DataFrame:
    """Collapse a dated series into intervals where the value holds.

    ``df`` has one row per date. Keeps the first date and every date whose
    value differs from the previous date's, then each interval ends the day
    before the next change, the last one at 9999-12-31. The series is a
    per-date aggregate, so its size is bounded by the calendar, not the facts;
    the unpartitioned window runs on that small frame.
    """
    w = Window.orderBy(date_col)
    prev = F.lag(value_col).over(w)
    changes = df.withColumn("__prev", prev).filter(
        F.col("__prev").isNull() | (F.col("__prev") != F.col(value_col))
    )
    w2 = Window.orderBy(date_col)
    nxt = F.lead(date_col).over(w2)
    return changes.select(
        F.col(date_col).alias(start),
        F.coalesce(F.date_sub(nxt, 1), F.lit(OPEN_END).cast("date")).alias(end),
        F.col(value_col),
    )


def value_by_day(history: DataFrame, rows: DataFrame, day: str, values: Sequence[str], start: str = "desde") -> DataFrame:
    """``day`` and ``values`` for each distinct day in ``rows``: what held since the latest ``start`` up to it.

    ``history`` has one row per change, as :func:`change_points` gives, and no
    gaps. Changes and days are put in one order, so no day is compared with every
    interval; both are bounded by the calendar.
    """
    held = F.struct(*values)
    changes = history.select(F.col(start).alias(day), held.alias("__held"))
    asked = rows.where(F.col(day).isNotNull()).select(day).distinct().select(day, F.lit(None).cast(changes.schema["__held"].dataType).alias("__held"))
    days = changes.unionByName(asked).groupBy(day).agg(F.max("__held").alias("__held"))
    return days.select(day, F.last("__held", ignorenulls=True).over(Window.orderBy(day)).alias("__held")).select(day, "__held.*")
