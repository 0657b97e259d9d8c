"""Running totals over groups of any size, in an order given by a hash.

A window over a whole group would put a source with a third of all rows into one
task. Here the hash's leading bits cut every group into 4096 ranges: ranges are
summed where the rows lie, their totals are added up, and only rows of one range
meet in a task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_running_total(rows: DataFrame, group: str, place: str, value: str, name: str, ties: Sequence[str] = ()) -> DataFrame:
    """``rows`` with column ``name``: the sum of ``value`` over the group's rows before this one.

    Rows of a group are ordered by the 64-bit hash ``place``, then by ``ties``.
    A null group is a group like any other.
    """
    rows = rows.withColumn("_range", F.shiftrightunsigned(place, 52))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(group, "_range").agg(F.sum(value).alias("_sum"))
              .select(F.col(group).alias("_group"), F.col("_range").alias("_of"), F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base")))
    within = Window.partitionBy(group, "_range").orderBy(place, *ties).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_before", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(ranges, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_of")))
            .withColumn(name, F.col("_base") + F.col("_before"))
            .drop("_range", "_group", "_of", "_base", "_before"))
