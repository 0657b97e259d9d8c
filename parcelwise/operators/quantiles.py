"""Exact values at given ranks, without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.sources.tables import staged


def values_at_ranks(df: DataFrame, keys: list[str], value: str, ranks: Mapping[str, Column], width: int) -> DataFrame:
    """For each group its number of rows ``n`` and the values at some ranks, counted from 1 in ascending order.

    ``ranks`` gives each rank as an expression of ``n``; ``value`` is a whole
    number. Equal values are counted first. Running totals over buckets of
    ``width`` values then show which buckets hold a wanted rank, and only their
    values are ranked, bucket by bucket. A group of any size so costs one task no
    more than the values of one bucket and one row per bucket. Rows with a
    null key or value are left out.
    """
    counted = staged(df.dropna(subset=[*keys, value]).groupBy(*keys, F.col(value).alias("__v")).agg(F.count("*").alias("__n"))
                     .withColumn("__bucket", F.expr(f"floor(__v / {width})")))
    group = Window.partitionBy(*keys)
    buckets = counted.groupBy(*keys, "__bucket").agg(F.sum("__n").alias("__in"))
    buckets = buckets.select("*", F.sum("__in").over(group).alias("n"),
                             (F.sum("__in").over(group.orderBy("__bucket")) - F.col("__in")).alias("__before"))
    holds = F.lit(False)
    for rank in ranks.values():
        holds |= (rank > F.col("__before")) & (rank <= F.col("__before") + F.col("__in"))
    inside = Window.partitionBy(*keys, "__bucket").orderBy("__v")
    ranked = counted.join(buckets.where(holds).drop("__in"), [*keys, "__bucket"]).withColumn(
        "__upto", F.col("__before") + F.sum("__n").over(inside))
    return ranked.groupBy(*keys, "n").agg(*[F.min(F.when(F.col("__upto") >= rank, F.col("__v"))).alias(name) for name, rank in ranks.items()])
