"""Best row, ties, preferred rows and most frequent value per key.

Every dedup takes a total order given by the caller, so reruns and
repartitioning give the same rows. Top-1 per key plans as a window with a
group limit, which Spark evaluates partially before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelwise.functions.text import col_

_RN = "__rn"


def _keys(keys: Sequence[str | Column]) -> list[Column]:
    return [col_(k) for k in keys]


def best_row(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first by ``order`` (a total order of sort expressions).

    Null keys form a group of their own, as in a grouping.
    """
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).filter(F.col(_RN) == 1).drop(_RN)


def top_k(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column], k: int,
          rank_col: str = "rango") -> DataFrame:
    """Rows ranked 1..k per key by a total order, with the rank as a column."""
    w = Window.partitionBy(*_keys(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)


def top_ties(df: DataFrame, keys: Sequence[str | Column], score: str) -> DataFrame:
    """Every row whose ``score`` equals its group's highest.

    A group whose scores are all null keeps all its rows.
    """
    w = Window.partitionBy(*_keys(keys))
    top = F.col("__top")
    return (df.withColumn("__top", F.max(score).over(w))
            .filter(top.isNull() | (F.col(score) == top)).drop("__top"))


def preferred_or_first(df: DataFrame, keys: Sequence[str | Column], preferred: Column,
                       order: Sequence[Column]) -> DataFrame:
    """All preferred rows of a group, or the group's first row when none is preferred."""
    w_all = Window.partitionBy(*_keys(keys))
    w_ord = w_all.orderBy(*order)
    n_pref = F.sum(F.when(preferred, 1).otherwise(0)).over(w_all)
    rn = F.row_number().over(w_ord)
    return (
        df.withColumn("__np", n_pref)
        .withColumn(_RN, rn)
        .filter(F.when(F.col("__np") > 0, F.coalesce(preferred, F.lit(False))).otherwise(F.col(_RN) == 1))
        .drop("__np", _RN)
    )


def most_frequent(df: DataFrame, key: str, value: str, weight_distinct: str,
                  tie_order: Sequence[Column] | None = None, count_col: str = "n") -> DataFrame:
    """For each ``key``, the ``value`` seen with the most distinct ``weight_distinct``.

    Ties go to the lowest value, null last, unless ``tie_order`` says otherwise.
    Two shuffles: a partial count and a top-1 per key.
    """
    counts = df.groupBy(key, value).agg(F.countDistinct(weight_distinct).alias(count_col))
    order = [F.col(count_col).desc()] + (tie_order or [F.col(value).asc_nulls_last()])
    return best_row(counts, [key], order)
