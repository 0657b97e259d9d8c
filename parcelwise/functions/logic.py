"""Null-aware predicates and rule lists.

Source rules compare with two-valued logic: ``null = null`` is true and
``null <> 'x'`` is true. Spark's three-valued ``=``/``!=`` would silently drop
such rows, so the helpers below make the intended semantics explicit.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelwise.functions.text import col_


def is_(c: Column | str, value) -> Column:
    """``c = value`` where null counts as false."""
    return F.coalesce(col_(c) == F.lit(value), F.lit(False))


def is_not(c: Column | str, value) -> Column:
    """``c <> value`` where null counts as true (two-valued inequality)."""
    return ~col_(c).eqNullSafe(F.lit(value))


def in_set(c: Column | str, values: Iterable) -> Column:
    """Membership where null is never a member."""
    return F.coalesce(col_(c).isin(list(values)), F.lit(False))


def starts(c: Column | str, prefix: str) -> Column:
    """Prefix test where null is false."""
    return F.coalesce(col_(c).startswith(prefix), F.lit(False))


def nz(c: Column | str) -> Column:
    """Null as zero."""
    return F.coalesce(col_(c), F.lit(0))


def first_match(rules: Sequence[tuple[Column, Column | object]], default=None) -> Column:
    """A ``when`` chain: the first rule whose condition holds gives the value."""
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    d = default if isinstance(default, Column) else F.lit(default)
    return expr.otherwise(d) if expr is not None else d


def band(c: Column | str, upper_bounds: Sequence[float], labels: Sequence, above) -> Column:
    """Banding: the first ``c <= bound`` gives its label, larger values ``above``.

    Null stays null.
    """
    x = col_(c)
    rules = [(x <= F.lit(b), lab) for b, lab in zip(upper_bounds, labels)]
    return F.when(x.isNull(), F.lit(None)).otherwise(first_match(rules, above))
