"""Aggregate measures shared by the marts and reports.

Each helper returns an aggregate ``Column`` to use inside ``groupBy().agg()``.
Counts are exact longs; money is summed as exact decimals (see
``cardrisk.functions.numeric``); means divide an exact sum by the count of
non-NULL values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardrisk.functions import money, money_sum, ratio


def is_fraud() -> Column:
    return F.col("is_fraud") == 1


def is_legit() -> Column:
    return F.col("is_fraud") == 0


def is_large() -> Column:
    return F.col("is_large_transaction") == 1


def n_rows() -> Column:
    return F.count(F.lit(1))


def n_where(cond: Column) -> Column:
    return F.count_if(cond)


def amount_sum(where: Column | None = None) -> Column:
    """Exact sum of non-NULL amounts as a double, 0 when there are none."""
    return money_sum("amount", where)


def exact_amount_sum(where: Column | None = None) -> Column:
    """Exact decimal sum of amounts, NULL when there are none (for ranking and re-adding)."""
    m = money("amount")
    return F.sum(m if where is None else F.when(where, m))


def amount_count(where: Column | None = None) -> Column:
    """How many amounts are numbers, so that they count in a mean."""
    m = money("amount")
    return F.count(m if where is None else F.when(where, m))


def amount_mean(where: Column | None = None) -> Column:
    """Mean of the amounts that are numbers, NULL when there are none."""
    m = money("amount")
    if where is not None:
        m = F.when(where, m)
    return ratio(F.sum(m), F.count(m))


def mean(col: str, where: Column | None = None) -> Column:
    c = F.col(col)
    return F.avg(c if where is None else F.when(where, c))


def distinct(col: str, where: Column | None = None) -> Column:
    """Exact number of distinct non-NULL values."""
    c = F.col(col)
    return F.count_distinct(c if where is None else F.when(where, c))
