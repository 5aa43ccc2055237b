"""Rounding, safe ratios and exact money arithmetic.

Every helper here is independent of the session's ANSI setting: ratios use
``try_divide`` so a zero denominator gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Amounts are summed as fixed-point decimals so that totals do not depend on
# the order in which partitions are added up. Six places keep every amount the
# data carries (cents, and a few with thousandths) exact; 22 digits before the
# point hold any amount of money.
MONEY_TYPE = T.DecimalType(28, 6)


def round_half_even(col: Column | str, places: int) -> Column:
    """Round a double half to even at ``places`` decimals.

    The value is scaled by 10**places and rounded with ``rint``, so 0.125 gives
    0.12 and 0.545 gives 0.55 (the scaled double is 54.50000000000001).
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10**places)
    return F.rint(c.cast("double") * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def pct(part: Column, total: Column) -> Column:
    """part / total * 100, computed in that order, NULL on a zero total."""
    return ratio(part, total) * F.lit(100.0)


def money(col: Column | str) -> Column:
    """An amount as an exact decimal."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(MONEY_TYPE)


def money_sum(col: Column | str, where: Column | None = None, zero: bool = True) -> Column:
    """Exact sum of amounts (optionally of the rows matching ``where``) as a double.

    With ``zero`` the sum of no rows is 0 rather than NULL.
    """
    m = money(col)
    if where is not None:
        m = F.when(where, m)
    total = F.sum(m).cast("double")
    return F.coalesce(total, F.lit(0.0)) if zero else total
