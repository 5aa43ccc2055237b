"""Totals over each key's past, without holding a key's history in one task.

Rows are summed up per key and second first. A window then sees at most the seconds of one or two
days, or one row per day, however much a customer or merchant sells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

DAY = 86_400


def last_day_totals(seconds: DataFrame, keys: list[str], second: str, sums: list[str]) -> DataFrame:
    """Replace ``sums`` by their totals over the 24 hours up to each row, both ends included.

    ``seconds`` has one row per ``keys`` and ``second``. Each row counts in its own day and in the next,
    so that the 24 hours before any second lie within its day.
    """
    copies = seconds.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("_shift")).withColumn("_day", F.floor(F.col(second) / DAY) + F.col("_shift"))
    # The total so far less the total up to 24 hours ago: both only grow, so the work is linear.
    order = Window.partitionBy(*keys, "_day").orderBy(second)
    so_far, before = order.rangeBetween(Window.unboundedPreceding, 0), order.rangeBetween(Window.unboundedPreceding, -DAY - 1)

    def last_day(c: str) -> Column:
        return (F.coalesce(F.sum(c).over(so_far), F.lit(0)) - F.coalesce(F.sum(c).over(before), F.lit(0))).alias(c)

    return copies.select(*keys, second, "_shift", *[last_day(c) for c in sums]).filter("_shift = 0").drop("_shift")


def earlier_totals(rows: DataFrame, keys: list[str], second: str, sums: dict[str, Column]) -> DataFrame:
    """Per ``keys`` and ``second``: totals of ``sums`` over all rows of the key at earlier seconds (0 if none), and
    ``latest``, the last earlier second (null if none). Rows with a null key are left out."""
    seconds = rows.dropna(subset=keys).groupBy(*keys, second).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(name) for name, c in sums.items()])
    seconds = seconds.withColumn("_day", F.floor(F.col(second) / DAY))
    past_days = Window.partitionBy(*keys).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy(*keys, "_day").orderBy(second).rowsBetween(Window.unboundedPreceding, -1)
    days = seconds.groupBy(*keys, "_day").agg(F.max(second).alias("_last"), *[F.sum(name).alias(name) for name in sums])
    days = days.select(*keys, "_day", F.max("_last").over(past_days).alias("_last"), *[F.coalesce(F.sum(n).over(past_days), F.lit(0)).alias(f"_{n}") for n in sums])
    return seconds.select(
        *keys, second, "_day", F.max(second).over(same_day).alias("_latest"), *[F.coalesce(F.sum(n).over(same_day), F.lit(0)).alias(n) for n in sums],
    ).join(days, [*keys, "_day"]).select(
        *keys, second, F.coalesce("_latest", "_last").alias("latest"), *[(F.col(n) + F.col(f"_{n}")).alias(n) for n in sums])
