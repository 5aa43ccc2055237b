"""Measures of groups in a form that adds up.

Percentiles and distinct counts of two sets of rows cannot be worked out from
those of each set, but how often each value occurs can. A group's tallies are
its totals, one row per value with its number of rows, and its first row. Texts
are kept as digests. The tallies of more rows are simply put beside them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import ratio
from cardrisk.operators import measures as M
from cardrisk.operators.marts import row_order
from cardrisk.session import tasks_for

#: Columns whose distinct values are counted, with the names of the counts over all rows and over frauds.
DISTINCT = {"customer_id": ("uc", "fc"), "merchant_name": ("um", "fm"), "category": ("ucat", "fcat")}
_SUMS = ["big", "l", "dec", "dec_n", "dec_f", "dec_f_n", "dec_l", "dist_sum", "dist_n", "hour_sum", "hour_n"]
_MOST, _LEAST = ["max_amt", "max_dist", "last_d"], ["min_amt", "first_d"]


def tally(stg: DataFrame, keys: list[str], distinct: list[str], first_row: bool = False) -> DataFrame:
    """The tallies of staged rows by ``keys``, with the values of the ``distinct`` columns and of the amount,
    and each group's first row if asked for. They come in the order of ``keys``, each kind of rows in tasks of its own."""
    fraud, distance, hour = M.is_fraud(), F.col("distance_km"), F.col("transaction_hour")
    totals = stg.groupBy(*keys).agg(
        M.n_rows().alias("n"),
        M.n_where(fraud).alias("f"),
        M.n_where(M.is_legit()).alias("l"),
        M.n_where(M.is_large()).alias("big"),
        M.exact_amount_sum().alias("dec"),
        M.exact_amount_sum(fraud).alias("dec_f"),
        M.exact_amount_sum(M.is_legit()).alias("dec_l"),
        M.amount_count().alias("dec_n"),
        M.amount_count(fraud).alias("dec_f_n"),
        F.max("amount").alias("max_amt"),
        F.min("amount").alias("min_amt"),
        F.sum(distance).alias("dist_sum"),
        F.count(distance).alias("dist_n"),
        F.max(distance).alias("max_dist"),
        F.min("transaction_date").alias("first_d"),
        F.max("transaction_date").alias("last_d"),
        F.sum(F.when(fraud, hour)).alias("hour_sum"),
        F.count(F.when(fraud, hour)).alias("hour_n"),
    ).withColumn("what", F.lit("totals"))
    values = F.array(
        F.struct(F.lit("amount").alias("what"), F.col("amount").alias("number"), F.lit(None).cast("binary").alias("text")),
        *[F.struct(F.lit(c).alias("what"), F.lit(None).cast("double").alias("number"), F.unhex(F.md5(c)).alias("text")) for c in distinct])
    counted = stg.select(*[F.col(k).alias(f"_{k}") for k in keys], "is_fraud", F.inline(values))
    counted = counted.filter(F.col("number").isNotNull() | F.col("text").isNotNull())
    # Few rows of a group are equal, so they move to their place in the table first and are counted there.
    # The values are part of the order, so that a large group takes many tasks.
    counted = counted.repartitionByRange(tasks_for(stg), *[F.col(f"_{k}") for k in keys], "what", "number", "text")
    counted = counted.groupBy(*[F.col(f"_{k}").alias(k) for k in keys], "what", "number", "text").agg(
        M.n_rows().alias("n"), M.n_where(fraud).alias("f"))
    tallies = totals.repartitionByRange(*keys).unionByName(counted, allowMissingColumns=True)
    if first_row:
        first = stg.groupBy(*keys).agg(F.min(row_order()).alias("first_row")).withColumn("what", F.lit("first row"))
        tallies = tallies.unionByName(first.repartitionByRange(*keys), allowMissingColumns=True)
    return tallies.sortWithinPartitions(*keys)


def merge_tallies(tallies: DataFrame, keys: list[str]) -> DataFrame:
    """One row per group and value, however many sets of rows were tallied."""
    rows = [c for c in ("first_row",) if c in tallies.columns]
    return tallies.groupBy(*keys, "what", "number", "text", *rows).agg(
        *[F.sum(c).cast(tallies.schema[c].dataType).alias(c) for c in ["n", "f", *_SUMS]],
        *[F.max(c).alias(c) for c in _MOST], *[F.min(c).alias(c) for c in _LEAST])


def merge_values(tallies: DataFrame, keys: list[str], distinct: list[str], tasks: int) -> DataFrame:
    """Tallies that ``groups_from`` can take: one row per group and value of a ``distinct`` column. The others add up as they are.
    The values are dealt to ``tasks`` tasks, which bounds what one holds."""
    counted = F.col("what").isin(distinct)
    values = tallies.filter(counted).repartition(tasks, *keys, "what", "text").groupBy(*keys, "what", "text").agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
    return tallies.filter(~counted).unionByName(values, allowMissingColumns=True)


def groups_from(tallies: DataFrame, keys: list[str], distinct: list[str], **percentiles: list[float]) -> DataFrame:
    """The measures of each group, as the marts name them, from tallies with merged values.
    ``percentiles`` names lists of amount percentiles."""
    totals, amount = F.col("what") == "totals", F.col("what") == "amount"

    def total(c: str) -> Column:
        return F.sum(F.when(totals, F.col(c)))

    def money(c: str) -> Column:
        return F.coalesce(total(c).cast("double"), F.lit(0.0))

    aggs = [total(c).alias(c) for c in ("n", "f", "l", "big")]
    aggs += [money("dec").alias("sum_all"), money("dec_f").alias("sum_f"), money("dec_l").alias("sum_l"),
             ratio(total("dec"), total("dec_n")).alias("avg_all"), ratio(total("dec_f"), total("dec_f_n")).alias("avg_f"),
             ratio(total("dist_sum"), total("dist_n")).alias("dist"), ratio(total("hour_sum"), total("hour_n")).alias("fraud_hour")]
    aggs += [F.max(c).alias(c) for c in _MOST if c not in keys] + [F.min(c).alias(c) for c in _LEAST if c not in keys]
    for c in distinct:
        every, frauds = DISTINCT[c]
        aggs += [F.count_if(F.col("what") == c).alias(every), F.count_if((F.col("what") == c) & (F.col("f") > 0)).alias(frauds)]
    # Spark sorts all rows that go into a percentile or a least row, so these are worked out apart, over their own rows.
    parts = [tallies.filter(~F.col("what").isin("amount", "first row")).groupBy(*keys).agg(*aggs),
             tallies.filter(amount).groupBy(*keys).agg(*[F.percentile("number", ps, F.col("n")).alias(name) for name, ps in percentiles.items()])]
    if "first_row" in tallies.columns:
        first = tallies.filter(F.col("what") == "first row").groupBy(*keys).agg(F.min("first_row").alias("_first"))
        parts.append(first.select(*keys, "_first.gender", "_first.state"))
    groups = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return groups.groupBy(*keys).agg(*[F.any_value(c, F.lit(True)).alias(c) for c in groups.columns if c not in keys])
