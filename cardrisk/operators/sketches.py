"""Approximate aggregates for very large groups: mergeable sketches that keep
memory per group bounded however many rows the group has (the busiest
merchant holds about a tenth of all rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.operators import measures as M

# Rank error of percentile_approx is at most 1/ACCURACY of the group size.
PERCENTILE_ACCURACY = 10_000
# HyperLogLog sketch size 2**14: about 0.8% standard error, and exact
# (coupon mode) for small groups.
HLL_LG_K = 14


def approx_daily_state_percentiles(stg: DataFrame) -> DataFrame:
    """Approximate p50/p95/p99 amounts per date and state; each returned value
    is one of the group's amounts."""
    g = stg.groupBy("transaction_date", "state").agg(
        M.n_rows().alias("total_transactions"),
        F.percentile_approx("amount", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY).alias("q"),
    )
    return g.select(
        "transaction_date", "state", "total_transactions",
        F.col("q")[0].alias("approx_median_amount"),
        F.col("q")[1].alias("approx_p95_amount"),
        F.col("q")[2].alias("approx_p99_amount"),
    )


def approx_distinct_customers_by_state_day(stg: DataFrame) -> DataFrame:
    """Approximate distinct customers and merchants per date and state, from
    HyperLogLog sketches that can also be stored and merged later."""
    g = stg.groupBy("transaction_date", "state").agg(
        M.n_rows().alias("total_transactions"),
        F.hll_sketch_agg("customer_id", HLL_LG_K).alias("_c"),
        F.hll_sketch_agg("merchant_name", HLL_LG_K).alias("_m"),
    )
    return g.select(
        "transaction_date", "state", "total_transactions",
        F.hll_sketch_estimate("_c").alias("approx_unique_customers"),
        F.hll_sketch_estimate("_m").alias("approx_unique_merchants"),
    )


def approx_merchant_median_check(stg: DataFrame) -> DataFrame:
    """Approximate median check per merchant with a bounded quantile sketch."""
    return stg.groupBy("merchant_name").agg(
        M.n_rows().alias("total_transactions"),
        F.percentile_approx("amount", 0.5, PERCENTILE_ACCURACY).alias("approx_median_check"),
    )


def heavy_hitter_merchants(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Merchants with at least ``share`` of all non-NULL-merchant rows.

    Counting per merchant is a hash aggregation whose map side collapses each
    partition to one row per merchant, so the counts are exact and cheap; the
    total is re-added from those counts.
    """
    counts = raw.filter(F.col("merch").isNotNull()).groupBy("merch").agg(F.count(F.lit(1)).alias("approx_count"))
    total = counts.agg(F.sum("approx_count").alias("_n"))
    return (
        counts.crossJoin(F.broadcast(total))
        .filter(F.col("approx_count") >= F.col("_n") * F.lit(share))
        .select("merch", "approx_count")
    )
