"""Publish the large marts as reports in their presentation order."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.functions import ratio
from cardrisk.operators.ranking import global_row_number
from cardrisk.sources.tables import publish_snapshot

#: Key columns, and what comes first: the latest days, and the riskiest customers and merchants, the busiest first.
ORDERS = {
    "daily_state_metrics": (["transaction_date", "state"], lambda: F.col("transaction_date")),
    "customer_risk_profile": (["customer_id", "customer_full_name"], lambda: ratio(F.col("fraud_transactions"), F.col("total_transactions"))),
    "merchant_analytics": (["merchant_name", "merchant_clean_name"], lambda: F.col("fraud_rate")),
}


def publish_reports(marts: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each mart of ``ORDERS`` with its ``position``, in files that are in order too, and return the keys by report and position.

    Positions are given out over all tasks; no report passes through a single one."""
    index = []
    for name, (keys, first) in ORDERS.items():
        order = [first().desc_nulls_last(), F.col("total_transactions").desc_nulls_last(), *[F.col(k).cast("string").asc_nulls_last() for k in keys]]
        ranked = global_row_number(marts[name], order, "position")
        path = publish_snapshot(ranked.repartitionByRange("position"), root, f"{name}_report", sort_within=["position"])
        index.append(marts[name].sparkSession.read.parquet(path).select(
            F.lit(name).alias("report"), "position", *[F.col(k).cast("string").alias(f"key_{i}") for i, k in enumerate(keys, 1)]))
    return reduce(DataFrame.union, index)
