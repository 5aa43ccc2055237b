"""Fraud rings: connected components of the customer-merchant graph of fraud rows.

Min-label propagation with DataFrames: every customer starts with its own
id as label; each round a merchant takes the least label of its customers
and each customer the least label of its merchants. A label is always a
customer of the same component, so each round also lets a customer adopt
its label's own label when smaller (pointer jumping), which shortens long
chains in logarithmically many rounds. Rounds stop when no label changes;
the final label is the least customer id of the component.
Each round's labels are checkpointed to the shared folder, which cuts the
lineage and lets a lost executor recompute from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.session import ensure_checkpoint_dir


def fraud_ring_components(stg: DataFrame) -> DataFrame:
    """(customer_id, component_id, component_customers, component_merchants)."""
    spark = stg.sparkSession
    ensure_checkpoint_dir(spark)
    edges = (
        stg.filter((F.col("is_fraud") == 1) & F.col("customer_id").isNotNull() & F.col("merchant_name").isNotNull())
        .select(F.col("customer_id").alias("c"), F.col("merchant_name").alias("m"))
        .distinct()
        .checkpoint(eager=True)
    )
    labels = edges.select("c").distinct().withColumn("label", F.col("c")).checkpoint(eager=True)
    while True:
        merchant_label = edges.join(labels, "c").groupBy("m").agg(F.min("label").alias("mlabel"))
        hop = edges.join(merchant_label, "m").groupBy("c").agg(F.min("mlabel").alias("label"))
        target = hop.select(F.col("c").alias("_t"), F.col("label").alias("_tl"))
        new = hop.join(target, hop["label"] == target["_t"], "left").select(
            "c", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label")
        )
        new = new.checkpoint(eager=True)
        changed = new.join(labels.withColumnRenamed("label", "old"), "c").filter(F.col("label") != F.col("old"))
        labels = new
        if changed.isEmpty():
            break
    sizes = edges.join(labels, "c").groupBy("label").agg(
        F.count_distinct("c").alias("component_customers"),
        F.count_distinct("m").alias("component_merchants"),
    )
    return labels.join(sizes, "label").select(
        F.col("c").alias("customer_id"), F.col("label").alias("component_id"),
        "component_customers", "component_merchants",
    )
