"""Which merchants change their risk when new export files are loaded.

Transactions and frauds per merchant are stored as totals that add up. A load appends the totals of its own rows,
so neither version of the flags needs the raw table again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.config import DEFAULT_PARAMS, RiskParams
from cardrisk.operators.flags import MERCHANT_KEYS, flags_from_totals, merchant_totals
from cardrisk.operators.staging import stage_transactions
from cardrisk.plans.loads import load_exports
from cardrisk.sources.tables import append_batch, committed_batches

TOTALS = "merchant_totals"
_BASE = "base"


def risk_changes_after_load(base_raw: DataFrame, lines: DataFrame, root: str, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Load export ``lines`` and return the merchants that are new, or whose risk tier or suspicious flag changed.

    The totals of ``base_raw`` are stored with the first load under ``root``; later loads compare with everything loaded
    before them. A merchant without new rows can change too, as the flag depends on the fraud rate of all merchants.
    A rerun of a load, also after a stop, compares the same two versions."""
    spark = base_raw.sparkSession
    if _BASE not in committed_batches(spark, root, TOTALS):
        append_batch(merchant_totals(stage_transactions(base_raw)), root, TOTALS, _BASE)
    report = load_exports(lines, root)
    new = merchant_totals(stage_transactions(spark.read.parquet(report.rows_path)))
    own, _ = append_batch(new, root, TOTALS, report.batch_id)
    started = own.rsplit("/", 1)[1]
    earlier = [f for f in committed_batches(spark, root, TOTALS).values() if f.rsplit("/", 1)[1] < started]

    def version(folders: list[str]) -> DataFrame:
        totals = spark.read.parquet(*folders).groupBy(*MERCHANT_KEYS).agg(F.sum("n").alias("n"), F.sum("f").alias("f"))
        return flags_from_totals(totals, params)

    before = version(earlier).select(*[F.col(k).alias(f"_{k}") for k in MERCHANT_KEYS], F.col("risk_level").alias("risk_level_before"),
                                     F.col("is_suspicious").alias("is_suspicious_before"))
    after = version([*earlier, own])
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in MERCHANT_KEYS]
    changed = ~(F.col("risk_level").eqNullSafe(F.col("risk_level_before")) & F.col("is_suspicious").eqNullSafe(F.col("is_suspicious_before")))
    return after.join(before, same, "left").filter(changed).select(
        *MERCHANT_KEYS, "risk_level_before", F.col("risk_level").alias("risk_level_after"), "is_suspicious_before",
        F.col("is_suspicious").alias("is_suspicious_after"), F.col("n").alias("total_transactions"), F.col("f").alias("fraud_transactions"))
