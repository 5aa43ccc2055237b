"""Full refresh: staging once, then the six marts from the written staging table.

Staging is written and read back so the six marts share one materialized
input instead of each re-deriving it from raw text. The marts are
independent Spark jobs and are submitted concurrently from driver threads so
that small marts do not leave the cluster idle. Each table is published as a
new committed snapshot, so a stopped run leaves no partial or doubled table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from cardrisk.config import DEFAULT_PARAMS, RiskParams
from cardrisk.operators import marts
from cardrisk.operators.staging import stage_transactions
from cardrisk.sources.tables import latest_snapshot, publish_snapshot
from cardrisk.session import new_run_id

MART_BUILDERS: dict[str, Callable[[DataFrame, RiskParams], DataFrame]] = {
    "daily_state_metrics": lambda s, p: marts.daily_state_metrics(s),
    "fraud_by_category": lambda s, p: marts.fraud_by_category(s),
    "fraud_by_state": lambda s, p: marts.fraud_by_state(s),
    "customer_risk_profile": marts.customer_risk_profile,
    "hourly_fraud_pattern": marts.hourly_fraud_pattern,
    "merchant_analytics": marts.merchant_analytics,
}

TABLE_ORDER = ["staging_transactions", *MART_BUILDERS]


def build_marts(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> dict[str, DataFrame]:
    """The six marts as DataFrames over a staging DataFrame."""
    return {name: build(stg, params) for name, build in MART_BUILDERS.items()}


def full_refresh(spark: SparkSession, raw: DataFrame | None, root: str, params: RiskParams = DEFAULT_PARAMS,
                 run_id: str | None = None, layers: tuple[str, ...] = ("staging", "marts")) -> dict[str, str]:
    """Rebuild staging and/or the six marts under ``root``; return table -> snapshot folder.

    With ``layers=("marts",)`` the marts are rebuilt from the newest
    committed staging snapshot and ``raw`` is not read.
    """
    run_id = run_id or new_run_id()
    written = {}
    if "staging" in layers:
        stg_path = publish_snapshot(
            stage_transactions(raw, params.large_amount), root, "staging_transactions", run_id,
            sort_within=["transaction_date", "state"],
        )
    else:
        stg_path = latest_snapshot(spark, root, "staging_transactions")
        if stg_path is None:
            raise FileNotFoundError(f"no committed staging snapshot under {root}")
    written["staging_transactions"] = stg_path
    if "marts" not in layers:
        return written
    stg = spark.read.parquet(stg_path)

    def publish(name: str) -> tuple[str, str]:
        return name, publish_snapshot(MART_BUILDERS[name](stg, params), root, name, run_id)

    with ThreadPoolExecutor(max_workers=len(MART_BUILDERS)) as pool:
        for name, path in pool.map(publish, list(MART_BUILDERS)):
            written[name] = path
    return written


def row_counts(spark: SparkSession, written: dict[str, str]) -> DataFrame:
    """(table_name, row_count) of written tables; Parquet answers counts from
    file footers, so this reads no data pages."""
    rows = [(name, spark.read.parquet(written[name]).count()) for name in TABLE_ORDER if name in written]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def register_views(spark: SparkSession, written: dict[str, str]) -> None:
    """Expose written tables as temporary views named after the tables, for SQL users."""
    for name, path in written.items():
        spark.read.parquet(path).createOrReplaceTempView(name)
