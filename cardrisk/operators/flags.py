"""Risk flags shared by the merchant mart, its reports and the streaming jobs.

They only need per-group counts and the whole table's fraud fraction, so
reports that filter on a flag do not have to build the full marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardrisk.config import DEFAULT_PARAMS, RiskParams
from cardrisk.functions import ratio, risk_level
from cardrisk.operators import measures as M

MERCHANT_KEYS = ["merchant_name", "merchant_clean_name"]
SLOT_KEYS = ["day_of_week", "transaction_hour"]


def with_global_fraction(groups: DataFrame, n: str = "n", f: str = "f") -> DataFrame:
    """Add ``_G``, the whole table's fraud fraction, re-added from the groups'
    counts and joined as a one-row broadcast."""
    base = groups.agg(ratio(F.sum(f), F.sum(n)).alias("_G"))
    return groups.crossJoin(F.broadcast(base))


def suspicious_flag(n, f, g, params: RiskParams = DEFAULT_PARAMS):
    """1 if the fraud fraction f/n exceeds lift x G and f reaches the minimum, else 0."""
    rate = ratio(f, n)
    return F.when((rate > g * F.lit(params.merchant_lift)) & (f >= params.merchant_min_fraud), 1).otherwise(0)


def merchant_totals(stg: DataFrame) -> DataFrame:
    """Per merchant: n and f, its transactions and frauds. Totals of different rows add up."""
    return stg.groupBy(*MERCHANT_KEYS).agg(M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f"))


def flags_from_totals(totals: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per merchant: n, f, is_suspicious and risk_level."""
    rate = ratio(F.col("f"), F.col("n"))
    return with_global_fraction(totals).select(
        *MERCHANT_KEYS,
        "n",
        "f",
        suspicious_flag(F.col("n"), F.col("f"), F.col("_G"), params).alias("is_suspicious"),
        risk_level(rate, params.high_risk, params.medium_risk).alias("risk_level"),
    )


def merchant_flags(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """Per merchant: n, f, is_suspicious and risk_level."""
    return flags_from_totals(merchant_totals(stg), params)


def high_risk_slots(stg: DataFrame, params: RiskParams = DEFAULT_PARAMS) -> DataFrame:
    """The (day_of_week, transaction_hour) slots whose fraud fraction exceeds
    period_lift x the whole table's; the NULL slot can qualify."""
    g = stg.groupBy(*SLOT_KEYS).agg(M.n_rows().alias("n"), M.n_where(M.is_fraud()).alias("f"))
    g = with_global_fraction(g)
    rate = ratio(F.col("f"), F.col("n"))
    return g.filter(rate > F.col("_G") * F.lit(params.period_lift)).select(*SLOT_KEYS)


def null_safe_semi_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``left`` whose keys occur in ``right``, NULL matching NULL."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys]).distinct()
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left_semi")
