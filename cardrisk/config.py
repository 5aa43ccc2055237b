"""Tunable business parameters shared by the marts and reports."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class RiskParams:
    """Thresholds of the risk rules.

    high_risk / medium_risk: fraud fractions (not percentages) at which an
    entity becomes HIGH or MEDIUM risk. large_amount: the amount from which a
    transaction counts as large. period_lift: how many times the global fraud
    fraction a weekday-hour slot must exceed to be high risk. merchant_lift and
    merchant_min_fraud: the lift and the fraud count a merchant must exceed and
    reach to be suspicious.
    """

    high_risk: float = 0.1
    medium_risk: float = 0.05
    large_amount: float = 500.0
    period_lift: float = 1.5
    merchant_lift: float = 2.0
    merchant_min_fraud: int = 5


DEFAULT_PARAMS = RiskParams()
