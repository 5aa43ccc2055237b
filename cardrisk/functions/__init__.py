"""Column -> Column building blocks shared by staging, marts and reports."""

from cardrisk.functions.calendar import (
    day_name,
    epoch_seconds,
    parse_transaction_time,
    weekday_monday_one,
)
from cardrisk.functions.geo import haversine_km
from cardrisk.functions.keys import NULL_MARKER, amount_text, surrogate_key
from cardrisk.functions.labels import amount_bucket, risk_level
from cardrisk.functions.numeric import (
    money,
    money_sum,
    pct,
    ratio,
    round_half_even,
)

__all__ = [
    "NULL_MARKER",
    "amount_bucket",
    "amount_text",
    "day_name",
    "epoch_seconds",
    "haversine_km",
    "money",
    "money_sum",
    "parse_transaction_time",
    "pct",
    "ratio",
    "risk_level",
    "round_half_even",
    "surrogate_key",
    "weekday_monday_one",
]
