"""Banding rules: amount bands and risk tiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def amount_bucket(col: Column | str) -> Column:
    """micro below 10 (negatives too), small below 50, medium below 100,
    large below 500, xlarge below 1000, else xxlarge; NULL for NULL."""
    a = F.col(col) if isinstance(col, str) else col
    return (
        F.when(a.isNull(), F.lit(None).cast("string"))
        .when(a < 10, "micro")
        .when(a < 50, "small")
        .when(a < 100, "medium")
        .when(a < 500, "large")
        .when(a < 1000, "xlarge")
        .otherwise("xxlarge")
    )


def risk_level(fraction: Column, high: float, medium: float) -> Column:
    """HIGH from ``high``, MEDIUM from ``medium``, else LOW, on an unrounded fraction."""
    return (
        F.when(fraction.isNull(), F.lit(None).cast("string"))
        .when(fraction >= high, "HIGH")
        .when(fraction >= medium, "MEDIUM")
        .otherwise("LOW")
    )
