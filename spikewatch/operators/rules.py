"""The amount-spike rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_FACTOR = 3.0


def spike(amount: Column, baseline: Column, factor: float = DEFAULT_FACTOR) -> Column:
    """``amount > factor * baseline`` with IEEE semantics: any NaN side gives false.

    Spark orders NaN above every number, so the NaN guards are needed to keep
    the IEEE answer.
    """
    bound = F.lit(float(factor)) * baseline
    return (~F.isnan(amount) & ~F.isnan(bound) & (amount > bound)).alias("rule")


def apply_rule(scored: DataFrame, factor: float = DEFAULT_FACTOR,
               baseline: str = "client_avg") -> DataFrame:
    """Annotate every row with ``rule``; no row is dropped."""
    return scored.withColumn("rule", spike(F.col("amount"), F.col(baseline), factor))
