"""Enrichment: append the risk level and amount bucket to every row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from txnlens.functions import classify


def with_risk_level(df: DataFrame, amount: str = "amount", **thresholds) -> DataFrame:
    return df.withColumn("risk_level", classify.risk_level(amount, **thresholds))


def with_amount_bucket(df: DataFrame, amount: str = "amount", **thresholds) -> DataFrame:
    return df.withColumn("amount_bucket", classify.amount_bucket(amount, **thresholds))


def enrich_transactions(
    df: DataFrame,
    amount: str = "amount",
    high_above: float = classify.HIGH_RISK_ABOVE,
    medium_above: float = classify.MEDIUM_RISK_ABOVE,
    micro_below: float = classify.MICRO_BELOW,
    small_below: float = classify.SMALL_BELOW,
    medium_below: float = classify.MEDIUM_BELOW,
) -> DataFrame:
    """Every input column unchanged, then ``risk_level`` and ``amount_bucket``.

    One projection, row by row, so it works on streams as well.
    """
    return df.withColumns(
        {
            "risk_level": classify.risk_level(amount, high_above, medium_above),
            "amount_bucket": classify.amount_bucket(amount, micro_below, small_below, medium_below),
        }
    )
