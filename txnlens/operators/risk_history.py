"""Merchant fraud figures as hourly publications would have shown them.

Rows are summed per merchant and hour of arrival first, so the running totals work on at most one row per merchant and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.operators.aggregates import AMOUNT_SUM_TYPE, merchant_partials, rates_from_partials

MICROS_PER_HOUR = 3_600_000_000


def merchant_risk_history(cleaned: DataFrame) -> DataFrame:
    """One row per merchant and full hour (UTC) whose publication shows new transactions of the merchant.

    A publication covers everything with an earlier ``ingested_at``. ``replaced_at`` is when the merchant's next row was published,
    NULL in its last. NULL is one merchant.
    """
    next_hour = F.timestamp_seconds((F.floor(F.unix_micros("ingested_at") / F.lit(MICROS_PER_HOUR)) + 1) * 3600)
    arrivals = merchant_partials(cleaned.withColumn("run", F.struct("merchant", next_hour.alias("published_at"))), "run")
    by_time = Window.partitionBy("run.merchant").orderBy("run.published_at")
    so_far = by_time.rowsBetween(Window.unboundedPreceding, 0)
    totals = arrivals.select(
        F.struct("run.merchant", "run.published_at", F.lead("run.published_at").over(by_time).alias("replaced_at")).alias("run"),
        *[F.sum(c).over(so_far).cast("bigint").alias(c) for c in ["rows", "label_sum", "label_rows", "amount_rows"]],
        F.sum("amount_sum").over(so_far).cast(AMOUNT_SUM_TYPE).alias("amount_sum"),
    )
    return rates_from_partials(totals, "run").select(
        "merchant.*", "total_transactions", "fraud_count", "fraud_rate_pct", "avg_amount"
    )
