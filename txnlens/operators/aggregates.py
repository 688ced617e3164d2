"""Grouped and global summaries of transactions.

All of them are hash aggregates with a map-side partial step, so a hot
merchant or a repeated key is combined before it is shuffled. Rankings use the
rounded fraud rate, whose distinct values are bounded (at most 10,001 values
between 0.00 and 100.00), so the rank table has a proven size and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.workspace import shared_dir

MERCHANT_RISK_COLUMNS = ["merchant", "total_transactions", "fraud_count", "fraud_rate_pct", "avg_amount"]

# Spark averages a DECIMAL(12,2) to DECIMAL(16,6) (half up), which is then rounded to 2 places.
MEAN_AMOUNT_TYPE = T.DecimalType(16, 6)
ROUNDED_MEAN_TYPE = T.DecimalType(13, 2)
AMOUNT_SUM_TYPE = T.DecimalType(22, 2)


def merchant_partials(df: DataFrame, merchant: str = "merchant") -> DataFrame:
    """Additive per-merchant sums from which the fraud rates follow exactly.

    Partials of disjoint row sets add up, which lets a stream keep the rates
    current by merging the partials of each committed batch.
    """
    return df.groupBy(merchant).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum("is_fraud").cast("bigint").alias("label_sum"),
        F.count("is_fraud").alias("label_rows"),
        F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("amount_sum"),
        F.count("amount").alias("amount_rows"),
    )


def merge_merchant_partials(a: DataFrame, b: DataFrame, merchant: str = "merchant") -> DataFrame:
    """Sum two partial tables merchant by merchant; NULL merchant is one group."""
    both = a.unionByName(b)
    return both.groupBy(merchant).agg(
        F.sum("rows").alias("rows"),
        F.sum("label_sum").cast("bigint").alias("label_sum"),
        F.sum("label_rows").alias("label_rows"),
        F.sum("amount_sum").cast(AMOUNT_SUM_TYPE).alias("amount_sum"),
        F.sum("amount_rows").alias("amount_rows"),
    )


def rates_from_partials(partials: DataFrame, merchant: str = "merchant") -> DataFrame:
    """merchant_risk columns from partial sums, with the same arithmetic as ``avg``."""
    label_mean = F.col("label_sum").cast("double") / F.col("label_rows").cast("double")
    # Same division as Spark's avg: DECIMAL(22,2) sum over a DECIMAL(20,0) count.
    amount_mean = (
        F.col("amount_sum").cast(AMOUNT_SUM_TYPE) / F.col("amount_rows").cast(T.DecimalType(20, 0))
    ).cast(MEAN_AMOUNT_TYPE)
    return partials.select(
        F.col(merchant).alias("merchant"),
        F.col("rows").alias("total_transactions"),
        F.when(F.col("label_rows") > 0, F.col("label_sum")).alias("fraud_count"),
        F.when(F.col("label_rows") > 0, F.round(label_mean * 100, 2)).alias("fraud_rate_pct"),
        F.when(F.col("amount_rows") > 0, F.round(amount_mean, 2)).cast(ROUNDED_MEAN_TYPE).alias("avg_amount"),
    )


def merchant_fraud_rates(df: DataFrame, merchant: str = "merchant") -> DataFrame:
    """Per merchant: row count, label sum, rounded fraud percent and rounded mean amount.

    Rows with a NULL label count in ``total_transactions`` but not in the rate;
    NULL merchant is a group; there is no minimum group size. Merchants are
    compared exactly, case and spaces included.
    """
    return df.groupBy(merchant).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("is_fraud").cast("bigint").alias("fraud_count"),
        F.round(F.avg("is_fraud") * 100, 2).alias("fraud_rate_pct"),
        F.round(F.avg("amount"), 2).cast(ROUNDED_MEAN_TYPE).alias("avg_amount"),
    ).withColumnRenamed(merchant, "merchant")


def rank_by_fraud_rate(merchant_risk: DataFrame) -> DataFrame:
    """Add ``rank``: 1 plus the number of merchants with a strictly higher rounded rate.

    Ties share a rank; NULL rates rank after every non-NULL rate. The rank is
    computed on the table of distinct rates, which the rounding keeps small, and
    joined back to the merchants, so no task ever holds every merchant.
    The merchant table is read twice, so it is checkpointed first (one row per
    merchant): both reads then see the same rows.
    """
    shared_dir(merchant_risk.sparkSession)
    merchant_risk = merchant_risk.checkpoint(eager=True)
    rates = merchant_risk.groupBy("fraud_rate_pct").agg(F.count(F.lit(1)).alias("_merchants"))
    higher = Window.orderBy(F.col("fraud_rate_pct").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = rates.select(
        F.col("fraud_rate_pct").alias("_rate"),
        (F.lit(1) + F.coalesce(F.sum("_merchants").over(higher), F.lit(0))).cast("int").alias("rank"),
    )
    joined = merchant_risk.join(ranks, merchant_risk["fraud_rate_pct"].eqNullSafe(ranks["_rate"]))
    return joined.select(*MERCHANT_RISK_COLUMNS, "rank")


def order_by_fraud_rate(merchant_risk: DataFrame) -> DataFrame:
    """Published order: rounded fraud rate descending, NULLs last, merchant as tie-break."""
    return merchant_risk.orderBy(F.col("fraud_rate_pct").desc_nulls_last(), F.col("merchant").asc_nulls_last())


def top_risky_merchants(merchant_risk: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` merchants with the highest rounded fraud rate (a top-k, not a full sort)."""
    return order_by_fraud_rate(merchant_risk).limit(k)


def dataset_summary(df: DataFrame) -> DataFrame:
    """One row: rows, label sum, fraud percent (1 place), exact amount total and mean (2 places)."""
    return df.agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_fraud").cast("bigint").alias("fraud_transactions"),
        F.round(F.avg("is_fraud") * 100, 1).alias("fraud_pct"),
        F.sum("amount").cast(AMOUNT_SUM_TYPE).alias("total_amount"),
        # From the exact sum: avg() itself rounds to six places, and rounding that again can go up wrongly.
        F.round(F.try_divide(F.sum("amount").cast(AMOUNT_SUM_TYPE), F.count("amount").cast("decimal(15,0)")), 2).cast(ROUNDED_MEAN_TYPE).alias("avg_amount"),
    )


def risk_bucket_matrix(enriched: DataFrame) -> DataFrame:
    """Rows and frauds per (risk_level, amount_bucket) pair that occurs."""
    return enriched.groupBy("risk_level", "amount_bucket").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_fraud").cast("bigint").alias("fraud_count"),
    )


def key_check(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Primary-key health: rows, NULL keys, distinct keys held by more than one row."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_ids"),
        F.count_if(F.col(key).isNotNull() & (F.col("_n") > 1)).alias("repeated_ids"),
    ).withColumn("passed", (F.col("null_ids") == 0) & (F.col("repeated_ids") == 0))


def stage_counts(counts: dict[str, int], spark) -> DataFrame:
    """A (stage, rows) table from counts gathered by a job."""
    return spark.createDataFrame(list(counts.items()), "stage string, rows bigint")
