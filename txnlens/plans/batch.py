"""Table-level entry points for cleaning, classification and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.classify import amount_bucket as amount_bucket_col
from txnlens.functions.classify import risk_level as risk_level_col
from txnlens.functions.masking import mask_account_number, mask_user_name
from txnlens.operators import aggregates, behaviour, cleaning, enrichment, rolling
from txnlens.plans import sqltext
from txnlens.sources.tables import read_table

STAGING_COLUMNS_SQL = (
    "transaction_id, user_name, account_number, amount, merchant, transaction_type, location, "
    "timestamp, is_fraud, ingested_at"
)

MERCHANT_FRAUD_RATES_SQL = sqltext.merchant_risk("staging_txns")

CLEANED_MERCHANT_RISK_SQL = sqltext.merchant_risk(sqltext.cleaned("staging_txns"))

MERCHANTS_BY_RISK_SQL = f"""
SELECT *, CAST(rank() OVER (ORDER BY fraud_rate_pct DESC NULLS LAST) AS INTEGER) AS rank
FROM ({CLEANED_MERCHANT_RISK_SQL}) AS m
"""

DATASET_SUMMARY_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_transactions,
       {sqltext.half_up_double("avg(is_fraud) * 100", 1)} AS fraud_pct,
       CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       {sqltext.exact_mean_amount(f"sum({sqltext.cents()})", "count(amount)")} AS avg_amount
FROM txn_history
"""

PREVIEW_ROWS_SQL = f"""
SELECT transaction_id, user_name, account_number,
       {sqltext.USER_TOKEN} AS masked_user_name, {sqltext.ACCOUNT_TOKEN} AS masked_account_number
FROM staging_txns ORDER BY transaction_id LIMIT 3
"""

ROLLING_7D_VOLUME_SQL = f"""
SELECT transaction_id, account_number, timestamp,
       CASE WHEN account_number IS NOT NULL AND timestamp IS NOT NULL THEN CAST(count(*) OVER w AS BIGINT) END AS txn_count_7d,
       CASE WHEN account_number IS NOT NULL AND timestamp IS NOT NULL THEN CAST(sum(amount) OVER w AS DECIMAL(22,2)) END AS amount_7d
FROM {sqltext.cleaned("staging_txns")} AS c
WINDOW w AS (PARTITION BY account_number ORDER BY timestamp
             RANGE BETWEEN INTERVAL '604799999999 microseconds' PRECEDING AND CURRENT ROW)
"""

BEHAVIOUR_FEATURES_SQL = f"""
SELECT transaction_id,
       CASE WHEN placed THEN CAST(count(*) OVER earlier AS BIGINT) END AS prior_txns,
       CASE WHEN placed THEN CAST(sum(amount) OVER earlier AS DOUBLE) / count(*) OVER earlier END AS prior_avg_amount,
       CASE WHEN placed THEN (epoch_us(timestamp) - epoch_us(max(timestamp) OVER earlier)) / 1000000 END AS seconds_since_previous,
       CASE WHEN placed AND merchant IS NOT NULL
            THEN min(timestamp) OVER (PARTITION BY account_number, merchant) = timestamp END AS new_merchant,
       CASE WHEN placed AND location IS NOT NULL
            THEN min(timestamp) OVER (PARTITION BY account_number, location) = timestamp END AS new_location
FROM (SELECT *, account_number IS NOT NULL AND timestamp IS NOT NULL AS placed FROM {sqltext.cleaned("staging_txns")} AS c) AS p
WINDOW earlier AS (PARTITION BY account_number ORDER BY timestamp
                   RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL '1 microsecond' PRECEDING)
"""

FILTER_POSITIVE_AMOUNT_SQL = "SELECT * FROM staging_txns WHERE amount > 0"

FILTER_ID_PRESENT_SQL = "SELECT * FROM txn_history WHERE transaction_id IS NOT NULL"

RISK_LEVEL_SQL = f"SELECT transaction_id, amount, {sqltext.RISK_LEVEL} AS risk_level FROM staging_txns"

AMOUNT_BUCKET_SQL = f"SELECT transaction_id, amount, {sqltext.AMOUNT_BUCKET} AS amount_bucket FROM staging_txns"

ENRICH_TRANSACTIONS_SQL = (
    f"SELECT {STAGING_COLUMNS_SQL}, {sqltext.RISK_LEVEL} AS risk_level, "
    f"{sqltext.AMOUNT_BUCKET} AS amount_bucket FROM staging_txns"
)

RISK_BUCKET_MATRIX_SQL = f"""
SELECT {sqltext.RISK_LEVEL} AS risk_level, {sqltext.AMOUNT_BUCKET} AS amount_bucket,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count
FROM {sqltext.cleaned("staging_txns")} AS c
GROUP BY 1, 2
"""

STAGING_KEY_CHECK_SQL = """
WITH k AS (SELECT transaction_id, count(*) AS n FROM staging_txns GROUP BY transaction_id)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN transaction_id IS NULL THEN n END), 0) AS BIGINT) AS null_ids,
       CAST(count(*) FILTER (WHERE transaction_id IS NOT NULL AND n > 1) AS BIGINT) AS repeated_ids,
       coalesce(sum(CASE WHEN transaction_id IS NULL THEN n END), 0) = 0
         AND count(*) FILTER (WHERE transaction_id IS NOT NULL AND n > 1) = 0 AS passed
FROM k
"""


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_txns")


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_history")


def merchant_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rates per merchant over the store as given, without cleaning."""
    return aggregates.merchant_fraud_rates(staged(spark, data_dir))


def cleaned_merchant_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.merchant_fraud_rates(cleaning.clean_transactions(staged(spark, data_dir)))


def merchants_by_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants of the cleaned store ranked by rounded fraud rate; ties share a rank."""
    return aggregates.rank_by_fraud_rate(cleaned_merchant_risk(spark, data_dir))


def top_risky_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten merchants of the cleaned store with the highest rounded fraud rate."""
    return aggregates.top_risky_merchants(cleaned_merchant_risk(spark, data_dir), 10)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the history extract, repeats counted."""
    return aggregates.dataset_summary(history(spark, data_dir))


def preview_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` ids with name and account before and after masking (a top-k)."""
    return (
        staged(spark, data_dir)
        .select("transaction_id", "user_name", "account_number")
        .orderBy(F.col("transaction_id").asc_nulls_last())
        .limit(n)
        .withColumns(
            {
                "masked_user_name": mask_user_name("transaction_id"),
                "masked_account_number": mask_account_number("account_number"),
            }
        )
    )


def rolling_7d_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day trailing count and amount per account for every cleaned transaction."""
    return rolling.rolling_volume(cleaning.clean_transactions(staged(spark, data_dir)))


def behaviour_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each cleaned transaction's account had done before it."""
    return behaviour.behaviour_features(cleaning.clean_transactions(staged(spark, data_dir)))


def filter_positive_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_positive_amount(staged(spark, data_dir))


def filter_id_present(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.filter_id_present(history(spark, data_dir))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_transactions(history(spark, data_dir))


def dedup_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.dedup_by_id(history(spark, data_dir))


def risk_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).select("transaction_id", "amount", risk_level_col("amount").alias("risk_level"))


def amount_bucket(spark: SparkSession, data_dir: str) -> DataFrame:
    return staged(spark, data_dir).select("transaction_id", "amount", amount_bucket_col("amount").alias("amount_bucket"))


def enrich_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrichment.enrich_transactions(staged(spark, data_dir))


def risk_bucket_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows and frauds per risk level and amount bucket."""
    return aggregates.risk_bucket_matrix(enrichment.enrich_transactions(cleaning.clean_transactions(staged(spark, data_dir))))


def staging_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does the store still honour its key: no NULL and no repeated ids."""
    return aggregates.key_check(staged(spark, data_dir))
