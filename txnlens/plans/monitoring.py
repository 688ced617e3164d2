"""Monitoring reports over the store, the history and the event log.

* ``velocity_alerts``: cleaned transactions whose account moved unusually often
  or much in the trailing seven days, from the rolling volume.
* ``fraud_rate_by_hour``: labelled history by hour of day and transaction type,
  the profile a fraud analyst checks before choosing features.
* ``event_lateness``: accepted messages by how long after the event they were
  published, since ingest accepts events however late they arrive.
* ``account_activity``: per masked account, the cleaned store's activity, so
  analysts can follow accounts without seeing account numbers.
* ``daily_merchant_fraud``: per merchant and UTC day, rows, frauds and rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.functions.masking import mask_account_number
from txnlens.operators import cleaning, rolling
from txnlens.operators.events import accepted_events
from txnlens.plans import sqltext
from txnlens.plans.batch import ROLLING_7D_VOLUME_SQL
from txnlens.plans.ingest import ACCEPTED_MESSAGES_SQL
from txnlens.sources.tables import read_table

# Alert when an account has at least this many transactions, or this amount, in seven days.
VELOCITY_MIN_COUNT = 20
VELOCITY_MIN_AMOUNT = 100000

# Lateness bands: publish time minus event time, upper bounds in seconds.
LATENESS_BANDS = [("ahead", 0), ("under_1m", 60), ("under_1h", 3600), ("under_1d", 86400), ("1d_or_more", None)]


def velocity_alerts(
    spark: SparkSession, data_dir: str, min_count: int = VELOCITY_MIN_COUNT, min_amount: float = VELOCITY_MIN_AMOUNT
) -> DataFrame:
    """Cleaned transactions whose account's seven-day count or amount reaches a threshold."""
    volume = rolling.rolling_volume(cleaning.clean_transactions(read_table(spark, data_dir, "staging_txns")))
    return volume.where((F.col("txn_count_7d") >= min_count) | (F.col("amount_7d") >= F.lit(min_amount)))


VELOCITY_ALERTS_SQL = f"""
SELECT * FROM ({ROLLING_7D_VOLUME_SQL}) AS v
WHERE txn_count_7d >= {VELOCITY_MIN_COUNT} OR amount_7d >= {VELOCITY_MIN_AMOUNT}
"""


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled history rows, frauds and rounded fraud percent per wall-clock hour and type."""
    h = read_table(spark, data_dir, "txn_history").where(F.col("is_fraud").isNotNull())
    return h.groupBy(F.hour("timestamp").alias("hour"), "transaction_type").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_fraud").cast("bigint").alias("fraud_count"),
        F.round(F.avg("is_fraud") * 100, 2).alias("fraud_rate_pct"),
    )


FRAUD_RATE_BY_HOUR_SQL = f"""
SELECT CAST(hour(timestamp) AS INTEGER) AS hour, transaction_type,
       CAST(count(*) AS BIGINT) AS transactions, CAST(sum(is_fraud) AS BIGINT) AS fraud_count,
       {sqltext.half_up_double("avg(is_fraud) * 100", 2)} AS fraud_rate_pct
FROM txn_history WHERE is_fraud IS NOT NULL
GROUP BY 1, 2
"""


def _band(seconds):
    out = None
    for name, bound in LATENESS_BANDS:
        cond = F.lit(True) if bound is None else seconds < F.lit(bound)
        out = F.when(cond, F.lit(name)) if out is None else out.when(cond, F.lit(name))
    return out


def event_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted messages with an event time, counted by publish lateness band."""
    msgs = read_table(spark, data_dir, "txn_messages")
    accepted = accepted_events(msgs, keep=["log_offset", "publish_ts"]).where(F.col("timestamp").isNotNull())
    late = (F.unix_micros("publish_ts") - F.unix_micros("timestamp")) / F.lit(1_000_000)
    return accepted.groupBy(_band(late).alias("band")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.max(late).cast("double").alias("max_lateness_s"),
    )


def _band_sql(expr: str) -> str:
    parts = []
    for name, bound in LATENESS_BANDS:
        parts.append(f"ELSE '{name}'" if bound is None else f"WHEN {expr} < {bound} THEN '{name}'")
    return "CASE " + " ".join(parts) + " END"


_LATE_SQL = "((epoch_us(m.publish_ts) - epoch_us(a.timestamp)) / 1000000.0)"

EVENT_LATENESS_SQL = f"""
SELECT {_band_sql(_LATE_SQL)} AS band, CAST(count(*) AS BIGINT) AS messages, CAST(max({_LATE_SQL}) AS DOUBLE) AS max_lateness_s
FROM ({ACCEPTED_MESSAGES_SQL}) AS a JOIN txn_messages m USING (log_offset)
WHERE a.timestamp IS NOT NULL
GROUP BY 1
"""


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account of the cleaned store, shown by its ACC_ token: rows, frauds, exact amount, first and last event.

    Accounts are told apart by their numbers, so two accounts with the same token stay two rows.
    """
    kept = cleaning.clean_transactions(read_table(spark, data_dir, "staging_txns"))
    per_account = kept.where(F.col("account_number").isNotNull()).groupBy("account_number").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_fraud").cast("bigint").alias("fraud_count"),
        F.sum("amount").cast("decimal(22,2)").alias("total_amount"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return per_account.select(mask_account_number("account_number").alias("account_token"), *per_account.columns[1:])


ACCOUNT_ACTIVITY_SQL = f"""
SELECT {sqltext.ACCOUNT_TOKEN} AS account_token, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count, CAST(sum(amount) AS DECIMAL(22,2)) AS total_amount,
       min(timestamp) AS first_seen, max(timestamp) AS last_seen
FROM {sqltext.cleaned("staging_txns")} AS c
WHERE account_number IS NOT NULL
GROUP BY account_number
"""


def daily_merchant_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per merchant and UTC calendar day of the cleaned store: rows, frauds, rounded fraud percent."""
    kept = cleaning.clean_transactions(read_table(spark, data_dir, "staging_txns"))
    # The UTC calendar day of the instant, whatever the session zone.
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(86_400_000_000)).cast("int"))
    return kept.groupBy("merchant", day.alias("day")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.sum("is_fraud").cast("bigint").alias("fraud_count"),
        F.round(F.avg("is_fraud") * 100, 2).alias("fraud_rate_pct"),
    )


DAILY_MERCHANT_FRAUD_SQL = f"""
SELECT merchant, CAST(timezone('UTC', timestamp) AS DATE) AS day, CAST(count(*) AS BIGINT) AS transactions,
       CAST(sum(is_fraud) AS BIGINT) AS fraud_count, {sqltext.half_up_double("avg(is_fraud) * 100", 2)} AS fraud_rate_pct
FROM {sqltext.cleaned("staging_txns")} AS c
GROUP BY 1, 2
"""
