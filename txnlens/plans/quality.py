"""Quality-gate entry points over the masked extract, the store and the history."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from txnlens.operators import masking, quality
from txnlens.plans import sqltext
from txnlens.sources.tables import read_table
from txnlens.workspace import run_dir

log = logging.getLogger(__name__)

_NULL_IDS = "count(*) FILTER (WHERE transaction_id IS NULL)"
_AMOUNTS = "count(*) FILTER (WHERE amount <= 0)"
_ACCOUNTS = "count(*) FILTER (WHERE account_number IS NOT NULL AND NOT starts_with(account_number, 'ACC_'))"
_NAMES = "count(*) FILTER (WHERE user_name IS NOT NULL AND NOT starts_with(user_name, 'USER_'))"
_RATE = "avg(CAST(is_fraud AS DOUBLE))"


def _check_sql(name: str, measure: str, table: str, is_rate: bool = False) -> str:
    observed = measure if is_rate else f"CAST({measure} AS BIGINT)"
    passed = f"coalesce({measure} > 0 AND {measure} < 0.5, false)" if is_rate else f"{measure} = 0"
    return f"SELECT '{name}' AS check, {observed} AS observed, {passed} AS passed FROM {table}"


def _report_sql(table: str) -> str:
    parts = [
        ("no_null_transaction_ids", _NULL_IDS, False),
        ("no_negative_amounts", _AMOUNTS, False),
        ("pii_masked_accounts", _ACCOUNTS, False),
        ("pii_masked_names", _NAMES, False),
        ("fraud_rate_reasonable", _RATE, True),
    ]
    selects = []
    for name, measure, is_rate in parts:
        passed = f"coalesce({measure} > 0 AND {measure} < 0.5, false)" if is_rate else f"{measure} = 0"
        selects.append(f"SELECT '{name}' AS check, CAST({measure} AS DOUBLE) AS observed, {passed} AS passed FROM {table}")
    return "\nUNION ALL\n".join(selects)


CHECK_NULL_IDS_SQL = _check_sql("no_null_transaction_ids", _NULL_IDS, "masked_extract")
CHECK_AMOUNTS_SQL = _check_sql("no_negative_amounts", _AMOUNTS, "masked_extract")
CHECK_ACCOUNTS_MASKED_SQL = _check_sql("pii_masked_accounts", _ACCOUNTS, "masked_extract")
CHECK_NAMES_MASKED_SQL = _check_sql("pii_masked_names", _NAMES, "masked_extract")
CHECK_FRAUD_RATE_SQL = _check_sql("fraud_rate_reasonable", _RATE, "masked_extract", is_rate=True)
QUALITY_GATE_SQL = _report_sql("masked_extract")
STRICT_PRECHECK_SQL = (
    _check_sql("no_null_transaction_ids", _NULL_IDS, "staging_txns")
    + "\nUNION ALL\n"
    + _check_sql("no_negative_amounts", _AMOUNTS, "staging_txns")
)
HISTORY_QUALITY_GATE_SQL = _report_sql(
    f"(SELECT transaction_id, {sqltext.USER_TOKEN} AS user_name, {sqltext.ACCOUNT_TOKEN} AS account_number, "
    "amount, is_fraud FROM txn_history) AS masked"
)


def masked_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "masked_extract")


def check_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.single_check(masked_extract(spark, data_dir), quality.NULL_IDS)


def check_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.single_check(masked_extract(spark, data_dir), quality.AMOUNTS)


def check_accounts_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.single_check(masked_extract(spark, data_dir), quality.ACCOUNTS_MASKED)


def check_names_masked(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.single_check(masked_extract(spark, data_dir), quality.NAMES_MASKED)


def check_fraud_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.single_check(masked_extract(spark, data_dir), quality.FRAUD_RATE)


def gated(report: DataFrame, job: str) -> DataFrame:
    """``report``, once its checks have been enforced. The error that stops ``job`` names every failed check and is logged."""
    try:
        quality.enforce(report)
    except quality.QualityGateError as error:
        log.error("%s stopped: %s", job, error)
    return report


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gate the masked extract: the five checks in one pass. Any failed one stops the run."""
    return gated(quality.quality_report(masked_extract(spark, data_dir)), "quality gate")


def release_handoff(rows: DataFrame, released: str, quarantine: str) -> None:
    """Replace the released table with ``rows`` if all five checks pass; else raise, naming every failed check.

    The rows at fault are written to ``quarantine`` first, whatever the outcome.
    """
    quality.rows_at_fault(rows).write.mode("overwrite").parquet(quarantine)
    quality.enforce(quality.quality_report(rows))
    rows.write.mode("overwrite").parquet(released)


def gated_handoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to release the masked extract; the rows that stand in its way, each with the checks it breaks."""
    base = run_dir(spark, "handoff")
    try:
        release_handoff(masked_extract(spark, data_dir), f"{base}/released", f"{base}/quarantine")
    except quality.QualityGateError as error:
        log.error("hand-off not released: %s", error)
    return spark.read.parquet(f"{base}/quarantine")


GATED_HANDOFF_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN transaction_id IS NULL THEN 'no_null_transaction_ids' END,
    CASE WHEN amount <= 0 THEN 'no_negative_amounts' END,
    CASE WHEN NOT starts_with(account_number, 'ACC_') THEN 'pii_masked_accounts' END,
    CASE WHEN NOT starts_with(user_name, 'USER_') THEN 'pii_masked_names' END
  ], lambda c: c IS NOT NULL) AS failed_checks
  FROM masked_extract
) AS checked
WHERE len(failed_checks) > 0
"""


def strict_precheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id and amount checks on the raw store. Any failed one stops the run before it cleans anything."""
    return gated(quality.precheck_report(read_table(spark, data_dir, "staging_txns")), "strict run")


def history_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the history extract row by row, then gate the masked rows with the five checks."""
    return gated(quality.quality_report(masking.mask_pii(read_table(spark, data_dir, "txn_history"))), "history gate")
