"""Batch ETL: clean, classify and publish the store's transactions and merchant rates.

The job reads the store once. ``clean_transactions`` is written first, and
``merchant_risk`` is aggregated from the files just written, so both tables
come from the same snapshot and the cleaning is never computed twice. Readers get
both as one version (see ``sources.versions``). Row counts are observations on the writes themselves.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import aggregates, cleaning, enrichment
from txnlens.plans import sqltext
from txnlens.sources.tables import read_table
from txnlens.sources.versions import VersionedTables
from txnlens.workspace import run_dir

log = logging.getLogger(__name__)

ETL_MERCHANT_RISK_SQL = sqltext.merchant_risk(sqltext.cleaned("staging_txns"))

PUBLISHED_CLEAN_TRANSACTIONS_SQL = f"""
SELECT transaction_id, user_name, account_number, amount, merchant, transaction_type, location,
       timestamp, is_fraud, ingested_at, {sqltext.RISK_LEVEL} AS risk_level, {sqltext.AMOUNT_BUCKET} AS amount_bucket
FROM {sqltext.cleaned("staging_txns")} AS c
"""

ROW_COUNTS_SQL = f"""
SELECT 'raw_read' AS stage, CAST(count(*) AS BIGINT) AS rows FROM staging_txns
UNION ALL
SELECT 'clean_transactions', CAST(count(*) AS BIGINT) FROM {sqltext.cleaned("staging_txns")} AS c
UNION ALL
SELECT 'merchant_risk',
       CAST(count(DISTINCT merchant) + max(CASE WHEN merchant IS NULL THEN 1 ELSE 0 END) AS BIGINT)
FROM {sqltext.cleaned("staging_txns")} AS c2
"""


@dataclass
class EtlRun:
    raw_read: int
    clean_written: int
    merchants_written: int
    clean_path: str
    merchant_risk_path: str
    top_merchants: list


def etl_publish(spark: SparkSession, raw: DataFrame, out_dir: str, top: int = 10) -> EtlRun:
    """Publish ``clean_transactions`` and ``merchant_risk`` of ``raw`` as the next version of the tables under ``out_dir``."""
    tables = VersionedTables(spark, out_dir)
    version = tables.begin()
    clean_path, risk_path = tables.path(version, "clean_transactions"), tables.path(version, "merchant_risk")
    read_obs, clean_obs, risk_obs = Observation("raw_read"), Observation("clean_written"), Observation("risk_written")

    counted = raw.observe(read_obs, F.count(F.lit(1)).alias("rows"))
    enriched = enrichment.enrich_transactions(cleaning.clean_transactions(counted))
    enriched.observe(clean_obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(clean_path)

    published = spark.read.parquet(clean_path)
    risk = aggregates.merchant_fraud_rates(published)
    risk.observe(risk_obs, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(risk_path)
    tables.publish(version)

    top_rows = aggregates.top_risky_merchants(spark.read.parquet(risk_path), top).collect()
    run = EtlRun(
        raw_read=int(read_obs.get["rows"]),
        clean_written=int(clean_obs.get["rows"]),
        merchants_written=int(risk_obs.get["rows"]),
        clean_path=clean_path,
        merchant_risk_path=risk_path,
        top_merchants=[r.asDict() for r in top_rows],
    )
    log.info("read %d rows; wrote %d to clean_transactions, %d to merchant_risk", run.raw_read, run.clean_written, run.merchants_written)
    for r in run.top_merchants:
        log.info("top merchant: %s", r)
    return run


def run_on_store(spark: SparkSession, data_dir: str) -> EtlRun:
    return etl_publish(spark, read_table(spark, data_dir, "staging_txns"), run_dir(spark, "etl"))


def etl_publish_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL over the store; the published merchant_risk table."""
    run = run_on_store(spark, data_dir)
    return spark.read.parquet(run.merchant_risk_path)


def publish_clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ETL over the store; the published clean_transactions table."""
    run = run_on_store(spark, data_dir)
    return spark.read.parquet(run.clean_path)


def row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, kept and written per table by one ETL run."""
    run = run_on_store(spark, data_dir)
    return aggregates.stage_counts(
        {"raw_read": run.raw_read, "clean_transactions": run.clean_written, "merchant_risk": run.merchants_written},
        spark,
    )
