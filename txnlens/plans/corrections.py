"""Apply the corrections that ingest dropped, and report what they change.

Ingest keeps the first version of a transaction and skips every later message with its id. This job takes the
last version instead, writes the corrected store and publishes both analytics tables from it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import events
from txnlens.plans import sqltext
from txnlens.plans.etl import etl_publish
from txnlens.plans.ingest import ACCEPTED_MESSAGES_SQL
from txnlens.schema import BASE_COLUMNS, STAGING_COLUMNS
from txnlens.sources.tables import read_table
from txnlens.sources.versions import VersionedTables
from txnlens.workspace import run_dir

FIGURES = {"total_transactions": "transactions", "fraud_count": "fraud_count", "fraud_rate_pct": "fraud_rate_pct", "avg_amount": "avg_amount"}


def first_and_last_versions(stored: DataFrame, accepted: DataFrame) -> DataFrame:
    """For each id ``first``, the version that ingest stored, and ``last``, the one that holds now, or NULL if that is the first.

    The stored row comes before all messages, and these come in the order of their offsets. A version equal to an earlier one in
    every field is a retry and does not count. Rows of new ids have no ``ingested_at`` yet.
    """
    own = stored.select(*BASE_COLUMNS, F.lit(-1).cast("bigint").alias("position"), "ingested_at")
    sent = accepted.select(*BASE_COLUMNS, F.col("log_offset").alias("position"), F.lit(None).cast("timestamp").alias("ingested_at"))
    # Dealt by id once: neither finding the different versions nor the ends of an id moves the rows again.
    every = own.unionByName(sent).repartition("transaction_id")
    different = every.groupBy(*BASE_COLUMNS).agg(F.min(F.struct("position", "ingested_at")).alias("at"))
    version = F.struct("at.position", *[c for c in BASE_COLUMNS if c != "transaction_id"], "at.ingested_at")
    ends = different.groupBy("transaction_id").agg(F.min_by(version, "at.position").alias("first"), F.max_by(version, "at.position").alias("last"))
    return ends.withColumn("last", F.when(F.col("last.position") > F.col("first.position"), F.col("last")))


def version_rows(ends: DataFrame, version: Column, ingested_at: datetime) -> DataFrame:
    """One version of each id as staging rows; those without a time of ingest get ``ingested_at``."""
    fields = [F.col("transaction_id") if c == "transaction_id" else version[c].alias(c) for c in BASE_COLUMNS]
    return ends.select(*fields, F.coalesce(version["ingested_at"], F.lit(ingested_at)).alias("ingested_at")).select(*STAGING_COLUMNS)


def changed_merchants(old: DataFrame, new: DataFrame) -> DataFrame:
    """Merchants whose figures differ between two ``merchant_risk`` tables; one that a table lacks has nulls there."""
    side = lambda table, prefix: table.select(F.col("merchant").alias(f"{prefix}_merchant"), F.lit(True).alias(f"in_{prefix}"), *(F.col(c).alias(f"{prefix}_{name}") for c, name in FIGURES.items()))
    both = side(old, "old").join(side(new, "new"), F.col("old_merchant").eqNullSafe(F.col("new_merchant")), "full")
    same = F.lit(True)
    for name in FIGURES.values():
        same = same & F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}"))
    merchant = F.when(F.col("in_old"), F.col("old_merchant")).otherwise(F.col("new_merchant"))
    return both.where(~same).select(merchant.alias("merchant"), *(f"{prefix}_{name}" for name in FIGURES.values() for prefix in ("old", "new")))


def publish_corrections(spark: SparkSession, stored: DataFrame, accepted: DataFrame, out_dir: str) -> DataFrame:
    """Publish the tables of the store as it is, then those of the corrected one, as two versions under ``out_dir/analytics``.

    The corrected store is written to ``out_dir/corrected_store``. Returns the merchants whose figures change.
    """
    out = out_dir.rstrip("/")
    # Kept as dealt by id, so that cleaning either store, which looks for repeated ids, moves no rows.
    ends = first_and_last_versions(stored, accepted).persist(StorageLevel.DISK_ONLY)
    try:
        now = datetime.now(timezone.utc)
        corrected = version_rows(ends, F.coalesce("last", "first"), now)
        corrected.write.parquet(f"{out}/corrected_store")

        tables = VersionedTables(spark, f"{out}/analytics")
        etl_publish(spark, version_rows(ends, F.col("first"), now), tables.root)
        before = tables.current()
        etl_publish(spark, corrected, tables.root)
    finally:
        ends.unpersist()
    return changed_merchants(tables.read("merchant_risk", before), tables.read("merchant_risk"))


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which merchants' published figures change once dropped corrections are applied?"""
    accepted = events.accepted_events(read_table(spark, data_dir, "txn_messages"))
    return publish_corrections(spark, read_table(spark, data_dir, "staging_txns"), accepted, run_dir(spark, "corrections"))


_FIELDS = ", ".join(BASE_COLUMNS)
_VERSIONS = f"""(
  SELECT {_FIELDS}, min(position) AS position FROM (
    SELECT {_FIELDS}, -1 AS position FROM staging_txns
    UNION ALL SELECT {_FIELDS}, log_offset FROM ({ACCEPTED_MESSAGES_SQL}) AS a
  ) AS every GROUP BY ALL
)"""


def _end(order: str) -> str:
    return f"(SELECT * FROM {_VERSIONS} AS v QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY position {order}) = 1)"


APPLY_CORRECTIONS_SQL = f"""
WITH before AS ({sqltext.merchant_risk(sqltext.cleaned(_end("ASC")))}), after AS ({sqltext.merchant_risk(sqltext.cleaned(_end("DESC")))})
SELECT CASE WHEN o.total_transactions IS NULL THEN n.merchant ELSE o.merchant END AS merchant,
       {", ".join(f"{side}.{column} AS {prefix}_{name}" for column, name in FIGURES.items() for side, prefix in (("o", "old"), ("n", "new")))}
FROM before AS o FULL JOIN after AS n ON o.merchant IS NOT DISTINCT FROM n.merchant
WHERE {" OR ".join(f"o.{column} IS DISTINCT FROM n.{column}" for column in FIGURES)}
"""
