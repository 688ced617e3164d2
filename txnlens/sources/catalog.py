"""Namespaces and tables in a Spark catalog, created only when absent.

Works on the session catalog (file tables with an explicit location) and on
any configured catalog, such as a JDBC catalog registered with
``txnlens.sources.jdbc.register_jdbc_catalog``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from txnlens.schema import STAGING_COLUMNS
from txnlens.sources.jdbc import STAGING_DDL_COLUMNS
from txnlens.sources.tables import read_table


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {_quote(namespace)}{where}")


def ensure_table(
    spark: SparkSession,
    name: str,
    columns_ddl: str,
    location: str | None = None,
    using: str | None = "parquet",
) -> None:
    """``CREATE TABLE IF NOT EXISTS``; an existing table is left as it is."""
    clause = f" USING {using}" if using else ""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {_quote(name)} ({columns_ddl}){clause}{where}")


def ensure_staging(
    spark: SparkSession,
    namespace: str = "staging",
    table: str = "raw_transactions",
    catalog: str | None = None,
    location: str | None = None,
    batches: bool = False,
) -> str:
    """Create the staging namespace and table if absent; returns the table's full name.

    With ``batches`` the table is made of the folders ``batch_id=N`` at ``location``; see ``add_batches``.

    In the session catalog the table is a Parquet table at ``location``; in a
    JDBC catalog it is created in the database (no USING clause). A row inserted without ``ingested_at`` gets
    the time of its insertion.
    """
    prefix = f"{catalog}." if catalog else ""
    ensure_namespace(spark, f"{prefix}{namespace}", None if catalog else (f"{location}/_namespace" if location else None))
    full = f"{prefix}{namespace}.{table}"
    columns = STAGING_DDL_COLUMNS if catalog else f"{STAGING_DDL_COLUMNS} DEFAULT current_timestamp()"
    if batches:
        columns += ", batch_id BIGINT"
    using = "parquet PARTITIONED BY (batch_id)" if batches else "parquet"
    ensure_table(spark, full, columns, location=None if catalog else location, using=None if catalog else using)
    return full


def add_batches(spark: SparkSession, name: str, batch_ids: list[int]) -> None:
    """Show the rows of committed batches in table ``name``. Batches that it has already stay as they are."""
    if batch_ids:
        parts = " ".join(f"PARTITION (batch_id = {batch_id})" for batch_id in batch_ids)
        spark.sql(f"ALTER TABLE {_quote(name)} ADD IF NOT EXISTS {parts}")


def staging_in_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the staging table, load the store into it, set it up once more and read it back by name.

    Where an earlier run has left a ``staging`` namespace, that one is not touched and a namespace of its own is used.
    """
    namespace = f"staging_{uuid.uuid4().hex[:12]}" if spark.catalog.databaseExists("staging") else "staging"
    name = ensure_staging(spark, namespace)
    read_table(spark, data_dir, "staging_txns").select(*STAGING_COLUMNS).write.insertInto(name)
    ensure_staging(spark, namespace)
    return spark.table(name)
