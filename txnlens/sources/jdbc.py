"""Relational tables over JDBC: parallel reads, overwrites with a row count, DDL.

Connection settings are arguments; nothing is hard-coded. The read splits the
table by a column into slices with Spark's own partitioning, whose first and
last slices are open-ended and whose first slice also takes NULLs, so every
row is read exactly once whatever the bounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from txnlens.schema import STAGING_COLUMNS

STAGING_DDL_COLUMNS = (
    "transaction_id STRING, user_name STRING, account_number STRING, amount DECIMAL(12,2), "
    "merchant STRING, transaction_type STRING, location STRING, timestamp TIMESTAMP, "
    "is_fraud SMALLINT, ingested_at TIMESTAMP"
)


def read_table_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    partition_column: str | None = None,
    lower_bound: str | None = None,
    upper_bound: str | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
    push_down_predicate: bool = True,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` slices of ``partition_column``.

    The column may be numeric, date or timestamp (``ingested_at`` works for
    the staging table). Without a partition column the read is one slice.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .option("pushDownPredicate", str(push_down_predicate).lower())
        .options(**properties)
    )
    if partition_column:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions or 1))
        )
    return reader.load()


def read_staging_jdbc(spark: SparkSession, url: str, properties: dict[str, str], **slices) -> DataFrame:
    """The whole staging table, ten columns in order."""
    return read_table_jdbc(spark, url, "staging.raw_transactions", properties, **slices).select(*STAGING_COLUMNS)


def overwrite_table_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 1000) -> int:
    """Replace ``table`` (created if absent) and return the number of rows written.

    The count comes from an observation on the write itself, so the data is
    not read a second time to report it.
    """
    seen = Observation(f"rows_written_{table.replace('.', '_')}")
    (
        df.observe(seen, F.count(F.lit(1)).alias("rows"))
        .write.format("jdbc")
        .mode("overwrite")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", str(batch_size))
        .options(**properties)
        .save()
    )
    return int(seen.get["rows"])


def register_jdbc_catalog(spark: SparkSession, name: str, url: str, properties: dict[str, str]) -> None:
    """Expose a database as catalog ``name`` so namespaces and tables can be created with SQL."""
    spark.conf.set(f"spark.sql.catalog.{name}", "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog")
    spark.conf.set(f"spark.sql.catalog.{name}.url", url)
    for k, v in properties.items():
        spark.conf.set(f"spark.sql.catalog.{name}.{k}", v)
