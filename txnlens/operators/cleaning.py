"""Cleaning: drop invalid amounts and missing ids, then keep one row per id.

The two filters run before the de-duplication, so an invalid row never
displaces a valid row with the same id. Filters are plain column predicates,
so they reach the Parquet or JDBC scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnlens.schema import AMOUNT_TYPE


def filter_positive_amount(df: DataFrame, amount: str = "amount") -> DataFrame:
    """Keep rows whose amount is above zero; zero, negative and NULL amounts go.

    The amount is compared as DECIMAL(12,2), so a NaN from a floating source is
    never mistaken for a positive amount.
    """
    return df.where(F.col(amount).cast(AMOUNT_TYPE) > F.lit(0))


def filter_id_present(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Drop rows with a NULL id; an empty or blank id is an id and stays."""
    return df.where(F.col(key).isNotNull())


def dedup_by_id(df: DataFrame, key: str = "transaction_id", order_by: list[Column] | None = None) -> DataFrame:
    """Keep one row per id; all NULL ids form one group.

    Without ``order_by`` the surviving row is any row of its group and exact
    repeats collapse; the plan is a hash aggregate with a map-side partial
    step, so a hot id is reduced before the shuffle. With ``order_by`` the
    first row in that order survives; the per-group limit is applied before
    the shuffle as well.
    """
    if not order_by:
        return df.dropDuplicates([key])
    w = Window.partitionBy(key).orderBy(*order_by)
    return df.withColumn("_row_in_id", F.row_number().over(w)).where(F.col("_row_in_id") == 1).drop("_row_in_id")


def clean_transactions(
    df: DataFrame,
    key: str = "transaction_id",
    amount: str = "amount",
    order_by: list[Column] | None = None,
) -> DataFrame:
    """Positive amounts and present ids, then one row per id, in that order."""
    return dedup_by_id(filter_id_present(filter_positive_amount(df, amount), key), key, order_by)
