"""What an account had done before each of its transactions, for fraud rules and scoring.

Only strictly earlier rows count, so a row's features are what was known at its
moment, and later rows never change them. No task holds a whole account:

* counts, sums and the previous time come from running totals inside (account,
  time bucket), to which the totals of earlier buckets are added;
* a merchant or location is new to an account if the first time that the account
  has it is this row's time, which is a plain minimum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnlens.operators.rolling import AMOUNT_TYPE, MICROS_PER_SECOND, SUM_TYPE, bucket_width_micros, epoch_micros
from txnlens.workspace import shared_dir


def first_seen(rows: DataFrame, column: str) -> DataFrame:
    """When each account first had each value of ``column``."""
    return rows.where(F.col(column).isNotNull()).groupBy("account_number", column).agg(F.min("_at").alias(f"_first_{column}"))


def earlier_totals(rows: DataFrame, width: int) -> DataFrame:
    """Per account and instant: count, amount and latest time of the account's rows before it."""
    instants = rows.groupBy("account_number", "_at").agg(F.count("*").alias("_n"), F.sum("amount").cast(SUM_TYPE).alias("_sum"))
    instants = instants.withColumn("_bucket", F.floor(F.col("_at") / F.lit(width)))
    totals = instants.groupBy("account_number", "_bucket").agg(F.sum("_n").alias("_n"), F.sum("_sum").alias("_sum"), F.max("_at").alias("_last"))

    buckets = Window.partitionBy("account_number").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(
        "account_number",
        "_bucket",
        F.sum("_n").over(buckets).alias("_n_before"),
        F.sum("_sum").over(buckets).alias("_sum_before"),
        F.max("_last").over(buckets).alias("_last_before"),
    )
    inside = Window.partitionBy("account_number", "_bucket").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    within = instants.select(
        "account_number",
        "_bucket",
        "_at",
        F.sum("_n").over(inside).alias("_n_within"),
        F.sum("_sum").over(inside).alias("_sum_within"),
        F.max("_at").over(inside).alias("_last_within"),
    )

    def both(name: str):
        return F.coalesce(f"{name}_before", F.lit(0)) + F.coalesce(f"{name}_within", F.lit(0))

    return within.join(before, ["account_number", "_bucket"]).select(
        "account_number",
        "_at",
        both("_n").alias("prior_txns"),
        both("_sum").alias("_prior_sum"),
        F.coalesce("_last_within", "_last_before").alias("_previous"),
    )


def behaviour_features(df: DataFrame, rows_per_bucket: int = 2_000_000) -> DataFrame:
    """One row per input row: ``transaction_id`` and five features over the account's earlier rows.

    ``prior_txns``, ``prior_avg_amount``, ``seconds_since_previous``, ``new_merchant`` and ``new_location``.
    Without an earlier row they are 0, null, null, true, true. Rows at one instant do not see each other.
    A null merchant or location gives null in its own flag, a null account or time gives null in all five.
    ``rows_per_bucket`` bounds what one task sorts; results do not depend on it.
    """
    shared_dir(df.sparkSession)
    # Read several times below: every reading must see the rows that de-duplication kept.
    rows = df.select("transaction_id", "account_number", "timestamp", "merchant", "location", F.col("amount").cast(AMOUNT_TYPE).alias("amount")).checkpoint()
    width = bucket_width_micros(rows, "account_number", "timestamp", rows_per_bucket)
    placed = F.col("account_number").isNotNull() & F.col("timestamp").isNotNull()
    complete = rows.where(placed).withColumn("_at", epoch_micros(rows, "timestamp"))

    found = complete.join(earlier_totals(complete, width), ["account_number", "_at"])
    for column in ("merchant", "location"):
        found = found.join(first_seen(complete, column), ["account_number", column], "left")
    features = found.select(
        "transaction_id",
        "prior_txns",
        F.try_divide(F.col("_prior_sum").cast("double"), F.col("prior_txns")).alias("prior_avg_amount"),
        ((F.col("_at") - F.col("_previous")) / MICROS_PER_SECOND).alias("seconds_since_previous"),
        (F.col("_first_merchant") == F.col("_at")).alias("new_merchant"),
        (F.col("_first_location") == F.col("_at")).alias("new_location"),
    )
    unplaced = rows.where(~placed).select("transaction_id", *(F.lit(None).cast(f.dataType).alias(f.name) for f in features.schema[1:]))
    return features.unionByName(unplaced)
