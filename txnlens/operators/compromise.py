"""Merchants where account details may have been stolen.

An account is *defrauded after a visit* if it paid normally at a merchant and had a fraud at any other merchant
within the following week. Pairing visits with frauds would grow with the square of a busy account, so every visit
looks at one later fraud only:

1. frauds of an account at one instant become one row with their smallest and largest merchant;
2. every fraud knows the next instant at which the account was defrauded somewhere else;
3. a visit takes the first fraud after it, or, if that one was at the visited merchant, the next one elsewhere.

Rows are dealt by (account, week). Frauds also go to the week before theirs, where visits can still reach them, so a
busy account is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEEK = 7 * 86_400_000_000  # microseconds


def compromise_points(transactions: DataFrame) -> DataFrame:
    """Per merchant with a normal payment: accounts that paid there, and those defrauded elsewhere within a week after.

    Rows without account, merchant or time are left out; a NULL label is neither a visit nor a fraud. Each account counts once
    per merchant. No rows give no merchants.
    """
    known = transactions.select(
        F.col("account_number").alias("account"), "merchant", F.unix_micros("timestamp").alias("at"), "is_fraud"
    ).where("account IS NOT NULL AND merchant IS NOT NULL AND at IS NOT NULL")
    week = F.floor(F.col("at") / F.lit(WEEK))

    visits = known.where("is_fraud = 0").select("account", "merchant", "at", week.alias("week")).distinct()
    frauds = (
        known.where("is_fraud = 1")
        .groupBy("account", "at")
        .agg(F.struct(F.min("merchant").alias("low"), F.max("merchant").alias("high")).alias("places"))
        .withColumn("week", F.explode(F.array(week, week - 1)))
    )
    rows = visits.unionByName(frauds, allowMissingColumns=True)

    in_week = Window.partitionBy("account", "week")
    before = in_week.orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    after = in_week.orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("earlier", F.last("places", ignorenulls=True).over(before))
    elsewhere = F.col("places").isNotNull() & (
        ~F.col("places").eqNullSafe(F.col("earlier")) | (F.col("places.low") != F.col("places.high"))
    )
    rows = rows.withColumn("next_elsewhere", F.min(F.when(elsewhere, F.col("at"))).over(after))
    fraud = F.when(F.col("places").isNotNull(), F.struct("at", "places", "next_elsewhere"))
    rows = rows.withColumn("next", F.min(fraud).over(after)).where("merchant IS NOT NULL")

    same_place = (F.col("next.places.low") == F.col("merchant")) & (F.col("next.places.high") == F.col("merchant"))
    hit_at = F.when(same_place, F.col("next.next_elsewhere")).otherwise(F.col("next.at"))
    hit = F.coalesce(hit_at <= F.col("at") + F.lit(WEEK), F.lit(False))
    per_account = rows.groupBy("merchant", "account").agg(F.max(hit).alias("hit"))
    return per_account.groupBy("merchant").agg(
        F.count("*").alias("customers"),
        F.count_if("hit").alias("defrauded"),
        (F.count_if("hit") / F.count("*")).alias("defrauded_share"),
    )
