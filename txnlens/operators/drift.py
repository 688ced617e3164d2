"""How far the amounts of each day have moved from those that a model learned from.

The measure is the Kolmogorov-Smirnov distance: the largest difference between the shares of amounts up to x, over all x.
Between two amounts of a day only the history's share moves, and it only rises. The difference is therefore largest
at an amount of the day or at the last amount before one, and these are the only places looked at.

Running counts are taken inside buckets of the amount. Amounts have two decimals and twelve digits, so a bucket holds at
most a million different ones, and there are at most two million buckets, whatever the number of transactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = 10_000  # currency units
MICROS_PER_DAY = 86_400_000_000


def running_counts(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``upto``, the sum of ``n`` over amounts up to the row's, and ``previous``, the last smaller amount with n > 0.

    ``rows`` has one row per ``keys`` and ``amount``.
    """
    rows = rows.withColumn("bucket", F.floor(F.col("amount") / F.lit(BUCKET)))
    present = F.when(F.col("n") > 0, F.col("amount"))
    earlier = Window.partitionBy(*keys).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = rows.groupBy(*keys, "bucket").agg(F.sum("n").alias("in_bucket"), F.max(present).alias("last")).select(
        *keys,
        "bucket",
        F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("before"),
        F.max("last").over(earlier).alias("last_before"),
    )
    inside = Window.partitionBy(*keys, "bucket").orderBy("amount")
    smaller = inside.rowsBetween(Window.unboundedPreceding, -1)
    return rows.join(buckets, [*keys, "bucket"]).select(
        *keys,
        "amount",
        "n",
        (F.col("before") + F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, 0))).alias("upto"),
        F.coalesce(F.max(present).over(smaller), F.col("last_before")).alias("previous"),
    )


def amount_drift(learned: DataFrame, scored: DataFrame) -> DataFrame:
    """Per UTC day of ``scored``: its rows, the distance of their amounts from ``learned``, and an amount where it is reached.

    Rows without an amount (or, in ``scored``, without a time) are left out. Without learned amounts, distance and amount are NULL.
    """
    day = F.date_from_unix_date(F.floor(F.unix_micros("timestamp") / F.lit(MICROS_PER_DAY)).cast("int"))
    daily = scored.where("amount IS NOT NULL AND timestamp IS NOT NULL").groupBy(day.alias("day"), "amount").agg(F.count("*").alias("n"))
    history = learned.where("amount IS NOT NULL").groupBy("amount").agg(F.count("*").alias("n"))

    places = history.unionByName(daily.select("amount", F.lit(0).cast("bigint").alias("n")))
    past = running_counts(places.groupBy("amount").agg(F.sum("n").alias("n")), []).select(
        "amount", F.col("n").alias("past_n"), F.col("upto").alias("past_upto"), F.col("previous").alias("past_previous")
    )
    totals = daily.groupBy("day").agg(F.sum("n").alias("transactions"))
    past_rows = history.agg(F.sum("n")).scalar()
    rows = running_counts(daily, ["day"]).join(past, "amount").join(totals, "day").withColumn("past_rows", past_rows)

    def distance(past_count, count):
        return F.abs(past_count / F.col("past_rows") - count / F.col("transactions"))

    just_before = F.greatest("past_previous", "previous")
    at = F.struct(distance(F.col("past_upto"), F.col("upto")).alias("distance"), F.col("amount").alias("at"))
    below = F.struct(
        F.when(just_before.isNotNull(), distance(F.col("past_upto") - F.col("past_n"), F.col("upto") - F.col("n"))).alias("distance"),
        just_before.alias("at"),
    )
    found = rows.groupBy("day").agg(F.first("transactions").alias("transactions"), F.max(F.greatest(at, below)).alias("most"))
    return found.select(
        "day",
        "transactions",
        F.col("most.distance").alias("distance"),
        F.when(F.col("most.distance").isNotNull(), F.col("most.at")).alias("at_amount"),
    )
