"""Rolling per-account volume over a trailing time window.

For every row: the count and exact amount sum of the rows of the same account
whose time t' satisfies ``t - span < t' <= t``. Rows with equal times get equal
results; a NULL account or time gives NULL.

A plain ``Window.partitionBy(account)`` would send every row of a hot account
to one task. Instead the volume is written as a difference of prefix sums,
``prefix(t) - prefix(t - span)``, where ``prefix(x)`` counts the account's rows
with t' <= x:

1. the rows of an account at one instant are summed into one, which yields a
   data point at t and a probe at t - span;
2. points and probes are partitioned by (account, time bucket) and a running
   sum inside the bucket gives the part of each prefix that falls in the
   bucket, so the largest task holds one account's instants of one bucket;
3. the totals of earlier buckets come from a per-(account, bucket) table,
   which partial aggregation makes small, and are added on;
4. point and probe meet again per account and instant, and go back to the rows.

The narrow input (key, account, time, amount) is checkpointed first: it is
read twice, and both reads must see the same rows even when the input was
chosen arbitrarily (as de-duplication does) or executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.workspace import shared_dir

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
SUM_TYPE = T.DecimalType(22, 2)
AMOUNT_TYPE = T.DecimalType(12, 2)


def epoch_micros(rows: DataFrame, time: str):
    """Microseconds since the epoch, independent of the session time zone.

    Instants convert directly; wall-clock times (TIMESTAMP_NTZ) are measured
    from the wall-clock epoch, so no zone (and no daylight-saving jump) applies.
    """
    if isinstance(rows.schema[time].dataType, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{time}`)")
    return F.unix_micros(F.col(time).cast("timestamp"))


def bucket_width_micros(rows: DataFrame, account: str, time: str, rows_per_bucket: int) -> int:
    """Bucket width that keeps the busiest (account, bucket) near ``rows_per_bucket`` rows.

    Counts rows per account and hour (a partial aggregate) and splits the
    busiest hour evenly. Rows with the same time always share a bucket.
    """
    hour = F.floor(epoch_micros(rows, time) / F.lit(MICROS_PER_HOUR))
    busiest = (
        rows.where(F.col(account).isNotNull() & F.col(time).isNotNull())
        .groupBy(F.col(account), hour.alias("_hour"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.max("_n"))
        .first()[0]
    )
    if not busiest:
        return MICROS_PER_HOUR
    parts = -(-int(busiest) // rows_per_bucket)
    return max(1, MICROS_PER_HOUR // parts)


def rolling_volume(
    df: DataFrame,
    key: str = "transaction_id",
    account: str = "account_number",
    time: str = "timestamp",
    amount: str = "amount",
    days: int = 7,
    bucket_seconds: float | None = None,
    rows_per_bucket: int = 2_000_000,
    count_name: str = "txn_count_7d",
    amount_name: str = "amount_7d",
    checkpoint: bool = True,
) -> DataFrame:
    """Trailing ``days``-day count and amount per account, one row per input row.

    The bucket width bounds the largest partition; results do not depend on it.
    By default it is chosen from the data so the busiest (account, bucket)
    holds about ``rows_per_bucket`` rows (an hour when data is sparse).
    ``checkpoint`` needs the session's checkpoint folder.
    """
    span = days * 86_400 * MICROS_PER_SECOND
    rows = df.select(key, account, time, F.col(amount).cast(AMOUNT_TYPE).alias(amount))
    if checkpoint:
        shared_dir(df.sparkSession)
        rows = rows.checkpoint(eager=True)
    if bucket_seconds is not None:
        width = max(1, int(bucket_seconds * MICROS_PER_SECOND))
    else:
        width = bucket_width_micros(rows, account, time, rows_per_bucket)
    time_type = rows.schema[time].dataType

    complete = rows.where(F.col(account).isNotNull() & F.col(time).isNotNull())
    incomplete = rows.where(F.col(account).isNull() | F.col(time).isNull()).select(
        key,
        account,
        time,
        F.lit(None).cast("bigint").alias(count_name),
        F.lit(None).cast(SUM_TYPE).alias(amount_name),
    )

    micros = epoch_micros(rows, time)

    def bucket(at):
        return F.floor(at / F.lit(width)).cast("bigint")

    # From here on the rows of one account at one instant are one row, however many there are.
    instants = complete.groupBy(F.col(account).alias("_acct"), micros.alias("_at")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(amount).alias("_amt")
    )
    point = F.struct(F.col("_at").alias("_pos"), F.col("_n"), F.col("_amt"), F.lit(False).alias("_probe"))
    probe = F.struct(
        (F.col("_at") - F.lit(span)).alias("_pos"),
        F.lit(0).cast("bigint").alias("_n"),
        F.lit(None).cast(SUM_TYPE).alias("_amt"),
        F.lit(True).alias("_probe"),
    )
    both = instants.select("_acct", "_at", F.inline(F.array(point, probe))).withColumn("_bucket", bucket(F.col("_pos")))

    zero = F.lit(0).cast(SUM_TYPE)
    in_bucket = Window.partitionBy("_acct", "_bucket").orderBy("_pos").rangeBetween(Window.unboundedPreceding, 0)
    local = both.select(
        "_acct",
        "_at",
        "_bucket",
        "_probe",
        F.sum("_n").over(in_bucket).alias("_cnt_in"),
        F.coalesce(F.sum("_amt").over(in_bucket), zero).alias("_amt_in"),
    )

    # Per (account, bucket): data totals, zero for buckets that only hold probes.
    totals = both.groupBy("_acct", "_bucket").agg(F.sum("_n").alias("_n"), F.coalesce(F.sum("_amt"), zero).alias("_a"))
    earlier = Window.partitionBy("_acct").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_acct",
        "_bucket",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_cnt_before"),
        F.coalesce(F.sum("_a").over(earlier), zero).alias("_amt_before"),
    )

    sign = F.when(F.col("_probe"), -1).otherwise(1)
    volumes = (
        local.join(offsets, ["_acct", "_bucket"])
        .groupBy("_acct", "_at")
        .agg(
            F.sum(sign * (F.col("_cnt_before") + F.col("_cnt_in"))).cast("bigint").alias(count_name),
            F.sum(sign * (F.col("_amt_before") + F.col("_amt_in")).cast(SUM_TYPE)).cast(SUM_TYPE).alias(amount_name),
        )
    )
    result = complete.withColumn("_at", micros).join(
        volumes.withColumnRenamed("_acct", account), [account, "_at"]
    ).select(key, account, time, count_name, amount_name)
    return result.unionByName(incomplete)
