"""Synthetic transactions: deterministic, partition-independent, with the profile's rates."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import functions as F

from txnlens.operators.synthetic import synthesize_transactions
from txnlens.schema import BASE_COLUMNS

NOW = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def test_same_rows_whatever_the_partitioning(spark):
    a = synthesize_transactions(spark, 2000, now=NOW, num_partitions=1)
    b = synthesize_transactions(spark, 2000, now=NOW, num_partitions=7)
    assert a.columns == BASE_COLUMNS
    assert {uuid.UUID(r.transaction_id).version for r in a.collect()} == {4}
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_history_profile(spark):
    df = synthesize_transactions(spark, 40000, profile="history", now=NOW)
    s = df.agg(
        F.min("amount").alias("lo"), F.max("amount").alias("hi"),
        F.avg(F.when(F.col("amount") > 3000, F.col("is_fraud"))).alias("p_high"),
        F.avg(F.when(F.col("amount") <= 3000, F.col("is_fraud"))).alias("p_low"),
        F.countDistinct("transaction_id").alias("ids"),
        F.min("timestamp").alias("first"), F.max("timestamp").alias("last"),
    ).first()
    assert s.lo >= 1 and s.hi <= 5000
    assert abs(s.p_high - 0.30) < 0.02 and abs(s.p_low - 0.05) < 0.01
    assert s.ids == 40000
    assert s.first >= dt.datetime(2024, 3, 2) and s.last <= dt.datetime(2024, 4, 1)
    assert {r.transaction_type for r in df.select("transaction_type").distinct().collect()} == {"purchase", "transfer", "withdrawal"}


def test_event_profile(spark):
    df = synthesize_transactions(spark, 20000, profile="event", now=NOW)
    s = df.agg(F.max("amount").alias("hi"), F.avg(F.when(F.col("amount") > 5000, F.col("is_fraud"))).alias("p")).first()
    assert s.hi <= 9999 and abs(s.p - 0.30) < 0.03
