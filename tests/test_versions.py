"""Tables that are published together, and corrections that change them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnlens.operators import events
from txnlens.operators.cleaning import clean_transactions
from txnlens.plans import corrections
from txnlens.schema import staging_schema
from txnlens.sources.tables import read_table

NOON = dt.datetime(2024, 3, 10, 12)


def stored_rows(spark, *rows):
    """Made-up stored transactions for the test: id, amount and merchant."""
    return spark.createDataFrame([(i, "Test Holder", "TEST00000000000001", Decimal(a), m, "purchase", "X", NOON, 0, NOON) for i, a, m in rows], staging_schema())


def test_the_last_version_that_is_no_retry_holds(spark, tmp_path):
    stored = stored_rows(spark, ("a", "1.00", "M1"), ("b", "5.00", "M2"), ("c", "7.00", "M3"))
    message = lambda i, amount, merchant, at: stored_rows(spark, (i, amount, merchant)).withColumn("log_offset", F.lit(at).cast("bigint"))
    log = message("a", "2.00", "M1", 1)
    # The first correction of "a" is sent again after a later one; "b" is only repeated; "c" becomes invalid; "d" is new.
    for row in (("a", "3.00", "M1", 2), ("a", "2.00", "M1", 3), ("b", "5.00", "M2", 4), ("c", "-7.00", "M3", 5), ("d", "9.00", None, 6), ("d", "8.00", None, 7)):
        log = log.unionByName(message(*row))
    changed = corrections.publish_corrections(spark, stored, log, str(tmp_path / "a")).collect()
    amounts = {r.merchant: (r.old_transactions, r.new_transactions, r.old_avg_amount, r.new_avg_amount) for r in changed}
    assert amounts == {"M1": (1, 1, Decimal("1.00"), Decimal("3.00")), "M3": (1, None, Decimal("7.00"), None), None: (1, 1, Decimal("9.00"), Decimal("8.00"))}
    corrected = spark.read.parquet(str(tmp_path / "a" / "corrected_store"))
    assert corrected.count() == 4 and corrected.where("ingested_at IS NULL").count() == 0

    retries = log.where("log_offset = 4")
    assert corrections.publish_corrections(spark, stored, retries, str(tmp_path / "b")).count() == 0


def test_corrections_match_sql(spark, sf0001):
    from tests.compare import assert_same_rows

    assert_same_rows(corrections.apply_corrections(spark, sf0001), sf0001, corrections.APPLY_CORRECTIONS_SQL)


def test_cleaning_the_versions_moves_no_rows(spark, sf0001):
    log = events.accepted_events(read_table(spark, sf0001, "txn_messages"))
    ends = corrections.first_and_last_versions(read_table(spark, sf0001, "staging_txns"), log).persist()
    try:
        assert ends.count() == ends.select("transaction_id").distinct().count()
        assert ends.where("last.position <= first.position").count() == 0
        rows = corrections.version_rows(ends, F.coalesce("last", "first"), NOON)
        cleaned = clean_transactions(rows)
        assert cleaned.count() > 0
        plan = cleaned._jdf.queryExecution().executedPlan().toString().partition("InMemoryTableScan")[0]
        assert "Aggregate" in plan and "Exchange" not in plan
    finally:
        ends.unpersist()
