"""Queries whose rows are not fixed exactly: checked by their laws and with injected clocks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from txnlens.plans import batch, ingest
from txnlens.schema import BASE_COLUMNS

CLOCK = dt.datetime(2024, 4, 1, 12, 34, 56, tzinfo=dt.timezone.utc)


def test_top_ten_outrank_the_rest(spark, sf001):
    top = batch.top_risky_merchants(spark, sf001).collect()
    everyone = batch.cleaned_merchant_risk(spark, sf001).collect()
    assert len(top) == 10
    chosen = {r.merchant for r in top}
    lowest_chosen = min(r.fraud_rate_pct for r in top if r.fraud_rate_pct is not None)
    others = [r.fraud_rate_pct for r in everyone if r.merchant not in chosen and r.fraud_rate_pct is not None]
    assert all(lowest_chosen >= o for o in others)
    full = {r.merchant: tuple(r) for r in everyone}
    assert all(full[r.merchant] == tuple(r) for r in top)


def _rows(df):
    return {tuple(r) for r in df.collect()}


def test_cleaning_keeps_one_valid_row_per_id(spark, sf001):
    history = batch.history(spark, sf001)
    out = batch.clean_transactions(spark, sf001)
    valid = history.where((F.col("amount") > 0) & F.col("transaction_id").isNotNull())
    assert out.count() == out.select("transaction_id").distinct().count()
    assert {r.transaction_id for r in out.collect()} == {r.transaction_id for r in valid.collect()}
    assert _rows(out) <= _rows(valid)


def test_dedup_keeps_one_row_per_id_with_nulls_as_one_group(spark, sf001):
    history = batch.history(spark, sf001)
    out = batch.dedup_by_id(spark, sf001)
    ids = [r.transaction_id for r in out.collect()]
    assert len(ids) == len(set(ids))
    assert set(ids) == {r.transaction_id for r in history.select("transaction_id").collect()}
    assert _rows(out) <= _rows(history)


def test_conformed_rows_carry_one_ingest_time(spark, sf001):
    out = ingest.conform_staging(spark, sf001, ingested_at=CLOCK)
    assert out.select("ingested_at").distinct().count() == 1
    assert_same_rows(out.drop("ingested_at"), sf001, ingest.CONFORMED_ROWS_SQL)


def test_encoded_bodies_hold_the_nine_fields_in_order(spark, sf001):
    import json

    for r in ingest.encode_events_json(spark, sf001).limit(50).collect():
        assert list(json.loads(r.value)) == BASE_COLUMNS


def test_rule_scores_rank_fraud_above_chance(spark, sf001):
    from txnlens.operators import ml

    staged = batch.staged(spark, sf001).withColumn("fraud_score", (F.col("amount") / 250000).cast("double"))
    assert ml.area_under_roc(staged) > 0.5
