"""Physical plans: filters reach the scan, columns are pruned, no Python runs per row."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from txnlens.operators import cleaning, events
from txnlens.plans import batch, ingest
from txnlens.sources.tables import read_table


def formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


plan_text = formatted


def test_amount_filter_reaches_the_scan(spark, sf001):
    text = formatted(cleaning.filter_positive_amount(read_table(spark, sf001, "staging_txns")))
    assert "PushedFilters: [IsNotNull(amount), GreaterThan(amount,0.00)]" in text


def test_cleaning_filters_reach_the_scan(spark, sf001):
    text = formatted(cleaning.clean_transactions(read_table(spark, sf001, "txn_history")))
    assert "IsNotNull(transaction_id)" in text and "GreaterThan(amount,0.00)" in text


def test_merchant_rates_read_three_columns(spark, sf001):
    text = formatted(batch.merchant_fraud_rates(spark, sf001))
    assert "ReadSchema: struct<amount:decimal(12,2),merchant:string,is_fraud:smallint>" in text


@pytest.mark.parametrize(
    "query",
    [batch.merchants_by_risk, batch.rolling_7d_volume, ingest.decode_events_json, ingest.new_rows_only],
)
def test_no_python_evaluation(spark, sf001, query):
    text = plan_text(query(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text and "MapInPandas" not in text


def test_first_arrival_limit_runs_before_the_shuffle(spark, sf001):
    accepted = events.accepted_events(read_table(spark, sf001, "txn_messages"))
    text = formatted(events.first_arrivals(accepted))
    # One limit per map partition before the exchange, one after it.
    assert text.count("WindowGroupLimit (") == 2


def test_stored_ids_come_from_pruned_buckets_of_the_index(spark, sf001, tmp_path):
    from txnlens.streaming.ingest import staging_store

    store = staging_store(spark, str(tmp_path / "store"), read_table(spark, sf001, "staging_txns"))
    accepted = events.accepted_events(read_table(spark, sf001, "txn_messages"))
    arrivals = events.first_arrivals(accepted)
    left = events.new_rows_only(arrivals, store.stored_keys(arrivals, before_batch=0))
    text = formatted(left)
    assert re.search(r"PartitionFilters: \[.*bucket", text) and "hint" not in text.lower()
    assert "merchant" not in text.split("store-keys")[1].split("ReadSchema")[1].splitlines()[0]
    expected = events.first_arrivals(events.new_rows_only(accepted, store.read()))
    assert sorted(r.log_offset for r in left.collect()) == sorted(r.log_offset for r in expected.collect())


def test_failed_gates_stop_their_runs(spark, sf0001, caplog):
    from txnlens.plans import quality

    quality.quality_gate(spark, sf0001)
    quality.strict_precheck(spark, sf0001)
    stopped = [r.getMessage() for r in caplog.records if "stopped" in r.getMessage()]
    assert len(stopped) == 2
    assert "pii_masked_accounts" in stopped[0] and "pii_masked_names" in stopped[0] and "no_negative_amounts" in stopped[1]
