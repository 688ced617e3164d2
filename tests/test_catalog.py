"""Creating the staging namespace and table only when they are absent."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from txnlens.schema import STAGING_COLUMNS
from txnlens.sources.catalog import ensure_staging


def test_staging_table_is_created_once(spark, tmp_path):
    location = str(tmp_path / "raw_transactions")
    name = ensure_staging(spark, namespace="staging_test", location=location)
    assert name == "staging_test.raw_transactions"
    assert spark.table(name).columns == STAGING_COLUMNS
    # A made-up stored row for the test.
    row = [("t1", "n", "a", Decimal("1.00"), "m", "purchase", "l", dt.datetime(2024, 3, 1), 0, dt.datetime(2024, 3, 1))]
    spark.createDataFrame(row, spark.table(name).schema).write.insertInto(name)
    ensure_staging(spark, namespace="staging_test", location=location)
    assert spark.table(name).count() == 1


def test_store_is_read_back_from_the_catalog(spark, sf0001):
    from txnlens.sources.catalog import staging_in_catalog
    from txnlens.sources.tables import read_table

    stored = read_table(spark, sf0001, "staging_txns")
    for _ in range(2):  # the second run finds the namespace of the first and leaves it alone
        table = staging_in_catalog(spark, sf0001)
        assert table.dtypes == stored.dtypes
        assert table.exceptAll(stored).count() == stored.exceptAll(table).count() == 0


def test_missing_commit_time_is_the_time_of_insertion(spark, tmp_path):
    name = ensure_staging(spark, namespace="staging_defaults", location=str(tmp_path / "raw"))
    spark.sql(f"INSERT INTO {name} (transaction_id) VALUES ('t1')")
    assert spark.table(name).first().ingested_at is not None


def test_shuffle_width_follows_the_input():
    from txnlens.session import MIB, recommended_conf

    assert recommended_conf(10 * MIB)["spark.sql.shuffle.partitions"] == "200"
    hundred_tb = 100 * 1024 * 1024 * MIB
    assert recommended_conf(hundred_tb)["spark.sql.shuffle.partitions"] == str(hundred_tb // (256 * MIB))


def test_topic_messages_are_unkeyed_json(spark, sf0001):
    import json

    from txnlens.sources.kafka import as_messages, producer_options
    from txnlens.sources.tables import read_table

    staged = read_table(spark, sf0001, "staging_txns")
    messages = as_messages(staged)
    assert messages.columns == ["value"]
    first = json.loads(messages.first().value)
    assert list(first) == ["transaction_id", "user_name", "account_number", "amount", "merchant",
                           "transaction_type", "location", "timestamp", "is_fraud"]
    opts = producer_options("broker:9092", "bank-transactions")
    assert opts["kafka.acks"] == "all" and opts["kafka.retries"] == "3" and opts["topic"] == "bank-transactions"
