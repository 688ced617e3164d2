"""Properties: brute-force window, exact round trips, partition independence, gate blocking writes."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from txnlens.operators import cleaning, events, ml, rolling
from txnlens.schema import BASE_COLUMNS
from txnlens.sources.csv import read_transactions_csv, write_transactions_csv
from txnlens.sources.tables import read_table


def _brute_force(rows, days=7):
    span = dt.timedelta(days=days)
    out = {}
    for tid, acct, ts, amt in rows:
        if acct is None or ts is None:
            out[tid] = (None, None)
            continue
        mates = [a for (_, b, t, a) in rows if b == acct and t is not None and ts - span < t <= ts]
        out[tid] = (len(mates), sum(mates, Decimal("0")))
    return out


@pytest.mark.parametrize("bucket_seconds", [None, 0.5, 1, 3600, 86400, 30 * 86400])
def test_rolling_volume_matches_brute_force(spark, bucket_seconds):
    rnd = random.Random(str(bucket_seconds))
    start = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(300):
        acct = rnd.choice(["hot", "hot", "hot", "b", "c", None])
        ts = start + dt.timedelta(seconds=rnd.choice([0, 1, 604800, 604799, rnd.randrange(0, 30 * 86400)]))
        if i % 50 == 0:
            ts = None
        rows.append((f"id{i}", acct, ts, Decimal(rnd.randrange(1, 100000)) / 100))
    df = spark.createDataFrame(rows, "transaction_id string, account_number string, timestamp timestamp_ntz, amount decimal(12,2)")
    got = {r.transaction_id: (r.txn_count_7d, r.amount_7d) for r in rolling.rolling_volume(df, bucket_seconds=bucket_seconds).collect()}
    assert got == _brute_force(rows)


def test_adaptive_buckets_split_a_busy_hour(spark):
    rows = [(f"id{i}", "hot", dt.datetime(2024, 3, 1, 10, 0, i % 60), Decimal("1.00")) for i in range(600)]
    df = spark.createDataFrame(rows, "transaction_id string, account_number string, timestamp timestamp_ntz, amount decimal(12,2)")
    assert rolling.bucket_width_micros(df, "account_number", "timestamp", 100) == 3600 * 1_000_000 // 6
    got = {r.transaction_id: (r.txn_count_7d, r.amount_7d) for r in rolling.rolling_volume(df, rows_per_bucket=100).collect()}
    assert got == _brute_force(rows)


def test_rolling_volume_ignores_partitioning(spark, sf001):
    kept = cleaning.clean_transactions(read_table(spark, sf001, "staging_txns"))
    a = sorted(tuple(r) for r in rolling.rolling_volume(kept).collect())
    b = sorted(tuple(r) for r in rolling.rolling_volume(kept.repartition(3)).collect())
    assert a == b


def test_csv_round_trip_keeps_every_value(spark, tmp_path):
    # Made-up rows with awkward text for the test.
    rows = [
        ("id,1", ' Quote "Q" ', "00012345", Decimal("0.01"), "", "purchase", "Zürich, 東京", dt.datetime(2024, 3, 1, 1, 2, 3, 456789), 1),
        ("", None, None, None, None, None, None, dt.datetime(2024, 3, 2), None),
        ("id3", "한글 이름", "0", Decimal("-5.00"), "  two  spaces ", "", "x", dt.datetime(2024, 3, 3, 0, 0, 0, 1), 0),
    ]
    df = spark.createDataFrame(
        rows,
        "transaction_id string, user_name string, account_number string, amount decimal(12,2), merchant string, "
        "transaction_type string, location string, timestamp timestamp_ntz, is_fraud smallint",
    )
    path = str(tmp_path / "out")
    write_transactions_csv(df, path)
    write_transactions_csv(df, path)
    back = read_transactions_csv(spark, path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)
    with open(next(p for p in (tmp_path / "out").iterdir() if p.name.endswith(".csv"))) as fh:
        assert fh.readline().strip() == ",".join(BASE_COLUMNS)


def test_csv_missing_path_fails(spark, tmp_path):
    with pytest.raises(Exception):
        read_transactions_csv(spark, str(tmp_path / "absent.csv")).collect()


def test_encoded_events_decode_to_the_source(spark, sf001):
    staged = read_table(spark, sf001, "staging_txns").select(*BASE_COLUMNS)
    encoded = events.encode_events_json(staged).withColumn("log_offset", F.monotonically_increasing_id())
    decoded = events.decode_events(encoded.select("log_offset", "value"))
    assert decoded.where(~F.col("decoded")).count() == 0
    back = sorted((tuple(r) for r in decoded.select(*BASE_COLUMNS).collect()), key=repr)
    assert back == sorted((tuple(r) for r in staged.collect()), key=repr)


def test_split_depends_only_on_the_id(spark, sf001):
    h = read_table(spark, sf001, "txn_history")
    a = {(r.transaction_id, r.split) for r in ml.train_test_split(h).collect()}
    b = {(r.transaction_id, r.split) for r in ml.train_test_split(h.repartition(5).orderBy(F.rand(1))).collect()}
    assert a == b
    assert len({tid for tid, _ in a}) == len(a)


def test_split_share_is_a_fifth(spark):
    df = spark.range(20000).select(F.col("id").cast("string").alias("transaction_id"))
    share = ml.train_test_split(df).agg(F.avg((F.col("split") == "test").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.01


def test_feature_choice_skips_booleans(spark, sf001):
    h = read_table(spark, sf001, "txn_history")
    cats = ml.category_list(h)
    encoded = ml.one_hot(h, cats)
    assert ml.feature_columns(encoded.schema) == ["amount"]
    assert ml.feature_columns(encoded.schema, include_indicators=True) == ["amount"] + [f"transaction_type_{c}" for c in cats[1:]]
    width = len(h.columns)
    for row in encoded.where(F.col("transaction_type").isNull() | (F.col("transaction_type") == cats[0])).collect():
        assert not any(row[width:])
    for row in encoded.where(F.col("transaction_type") == cats[-1]).limit(5).collect():
        assert list(row[width:]) == [False] * (len(cats) - 2) + [True]


def test_cleaning_is_idempotent_and_counts_add_up(spark, sf001):
    from txnlens.operators import aggregates, enrichment

    staged = read_table(spark, sf001, "staging_txns")
    once = cleaning.clean_transactions(staged)
    twice = cleaning.clean_transactions(once)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    kept = once.count()
    rates = aggregates.merchant_fraud_rates(once).agg(F.sum("total_transactions")).first()[0]
    matrix = aggregates.risk_bucket_matrix(enrichment.enrich_transactions(once)).agg(F.sum("transactions")).first()[0]
    assert rates == matrix == kept


def test_split_is_disjoint_and_complete(spark, sf001):
    h = read_table(spark, sf001, "txn_history")
    split = ml.train_test_split(h)
    assert split.count() == h.count()
    assert {r.split for r in split.select("split").distinct().collect()} == {"train", "test"}
    both = split.where("split = 'train'").select("transaction_id").intersect(split.where("split = 'test'").select("transaction_id"))
    assert both.count() == 0
