"""Stream ingest over a file-backed message log: repeats, rejects, restarts and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
from decimal import Decimal

import pyarrow as pa
import pytest
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from txnlens.schema import staging_schema
from txnlens.sources.tables import read_messages_stream
from txnlens.streaming.downstream import CleanTableAppender, MerchantRiskUpdater
from txnlens.streaming.ingest import IngestSink, dedup_store, run_ingest, staging_store

T0 = dt.datetime(2024, 3, 10, 12, 0, 0)


def body(tid, amount=10.5, merchant="M1", ts="2024-03-10T12:00:00.000001", label=0, **extra):
    # Made-up transaction for the test.
    rec = {
        "transaction_id": tid, "user_name": "Test Holder", "account_number": "TEST00000000000001",
        "amount": amount, "merchant": merchant, "transaction_type": "purchase", "location": "Testville",
        "timestamp": ts, "is_fraud": label,
    }
    rec.update(extra)
    return json.dumps(rec)


FILES = [
    [(0, body("t1")), (1, body("t2", amount=6000, label=1)), (2, body("t1")), (3, body("s1", amount=99))],
    [(4, body("t3", amount=-4)), (5, "{bad"), (6, body("t2", amount=6001))],
    [(7, body("t4", ts="2024-03-07T09:00:00")), (8, body(None)), (9, body("t3", amount=5))],
]


def write_log_file(folder, name, rows):
    table = pa.table(
        {
            "log_offset": pa.array([r[0] for r in rows], pa.int64()),
            "publish_ts": pa.array([T0 + dt.timedelta(seconds=r[0]) for r in rows], pa.timestamp("us", tz="UTC")),
            "value": pa.array([r[1] for r in rows], pa.string()),
        }
    )
    path = f"{folder}/{name}.parquet"
    pq.write_table(table, path)
    # The file source takes files in modification order; give each file its own second.
    stamp = T0.timestamp() + rows[0][0]
    os.utime(path, (stamp, stamp))


def base_store(spark):
    # Made-up stored rows for the test.
    rows = [
        ("s1", "Stored Holder", "TEST00000000000009", Decimal("1.00"), "M1", "purchase", "X", T0, 0, T0),
        ("s2", "Stored Holder", "TEST00000000000009", Decimal("2.00"), "M2", "purchase", "X", T0, 1, T0),
    ]
    return spark.createDataFrame(rows, staging_schema())


def clock(batch_id):
    return dt.datetime(2024, 3, 11, 0, 0, batch_id % 60, tzinfo=dt.timezone.utc)


def make_sink(spark, tmp, base, downstream=None):
    store = staging_store(spark, f"{tmp}/store", base)
    return store, IngestSink(
        spark,
        store,
        rejects_root=f"{tmp}/rejects",
        audit_root=f"{tmp}/audit",
        clock=clock,
        downstream=downstream or [],
    )


def test_restart_resumes_and_stores_each_id_once(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    write_log_file(log_dir, "f0", FILES[0])
    base = base_store(spark)
    store, sink = make_sink(spark, tmp_path, base)
    stream = read_messages_stream(spark, str(log_dir), max_files_per_trigger=1)
    run_ingest(stream, sink, f"{tmp_path}/ck").awaitTermination()
    assert sorted(r.transaction_id for r in store.read().collect()) == ["s1", "s2", "t1", "t2"]

    write_log_file(log_dir, "f1", FILES[1])
    write_log_file(log_dir, "f2", FILES[2])
    stream = read_messages_stream(spark, str(log_dir), max_files_per_trigger=1)
    run_ingest(stream, sink, f"{tmp_path}/ck").awaitTermination()
    stored = {r.transaction_id: r for r in store.read().collect()}
    assert sorted(stored) == ["s1", "s2", "t1", "t2", "t3", "t4"]
    assert stored["s1"].amount == Decimal("1.00")
    assert stored["t2"].amount == Decimal("6000.00")
    assert stored["t3"].amount == Decimal("-4.00")
    assert stored["t4"].timestamp is not None

    rejects = sorted((r.log_offset, r.reason) for r in spark.read.parquet(f"{tmp_path}/rejects/batch_id=*").collect())
    assert rejects == [(5, "malformed"), (8, "null_key")]
    audit = spark.read.parquet(f"{tmp_path}/audit/batch_id=*").agg(
        *[F.sum(c).alias(c) for c in ["messages_read", "rejected", "accepted", "duplicates_skipped", "stored_new"]]
    ).first()
    assert tuple(audit) == (10, 2, 8, 4, 4)


def test_replayed_batch_adds_nothing(spark, tmp_path):
    base = base_store(spark)
    store, sink = make_sink(spark, tmp_path, base)
    rows = [(o, T0, v) for o, v in FILES[0] + FILES[1]]
    batch = spark.createDataFrame(rows, "log_offset bigint, publish_ts timestamp, value string")
    sink(batch, 0)
    first = sorted(tuple(r) for r in store.read().collect())
    sink(batch, 0)
    assert sorted(tuple(r) for r in store.read().collect()) == first
    sink(batch, 1)
    assert store.read().count() == len(first)
    assert sorted(r.transaction_id for r in store.read().collect()) == ["s1", "s2", "t1", "t2", "t3"]


def test_first_arrival_wins_inside_one_batch(spark, tmp_path):
    store = dedup_store(spark, f"{tmp_path}/dedup")
    sink = IngestSink(spark, store, stamp=False)
    rows = [(9, T0, body("x", amount=2)), (3, T0, body("x", amount=1)), (5, T0, body("y"))]
    sink(spark.createDataFrame(rows, "log_offset bigint, publish_ts timestamp, value string"), 0)
    got = {r.transaction_id: (r.log_offset, r.amount) for r in store.read().collect()}
    assert got == {"x": (3, Decimal("1.00")), "y": (5, Decimal("10.50"))}


def test_clean_table_and_merchant_rates_follow_the_store(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    for i, rows in enumerate(FILES):
        write_log_file(log_dir, f"f{i}", rows)
    base = base_store(spark)
    clean = CleanTableAppender(spark, f"{tmp_path}/clean")
    clean.initialise(base)
    risk = MerchantRiskUpdater(spark, f"{tmp_path}/risk")
    risk.initialise(base)
    store, sink = make_sink(spark, tmp_path, base, [clean, risk])
    run_ingest(read_messages_stream(spark, str(log_dir), max_files_per_trigger=1), sink, f"{tmp_path}/ck").awaitTermination()
    assert sorted(r.transaction_id for r in clean.read().collect()) == ["s1", "s2", "t1", "t2", "t4"]
    levels = {r.transaction_id: r.risk_level for r in clean.read().collect()}
    assert levels["t2"] == "HIGH"
    rates = {r.merchant: (r.total_transactions, r.fraud_count) for r in risk.read().collect()}
    assert rates == {"M1": (4, 1), "M2": (1, 1)}


def test_merchant_rates_resume_after_a_restart(spark, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    write_log_file(log_dir, "f0", FILES[0])
    base = base_store(spark)
    risk = MerchantRiskUpdater(spark, f"{tmp_path}/risk")
    risk.initialise(base)
    store, sink = make_sink(spark, tmp_path, base, [risk])
    run_ingest(read_messages_stream(spark, str(log_dir), max_files_per_trigger=1), sink, f"{tmp_path}/ck").awaitTermination()

    write_log_file(log_dir, "f1", FILES[1])
    write_log_file(log_dir, "f2", FILES[2])
    resumed = MerchantRiskUpdater(spark, f"{tmp_path}/risk")
    store, sink = make_sink(spark, tmp_path, base, [resumed])
    run_ingest(read_messages_stream(spark, str(log_dir), max_files_per_trigger=1), sink, f"{tmp_path}/ck").awaitTermination()
    rates = {r.merchant: (r.total_transactions, r.fraud_count) for r in resumed.read().collect()}
    assert rates == {"M1": (4, 1), "M2": (1, 1)}


def test_ingest_creates_the_staging_table_once(spark, tmp_path):
    batch = lambda rows: spark.createDataFrame([(o, T0, v) for o, v in rows], "log_offset bigint, publish_ts timestamp, value string")
    ids = lambda: sorted(r.transaction_id for r in spark.table("staging_run.raw_transactions").collect())
    for batch_id, rows in enumerate(FILES[:2]):  # the second store is that of a restarted run
        store = staging_store(spark, f"{tmp_path}/store", base_store(spark), "staging_run")
        assert ids() == [[], ["t1", "t2"]][batch_id]
        IngestSink(spark, store, clock=clock)(batch(rows), batch_id)
    assert ids() == ["t1", "t2", "t3"]
    spark.sql("DROP TABLE staging_run.raw_transactions")  # as in a new session, whose catalog knows nothing yet
    staging_store(spark, f"{tmp_path}/store", base_store(spark), "staging_run")
    assert ids() == ["t1", "t2", "t3"]
