"""Order and limits of arrival: partitions, strict ingest, appended logs, bursts, missing shared folders."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from types import SimpleNamespace

import pytest

from tests.test_streaming import body
from txnlens.operators import ml, rolling
from txnlens.sources.tables import append_messages
from txnlens.streaming.ingest import IngestSink, UnstorableMessage, staging_store
from txnlens.workspace import shared_dir

MESSAGES = "partition int, log_offset bigint, value string"


def test_partition_and_offset_decide_the_first_arrival(spark, tmp_path):
    rows = [(1, 0, body("t1", merchant="second")), (0, 0, body("t1", merchant="first")), (0, 1, body("t1", merchant="third"))]
    for i, order in enumerate((rows, rows[::-1])):
        store = staging_store(spark, str(tmp_path / f"store{i}"), None)
        IngestSink(spark, store)(spark.createDataFrame(order, MESSAGES), 0)
        assert [r.merchant for r in store.read().collect()] == ["first"]


def test_strict_ingest_stores_what_comes_before_the_bad_message(spark, tmp_path):
    rows = [(0, 0, body("t1")), (0, 1, body("t2")), (0, 2, "{bad"), (0, 3, body("t3")), (0, 4, body(None))]
    store = staging_store(spark, str(tmp_path / "store"), None)
    sink = IngestSink(spark, store, strict=True)
    stored = []
    for _ in range(2):  # the second call is a restart on the same log
        with pytest.raises(UnstorableMessage, match="log_offset 2 cannot be stored: malformed"):
            sink(spark.createDataFrame(rows, MESSAGES), 0)
        stored.append(sorted(map(tuple, store.read().collect())))
    assert [r[0] for r in stored[0]] == ["t1", "t2"]
    assert stored[0] == stored[1]


def test_appended_messages_get_new_offsets(spark, tmp_path):
    path = str(tmp_path / "log")
    for _ in range(2):
        append_messages(spark.createDataFrame([("a",), ("b",)], "value string"), path)
    offsets = [r.log_offset for r in spark.read.parquet(path).collect()]
    assert len(set(offsets)) == len(offsets) == 4


def test_a_burst_at_one_instant_counts_in_full_for_each_of_its_rows(spark):
    at = dt.datetime(2024, 3, 1)
    burst = spark.range(20_000).selectExpr("cast(id as string) transaction_id", "'hot' account_number", "1.25BD amount")
    rows = burst.crossJoin(spark.createDataFrame([(at,)], "timestamp timestamp_ntz"))
    got = rolling.rolling_volume(rows).select("txn_count_7d", "amount_7d").distinct().collect()
    assert [tuple(r) for r in got] == [(20_000, Decimal("25000.00"))]


def test_a_cluster_session_must_name_a_shared_folder():
    context = SimpleNamespace(master="spark://host:7077", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf=SimpleNamespace(get=lambda name, default: default), sparkContext=context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(session)


def test_thresholds_count_alerts_above_them(spark):
    scored = spark.createDataFrame([(0.9, 1), (0.5, 1), (0.4, 0), (0.95, 0)], "fraud_score double, is_fraud smallint")
    got = ml.threshold_tradeoff(scored, [Decimal("0.30"), Decimal("0.50"), Decimal("0.99")]).collect()
    assert [tuple(r) for r in got] == [
        (Decimal("0.30"), 4, 2, 0.5, 1.0),
        (Decimal("0.50"), 2, 1, 0.5, 0.5),
        (Decimal("0.99"), 0, 0, 0.0, 0.0),
    ]
