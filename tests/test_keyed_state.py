"""Streams with keyed state: first arrivals and live account volume across batches and restarts."""

from __future__ import annotations

import numpy as np
import pytest

from tests.test_streaming import body
from txnlens.sources.tables import read_messages_stream
from txnlens.streaming.keyed_state import WEEK, on_own_stretch, trailing_volume

# Made-up messages. The first part holds a repeat that comes before its original in the file.
PARTS = [
    [(2, body("t1", merchant="later")), (0, body("t1", merchant="first")), (1, body("t2", ts="2024-03-20T00:00:00"))],
    [(3, body("t1", merchant="replay")), (4, body("t3", ts="2024-03-11T00:00:00")), (5, body("t4", ts=None)), (6, "{bad")],
    [(7, body("t5", ts="2024-03-17T12:00:00.000001")), (8, body("t6", account_number=None)), (9, body("t7", amount=0))],
]


def runs(spark, job, folder, parts):
    """The job's rows after each part of the log; every run but the first resumes."""
    for part in parts:
        rows = spark.createDataFrame(part, "log_offset bigint, value string").selectExpr("log_offset", "current_timestamp() AS publish_ts", "value")
        rows.coalesce(1).write.mode("append").parquet(f"{folder}/topic")
        yield job(spark, "", messages=read_messages_stream(spark, f"{folder}/topic"), folder=f"{folder}/run").collect()


@pytest.mark.parametrize("sizes", [[1300], [1, 0, 700, 599]])
def test_trailing_volume_equals_brute_force(sizes):
    rng = np.random.default_rng(5)
    times, cents = rng.integers(-4, 12, 1300) * (WEEK // 4), rng.integers(1, 10**12, 1300)
    stored, found = (np.zeros(0, np.int64),) * 2, []
    for start, size in zip(np.cumsum([0, *sizes]), sizes):
        counts, sums, *stored = trailing_volume(times[start : start + size], cents[start : start + size], *stored)
        found += zip(counts.tolist(), sums.tolist())
    for i, got in enumerate(found):
        seen = (times[: i + 1] <= times[i]) & (times[: i + 1] > times[i] - WEEK)
        assert got == (seen.sum(), cents[: i + 1][seen].sum())
    assert len(found) == 1300 and (np.diff(stored[0]) >= 0).all()


def test_accounts_of_one_group_do_not_mix():
    known, stored, events, found = [], (np.zeros(0, np.int64),) * 2, [], []
    rng = np.random.default_rng(6)
    for names in (["a", "b", "A"], ["c\0", "b", "c", "a"]):
        accounts = rng.choice(np.array(names, object), 700)
        times, cents = (9 * 4 + rng.integers(0, 8, 700)) * (WEEK // 4), rng.integers(1, 10**6, 700)
        counts, sums, *stored = trailing_volume(on_own_stretch(accounts, times, 10, known), cents, *stored)
        events += zip(accounts, times.tolist(), cents.tolist())
        found += zip(counts.tolist(), sums.tolist())
    assert sorted(known) == ["A", "a", "b", "c", "c\0"]
    for i, (account, time, _) in enumerate(events):
        seen = [c for a, t, c in events[: i + 1] if a == account and time - WEEK < t <= time]
        assert found[i] == (len(seen), sum(seen))
