"""Streams that remember earlier events in Spark's keyed state instead of reading their own output back.

They suit sinks that can only be written to, such as another topic. State is restored from the query's checkpoint after a
restart, and a replayed batch gives the rows it gave before. Nothing expires: an id or an event counts however late it comes.

**First arrivals** need the ids seen so far. Spark's de-duplication keeps the first row that reaches it, so the rows of each batch are
dealt by id and sorted by log position before. Spark refuses any sort in a stream, as a stream has no overall order; the order inside
one partition of one batch is well defined, so these queries start with that check off.

**Account volume** needs, for each event, the account's events of the seven days up to it that had arrived by then. State is kept
per group of accounts and week. An event is stored under its own week and the next one, so every event finds all it needs under its own
week, a busy account is spread over its weeks, and a batch touches only the weeks that its events fall into. Accounts share groups since
each group costs a call of Python: with one for each account these calls would take most of the time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators.cleaning import filter_positive_amount
from txnlens.operators.events import accepted_events, log_position

WEEK = 7 * 86_400_000_000  # microseconds
BLOCK = 512  # events compared with each other at once
SPREAD = 256  # groups for events without account or time, which need no state
ACCOUNT_GROUPS = 1024  # for each week; a running query's state depends on it
SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.unsupportedOperationCheck": "false",
}


@contextmanager
def keyed_state_settings(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state in RocksDB and may sort each batch; the session's own settings stay as they were."""
    before = {name: spark.conf.get(name) for name in SETTINGS}
    try:
        for name, value in SETTINGS.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def first_arrival_stream(messages: DataFrame) -> DataFrame:
    """Accepted messages of a stream, each transaction id once: the message that comes first in the log."""
    position = log_position(messages)
    accepted = accepted_events(messages, keep=position)
    return accepted.repartition("transaction_id").sortWithinPartitions(*position).dropDuplicates(["transaction_id"])


def trailing_volume(
    times: np.ndarray, cents: np.ndarray, stored_times: np.ndarray, stored_cents: np.ndarray, span: int = WEEK
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Count and sum of what each event finds in ``(time - span, time]`` on arrival, and the stored events afterwards.

    Events come in order of arrival, stored ones in order of time.
    """
    counts, sums = np.zeros(len(times), np.int64), np.zeros(len(times), np.int64)
    for start in range(0, len(times), BLOCK):
        part = slice(start, start + BLOCK)
        t, c = times[part], cents[part]
        totals = np.concatenate([[0], np.cumsum(stored_cents)])
        low, high = np.searchsorted(stored_times, t - span, "right"), np.searchsorted(stored_times, t, "right")
        # In the same block: rows are the events that look, columns those that have arrived by then.
        seen = np.tril((t[None, :] <= t[:, None]) & (t[None, :] > t[:, None] - span))
        counts[part] = high - low + seen.sum(axis=1)
        sums[part] = totals[high] - totals[low] + np.where(seen, c[None, :], 0).sum(axis=1)
        by_time = np.argsort(t, kind="stable")
        places = np.searchsorted(stored_times, t[by_time], "right")
        stored_times, stored_cents = np.insert(stored_times, places, t[by_time]), np.insert(stored_cents, places, c[by_time])
    return counts, sums, stored_times, stored_cents


def on_own_stretch(accounts: np.ndarray, times: np.ndarray, slot: int, known: list[str]) -> np.ndarray:
    """``times`` moved so that each account has a stretch of time to itself, with a free week before it.

    All times lie in the week ``slot`` or the one before. Accounts are numbered in ``known``, which gets the new ones.
    """
    numbers = {name: i for i, name in enumerate(known)}
    places = np.array([numbers.setdefault(name, len(numbers)) for name in accounts], np.int64)
    known[:] = numbers
    return times - (slot - 1) * WEEK + places * 3 * WEEK


def account_volume_stream(messages: DataFrame) -> DataFrame:
    """First arrivals with a positive amount, each with its account's seven-day count and amount as known on arrival.

    Later arrivals never change a row. Without account or time both figures are NULL. Amounts are summed in whole cents, exactly up to
    9.2 * 10**16 currency units per account and week.
    """
    position = log_position(messages)
    kept = filter_positive_amount(first_arrival_stream(messages))
    complete = F.col("account_number").isNotNull() & F.col("timestamp").isNotNull()
    micros = F.unix_micros("timestamp")
    week = F.floor(micros / F.lit(WEEK))
    anywhere = F.pmod(F.xxhash64("transaction_id"), F.lit(SPREAD))
    events = kept.select(
        *position,
        "transaction_id",
        "account_number",
        micros.cast("string").alias("micros"),  # as text, since pandas has no whole numbers with gaps
        F.coalesce(micros, F.lit(0)).alias("at"),
        (F.col("amount") * 100).cast("bigint").alias("cents"),
        F.when(complete, F.pmod(F.xxhash64("account_number"), F.lit(ACCOUNT_GROUPS))).otherwise(-1).alias("accounts"),
        F.posexplode(F.when(complete, F.array(week, week + 1)).otherwise(F.array(anywhere))).alias("copy", "slot"),
    )
    # The copy for the next week gives no row of its own.
    events = events.withColumns({c: F.when(F.col("copy") == 0, F.col(c)) for c in ("transaction_id", "micros")})
    carried = [*position, "transaction_id", "account_number", "micros"]

    def follow(key, batches, state):
        # Many groups have few rows, so plain arrays are used: building data frames would take most of the time.
        batches = list(batches)
        rows = {c: np.concatenate([b[c].to_numpy() for b in batches]) for c in batches[0].columns}
        order = np.lexsort([rows[c] for c in reversed(position)])
        asked = rows["copy"][order] == 0  # the others only count for later events
        figures = dict.fromkeys(["txn_count_7d", "cents_7d"])
        if key[0] >= 0:
            names, *stored = state.get if state.exists else ("[]", b"", b"")
            known = json.loads(names)
            at = on_own_stretch(rows["account_number"][order], rows["at"][order], key[1], known)
            counts, sums, times, cents = trailing_volume(at, rows["cents"][order], *[np.frombuffer(s, np.int64) for s in stored])
            state.update((json.dumps(known), times.tobytes(), cents.tobytes()))
            figures = {"txn_count_7d": counts[asked], "cents_7d": sums[asked]}
        if asked.any():
            yield pd.DataFrame({c: rows[c][order[asked]] for c in carried} | figures)

    types = dict(events.dtypes)
    figures = events.groupBy("accounts", "slot").applyInPandasWithState(
        follow,
        ", ".join(f"{c} {types[c]}" for c in carried) + ", txn_count_7d bigint, cents_7d bigint",
        "names string, times binary, cents binary",
        "append",
        "NoTimeout",
    )
    return figures.select(
        *position,
        "transaction_id",
        "account_number",
        F.timestamp_micros(F.col("micros").cast("bigint")).alias("timestamp"),
        "txn_count_7d",
        (F.col("cents_7d").cast("decimal(20,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(22,2)").alias("amount_7d"),
    )
