"""Reports for analysts: small cases counted by hand, and brute force over invented rows."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from txnlens.operators.compromise import compromise_points
from txnlens.operators.drift import amount_drift
from txnlens.operators.reidentification import known_facts, reidentification_risk
from txnlens.operators.risk_history import merchant_risk_history

PAYMENTS = "account_number string, merchant string, timestamp timestamp, is_fraud smallint"
START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def day(n: float) -> dt.datetime:
    return START + dt.timedelta(days=n)


def test_fraud_counts_within_a_week_and_at_another_merchant_only(spark):
    rows = [
        ("A", "pump", day(0), 0), ("A", "shop", day(7), 1),  # the last instant that counts
        ("B", "pump", day(0), 0), ("B", "shop", day(7.001), 1),  # too late
        ("C", "pump", day(0), 0), ("C", "pump", day(1), 1),  # at the merchant itself
        ("D", "pump", day(0), 0), ("D", "shop", day(0), 1),  # at the same instant
        ("E", "pump", day(0), 0), ("E", "pump", day(1), 1), ("E", "shop", day(2), 1),
        ("F", "cafe", day(0), None), (None, "pump", day(0), 0), ("G", None, day(0), 0), ("H", "pump", None, 0),
    ]
    got = compromise_points(spark.createDataFrame(rows, PAYMENTS)).collect()
    assert [tuple(r) for r in got] == [("pump", 5, 2, 0.4)]


@pytest.mark.parametrize("seed", [1, 2])
def test_compromise_points_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    # Few accounts, merchants and instants, so that frauds coincide and repeat at one merchant.
    rows = [(rng.choice("ABC"), rng.choice("pqrs"), day(rng.randrange(0, 60) / 2), int(rng.random() < 0.3)) for _ in range(150)]
    expected = {}
    for merchant in "pqrs":
        visits = [(a, t) for a, m, t, f in rows if m == merchant and not f]
        hit = {
            a for a, t in visits
            if any(b == a and f and m != merchant and t < u <= t + dt.timedelta(days=7) for b, m, u, f in rows)
        }
        if visits:
            expected[merchant] = (len({a for a, _ in visits}), len(hit))
    assert {r.merchant: (r.customers, r.defrauded) for r in compromise_points(spark.createDataFrame(rows, PAYMENTS)).collect()} == expected


def amounts(spark, values, when=START):
    rows = [(None if v is None else Decimal(v), when) for v in values]
    return spark.createDataFrame(rows, "amount decimal(12,2), timestamp timestamp")


def test_drift_is_zero_for_equal_proportions_and_one_for_disjoint_amounts(spark):
    learned = amounts(spark, ["1", "2", "2", "-30000"])
    same = amount_drift(learned, amounts(spark, ["2", "1", "2", "-30000"] * 3 + [None])).collect()
    assert [(r.transactions, r.distance) for r in same] == [(12, 0.0)]
    apart = amount_drift(learned, amounts(spark, ["50000", "60000"])).collect()
    assert [(r.distance, r.at_amount) for r in apart] == [(1.0, Decimal("2.00"))]
    assert amount_drift(learned.unionAll(learned), amounts(spark, ["2", "7"])).collect() == amount_drift(learned, amounts(spark, ["2", "7"])).collect()


def test_drift_without_history_or_without_rows(spark):
    none = amounts(spark, [])
    assert [(r.transactions, r.distance, r.at_amount) for r in amount_drift(none, amounts(spark, ["1"])).collect()] == [(1, None, None)]
    assert amount_drift(amounts(spark, ["1"]), none).count() == 0


def test_facts_that_only_one_account_has_give_it_away(spark):
    noon = dt.datetime(2024, 3, 1, 12)
    rows = [
        ("A", "Rome", "shop", noon, 5), ("A", "Rome", "shop", noon, 5),  # repeated rows are no other account
        ("B", "Rome", "cafe", noon, 5), ("C", None, "cafe", noon, 5), (None, "Oslo", "shop", noon, 9),
    ]
    schema = "account_number string, location string, merchant string, timestamp timestamp_ntz, amount int"
    got = {r[0]: tuple(r)[1:] for r in reidentification_risk(spark.createDataFrame(rows, schema)).collect()}
    assert set(got) == set(known_facts()) and len(got) == 15
    assert got["location"] == (3, 0, 0)
    assert got["merchant"] == (4, 2, 1)
    assert got["location+merchant"] == (3, 3, 2)
    assert got["day+amount"] == (4, 0, 0)
    empty = reidentification_risk(spark.createDataFrame([], schema)).collect()
    assert len(empty) == 15 and all(tuple(r)[1:] == (0, 0, 0) for r in empty)


def test_a_row_counts_from_the_first_full_hour_after_its_arrival(spark):
    at = lambda hour, minute=0: dt.datetime(2024, 3, 1, hour, minute, tzinfo=dt.timezone.utc)
    rows = [(None, 1, "10.00", at(8)), (None, 0, "20.00", at(8, 59)), (None, None, "40.00", at(11, 1)), ("shop", 0, "1.00", at(9))]
    schema = "merchant string, is_fraud smallint, amount decimal(12,2), ingested_at timestamp"
    table = spark.createDataFrame([(m, f, Decimal(a), t) for m, f, a, t in rows], schema)
    found = merchant_risk_history(table).selectExpr(
        "merchant", "date_diff(hour, timestamp'2024-03-01 00:00:00Z', published_at) AS at",
        "date_diff(hour, timestamp'2024-03-01 00:00:00Z', replaced_at) AS until", "total_transactions", "fraud_rate_pct", "CAST(avg_amount AS string)",
    )
    assert {tuple(r) for r in found.collect()} == {
        (None, 9, 12, 2, 50.0, "15.00"), (None, 12, None, 3, 50.0, "23.33"), ("shop", 10, None, 1, 0.0, "1.00"),
    }
