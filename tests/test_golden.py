"""Hand-worked cases for cleaning, classification, masking, gating, decoding and windows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from txnlens.operators import aggregates, cleaning, enrichment, ml, rolling
from txnlens.operators.events import decode_events, project_event_fields, rejected_events

TXN_DDL = "seq int, transaction_id string, amount decimal(12,2), merchant string, is_fraud smallint"

# seq, id, amount, merchant, label: boundary amounts, invalid rows and a repeated id.
ROWS = [
    (1, "t01", Decimal("99.99"), "A", 0),
    (2, "t02", Decimal("100.00"), "A", 0),
    (3, "t03", Decimal("1000.00"), "A", 1),
    (4, "t04", Decimal("1000.01"), "B", 0),
    (5, "t05", Decimal("5000.00"), "B", 1),
    (6, "t06", Decimal("5000.01"), "B", None),
    (7, "t07", Decimal("0.00"), "A", 1),
    (8, "t08", Decimal("-5.00"), "A", 0),
    (9, "t09", None, "A", 0),
    (10, None, Decimal("10.00"), "A", 0),
    (11, "t01", Decimal("7000.00"), "B", 1),
    (12, "t08", Decimal("50.00"), None, 0),
    (13, "t10", Decimal("20.00"), "C", None),
]
LEVELS = ["LOW", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "LOW", "LOW", "LOW", "LOW", "HIGH", "LOW", "LOW"]
BUCKETS = ["micro", "small", "medium", "medium", "large", "large", "micro", "micro", "large", "micro", "large", "micro", "micro"]


@pytest.fixture()
def txns(spark):
    return spark.createDataFrame(ROWS, TXN_DDL)


def test_classifiers_close_on_opposite_sides(txns):
    got = enrichment.enrich_transactions(txns).orderBy("seq").select("risk_level", "amount_bucket").collect()
    assert [r.risk_level for r in got] == LEVELS
    assert [r.amount_bucket for r in got] == BUCKETS


def test_enrichment_keeps_every_column(txns):
    out = enrichment.enrich_transactions(txns)
    assert out.columns == txns.columns + ["risk_level", "amount_bucket"]
    assert out.count() == txns.count()


def test_thresholds_are_parameters(txns):
    out = enrichment.enrich_transactions(txns, high_above=50, medium_above=10).where("seq = 13")
    assert out.first().risk_level == "MEDIUM"


def test_filters_run_before_dedup(txns):
    kept = cleaning.clean_transactions(txns, order_by=[F.col("seq")]).orderBy("seq")
    assert [r.seq for r in kept.collect()] == [1, 2, 3, 4, 5, 6, 12, 13]


def test_unordered_dedup_keeps_one_valid_row_per_id(txns):
    kept = cleaning.clean_transactions(txns).collect()
    ids = [r.transaction_id for r in kept]
    assert sorted(ids) == ["t01", "t02", "t03", "t04", "t05", "t06", "t08", "t10"]
    assert {r.seq for r in kept if r.transaction_id == "t01"} <= {1, 11}
    assert next(r.seq for r in kept if r.transaction_id == "t08") == 12


def test_empty_id_is_an_id(spark):
    df = spark.createDataFrame([("", Decimal("1.00")), (None, Decimal("1.00"))], "transaction_id string, amount decimal(12,2)")
    assert [r.transaction_id for r in cleaning.filter_id_present(df).collect()] == [""]


def test_merchant_rates_of_kept_rows(txns):
    kept = cleaning.clean_transactions(txns, order_by=[F.col("seq")])
    got = {r.merchant: r for r in aggregates.merchant_fraud_rates(kept).collect()}
    assert (got["B"].total_transactions, got["B"].fraud_count, got["B"].fraud_rate_pct, got["B"].avg_amount) == (
        3, 1, 50.0, Decimal("3666.67"))
    assert (got["A"].total_transactions, got["A"].fraud_count, got["A"].fraud_rate_pct, got["A"].avg_amount) == (
        3, 1, 33.33, Decimal("400.00"))
    assert (got[None].total_transactions, got[None].fraud_count, got[None].fraud_rate_pct, got[None].avg_amount) == (
        1, 0, 0.0, Decimal("50.00"))
    assert (got["C"].total_transactions, got["C"].fraud_count, got["C"].fraud_rate_pct, got["C"].avg_amount) == (
        1, None, None, Decimal("20.00"))
    ranked = {r.merchant: r.rank for r in aggregates.rank_by_fraud_rate(aggregates.merchant_fraud_rates(kept)).collect()}
    assert ranked == {"B": 1, "A": 2, None: 3, "C": 4}


def test_rate_rounds_the_double(spark):
    rows = [("m", 1 if i < 23 else 0) for i in range(160)]
    df = spark.createDataFrame(rows, "merchant string, is_fraud smallint").withColumn("amount", F.lit(Decimal("1.00")))
    assert aggregates.merchant_fraud_rates(df).first().fraud_rate_pct == 14.37


def test_partials_give_the_same_rates(spark, txns):
    kept = cleaning.clean_transactions(txns, order_by=[F.col("seq")])
    a, b = kept.where("seq < 5"), kept.where("seq >= 5")
    merged = aggregates.merge_merchant_partials(aggregates.merchant_partials(a), aggregates.merchant_partials(b))
    direct = sorted((tuple(r) for r in aggregates.merchant_fraud_rates(kept).collect()), key=repr)
    via = sorted((tuple(r) for r in aggregates.rates_from_partials(merged).collect()), key=repr)
    assert direct == via


GATE_DDL = "transaction_id string, user_name string, account_number string, amount decimal(12,2), is_fraud smallint"


def _gate_rows():
    # Made-up masked rows for the test.
    return [
        ("a1", "USER_A1", "ACC_000000000001", Decimal("10.00"), 1),
        ("a2", "USER_A2", "ACC_000000000002", Decimal("20.00"), 0),
        ("a3", "USER_A3", "ACC_000000000003", Decimal("30.00"), 0),
        ("a4", "USER_A4", "ACC_000000000004", Decimal("40.00"), 0),
    ]


# A made-up event body for the test.
VALID = (
    '{"transaction_id": "t1", "user_name": "n", "account_number": "a", "amount": 12.5, "merchant": "m", '
    '"transaction_type": "purchase", "location": "l", "timestamp": "2024-03-05T12:00:00.123456", "is_fraud": 0}'
)


def _msg(**changes):
    import json

    body = json.loads(VALID)
    for k, v in changes.items():
        if v is _DROP:
            body.pop(k)
        else:
            body[k] = v
    return json.dumps(body)


_DROP = object()


@pytest.mark.parametrize(
    "value,reason",
    [
        (VALID, None),
        (_msg(channel=7), None),
        (_msg(merchant=None), None),
        (_msg(amount=-3), None),
        (_msg(amount=12.345), None),
        (_msg(timestamp="2024-03-05T12:00:00"), None),
        (_msg(timestamp="2024-03-05T12:00:00+02:00"), None),
        (_msg(timestamp="2024-03-05T12:00:00.5Z"), None),
        (_msg(merchant=_DROP), "missing_field"),
        (_msg(transaction_id=None), "null_key"),
        (_msg(amount="x"), "bad_value"),
        (_msg(amount="12.5"), "bad_value"),
        (_msg(amount=1e11), "bad_value"),
        (_msg(timestamp="nope"), "bad_value"),
        (_msg(is_fraud="yes"), "bad_value"),
        (_msg(is_fraud=1.5), "bad_value"),
        (_msg(merchant=5), "bad_value"),
        ("{bad", "malformed"),
        ("[1]", "malformed"),
        ("", "malformed"),
        (None, "malformed"),
        ('{"transa', "malformed"),
    ],
)
def test_decoding_cases(spark, value, reason):
    df = spark.createDataFrame([(1, value)], "log_offset bigint, value string")
    row = decode_events(df).first()
    assert row.reason == reason
    assert row.decoded == (reason is None)
    if reason is not None:
        assert row.transaction_id is None and row.amount is None


def test_decoded_values(spark):
    df = spark.createDataFrame(
        [
            (1, _msg(amount=12.345, timestamp="2024-03-05T12:00:00+02:00", merchant="Elïká")),
            (2, _msg(amount=None, is_fraud=None)),
        ],
        "log_offset bigint, value string",
    )
    rows = {r.log_offset: r for r in decode_events(df).collect()}
    assert rows[1].amount == Decimal("12.35")
    utc = rows[1].timestamp
    assert utc.replace(tzinfo=None) == dt.datetime(2024, 3, 5, 10, 0) or utc.astimezone(dt.timezone.utc).hour == 10
    assert rows[1].merchant == "Elïká"
    assert rows[2].amount is None and rows[2].is_fraud is None and rows[2].decoded


def test_rejects_keep_value_and_reason(spark):
    df = spark.createDataFrame([(1, VALID), (2, "[1]"), (3, None)], "log_offset bigint, value string")
    got = sorted((r.log_offset, r.reason, r.value) for r in rejected_events(df).collect())
    assert got == [(2, "malformed", "[1]"), (3, "malformed", None)]


def test_field_projection(spark):
    df = spark.createDataFrame(
        [(1, _msg(merchant=_DROP, zeta=1, alpha=2)), (2, VALID), (3, "[1]")], "log_offset bigint, value string"
    )
    got = {r.log_offset: (r.missing_fields, r.extra_fields) for r in project_event_fields(df).collect()}
    assert got == {1: (["merchant"], ["alpha", "zeta"]), 2: ([], [])}


def test_rolling_window_edges(spark):
    rows = [
        ("r1", "acct", dt.datetime(2024, 1, 1, 0, 0, 0), Decimal("10")),
        ("r2", "acct", dt.datetime(2024, 1, 7, 23, 59, 59, 999999), Decimal("20")),
        ("r3", "acct", dt.datetime(2024, 1, 8, 0, 0, 0), Decimal("30")),
        ("r4", "acct", dt.datetime(2024, 1, 8, 0, 0, 0), Decimal("40")),
        ("r5", None, dt.datetime(2024, 1, 8, 0, 0, 0), Decimal("40")),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, account_number string, timestamp timestamp_ntz, amount decimal(12,2)")
    got = {r.transaction_id: (r.txn_count_7d, r.amount_7d) for r in rolling.rolling_volume(df).collect()}
    assert got == {"r1": (1, Decimal("10")), "r2": (2, Decimal("30")), "r3": (3, Decimal("90")), "r4": (3, Decimal("90")), "r5": (None, None)}


def test_classification_report_example(spark):
    pairs = [(0, 0)] * 6 + [(0, 1)] * 2 + [(1, 0)] + [(1, 1)]
    df = spark.createDataFrame(pairs, "is_fraud int, prediction int")
    rep = {r.row: r for r in ml.classification_report(df).collect()}
    assert round(rep["0"].precision, 6) == 0.857143 and rep["0"].recall == 0.75 and round(rep["0"].f1, 6) == 0.8
    assert round(rep["1"].precision, 6) == 0.333333 and rep["1"].recall == 0.5 and round(rep["1"].f1, 6) == 0.4
    assert rep["0"].support == 8 and rep["1"].support == 2
    assert rep["accuracy"].f1 == 0.7 and rep["accuracy"].precision is None and rep["accuracy"].support == 10
    assert round(rep["macro avg"].precision, 6) == 0.595238 and rep["macro avg"].recall == 0.625
    assert round(rep["macro avg"].f1, 6) == 0.6
    assert round(rep["weighted avg"].precision, 6) == 0.752381 and round(rep["weighted avg"].recall, 6) == 0.7
    assert round(rep["weighted avg"].f1, 6) == 0.72


def test_one_hot_handles_awkward_categories(spark):
    cats = ["", " withdrawal", "Purchase", "it's", "odd`tick", "purchase"]
    df = spark.createDataFrame([(c,) for c in cats] + [(None,)], "transaction_type string")
    assert ml.category_list(df) == sorted(cats)
    encoded = ml.one_hot(df, ml.category_list(df)).collect()
    for r in encoded:
        flags = list(r[1:])
        if r[0] is None or r[0] == "":
            assert not any(flags)
        else:
            assert flags.count(True) == 1 and flags[sorted(cats)[1:].index(r[0])]


def test_indicator_features_survive_case_twins(spark):
    # Made-up labelled rows for the test; two categories differ only in case.
    rows = [(Decimal(str(10 + i)), ["Purchase", "purchase", "transfer"][i % 3], 1 if i % 7 == 0 else 0) for i in range(60)]
    df = spark.createDataFrame(rows, "amount decimal(12,2), transaction_type string, is_fraud smallint")
    cats = ml.category_list(df)
    model = ml.fit_fraud_model(df, cats, include_indicators=True, maxIter=2, maxDepth=2)
    assert ml.model_features(model) == ["amount", "transaction_type_purchase", "transaction_type_transfer"]
    scored = ml.score_transactions(model, df.withColumn("transaction_id", F.lit("x")))
    assert scored.where(F.col("fraud_score").isNull()).count() == 0
