"""Features of an account's past, and the choice between two fraud models."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel

from txnlens.operators.behaviour import behaviour_features
from txnlens.plans.model import retrain_and_promote, training_job

COLUMNS = "transaction_id string, account_number string, timestamp timestamp, merchant string, location string, amount int"


def at(minute: int) -> dt.datetime:
    return dt.datetime(2024, 3, 1, 12, minute, tzinfo=dt.timezone.utc)


ROWS = [
    ("a", "X", at(0), "shop", "Rome", 10),
    ("b", "X", at(1), "shop", None, 20),
    ("c", "X", at(1), "cafe", "Rome", 60),
    ("d", "X", at(3), "cafe", "Oslo", 5),
    ("e", "Y", at(3), None, "Rome", 5),
    ("f", None, at(3), "shop", "Rome", 5),
    ("g", "X", None, "shop", "Rome", 5),
]


@pytest.mark.parametrize("rows_per_bucket", [1, 2_000_000])
def test_only_earlier_rows_of_the_account_count(spark, rows_per_bucket):
    got = {r[0]: tuple(r)[1:] for r in behaviour_features(spark.createDataFrame(ROWS, COLUMNS), rows_per_bucket).collect()}
    assert got == {
        "a": (0, None, None, True, True),
        "b": (1, 10.0, 60.0, False, None),
        "c": (1, 10.0, 60.0, True, False),
        "d": (3, 30.0, 120.0, False, True),
        "e": (0, None, None, None, True),
        "f": (None,) * 5,
        "g": (None,) * 5,
    }


def test_no_rows_give_no_features(spark):
    assert behaviour_features(spark.createDataFrame([], COLUMNS)).count() == 0


def labelled(spark, fraud_above: bool):
    """2,000 rows in which large (or small) amounts are the frauds."""
    sign = ">" if fraud_above else "<="
    return spark.range(2000).selectExpr("CAST(id AS string) AS transaction_id", "'purchase' AS transaction_type", "CAST(id AS decimal(12,2)) AS amount", f"CAST(id {sign} 1000 AS smallint) AS is_fraud")


def test_better_candidate_serves_and_a_tie_keeps_the_saved_model(spark, tmp_path):
    path = str(tmp_path / "serving")
    training_job(spark, labelled(spark, fraud_above=False), path, maxIter=2)
    stale = PipelineModel.load(path).uid
    first = {r.model: r for r in retrain_and_promote(spark, labelled(spark, fraud_above=True), path, maxIter=2).collect()}
    assert first["candidate"].serving and not first["current"].serving
    assert first["candidate"].auc > first["current"].auc
    assert first["candidate"][1:3] == first["current"][1:3]
    served = PipelineModel.load(path).uid
    assert served != stale
    second = {r.model: r for r in retrain_and_promote(spark, labelled(spark, fraud_above=True), path, maxIter=2).collect()}
    assert second["current"].serving and not second["candidate"].serving
    assert PipelineModel.load(path).uid == served
