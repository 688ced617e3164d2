"""The fraud classifier with its real settings, trained once on the sf0.01 history."""

from __future__ import annotations

from threading import Barrier
from types import SimpleNamespace

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from txnlens.operators import ml
from txnlens.plans import model as plans
from txnlens.plans.model import training_job
from txnlens.sources.tables import read_table


@pytest.fixture(scope="module")
def trained(spark, sf001, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("model") / "fraud_model")
    history = read_table(spark, sf001, "txn_history")
    return training_job(spark, history, path), history


def test_report_has_five_rows_and_recall_beats_the_fraud_share(trained):
    run, _ = trained
    rep = {r.row: r for r in run.report.collect()}
    assert set(rep) == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    test_rows = run.scored_test.count()
    assert rep["0"].support + rep["1"].support == test_rows
    share = rep["1"].support / test_rows
    assert rep["1"].recall > share


def test_model_uses_amount_only_and_keeps_categories(trained):
    run, history = trained
    assert run.features == ["amount"]
    loaded = PipelineModel.load(run.model_path)
    assert len(ml.model_categories(loaded)) > 3 and ml.model_categories(loaded) == ml.category_list(history)
    encoded = loaded.transform(history.limit(5))
    assert [c for c in encoded.columns if c.startswith("transaction_type_")] == [ml.indicator_name(c) for c in run.categories[1:]]


def test_holdout_auc_above_chance(spark, trained):
    run, _ = trained
    row = ml.holdout_summary(spark, run.scored_test).first()
    assert 0.5 < row.auc <= 1.0
    assert row.test_rows > 0 and row.positives > 0


def test_reloaded_model_scores_identically(spark, trained, sf001):
    run, _ = trained
    loaded = PipelineModel.load(run.model_path)
    assert ml.model_features(loaded) == ["amount"]
    staged = read_table(spark, sf001, "staging_txns")
    a = ml.score_transactions(run.model, staged).select("transaction_id", F.col("fraud_score").alias("a"))
    b = ml.score_transactions(loaded, staged).select("transaction_id", F.col("fraud_score").alias("b"))
    joined = a.join(b, "transaction_id")
    assert joined.count() == staged.count()
    assert joined.where(~F.col("a").eqNullSafe(F.col("b"))).count() == 0
    nulls = ml.score_transactions(run.model, staged).where(F.col("fraud_score").isNull()).count()
    assert nulls == staged.where(F.col("amount").isNull()).count()


def test_stored_rows_score_above_chance(spark, trained, sf001):
    run, _ = trained
    staged = read_table(spark, sf001, "staging_txns")
    scored = ml.score_transactions(run.model, staged)
    assert ml.area_under_roc(scored) > 0.5
    same = scored.join(staged.select("transaction_id", "amount"), "transaction_id").groupBy("amount").agg(
        F.countDistinct("fraud_score").alias("scores")
    )
    assert same.where(F.col("scores") > 1).count() == 0


def test_repeated_history_fits_no_more_rows(spark, trained):
    run, history = trained
    encoding = PipelineModel(run.model.stages[:-2])
    fitted = lambda rows: ml.collapsed_rows(encoding.transform(ml.labelled_rows(rows)), run.features)
    once, tenfold = fitted(history), fitted(history.crossJoin(spark.range(10)))
    assert once.count() == tenfold.count() <= 2 * history.select("amount").distinct().count()
    total = lambda rows: rows.agg(F.sum(ml.WEIGHT)).first()[0]
    assert total(tenfold) == pytest.approx(10 * total(once))


def test_probabilities_match_the_share_of_frauds(spark, trained, sf001):
    run, _ = trained
    rows = ml.labelled_rows(read_table(spark, sf001, "staging_txns"))
    half = ml.split_label(test_share=0.5)
    model = ml.calibrated(run.model, rows.where(half == "train"))
    unseen = model.transform(rows.where(half == "test"))
    share, mean, low, high = unseen.agg(F.avg("is_fraud"), F.avg("fraud_probability"), F.min("fraud_probability"), F.max("fraud_probability")).first()
    assert abs(share - mean) < 0.02 and 0 <= low < share < high <= 1
    assert ml.area_under_roc(unseen, "fraud_probability") > 0.6


def test_a_longer_history_fits_no_more_rows_than_there_are_levels(spark):
    x = ml._input_name("amount")
    rows = lambda n: spark.range(n).select((F.pmod(F.xxhash64("id"), F.lit(10**9)) / 100).alias(x), (F.col("id") % 7 == 0).cast("double").alias("_label"), (1.0 + F.col("id") % 2).alias(ml.WEIGHT))
    for n in (2_000, 20_000):
        all_rows = rows(n)
        few = ml.levelled_rows(ml.collapsed_rows(all_rows, ["amount"]), all_rows, ["amount"], levels=100)
        assert few.select(x).distinct().count() == 100 and few.count() <= 200
        by_label = lambda df: {r[0]: r[1] for r in df.groupBy("_label").agg(F.sum(ml.WEIGHT)).collect()}
        assert by_label(few) == by_label(all_rows)
        assert few.select(x).exceptAll(all_rows.select(x).union(all_rows.select(x))).count() == 0
        heaviest = few.groupBy(x).agg(F.sum(ml.WEIGHT).alias("w")).agg(F.max("w")).first()[0]
        assert heaviest < 3 * 1.5 * n / 100


def test_both_models_are_trained_at_the_same_time(spark, sf0001, monkeypatch):
    together = Barrier(2, timeout=20)
    model = SimpleNamespace(save=lambda path: None)
    monkeypatch.setattr(plans, "training_job", lambda *args, **settings: together.wait() in (0, 1) and SimpleNamespace(model=model))
    monkeypatch.setattr(plans, "promote_if_better", lambda spark, candidate, path: candidate.model)
    monkeypatch.setattr(plans, "_FITTED", {})
    assert plans.store_retraining(spark, sf0001) is model
