"""Training job for the fraud classifier and its table-level entry points.

The job encodes ``transaction_type`` (first category dropped), splits the
labelled history 80/20 by a seeded hash of the id, fits 100 fraud-weighted
boosted trees, reports hold-out quality and saves the fitted pipeline, which
carries its ordered feature names and category list.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from decimal import Decimal

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnlens.operators import ml
from txnlens.sources.tables import read_table
from txnlens.workspace import run_dir

log = logging.getLogger(__name__)

ONE_HOT_TYPE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY category) - 1 AS INTEGER) AS position, category,
       row_number() OVER (ORDER BY category) = 1 AS dropped
FROM (SELECT DISTINCT transaction_type AS category FROM txn_history WHERE transaction_type IS NOT NULL) AS c
"""

SELECT_FEATURES_SQL = "SELECT CAST(0 AS INTEGER) AS position, 'amount' AS feature"

# The fixed stand-in rule: predict fraud when the amount is above 5000.
RULE_CLASSIFICATION_REPORT_SQL = """
WITH c AS (
  SELECT count(*) FILTER (WHERE is_fraud = 1 AND amount > 5000) AS tp,
         count(*) FILTER (WHERE is_fraud = 0 AND amount > 5000) AS fp,
         count(*) FILTER (WHERE is_fraud = 1 AND NOT amount > 5000) AS fn,
         count(*) FILTER (WHERE is_fraud = 0 AND NOT amount > 5000) AS tn
  FROM staging_txns WHERE is_fraud IS NOT NULL AND amount IS NOT NULL
), m AS (
  SELECT coalesce(tn / nullif(tn + fn, 0), 0.0) AS p0, coalesce(tn / nullif(tn + fp, 0), 0.0) AS r0,
         coalesce(tp / nullif(tp + fp, 0), 0.0) AS p1, coalesce(tp / nullif(tp + fn, 0), 0.0) AS r1,
         tn + fp AS s0, tp + fn AS s1, tp + fn + tn + fp AS n,
         coalesce((tp + tn) / nullif(tp + fn + tn + fp, 0), 0.0) AS acc
  FROM c
), f AS (
  SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0.0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0.0) AS f1
  FROM m
)
SELECT '0' AS row, p0 AS precision, r0 AS recall, f0 AS f1, CAST(s0 AS BIGINT) AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, CAST(s1 AS BIGINT) FROM f
UNION ALL SELECT 'accuracy', NULL, NULL, acc, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, CAST(n AS BIGINT) FROM f
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0.0),
  coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0.0), coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0.0), CAST(n AS BIGINT) FROM f
"""


@dataclass
class TrainingRun:
    model: PipelineModel
    model_path: str
    history: DataFrame
    features: list[str]
    report: DataFrame
    scored_test: DataFrame

    @property
    def categories(self) -> list[str]:
        """The transaction types that the model knows."""
        return ml.model_categories(self.model)


def training_job(
    spark: SparkSession,
    labelled_history: DataFrame,
    model_path: str,
    include_indicators: bool = False,
    seed: int = ml.SPLIT_SEED,
    **tree_overrides,
) -> TrainingRun:
    """Encode, split, fit, report and save (replacing any earlier model at ``model_path``)."""
    rows = ml.labelled_rows(labelled_history)
    categories = ml.category_list(labelled_history)
    split = ml.train_test_split(rows, seed=seed)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    model = ml.fit_fraud_model(train, categories, include_indicators=include_indicators, **tree_overrides)
    scored = ml.score_transactions(model, test)
    report = ml.classification_report(scored)
    model.write().overwrite().save(model_path)
    features = ml.model_features(model)
    log.info("features used: %s", features)
    for r in report.collect():
        log.info("hold-out %s", r.asDict())
    return TrainingRun(model, model_path, labelled_history, features, report, scored)


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_history")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "staging_txns")


# Models fitted in this Spark application, by the history they learnt from: train once, score many times.
_FITTED: dict[tuple, TrainingRun] = {}


def history_version(spark: SparkSession, data_dir: str) -> tuple:
    """Tells one state of the history from another: its row count and a sum of row hashes."""
    rows = history(spark, data_dir)
    state = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20,0)"))).first()
    return spark.sparkContext.applicationId, data_dir, *state


def train_on_history(spark: SparkSession, data_dir: str) -> TrainingRun:
    """Run the training job on the folder's history and remember the fitted model."""
    version = history_version(spark, data_dir)
    _FITTED[version] = training_job(spark, history(spark, data_dir), f"{run_dir(spark, 'model')}/fraud_model")
    return _FITTED[version]


def fitted_on_history(spark: SparkSession, data_dir: str) -> TrainingRun:
    """The model this application already fitted on the same history, else a new fit.

    Fitting is deterministic given the data (hash split, seeded trees), so a scoring job can
    reuse the model; after any change to the history a new one is fitted.
    """
    return _FITTED.get(history_version(spark, data_dir)) or train_on_history(spark, data_dir)


def train_and_save(spark: SparkSession, data_dir: str) -> str:
    return fitted_on_history(spark, data_dir).model_path


def one_hot_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction_type vocabulary by code point; position 0 is dropped."""
    return ml.type_categories(history(spark, data_dir))


def select_features(spark: SparkSession, data_dir: str, include_indicators: bool = False) -> DataFrame:
    """Feature columns of the encoded history, in order."""
    h = history(spark, data_dir)
    encoded = ml.one_hot(h.limit(0), ml.category_list(h) if include_indicators else [])
    names = ml.feature_columns(encoded.schema, include_indicators=include_indicators)
    return spark.createDataFrame(list(enumerate(names)), "position int, feature string")


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.train_test_split(history(spark, data_dir))


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training rows; one row per boosted tree: index, weight, nodes, depth."""
    run = train_on_history(spark, data_dir)
    gbt = run.model.stages[-1]
    rows = [(i, float(w), t.numNodes, t.depth) for i, (w, t) in enumerate(zip(gbt.treeWeights, gbt.trees))]
    return spark.createDataFrame(rows, "tree int, weight double, nodes int, depth int")


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every stored transaction with a model trained on the history."""
    run = fitted_on_history(spark, data_dir)
    return ml.score_transactions(run.model, staged(spark, data_dir)).select("transaction_id", "fraud_score", "prediction")


def fraud_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely is each stored transaction to be a fraud?

    The model learns from the history. Half of the labelled store, chosen by a hash of the id, calibrates its
    scores (``label_used``); over the other half the probabilities add up to about as many frauds as there are. The model
    is saved with its calibration, and the saved one is applied.
    """
    rows = staged(spark, data_dir)
    used = F.col(ml.LABEL).isNotNull() & F.col("amount").isNotNull() & (ml.split_label(test_share=0.5) == "train")
    path = f"{run_dir(spark, 'calibrated')}/fraud_model"
    ml.calibrated(fitted_on_history(spark, data_dir).model, rows.where(used)).save(path)
    scored = PipelineModel.load(path).transform(rows.withColumn("label_used", used))
    return scored.select("transaction_id", F.when(F.col("amount").isNotNull(), F.col("fraud_probability")).alias("fraud_probability"), "label_used")


def threshold_tradeoff(spark: SparkSession, data_dir: str, thresholds: list[Decimal] | None = None) -> DataFrame:
    """Alerts and frauds caught in the labelled store at each score threshold, by default 0.05 to 0.95."""
    thresholds = thresholds or [Decimal(5 * i) / 100 for i in range(1, 20)]
    run = fitted_on_history(spark, data_dir)
    scored = ml.score_transactions(run.model, ml.labelled_rows(staged(spark, data_dir)))
    return ml.threshold_tradeoff(scored, thresholds)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report of the fixed rule ``amount > 5000`` against the stored labels."""
    rows = ml.labelled_rows(staged(spark, data_dir))
    return ml.classification_report(rows.withColumn("prediction", (F.col("amount") > 5000).cast("int")))


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the in-memory and the reloaded model side by side, in one pass."""
    run = fitted_on_history(spark, data_dir)
    loaded = PipelineModel.read().session(spark.newSession()).load(run.model_path)
    if ml.model_features(loaded) != run.features:
        raise AssertionError(f"reloaded features {ml.model_features(loaded)} differ from {run.features}")
    rows = staged(spark, data_dir).where(F.col("amount").isNotNull())
    first = run.model.transform(rows).select(
        *rows.columns, vector_to_array("probability")[1].alias("score_before")
    )
    second = loaded.transform(first)
    return second.select("transaction_id", "score_before", vector_to_array("probability")[1].alias("score_after"))


def holdout_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the model on its own held-out rows."""
    run = fitted_on_history(spark, data_dir)
    return ml.holdout_summary(spark, run.scored_test)


def training_job_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole training job over the history; the hold-out report per class and on average."""
    return train_on_history(spark, data_dir).report.where(F.col("row") != "accuracy")


def retrain_and_promote(spark: SparkSession, labelled: DataFrame, serving_path: str, **tree_overrides) -> DataFrame:
    """Train a candidate on ``labelled`` and let it replace the model at ``serving_path`` if it is better."""
    return promote_if_better(spark, train_candidate(spark, labelled, **tree_overrides), serving_path)


def train_candidate(spark: SparkSession, labelled: DataFrame, **tree_overrides) -> TrainingRun:
    return training_job(spark, labelled, f"{run_dir(spark, 'candidate')}/fraud_model", **tree_overrides)


def promote_if_better(spark: SparkSession, candidate: TrainingRun, serving_path: str) -> DataFrame:
    """Let ``candidate`` replace the model at ``serving_path`` if it is better.

    Both models are judged by the area under the ROC curve over the rows that the candidate did not learn from. On a
    tie, or where that area is undefined, the saved model stays as it is. One row per model: ``model``, ``test_rows``, ``positives``, ``auc``, ``serving``.
    """
    current = PipelineModel.load(serving_path)
    test = ml.train_test_split(ml.labelled_rows(candidate.history)).where("split = 'test'")
    before = ml.holdout_summary(spark, ml.score_transactions(current, test)).first()
    after = ml.holdout_summary(spark, candidate.scored_test).first()
    promoted = after["auc"] > before["auc"]
    if promoted:
        candidate.model.write().overwrite().save(serving_path)
    log.info("candidate auc %s, current auc %s, promoted: %s", after["auc"], before["auc"], promoted)
    rows = [("current", *before, not promoted), ("candidate", *after, promoted)]
    return spark.createDataFrame(rows, "model string, test_rows bigint, positives bigint, auc double, serving boolean")


def store_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does a model trained on the labelled store beat the one trained on the history? The better one serves.

    Each fit is a long row of short jobs that leave most of a cluster idle, so both models are trained at the same time.
    """
    serving_path = f"{run_dir(spark, 'serving')}/fraud_model"
    with ThreadPoolExecutor(2) as pool:
        current = pool.submit(inheritable_thread_target(spark)(fitted_on_history), spark, data_dir)
        candidate = pool.submit(inheritable_thread_target(spark)(train_candidate), spark, staged(spark, data_dir))
        current.result().model.save(serving_path)
        return promote_if_better(spark, candidate.result(), serving_path)
