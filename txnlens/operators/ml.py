"""Fraud classifier: encoding, feature choice, split, boosted trees, scoring, reports.

Training uses ``pyspark.ml`` end to end, so fitting is distributed and the
fitted ``PipelineModel`` scores batch and streaming DataFrames alike. The
category list of ``transaction_type`` is stored inside the model as a SQL
stage, so a reloaded model encodes new rows exactly as during training.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import Bucketizer, SQLTransformer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnlens.workspace import shared_dir

LABEL = "is_fraud"
WEIGHT = "_weight"
TYPE_COLUMN = "transaction_type"
SPLIT_SEED = 42
TEST_SHARE = 0.2
FRAUD_WEIGHT = 20.0

# Boosted-tree settings: 100 trees of depth 6, step 0.3, 256 bins, log loss.
TREE_SETTINGS = {"maxIter": 100, "maxDepth": 6, "stepSize": 0.3, "maxBins": 256, "lossType": "logistic"}

# Levels of a feature that the trees can tell apart, many for each of their 256 bins, and rows in a partition while they are fitted.
LEVELS, FITTED_ROWS = 10_000, 100_000


def type_categories(df: DataFrame, column: str = TYPE_COLUMN) -> DataFrame:
    """Distinct non-NULL values by code point: position, category, dropped (position 0).

    Types are free text, so there may be many: they are dealt out by range and numbered within each
    range, and only the sizes of the ranges are summed in one place.
    """
    shared_dir(df.sparkSession)
    distinct = df.select(F.col(column).alias("category")).where(F.col("category").isNotNull()).distinct()
    ranges = distinct.repartitionByRange("category").withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").agg(F.count("*").alias("_size"))
    starts = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy("category")) - 1
    numbered = ranges.withColumn("_within", within).join(starts, "_range")
    position = (F.col("_start") + F.col("_within")).cast("int")
    return numbered.select(position.alias("position"), "category", (position == 0).alias("dropped"))


def category_list(df: DataFrame, column: str = TYPE_COLUMN) -> list[str]:
    """The sorted category vocabulary, gathered to the driver as model metadata."""
    return [r["category"] for r in type_categories(df, column).orderBy("position").collect()]


def indicator_name(category: str, column: str = TYPE_COLUMN) -> str:
    return f"{column}_{category}"


def _sql_string(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def one_hot_statement(categories: list[str], column: str = TYPE_COLUMN) -> str:
    """SQL adding one boolean per category but the first; NULL gives all false."""
    kept = categories[1:]
    parts = [
        f"coalesce({_sql_name(column)} = {_sql_string(c)}, false) AS {_sql_name(indicator_name(c, column))}" for c in kept
    ]
    return "SELECT *" + "".join(f", {p}" for p in parts) + " FROM __THIS__"


def one_hot(df: DataFrame, categories: list[str], column: str = TYPE_COLUMN) -> DataFrame:
    """Apply the indicator encoding to a DataFrame (batch or stream)."""
    return SQLTransformer(statement=one_hot_statement(categories, column)).transform(df)


def feature_columns(
    schema: T.StructType,
    label: str = LABEL,
    exclude: tuple[str, ...] = (WEIGHT,),
    include_indicators: bool = False,
    indicator_prefix: str = f"{TYPE_COLUMN}_",
) -> list[str]:
    """Numeric, non-boolean columns but the label and helpers, in column order.

    Boolean indicators are skipped unless ``include_indicators``; then they
    follow the numeric columns in category order.
    """
    numeric = [
        f.name
        for f in schema.fields
        if isinstance(f.dataType, T.NumericType) and f.name != label and f.name not in exclude
    ]
    if include_indicators:
        numeric += [
            f.name
            for f in schema.fields
            if isinstance(f.dataType, T.BooleanType) and f.name.startswith(indicator_prefix)
        ]
    return numeric


def threshold_tradeoff(scored: DataFrame, thresholds: list[Decimal]) -> DataFrame:
    """What each score threshold would cost and catch: alerts, frauds among them, precision and recall.

    ``scored`` holds fraud_score and the label. All thresholds are counted in one pass; 0 stands for a share of nothing.
    """
    above = [F.col("fraud_score") > F.lit(float(t)) for t in thresholds]
    fraud = F.col(LABEL) == 1
    counts = scored.agg(
        F.count_if(fraud).alias("_frauds"),
        F.array(*[F.struct(F.count_if(a).alias("alerts"), F.count_if(a & fraud).alias("frauds_caught")) for a in above]).alias("_counts"),
    )
    rows = counts.select("_frauds", F.posexplode("_counts").alias("_i", "_c")).select("_frauds", "_i", "_c.*")
    steps = F.array(*[F.lit(t).cast("decimal(3,2)") for t in thresholds])

    def share(part: str, whole: str):
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return rows.select(
        F.get(steps, "_i").alias("threshold"),
        "alerts",
        "frauds_caught",
        share("frauds_caught", "alerts").alias("precision"),
        share("frauds_caught", "_frauds").alias("recall"),
    )


def split_label(key: str = "transaction_id", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """'test' or 'train' from a hash of the seed and the row key only.

    Equal keys land on the same side whatever the row order or partitioning.
    """
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(10_000))
    return F.when(bucket < F.lit(int(round(test_share * 10_000))), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, key: str = "transaction_id", seed: int = SPLIT_SEED, test_share: float = TEST_SHARE) -> DataFrame:
    return df.withColumn("split", split_label(key, seed, test_share))


def labelled_rows(df: DataFrame) -> DataFrame:
    """Rows usable for training and evaluation: label and amount present."""
    return df.where(F.col(LABEL).isNotNull() & F.col("amount").isNotNull())


def _input_name(feature: str) -> str:
    """Assembler input column for a feature.

    Category names may differ only in case ('Purchase', 'purchase'), which
    Spark's case-insensitive resolution would confuse, so inputs carry the
    hex of the feature name's UTF-8 bytes.
    """
    return "_f_" + feature.encode("utf-8").hex()


def _feature_name(input_name: str) -> str:
    return bytes.fromhex(input_name[len("_f_"):]).decode("utf-8")


def _feature_expr(feature: str, categories: list[str]) -> str:
    """SQL for one feature, written from its definition so no name lookup is ambiguous."""
    for c in categories[1:]:
        if feature == indicator_name(c):
            return f"CAST(coalesce({_sql_name(TYPE_COLUMN)} = {_sql_string(c)}, false) AS DOUBLE)"
    return f"CAST({_sql_name(feature)} AS DOUBLE)"


def training_pipeline(
    categories: list[str],
    features: list[str],
    seed: int = SPLIT_SEED,
    fraud_weight: float = FRAUD_WEIGHT,
    **tree_overrides,
) -> Pipeline:
    """Encode, cast, assemble and fit weighted boosted trees."""
    settings = {**TREE_SETTINGS, **tree_overrides}
    casts = ", ".join(f"{_feature_expr(c, categories)} AS `{_input_name(c)}`" for c in features)
    weight = f"CASE WHEN `{LABEL}` = 1 THEN {fraud_weight} ELSE 1.0 END AS `{WEIGHT}`"
    label = f"CAST(`{LABEL}` AS DOUBLE) AS `_label`"
    prepare = SQLTransformer(statement=f"SELECT *, {casts}, {weight}, {label} FROM __THIS__")
    assembler = VectorAssembler(inputCols=[_input_name(c) for c in features], outputCol="_features", handleInvalid="keep")
    gbt = GBTClassifier(
        featuresCol="_features",
        labelCol="_label",
        weightCol=WEIGHT,
        seed=seed,
        **settings,
    )
    # The index column is never used; its stage keeps the whole category list, the dropped one included.
    vocabulary = [StringIndexerModel.from_labels(categories, TYPE_COLUMN, "_type_index", handleInvalid="keep")] if categories else []
    return Pipeline(stages=[*vocabulary, SQLTransformer(statement=one_hot_statement(categories)), prepare, assembler, gbt])


def collapsed_rows(prepared: DataFrame, features: list[str]) -> DataFrame:
    """Rows equal in all features and the label as one, with the sum of their weights: the trees that they lead to are the same."""
    return prepared.groupBy(*map(_input_name, features), "_label").agg(F.sum(WEIGHT).alias(WEIGHT))


def levelled_rows(collapsed: DataFrame, prepared: DataFrame, features: list[str], levels: int = LEVELS) -> DataFrame:
    """``collapsed`` with close values of a feature taken as one, so that a longer history has no more rows.

    The levels are quantiles of all rows in ``prepared``: each holds about the same number of them. Rows of one level get its lowest
    value, whatever their label, and the sum of their weights.
    """
    names = [_input_name(f) for f in features]
    found = prepared.approxQuantile(names, [i / levels for i in range(1, levels)], 0.25 / levels)
    edges = {name: sorted({-math.inf, *points, math.inf}) for name, points in zip(names, found)}
    cut = [name for name in names if len(edges[name]) > 2]
    level = {name: f"_level{name}" if name in cut else name for name in names}
    if cut:
        dealt = Bucketizer(inputCols=cut, outputCols=[level[n] for n in cut], splitsArray=[edges[n] for n in cut], handleInvalid="keep")
        collapsed = dealt.transform(collapsed)
    keys = list(level.values())
    rows = collapsed.groupBy(*keys, "_label").agg(F.sum(WEIGHT).alias(WEIGHT), *(F.min(n).alias(n) for n in cut))
    together = Window.partitionBy(*keys)
    return rows.select(*(F.min(n).over(together).alias(n) for n in names), "_label", WEIGHT)


def fit_fraud_model(
    train: DataFrame,
    categories: list[str],
    include_indicators: bool = False,
    **tree_overrides,
) -> PipelineModel:
    """Fit the classifier on labelled training rows."""
    encoded_schema = one_hot(train.limit(0), categories).schema
    features = feature_columns(encoded_schema, include_indicators=include_indicators)
    *encoding, assembler, trees = training_pipeline(categories, features, **tree_overrides).getStages()
    # Boosting passes over the rows in hundreds of short jobs. So they are made few, however long the history is, lie in few partitions
    # and are checkpointed: each task would carry the whole plan that led to them otherwise.
    prepared = PipelineModel(encoding).transform(labelled_rows(train))
    shared_dir(train.sparkSession)
    rows = collapsed_rows(prepared, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        count = rows.count()
        few = levelled_rows(rows, prepared, features) if count > 2 * LEVELS else rows
        fitted = few.coalesce(-(-count // FITTED_ROWS) or 1).checkpoint()
    finally:
        rows.unpersist()
    return PipelineModel([*encoding, assembler, trees.fit(assembler.transform(fitted))])


def model_categories(model: PipelineModel) -> list[str]:
    """The transaction types that the model was trained on, in order; the first has no indicator."""
    return next((list(s.labels) for s in model.stages if isinstance(s, StringIndexerModel)), [])


def model_features(model: PipelineModel) -> list[str]:
    """Ordered feature names the model was trained on."""
    assembler = next(s for s in model.stages if isinstance(s, VectorAssembler))
    return [_feature_name(c) for c in assembler.getInputCols()]


def score_transactions(model: PipelineModel, df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """transaction_id, fraud_score (class-1 score) and prediction (score above 0.5).

    A NULL amount gives NULL in both. Scores come from fraud-weighted training
    and are not calibrated probabilities.
    """
    keep = keep or []
    scored = model.transform(df)
    score = vector_to_array(F.col("probability"))[1]
    present = F.col("amount").isNotNull()
    return scored.select(
        *keep,
        "transaction_id",
        F.when(present, score).alias("fraud_score"),
        F.when(present, (score > 0.5).cast("smallint")).alias("prediction"),
        *[c for c in [LABEL] if c in df.columns and c not in keep],
    )


def calibrated(model: PipelineModel, labelled: DataFrame) -> PipelineModel:
    """``model`` with a last stage that turns its score into ``fraud_probability``.

    An isotonic regression of the labels of ``labelled`` on their scores: a higher score never gets a lower
    probability. Rows of one score count as one, so no more are fitted than there are scores.
    """
    scores = score_transactions(model, labelled_rows(labelled)).groupBy("fraud_score")
    shares = scores.agg(F.avg(F.col(LABEL).cast("double")).alias("share"), F.count("*").cast("double").alias("rows"))
    regression = IsotonicRegression(featuresCol="fraud_score", labelCol="share", weightCol="rows", predictionCol="fraud_probability")
    stage = regression.fit(shares).setFeaturesCol("probability").setFeatureIndex(1)
    return PipelineModel([*model.stages, stage])


def classification_report(df: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, macro and weighted averages.

    One aggregate gives the confusion counts; the five report rows are built
    from that single row. A zero denominator gives 0.
    """
    y = F.col(label).cast("int")
    p = F.col(prediction).cast("int")
    counts = df.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    def f1(pr, rc):
        return F.coalesce(F.try_divide(2 * pr * rc, pr + rc), F.lit(0.0))

    tp, fp, fn, tn = (F.col(c) for c in ["tp", "fp", "fn", "tn"])
    p1, r1 = ratio(tp, tp + fp), ratio(tp, tp + fn)
    p0, r0 = ratio(tn, tn + fn), ratio(tn, tn + fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    metrics = counts.select(
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
        ratio(tp + tn, total).alias("acc"), total.alias("n"),
    )
    m = {c: F.col(c) for c in ["p0", "r0", "f0", "s0", "p1", "r1", "f1", "s1", "acc", "n"]}

    def row(name, pr, rc, f, s):
        return F.struct(
            F.lit(name).alias("row"),
            pr.cast("double").alias("precision"),
            rc.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            s.cast("bigint").alias("support"),
        )

    def weighted(a, b):
        return F.coalesce(F.try_divide(a * m["s0"] + b * m["s1"], m["n"].cast("double")), F.lit(0.0))

    rows = [
        row("0", m["p0"], m["r0"], m["f0"], m["s0"]),
        row("1", m["p1"], m["r1"], m["f1"], m["s1"]),
        row("accuracy", F.lit(None), F.lit(None), m["acc"], m["n"]),
        row("macro avg", (m["p0"] + m["p1"]) / 2, (m["r0"] + m["r1"]) / 2, (m["f0"] + m["f1"]) / 2, m["n"]),
        row("weighted avg", weighted(m["p0"], m["p1"]), weighted(m["r0"], m["r1"]), weighted(m["f0"], m["f1"]), m["n"]),
    ]
    return metrics.select(F.inline(F.array(*rows)))


def area_under_roc(scored: DataFrame, score: str = "fraud_score", label: str = LABEL) -> float:
    """Exact area under the ROC curve, tied scores counted as half.

    MLlib sorts the distinct scores in a distributed way; ``numBins=0`` keeps
    every distinct score instead of down-sampling the curve.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score, labelCol="_auc_label", metricName="areaUnderROC", numBins=0
    )
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isNotNull()).select(
        F.col(score).cast("double").alias(score), F.col(label).cast("double").alias("_auc_label")
    )
    return float(evaluator.evaluate(rows))


def holdout_summary(spark: SparkSession, scored_test: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: test rows with label and amount, positives, AUC of the class-1 score."""
    usable = scored_test.where(F.col(label).isNotNull() & F.col("fraud_score").isNotNull())
    counts = usable.agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col(label) == 1).alias("positives"))
    auc = area_under_roc(usable)
    return counts.select("test_rows", "positives", F.lit(auc).cast("double").alias("auc"))
