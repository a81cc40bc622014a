"""Training, evaluation, model reuse and batch scoring workflows.

Only the fitted model and one row of summary numbers reach the driver; the
held-out predictions are persisted once and every metric is an aggregate
over them.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletwatch.functions.features import CATEGORICAL_FEATURES, LABEL, clean_number, engineer_features, stored_features
from walletwatch.functions.rules import triage_action, triage_status
from walletwatch.operators.customers import PRIOR_TOTALS, with_prior_totals
from walletwatch.operators.evaluation import auc_roc, confusion_matrix, metric_columns, ranking_metrics
from walletwatch.operators.metrics_store import ALGORITHM, append_metrics, next_version
from walletwatch.plans import model as mdl
from walletwatch.session import fresh_folder

log = logging.getLogger(__name__)

MODEL_FEATURE_INPUTS = ["transaction_id", "customer_id", *CATEGORICAL_FEATURES]


def history_features(history: DataFrame) -> DataFrame:
    """Engineered model inputs of history rows, label included."""
    return engineer_features(history, keep=MODEL_FEATURE_INPUTS)


def save_model(model: PipelineModel, path: str) -> None:
    model.write().overwrite().save(path)


def model_exists(spark: SparkSession, path: str) -> bool:
    """Whether a saved model's metadata can be read at ``path``."""
    try:
        spark.read.text(f"{path.rstrip('/')}/metadata").limit(1).collect()
        return True
    except AnalysisException:
        return False


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    return PipelineModel.load(path) if model_exists(spark, path) else None


def held_out_metrics(predictions: DataFrame) -> DataFrame:
    """The twelve evaluation metrics of scored held-out rows, as one row."""
    matrix = confusion_matrix(predictions, LABEL, "prediction")
    cols = metric_columns(
        F.col("true_positives"), F.col("false_positives"), F.col("true_negatives"), F.col("false_negatives")
    )
    rates = matrix.select("*", *[c.alias(n) for n, c in cols.items()])
    areas = ranking_metrics(predictions, LABEL, "fraud_probability").select(F.struct("auc_roc", "auc_pr")).scalar()
    return rates.withColumns({"auc_roc": areas["auc_roc"], "auc_pr": areas["auc_pr"]})


def train_fraud_model(
    spark: SparkSession,
    history: DataFrame,
    model_runs: DataFrame,
    model_path: str,
    metrics_path: str | None = None,
    split: str = "hash",
) -> tuple[PipelineModel, DataFrame]:
    """Fit on the training rows, evaluate on the held-out fifth, save, record the run.

    Returns the fitted model and a one-row frame of metrics, sizes and the
    new version. The model directory is overwritten; the metrics row, with
    ``saved_at`` and ``version``, is appended to ``metrics_path`` when given.
    ``split="hash"`` (the default) holds out rows by a hash of their id, so
    evaluation can find them again; ``split="random"`` uses an 80/20
    ``randomSplit`` with seed 42 instead, whose result depends on partitioning.
    """
    features = mdl.labelled_rows(history_features(history)).withColumn("is_test", mdl.is_test_row(F.col("transaction_id")))
    distribution = mdl.class_distribution(features).first()
    log.info("class distribution: %s", distribution.asDict())
    # The fit passes over the training rows once per stage and per solver
    # iteration; keep them cached for the fit instead of re-deriving features.
    if split == "random":
        train, test = features.randomSplit([0.8, 0.2], seed=mdl.SPLIT_SEED)
    else:
        train, test = features.filter(~F.col("is_test")), features.filter(F.col("is_test"))
    train = train.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = mdl.build_pipeline().fit(train)
        train_size = train.count()
    finally:
        train.unpersist()
    predictions = mdl.score(model, test).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        metrics = held_out_metrics(predictions).first().asDict()
        sizes = {"train_size": train_size, "test_size": predictions.count()}
        version = next_version(model_runs).first()["version"]
    finally:
        predictions.unpersist()
    save_model(model, model_path)
    row = {
        "auc_roc": metrics["auc_roc"],
        "auc_pr": metrics["auc_pr"],
        "accuracy": metrics["accuracy"],
        "precision": metrics["precision"],
        "recall": metrics["recall"],
        "f1_score": metrics["f1_score"],
        "fraud_precision": metrics["fraud_precision"],
        "fraud_recall": metrics["fraud_recall"],
        "fraud_f1": metrics["fraud_f1"],
        "train_size": int(sizes["train_size"]),
        "test_size": int(sizes["test_size"]),
        "fraud_count": int(distribution["fraud_count"]),
        "legit_count": int(distribution["legit_count"]),
        "total_count": int(distribution["total_count"]),
        "version": int(version),
    }
    result = spark.createDataFrame([row], TRAINING_RESULT_SCHEMA)
    if metrics_path is not None:
        append_metrics(
            result.withColumns(
                {"saved_at": F.current_timestamp(), "algorithm": F.lit(ALGORITHM), "run_id": F.expr("uuid()")}
            ),
            metrics_path,
        )
    return model, result


TRAINING_RESULT_SCHEMA = (
    "auc_roc double, auc_pr double, accuracy double, precision double, recall double, f1_score double, "
    "fraud_precision double, fraud_recall double, fraud_f1 double, train_size bigint, test_size bigint, "
    "fraud_count bigint, legit_count bigint, total_count bigint, version bigint"
)


def load_or_train(
    spark: SparkSession,
    history: DataFrame,
    model_runs: DataFrame,
    model_path: str,
    metrics_path: str | None = None,
    retrain: bool = False,
) -> PipelineModel:
    """Reuse the saved model unless ``retrain`` is set or none is saved yet."""
    if not retrain:
        existing = load_model(spark, model_path)
        if existing is not None:
            return existing
    model, _ = train_fraud_model(spark, history, model_runs, model_path, metrics_path)
    return model


EVALUATION_COLUMNS = [
    "auc_roc",
    "auc_pr",
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "fraud_precision",
    "fraud_recall",
    "true_positives",
    "false_positives",
    "true_negatives",
    "false_negatives",
]
EVALUATION_SCHEMA = (
    "auc_roc double, auc_pr double, accuracy double, precision double, recall double, f1_score double, "
    "fraud_precision double, fraud_recall double, true_positives bigint, false_positives bigint, "
    "true_negatives bigint, false_negatives bigint"
)


def evaluate_saved_model(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Score the held-out fifth again with a saved model and report twelve metrics.

    The held-out predictions are persisted while the metrics are computed
    (the exact curve areas read them more than once); the one row of
    metrics is returned as a small frame.
    """
    spark = history.sparkSession
    features = mdl.labelled_rows(history_features(history)).filter(mdl.is_test_row(F.col("transaction_id")))
    predictions = mdl.score(model, features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        row = held_out_metrics(predictions).select(*EVALUATION_COLUMNS).first()
    finally:
        predictions.unpersist()
    return spark.createDataFrame([tuple(row)], EVALUATION_SCHEMA)


def score_rows(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score feature rows and triage them: probability, prediction, action and status."""
    scored = mdl.score(model, features)
    return scored.withColumns(
        {
            "action": triage_action(F.col("prediction"), F.col("fraud_probability")),
            "case_status": triage_status(F.col("prediction")),
        }
    )


def score_history_batch(model: PipelineModel, history: DataFrame) -> DataFrame:
    """Score every history row, whatever its label."""
    return score_rows(model, history_features(history)).select(
        "transaction_id", "fraud_probability", "prediction", "action", "case_status"
    )


def model_roundtrip(fitted: PipelineModel, loaded: PipelineModel, history: DataFrame) -> DataFrame:
    """Score every history row with a model and with its saved and loaded copy."""
    # Both models score the same rows in one pass: no join, nothing to align.
    first = mdl.score(fitted, history_features(history)).withColumnRenamed("fraud_probability", "probability_fitted")
    both = mdl.score(loaded, first.drop("prediction"))
    return both.select("transaction_id", "probability_fitted", F.col("fraud_probability").alias("probability_loaded"))


def channel_fraud_slice(scored: DataFrame) -> DataFrame:
    """Rows, flagged rows and pending blocks per channel of a scored, triaged frame."""
    return scored.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1.0).alias("fraud_count"),
        F.count_if(F.col("action") == "pending_block").alias("pending_block"),
    )


# Case statuses that are a verdict on the transaction, with the label each gives.
VERDICTS = {"confirmed": 1.0, "false_positive": 0.0}

RETRAINING_SCHEMA = (
    "total_count bigint, reviewed_count bigint, fraud_count bigint, train_size bigint, test_size bigint, "
    "new_auc_roc double, current_auc_roc double"
)


def reviewed_features(cases: DataFrame) -> DataFrame:
    """Model inputs of case rows, labelled by the reviewers' verdict or else by the known label.

    ``cases`` is the case view with all stored columns the model needs. Rows with neither are
    left out. ``reviewed`` tells which label it is, ``current_probability`` is the stored score.
    """
    verdict = F.coalesce(*(F.when(F.col("case_status") == status, label) for status, label in VERDICTS.items()))
    marked = cases.withColumns(
        {
            LABEL: F.coalesce(verdict, F.when(F.col(LABEL).isin(1.0, 0.0), F.col(LABEL))),
            "reviewed": verdict.isNotNull(),
            "current_probability": F.coalesce("fraud_probability", F.lit(0.0)),
        }
    )
    return stored_features(marked.where(F.col(LABEL).isNotNull()), keep=[LABEL, "reviewed", "current_probability"])


def retrain_from_reviews(cases: DataFrame, model_path: str) -> DataFrame:
    """Fit a new model on reviewed cases and compare it with the stored scores on the same held-out rows.

    The new model is saved at ``model_path``; nothing is saved when there are no training rows.
    """
    spark = cases.sparkSession
    rows = reviewed_features(cases).withColumn("is_test", mdl.is_test_row(F.col("transaction_id"))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = rows.agg(
            F.count(F.lit(1)).alias("total_count"),
            F.count_if("reviewed").alias("reviewed_count"),
            F.count_if(F.col(LABEL) == 1.0).alias("fraud_count"),
            F.count_if(~F.col("is_test")).alias("train_size"),
            F.count_if("is_test").alias("test_size"),
        ).first()
        areas = (None, None)
        if sizes["train_size"]:
            model = mdl.build_pipeline().fit(rows.where(~F.col("is_test")))
            save_model(model, model_path)
            scored = mdl.score(model, rows.where("is_test"))
            areas = tuple(auc_roc(scored, LABEL, score).first()[0] for score in ("fraud_probability", "current_probability"))
    finally:
        rows.unpersist()
    return spark.createDataFrame([(*sizes, *areas)], RETRAINING_SCHEMA)


def train_with_customer_history(stored: DataFrame) -> DataFrame:
    """Score labelled stored rows by a model that also knows their customer's totals before each row.

    The model is fitted on the rows that are not held out. Without any, the probability is NULL.
    """
    spark = stored.sparkSession
    history = mdl.labelled_rows(with_prior_totals(stored))
    features = stored_features(history, keep=[LABEL, *PRIOR_TOTALS]).withColumn("is_test", mdl.is_test_row(F.col("transaction_id")))
    # Written once: the solver passes over the rows many times, and the scoring once more.
    path = fresh_folder(spark, "customer-history")
    features.write.parquet(path)
    # A sum over amounts that are no numbers is none either; the model reads it as 0.
    inputs = {f"{name}_input": clean_number(F.col(name)) for name in PRIOR_TOTALS}
    rows = spark.read.schema(features.schema).parquet(path).withColumns(inputs)
    train = rows.where("not is_test").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scored = rows.withColumn("fraud_probability", F.lit(None).cast("double"))
        if not train.isEmpty():
            scored = mdl.score(mdl.build_pipeline(list(inputs)).fit(train), rows)
    finally:
        train.unpersist()
    return scored.select("transaction_id", LABEL, *PRIOR_TOTALS, "is_test", "fraud_probability")
