"""Choosing the classifier's regularization by cross-validation."""

from __future__ import annotations

from functools import reduce
from itertools import product
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletwatch.functions.features import LABEL
from walletwatch.operators.evaluation import auc_roc_by
from walletwatch.plans import model as mdl

#: Regularization and elastic-net mix of every setting that is tried.
SETTINGS = list(product((0.01, 0.03, 0.1), (0.0, 0.5, 1.0)))

FOLDS = 3

#: Models fitted at the same time; Spark shares its tasks among them.
PARALLEL_FITS = 4

TUNING_SCHEMA = "regularization double, elastic_net double, cv_auc_roc double, chosen boolean, test_auc_roc double"


def fold_of(transaction_id: Column) -> Column:
    """The fold of a training row, by its id alone and independent of which rows are held out."""
    return F.pmod(F.xxhash64(F.lit("fold"), transaction_id), F.lit(FOLDS)).cast("int")


def setting_scores(train: DataFrame, held: DataFrame, settings: list[tuple[float, float]]) -> DataFrame:
    """Scores of ``held`` by a model of each setting fitted on ``train``: ``setting`` (its place), label and probability."""
    prepared = mdl.preparation().fit(train)
    rows = prepared.transform(train).select(LABEL, "features").persist(StorageLevel.MEMORY_AND_DISK)

    def fit(setting: tuple[float, float]) -> LogisticRegressionModel:
        return mdl.classifier().setRegParam(setting[0]).setElasticNetParam(setting[1]).fit(rows)

    try:
        with ThreadPool(PARALLEL_FITS) as pool:
            models = pool.map(fit, settings)
    finally:
        rows.unpersist()
    # All models score a row in one pass.
    scored = prepared.transform(held).select(LABEL, "features")
    for at, model in enumerate(models):
        scored = model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol(f"by_{at}").transform(scored)
    scores = [F.struct(F.lit(at).alias("setting"), mdl.fraud_probability(F.col(f"by_{at}")).alias("fraud_probability")) for at in range(len(models))]
    return scored.select(LABEL, F.inline(F.array(*scores)))


def areas_of(scores: DataFrame, group: str) -> dict[int, float | None]:
    return {row[group]: row["auc_roc"] for row in auc_roc_by(scores, group).collect()}


def tune_fraud_model(features: DataFrame, settings: list[tuple[float, float]] | None = None) -> DataFrame:
    """The mean ROC area of each setting over the folds, the setting chosen, and what it gains on held-out rows.

    Held-out rows are those that training leaves out, and take no part in the choice. A fold without
    both labels says nothing of a setting; if none does, no setting is chosen.
    """
    settings = settings or SETTINGS
    rows = mdl.labelled_rows(features).withColumns({"is_test": mdl.is_test_row(F.col("transaction_id")), "fold": fold_of(F.col("transaction_id"))})
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.where("not is_test")
        sizes = {row["fold"]: row["count"] for row in train.groupBy("fold").count().collect()}
        folds = [fold for fold in sizes if len(sizes) > 1]
        means: dict[int, float] = {}
        if folds:
            trials = [
                setting_scores(train.where(F.col("fold") != fold), train.where(F.col("fold") == fold), settings).withColumn(
                    "trial", F.col("setting") * FOLDS + fold
                )
                for fold in folds
            ]
            areas = areas_of(reduce(DataFrame.unionByName, trials), "trial")
            for at in range(len(settings)):
                known = [areas[at * FOLDS + fold] for fold in sorted(folds) if areas.get(at * FOLDS + fold) is not None]
                if known:
                    means[at] = sum(known) / len(known)
        chosen = max(means, key=lambda at: (means[at], settings[at]), default=None)
        shown = [at for at, setting in enumerate(settings) if at == chosen or setting == (mdl.REG_PARAM, mdl.ELASTIC_NET)]
        tested: dict[int, float | None] = {}
        if sizes and shown:
            found = areas_of(setting_scores(train, rows.where("is_test"), [settings[at] for at in shown]), "setting")
            tested = {at: found.get(place) for place, at in enumerate(shown)}
    finally:
        rows.unpersist()
    data = [(*setting, means.get(at), at == chosen, tested.get(at)) for at, setting in enumerate(settings)]
    return features.sparkSession.createDataFrame(data, TUNING_SCHEMA)
