"""Calibration, customer history, tuning and recovery against plain versions."""

import datetime as dt

import pytest

from tests.helpers import duck
from walletwatch.operators.calibration import CALIBRATE_PROBABILITIES_SQL, calibrate_probabilities
from walletwatch.operators.evaluation import auc_roc
from walletwatch.plans import jobs, tuning
from walletwatch.plans.training import history_features
from walletwatch.sources.store import stored_rows
from walletwatch.streaming.scoring import scored_table


def values(rows):
    return sorted((tuple(round(v, 6) if isinstance(v, float) else v for v in row) for row in rows), key=str)


def steps(spark, pairs):
    frame = spark.createDataFrame(pairs, "fraud_probability double, is_fraud double")
    return [tuple(row) for row in calibrate_probabilities(frame.repartition(3)).orderBy("min_probability").collect()]


def test_calibration_by_hand(spark):
    got = steps(spark, [(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.4, 1.0), (None, 1.0), (float("nan"), 1.0), (0.5, None)])
    assert got == [(0.1, 0.1, 1, 0, 0.0, 0.1), (0.2, 0.3, 2, 1, 0.5, 0.25), (0.4, 0.4, 1, 1, 1.0, 0.4)]
    assert steps(spark, []) == []
    falling = [(n / 100, float(n < 50)) for n in range(100)]
    assert [row[:4] for row in steps(spark, falling)] == [(0.0, 0.99, 100, 50)]


@pytest.mark.parametrize("folder", ["sf0001", "odd_resolved"])
def test_calibration_equals_max_min_formula(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = [tuple(row) for row in jobs.calibrate_probabilities(spark, data).collect()]
    assert values(got) == values(duck(data, CALIBRATE_PROBABILITIES_SQL).itertuples(index=False, name=None))
    shares = [row[4] for row in got]
    assert all(a < b for a, b in zip(shares, shares[1:]))


def test_model_with_customer_history(spark, sf001):
    scored = jobs.train_with_customer_history(spark, sf001).persist()
    truth = stored_rows(spark.read.parquet(f"{sf001}/scored_txns.parquet")).where("is_fraud in (1.0, 0.0)")
    assert scored.count() == truth.count() == scored.where("fraud_probability between 0 and 1").count()
    assert auc_roc(scored.where("is_test")).first()[0] > 0.8
    scored.unpersist()


def test_tuning(spark, sf0001):
    features = history_features(spark.read.parquet(f"{sf0001}/txn_history.parquet"))
    settings = [(0.01, 0.0), (0.03, 0.5), (10.0, 1.0)]
    got = tuning.tune_fraud_model(features, settings).collect()
    assert [(r.regularization, r.elastic_net) for r in got] == settings
    best = max(got, key=lambda r: (r.cv_auc_roc, r.regularization, r.elastic_net))
    assert [r.chosen for r in got] == [r is best for r in got]
    # So strong a penalty leaves no input, and equal scores for all rows.
    assert got[2].cv_auc_roc == 0.5 and got[2].test_auc_roc is None and got[1].test_auc_roc is not None
    none = tuning.tune_fraud_model(features.limit(0), settings).collect()
    assert not any(r.chosen or r.cv_auc_roc or r.test_auc_roc for r in none)
