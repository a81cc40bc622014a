"""Model pipeline laws, checked against brute-force versions where no SQL states them."""

import numpy as np
import pytest
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from walletwatch.operators.evaluation import auc_pr, auc_roc
from walletwatch.plans import jobs
from walletwatch.plans import model as mdl
from walletwatch.plans.training import history_features
from walletwatch.sources.history import load_labelled_history
from walletwatch.tables import table_path


def _features(spark, folder):
    return history_features(load_labelled_history(spark, table_path(folder, "txn_history")))


def test_split_depends_on_id_only(spark, sf001):
    feats = _features(spark, sf001)
    a = mdl.train_test_split(feats)
    b = mdl.train_test_split(feats.repartition(7).orderBy(F.rand(3)))
    assert a.exceptAll(b).count() == 0
    per_id = a.groupBy("transaction_id").agg(F.countDistinct("is_test").alias("n"))
    assert per_id.filter("n > 1").count() == 0
    share = a.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.17 < share < 0.23


def test_class_distribution(spark, odd):
    r = mdl.class_distribution(_features(spark, odd)).first()
    assert r.total_count == r.fraud_count + r.legit_count
    assert abs(r.fraud_pct + r.legit_pct - 100.0) < 1e-9


def test_index_order_matches_string_indexer(spark, odd):
    feats = _features(spark, odd)
    idx = mdl.index_categories(feats)
    fitted = StringIndexer(inputCols=mdl.CATEGORICAL_FEATURES, outputCols=mdl.INDEX_COLUMNS, handleInvalid="keep",
                           stringOrderType="frequencyDesc").fit(mdl.labelled_rows(feats))
    for col, labels in zip(mdl.CATEGORICAL_FEATURES, fitted.labelsArray):
        ours = [r.value for r in idx.filter((F.col("column_name") == col) & F.col("value").isNotNull()).orderBy("index").collect()]
        assert ours == list(labels), col
        n = idx.filter((F.col("column_name") == col) & F.col("value").isNull()).first()["index"]
        assert n == float(len(labels))


def test_standardized_columns_have_zero_mean_unit_deviation(spark, sf001):
    rows = np.array([r.scaled for r in mdl.standardize_features(_features(spark, sf001)).collect()])
    assert np.allclose(rows.mean(axis=0), 0.0, atol=1e-9)
    sd = rows.std(axis=0, ddof=1)
    assert np.all(np.isclose(sd, 1.0, atol=1e-9) | np.isclose(sd, 0.0, atol=1e-12))


def _exact_elastic_net(x, y, reg=0.03, mix=0.5, iters=20000):
    """Proximal gradient (FISTA) for mean log loss + reg * (mix*|w|_1 + (1-mix)/2*|w|^2)."""
    n, d = x.shape
    w = np.zeros(d)
    b = 0.0
    zw, zb, t = w.copy(), b, 1.0
    lip = 0.25 * (np.linalg.norm(x, 2) ** 2 / n + 1) + reg * (1 - mix)
    step = 1.0 / lip
    for _ in range(iters):
        p = 1 / (1 + np.exp(-(x @ zw + zb)))
        gw = x.T @ (p - y) / n + reg * (1 - mix) * zw
        gb = np.mean(p - y)
        w_new = zw - step * gw
        w_new = np.sign(w_new) * np.maximum(np.abs(w_new) - step * reg * mix, 0.0)
        b_new = zb - step * gb
        t_new = (1 + np.sqrt(1 + 4 * t * t)) / 2
        zw = w_new + (t - 1) / t_new * (w_new - w)
        zb = b_new + (t - 1) / t_new * (b_new - b)
        w, b, t = w_new, b_new, t_new
    return w, b


def test_fit_model_close_to_exact_minimiser(spark, sf001):
    feats = _features(spark, sf001)
    scaled = mdl.standardize_features(feats)
    labels = mdl.labelled_rows(feats).select("transaction_id", "is_fraud")
    # Pair rows positionally through the same ordering of the scaled output.
    data = scaled.withColumn("_i", F.monotonically_increasing_id()).collect()
    lab = labels.withColumn("_i", F.monotonically_increasing_id()).collect()
    assert [r.transaction_id for r in data] == [r.transaction_id for r in lab]
    x = np.array([r.scaled for r in data])
    y = np.array([r.is_fraud for r in lab])
    w, b = _exact_elastic_net(x, y)
    got = {r.feature: r.coefficient for r in jobs.fit_model(spark, sf001).collect()}
    exact = dict(zip(mdl.MODEL_INPUTS, w))
    exact["intercept"] = b
    for name, value in exact.items():
        assert abs(got[name] - value) <= max(0.005, 0.02 * abs(value)), (name, got[name], value)


def _brute_auc(scores, labels):
    pos = [s for s, l in zip(scores, labels) if l == 1.0]
    neg = [s for s, l in zip(scores, labels) if l == 0.0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def _brute_pr(scores, labels):
    pts = []
    total_pos = sum(1 for l in labels if l == 1.0)
    for t in sorted(set(scores), reverse=True):
        sel = [l for s, l in zip(scores, labels) if s >= t]
        tp = sum(1 for l in sel if l == 1.0)
        pts.append((tp / total_pos, tp / len(sel)))
    area, prev_r, prev_p = 0.0, 0.0, pts[0][1]
    for r, p in pts:
        area += (r - prev_r) * (p + prev_p) / 2
        prev_r, prev_p = r, p
    return area


def test_auc_exact_against_brute_force(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(400), 2).tolist() + [0.5] * 20
    labels = (rng.random(420) < 0.3).astype(float).tolist()
    df = spark.createDataFrame(list(zip(scores, labels)), "fraud_probability double, is_fraud double")
    assert abs(auc_roc(df).first()[0] - _brute_auc(scores, labels)) < 1e-12
    assert abs(auc_pr(df).first()[0] - _brute_pr(scores, labels)) < 1e-12
    one_class = spark.createDataFrame([(0.3, 1.0)], "fraud_probability double, is_fraud double")
    assert auc_roc(one_class).first()[0] is None


def test_train_then_evaluate_agree_and_reload_scores_identically(spark, sf001):
    train = jobs.train_fraud_model(spark, sf001).first()
    assert train.train_size + train.test_size == train.total_count
    assert abs(train.test_size / train.total_count - 0.2) < 0.02
    assert train.auc_roc > 0.8
    ev = jobs.evaluate_saved_model(spark, sf001).first()
    assert ev.true_positives + ev.false_positives + ev.true_negatives + ev.false_negatives == train.test_size
    for k in ("auc_roc", "auc_pr", "accuracy", "precision", "recall", "f1_score", "fraud_precision", "fraud_recall"):
        assert abs(getattr(ev, k) - getattr(train, k)) < 1e-12, k
    rt = jobs.model_roundtrip(spark, sf001)
    assert rt.filter(F.col("probability_fitted") != F.col("probability_loaded")).count() == 0
    scored = jobs.score_history_batch(spark, sf001)
    bad = scored.filter((F.col("fraud_probability") < 0) | (F.col("fraud_probability") > 1) |
                        ((F.col("fraud_probability") > 0.35) != (F.col("prediction") == 1.0)))
    assert bad.count() == 0


def test_random_split_option_trains_too(spark, sf0001, scratch):
    import os

    from walletwatch.sources.history import load_labelled_history
    from walletwatch.tables import read_table
    from walletwatch.plans.training import train_fraud_model

    hist = load_labelled_history(spark, table_path(sf0001, "txn_history"))
    _, result = train_fraud_model(spark, hist, read_table(spark, sf0001, "model_runs"), os.path.join(scratch, "m"), split="random")
    r = result.first()
    assert r.train_size + r.test_size == r.total_count


def test_a_saved_model_is_reused_until_retraining_or_a_new_history(spark, sf0001, tmp_path):
    import os
    import shutil

    data = str(tmp_path / "data")
    shutil.copytree(sf0001, data)
    os.chmod(data, 0o700)  # the copy of a read-only folder is read-only too
    rows = jobs.model_roundtrip(spark, data)
    assert rows.where("probability_fitted <> probability_loaded").count() == 0
    first = jobs.saved_model(spark, data).uid
    jobs.model_roundtrip(spark, data)
    assert jobs.saved_model(spark, data).uid == first
    jobs.model_roundtrip(spark, data, retrain=True)
    second = jobs.saved_model(spark, data).uid
    assert second != first
    half = spark.read.parquet(f"{data}/txn_history.parquet").count() // 2
    shutil.move(f"{data}/txn_history.parquet", f"{data}/old.parquet")
    spark.read.parquet(f"{data}/old.parquet").limit(half).write.parquet(f"{data}/txn_history.parquet")
    assert jobs.saved_model(spark, data).uid not in (first, second)


def test_saved_metrics_are_the_latest_of_the_history(spark, sf0001):
    row = jobs.save_metrics(spark, sf0001).collect()
    runs = spark.read.parquet(f"{sf0001}/model_runs.parquet")
    assert [r.version for r in row] == [runs.agg(F.max("version")).first()[0] + 1]
    assert row[0].auc_roc == pytest.approx(jobs.auc_roc(spark, sf0001).first()[0])
