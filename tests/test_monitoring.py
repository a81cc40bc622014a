"""Checks of the model and its inputs against plain versions."""

import datetime as dt
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same, duck
from walletwatch.functions.features import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES, TIME_FEATURES
from walletwatch.operators.backlog import CASE_BACKLOG_SQL
from walletwatch.operators.drift import NUMBERS, feature_drift
from walletwatch.plans import jobs
from walletwatch.plans import training as tr


def plain_drift(history, live, name):
    h, s = ([row[name] for row in rows] for rows in (history, live))
    if not h or not s:
        return None
    place = str
    if name in NUMBERS:
        ordered = sorted(h)
        cuts = sorted({ordered[-(-k * len(h) // 10) - 1] for k in range(1, 10)})
        place = lambda value: sum(cut < value for cut in cuts)
    bins = [Counter(map(place, side)) for side in (h, s)]
    shares = [(max(bins[0][b] / len(h), 0.0001), max(bins[1][b] / len(s), 0.0001)) for b in set(bins[0]) | set(bins[1])]
    return sum((y - x) * math.log(y / x) for x, y in shares)


@pytest.mark.parametrize("sizes", [(500, 300), (7, 40), (1, 1), (0, 5), (5, 0)])
def test_drift_equals_a_plain_version(spark, sizes):
    draw = random.Random(sizes[0])

    def rows(n, shift):
        out = []
        for _ in range(n):
            numbers = {c: draw.choice([0.0, 1.0, float(draw.randint(0, 9)), draw.random() + shift]) for c in NUMERIC_FEATURES}
            times = {c: draw.randint(0, 7) for c in FLAG_FEATURES + TIME_FEATURES}
            out.append({**numbers, **times, **{c: draw.choice(["web", " web", "WEB", "3", None, ""]) for c in CATEGORICAL_FEATURES}})
        return out

    kinds = [*(f"{c} double" for c in NUMERIC_FEATURES), *(f"{c} int" for c in FLAG_FEATURES + TIME_FEATURES), *(f"{c} string" for c in CATEGORICAL_FEATURES)]
    history, live = rows(sizes[0], 0.0), rows(sizes[1], 0.3)
    got = feature_drift(*(spark.createDataFrame(side, ", ".join(kinds)) for side in (history, live)))
    found = {r.feature: r.psi for r in got.collect()}
    assert found == {c: pytest.approx(plain_drift(history, live, c)) for c in NUMBERS + CATEGORICAL_FEATURES}


def test_retraining_keeps_the_model_in_use(spark, sf001):
    in_use = jobs.saved_model(spark, sf001).uid
    row = jobs.retrain_from_reviews(spark, sf001).first()
    assert jobs.saved_model(spark, sf001).uid == in_use
    assert tr.load_model(spark, jobs.model_path(spark, sf001) + "-from-reviews").uid != in_use
    cases = jobs.apply_case_reviews(spark, sf001)
    assert row.reviewed_count == cases.where("case_status in ('confirmed', 'false_positive')").count()
    assert row.train_size + row.test_size == row.total_count
    assert abs(row.test_size / row.total_count - 0.2) < 0.02
    assert row.new_auc_roc > 0.8 and row.current_auc_roc > 0.8


def test_verdicts_come_before_known_labels(spark, sf0001):
    # Statuses made up for the test.
    rows = spark.read.parquet(f"{sf0001}/scored_txns.parquet").limit(6)
    given = [("confirmed", 0.0), ("false_positive", 1.0), ("pending", 1.0), ("Confirmed", 0.0), (None, None), ("confirmed", None)]
    numbered = spark.createDataFrame(list(zip(range(6), *zip(*given))), "n int, case_status string, label double")
    cases = rows.withColumn("n", F.monotonically_increasing_id().cast("int")).join(numbered, "n").withColumn("is_fraud", F.col("label"))
    found = tr.reviewed_features(cases.withColumn("transaction_id", F.col("n").cast("string"))).collect()
    assert {r.transaction_id: (r.is_fraud, r.reviewed) for r in found} == {
        "0": (1.0, True), "1": (0.0, True), "2": (1.0, False), "3": (0.0, False), "5": (1.0, True)
    }


def test_customer_lookup_is_part_of_the_totals(spark, sf001):
    totals = {r.customer_id: r for r in jobs.customer_stats(spark, sf001).collect()}
    found = jobs.lookup_customer_stats(spark, sf001).collect()
    pending = {r.customer_id for r in jobs.apply_case_reviews(spark, sf001).where("prediction = 1 and case_status = 'pending'").collect()}
    assert {r.customer_id for r in found} == pending & set(totals)
    assert all(r == totals[r.customer_id] for r in found)


def test_empty_tables_have_no_verdict(spark, sf0001, tmp_path):
    for name in ("scored_txns", "case_reviews", "txn_history", "model_runs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert tuple(jobs.retrain_from_reviews(spark, str(tmp_path)).first()) == (0, 0, 0, 0, 0, None, None)
    assert jobs.recompute_velocities(spark, str(tmp_path)).count() == jobs.lookup_customer_stats(spark, str(tmp_path)).count() == 0
    assert jobs.case_backlog(spark, str(tmp_path)).count() == 0
    assert {r.psi for r in jobs.feature_drift(spark, str(tmp_path)).collect()} == {None}


@pytest.mark.parametrize("folder", ["sf0001", "sf001", "odd_resolved"])
def test_backlog_equals_the_status_at_every_midnight(spark, request, folder):
    data = request.getfixturevalue(folder)
    expected = duck(data, CASE_BACKLOG_SQL)
    expected["day"] = expected["day"].dt.date
    expected["oldest_pending"] = expected["oldest_pending"].astype(object).where(expected["oldest_pending"].notna(), None)
    found = jobs.case_backlog(spark, data)
    assert_same(found, expected)
    last = max(found.collect(), key=lambda row: row.day)
    assert last.pending == jobs.case_stats(spark, data).where("case_status = 'pending'").first()["count"]
