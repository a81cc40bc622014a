"""Triage thresholds, reasons and money formatting."""

from pyspark.sql import functions as F

from walletwatch.functions.rules import FALLBACK_REASON, flag_reasons, triage_action, triage_status

REASON_SCHEMA = (
    "fraud_probability double, amount_src double, risk_score_internal double, ip_risk_score double, "
    "device_trust_score double, new_device_flag int, location_mismatch_flag int, txn_velocity_1h double, "
    "txn_velocity_24h double, chargeback_history_count double, corridor_risk double"
)


def test_triage_thresholds(spark):
    rows = [(1.0, 0.35, "pending_review"), (1.0, 0.350001, "pending_review"), (1.0, 0.9, "pending_review"),
            (1.0, 0.900001, "pending_block"), (1.0, None, "pending_review"), (1.0, float("nan"), "pending_review"),
            (0.0, 0.99, "allowed")]
    df = spark.createDataFrame(rows, "prediction double, p double, want string")
    out = df.select(triage_action(F.col("prediction"), F.col("p")).alias("a"), triage_status(F.col("prediction")).alias("s"), "want", "prediction").collect()
    for r in out:
        assert r.a == r.want
        assert r.s == ("pending" if r.prediction == 1.0 else None)


def test_reasons_boundaries_give_fallback(spark):
    df = spark.createDataFrame([(0.7, 1000.0, 0.4, 0.5, 0.3, 0, 0, 0.0, 0.0, 0.0, 0.5)], REASON_SCHEMA)
    assert df.select(flag_reasons().alias("r")).first().r == FALLBACK_REASON


def test_reasons_order_limit_and_untrusted_zero(spark):
    df = spark.createDataFrame([(0.95, 3500.0, 0.7, 0.8, 0.0, 1, 1, 6.0, 20.0, 3.0, 0.9)], REASON_SCHEMA)
    r = df.select(flag_reasons().alias("r")).first().r
    parts = r.split("; ")
    assert len(parts) == 4
    assert parts[0] == "Model confidence: 95.0%"
    assert parts[1] == "Very high amount ($3,500.00)"
    assert parts[2] == "High internal risk score (0.70)"
    assert parts[3] == "High-risk IP (0.80)"
    assert "Untrusted" not in r


def test_reasons_counts_truncate_and_nulls(spark):
    df = spark.createDataFrame([(None, None, None, None, 0.2, 0, 0, 4.9, 15.5, 2.0, None)], REASON_SCHEMA)
    r = df.select(flag_reasons().alias("r")).first().r
    assert r == "Untrusted device (0.20); Elevated velocity: 4 txns in 1h; Excessive 24h activity: 15 txns; Chargeback history (2)"
