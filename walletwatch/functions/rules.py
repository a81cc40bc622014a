"""Triage and the reviewer's flag reasons, as column expressions.

Triage: a flagged transaction (prediction 1.0) whose fraud probability is
above 0.9 awaits a block decision, any other flagged one awaits review, and
the rest are allowed. Nothing is blocked without a reviewer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from walletwatch.functions.text import fixed_text, money_text, percent_text

MODEL_THRESHOLD = 0.35
BLOCK_THRESHOLD = 0.9

# Review buttons and what they set: decision -> (case_status, action).
BUTTON_EFFECTS = {
    "block": ("confirmed", "blocked"),
    "alert": ("confirmed", "alerted"),
    "dismiss": ("false_positive", "dismissed"),
}

FALLBACK_REASON = "Multiple low-level signals combined"
MAX_REASONS = 4


def is_flagged(prediction: Column) -> Column:
    return prediction == F.lit(1.0)


def above(value: Column, threshold: float) -> Column:
    """value > threshold, false for NULL and NaN (Spark orders NaN above every number)."""
    return F.coalesce((value > F.lit(threshold)) & ~F.isnan(value), F.lit(False))


def triage_action(prediction: Column, probability: Column, block_threshold: float = BLOCK_THRESHOLD) -> Column:
    return (
        F.when(is_flagged(prediction) & above(probability, block_threshold), F.lit("pending_block"))
        .when(is_flagged(prediction), F.lit("pending_review"))
        .otherwise(F.lit("allowed"))
    )


def triage_status(prediction: Column) -> Column:
    return F.when(is_flagged(prediction), F.lit("pending")).otherwise(F.lit(None).cast("string"))


def button_status(decision: Column) -> Column:
    """case_status a decision sets: the button's status, else the text verbatim."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, (status, _) in BUTTON_EFFECTS.items():
        expr = expr.when(decision == name, F.lit(status))
    return expr.otherwise(decision)


def button_action(decision: Column) -> Column:
    """action a decision sets: the button's action, NULL for a direct status change."""
    expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for name, (_, action) in BUTTON_EFFECTS.items():
        expr = expr.when(decision == name, F.lit(action))
    return expr


def is_button(decision: Column) -> Column:
    return decision.isin(*BUTTON_EFFECTS)


def _num(name: str) -> Column:
    """A stored number with NULL and NaN read as 0."""
    return F.coalesce(F.nanvl(F.col(name).cast("double"), F.lit(0.0)), F.lit(0.0))


def _count(name: str) -> Column:
    """A stored count truncated to a whole number."""
    return F.coalesce(_num(name).try_cast("long"), F.lit(0).cast("long"))


def reason_list() -> Column:
    """Every rule hit of a scored row, in order, as an array with NULLs for misses."""
    p = _num("fraud_probability")
    amount = _num("amount_src")
    risk = _num("risk_score_internal")
    ip_risk = _num("ip_risk_score")
    trust_raw = F.col("device_trust_score").cast("double")
    trust = F.when(trust_raw.isNull() | F.isnan(trust_raw) | (trust_raw == 0.0), F.lit(1.0)).otherwise(trust_raw)
    v1h = _count("txn_velocity_1h")
    v24h = _count("txn_velocity_24h")
    chargebacks = _count("chargeback_history_count")
    corridor = _num("corridor_risk")
    return F.array(
        F.when(p > 0.7, F.concat(F.lit("Model confidence: "), percent_text(p, 1))),
        F.when(amount > 3000, F.concat(F.lit("Very high amount ("), money_text(amount), F.lit(")"))).when(
            amount > 1000, F.concat(F.lit("High amount ("), money_text(amount), F.lit(")"))
        ),
        F.when(risk > 0.6, F.concat(F.lit("High internal risk score ("), fixed_text(risk, 2), F.lit(")"))).when(
            risk > 0.4, F.concat(F.lit("Elevated risk score ("), fixed_text(risk, 2), F.lit(")"))
        ),
        F.when(ip_risk > 0.5, F.concat(F.lit("High-risk IP ("), fixed_text(ip_risk, 2), F.lit(")"))),
        F.when(trust < 0.3, F.concat(F.lit("Untrusted device ("), fixed_text(trust, 2), F.lit(")"))),
        F.when(F.col("new_device_flag") == 1, F.lit("New/unrecognized device")),
        F.when(F.col("location_mismatch_flag") == 1, F.lit("Location mismatch detected")),
        F.when(v1h >= 5, F.concat(F.lit("High velocity: "), v1h.cast("string"), F.lit(" txns in 1h"))).when(
            v1h >= 3, F.concat(F.lit("Elevated velocity: "), v1h.cast("string"), F.lit(" txns in 1h"))
        ),
        F.when(v24h >= 15, F.concat(F.lit("Excessive 24h activity: "), v24h.cast("string"), F.lit(" txns"))),
        F.when(chargebacks >= 2, F.concat(F.lit("Chargeback history ("), chargebacks.cast("string"), F.lit(")"))),
        F.when(corridor > 0.5, F.concat(F.lit("High-risk corridor ("), fixed_text(corridor, 2), F.lit(")"))),
    )


def flag_reasons(max_reasons: int = MAX_REASONS) -> Column:
    """The first hits joined with '; ', or the fallback text when none fires."""
    hits = F.slice(F.array_compact(reason_list()), 1, max_reasons)
    return F.coalesce(F.nullif(F.array_join(hits, "; "), F.lit("")), F.lit(FALLBACK_REASON))
