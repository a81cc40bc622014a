"""Case review: reviewers' decisions resolved onto the stored transactions.

Reviews are append-only. The current case of a transaction is its triage
state with its reviews applied in ``(reviewed_at, review_id)`` order: a
button decision (block, alert, dismiss) sets both status and action, any
other text sets only the status. The resolution is one aggregate per
transaction id and one equi-join on that id; both sides are hash-partitioned
on it, and adaptive execution broadcasts the review side only when its
measured size is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletwatch.functions.rules import (
    button_action,
    button_status,
    flag_reasons,
    is_button,
    triage_action,
    triage_status,
)
from walletwatch.sources.store import STORED_ROWS_SQL, stored_rows

CASE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "amount_src",
    "prediction",
    "fraud_probability",
    "inserted_at",
    "action",
    "case_status",
    "reviewed_by",
    "reviewed_at",
]
DEFAULT_REVIEWER = "analyst"


def review_order() -> Column:
    return F.struct(F.col("reviewed_at"), F.col("review_id"))


def resolve_reviews(reviews: DataFrame) -> DataFrame:
    """Per transaction: the last applied review and the last button decision."""
    applied = reviews.filter(F.col("decision").isNotNull())
    order = review_order()
    return applied.groupBy("transaction_id").agg(
        F.max_by(F.struct("decision", "reviewer", "reviewed_at"), order).alias("_last"),
        F.max_by(F.when(is_button(F.col("decision")), F.col("decision")), F.when(is_button(F.col("decision")), order)).alias(
            "_last_button"
        ),
    )


def with_triage(stored: DataFrame) -> DataFrame:
    return stored.withColumns(
        {
            "action": triage_action(F.col("prediction"), F.col("fraud_probability")),
            "case_status": triage_status(F.col("prediction")),
        }
    )


def case_view(stored: DataFrame, reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """The current case of every stored transaction.

    ``stored`` must already hold one row per id. ``extra`` lists more stored
    columns to carry along (for reasons or filters) without a second join.
    """
    resolved = resolve_reviews(reviews)
    base = with_triage(stored)
    joined = base.join(resolved, "transaction_id", "left")
    last = F.col("_last")
    reviewed = last.isNotNull()
    cols = {
        "action": F.coalesce(button_action(F.col("_last_button")), F.col("action")),
        "case_status": F.when(reviewed, button_status(last["decision"])).otherwise(F.col("case_status")),
        "reviewed_by": F.when(reviewed, F.coalesce(last["reviewer"], F.lit(DEFAULT_REVIEWER))),
        "reviewed_at": last["reviewed_at"],
    }
    out = joined.withColumns(cols)
    return out.select(*CASE_COLUMNS, *[c for c in (extra or []) if c not in CASE_COLUMNS])


def apply_case_reviews(scored: DataFrame, reviews: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Stored rows (first insert wins) with their reviews applied."""
    return case_view(stored_rows(scored), reviews, extra)


def unknown_review_ids(scored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Reviews naming a transaction the store never held; they change nothing."""
    ids = scored.select("transaction_id")
    return reviews.join(ids, "transaction_id", "left_anti").select(
        "review_id", "transaction_id", "decision", "reviewer", "reviewed_at"
    )


def lookup_transactions(cases: DataFrame, ids: DataFrame) -> DataFrame:
    """Case rows whose id appears in a table of ids (a semi-join, so no row repeats)."""
    return cases.join(ids.select("transaction_id"), "transaction_id", "left_semi")


def case_stats(cases: DataFrame) -> DataFrame:
    """Flagged cases per status; the four known statuses always appear."""
    flagged = cases.filter(F.col("prediction") == 1.0)
    counted = flagged.groupBy(F.coalesce(F.col("case_status"), F.lit("pending")).alias("case_status")).agg(
        F.count(F.lit(1)).alias("count")
    )
    zeros = F.array(*[F.struct(F.lit(s).alias("case_status"), F.lit(0).cast("long").alias("count")) for s in KNOWN_STATUSES])
    known = cases.sparkSession.range(1).select(F.inline(zeros))
    return counted.unionByName(known).groupBy("case_status").agg(F.sum("count").cast("long").alias("count"))


KNOWN_STATUSES = ["pending", "confirmed", "false_positive", "under_review"]


def action_counts(cases: DataFrame) -> DataFrame:
    """Transactions whose current action is blocked, alerted or dismissed."""
    return cases.agg(
        *[
            F.count_if(F.col("action") == F.lit(action)).alias(action)
            for action in ("blocked", "alerted", "dismissed")
        ]
    )


def top_rows(df: DataFrame, sort_col: str, limit: int, tie_col: str = "transaction_id") -> DataFrame:
    """The first ``limit`` rows by ``sort_col`` descending (NULLs last), ties by ``tie_col``.

    ``orderBy(...).limit(n)`` plans as ``TakeOrderedAndProject``: each task
    keeps its own top n and only those reach the final merge.
    """
    return df.orderBy(F.col(sort_col).desc_nulls_last(), F.col(tie_col).asc_nulls_last()).limit(limit)


def query_transactions(
    cases: DataFrame, condition: Column | None = None, sort_by: str = "inserted_at", limit: int = 100
) -> DataFrame:
    """Any filter, a descending sort on any column and a row limit over case rows."""
    filtered = cases.filter(condition) if condition is not None else cases
    return top_rows(filtered, sort_by, limit)


def recent_transactions(cases: DataFrame, limit: int = 50) -> DataFrame:
    return top_rows(cases, "inserted_at", limit)


def fraud_transactions(cases: DataFrame, limit: int = 100) -> DataFrame:
    return top_rows(cases.filter(F.col("prediction") == 1.0), "inserted_at", limit)


def case_queue(cases_with_features: DataFrame, status: str | None = "pending", limit: int = 30) -> DataFrame:
    """The newest flagged cases in one status (None or 'all' for any), with reasons.

    The input is a case view carrying the stored feature columns, so the
    reasons are computed in the same projection as the filter.
    """
    flagged = cases_with_features.filter(F.col("prediction") == 1.0)
    if status is not None and status != "all":
        flagged = flagged.filter(F.col("case_status") == F.lit(status))
    top = top_rows(flagged, "inserted_at", limit)
    return top.select(
        "transaction_id",
        "customer_id",
        "amount_src",
        "fraud_probability",
        "action",
        "case_status",
        "inserted_at",
        flag_reasons().alias("reasons"),
    )


REASON_INPUTS = [
    "risk_score_internal",
    "ip_risk_score",
    "device_trust_score",
    "new_device_flag",
    "location_mismatch_flag",
    "txn_velocity_1h",
    "txn_velocity_24h",
    "chargeback_history_count",
    "corridor_risk",
]


# Reference SQL (DuckDB) for the case view.
CASE_VIEW_SQL = (
    STORED_ROWS_SQL
    + """,
applied AS (
  SELECT * FROM case_reviews WHERE decision IS NOT NULL
),
last_review AS (
  SELECT transaction_id, lr.decision AS decision, lr.reviewer AS reviewer, lr.reviewed_at AS reviewed_at FROM (
    SELECT transaction_id,
           arg_max({'decision': decision, 'reviewer': reviewer, 'reviewed_at': reviewed_at}, (reviewed_at, review_id)) AS lr
    FROM applied GROUP BY transaction_id)
),
last_button AS (
  SELECT transaction_id, arg_max(decision, (reviewed_at, review_id)) AS decision
  FROM applied WHERE decision IN ('block', 'alert', 'dismiss') GROUP BY transaction_id
),
cases AS (
  SELECT s.transaction_id, s.customer_id, s.amount_src, s.prediction, s.fraud_probability, s.inserted_at,
         coalesce(CASE b.decision WHEN 'block' THEN 'blocked' WHEN 'alert' THEN 'alerted'
                                  WHEN 'dismiss' THEN 'dismissed' END,
                  CASE WHEN s.prediction = 1.0 AND s.fraud_probability > 0.9 AND NOT isnan(s.fraud_probability)
                       THEN 'pending_block'
                       WHEN s.prediction = 1.0 THEN 'pending_review' ELSE 'allowed' END) AS action,
         CASE WHEN r.transaction_id IS NOT NULL THEN
                CASE r.decision WHEN 'block' THEN 'confirmed' WHEN 'alert' THEN 'confirmed'
                                WHEN 'dismiss' THEN 'false_positive' ELSE r.decision END
              WHEN s.prediction = 1.0 THEN 'pending' END AS case_status,
         CASE WHEN r.transaction_id IS NOT NULL THEN coalesce(r.reviewer, 'analyst') END AS reviewed_by,
         r.reviewed_at,
         s.kyc_tier
  FROM stored s
  LEFT JOIN last_review r ON s.transaction_id = r.transaction_id
  LEFT JOIN last_button b ON s.transaction_id = b.transaction_id
)"""
)

_CASE_SELECT = ", ".join(CASE_COLUMNS)

APPLY_CASE_REVIEWS_SQL = "WITH" + CASE_VIEW_SQL + f"\nSELECT {_CASE_SELECT} FROM cases"

CASE_STATS_SQL = (
    "WITH"
    + CASE_VIEW_SQL
    + """,
counted AS (
  SELECT coalesce(case_status, 'pending') AS case_status, count(*) AS n FROM cases
  WHERE prediction = 1.0 GROUP BY 1
  UNION ALL SELECT * FROM (VALUES ('pending', 0), ('confirmed', 0), ('false_positive', 0), ('under_review', 0)) t(case_status, n)
)
SELECT case_status, CAST(sum(n) AS BIGINT) AS count FROM counted GROUP BY case_status"""
)

ACTION_COUNTS_SQL = (
    "WITH"
    + CASE_VIEW_SQL
    + """
SELECT CAST(count_if(action = 'blocked') AS BIGINT) AS blocked,
       CAST(count_if(action = 'alerted') AS BIGINT) AS alerted,
       CAST(count_if(action = 'dismissed') AS BIGINT) AS dismissed
FROM cases"""
)

UNKNOWN_REVIEW_IDS_SQL = """
SELECT review_id, transaction_id, decision, reviewer, reviewed_at FROM case_reviews r
WHERE NOT EXISTS (SELECT 1 FROM scored_txns s WHERE s.transaction_id = r.transaction_id)"""

LOOKUP_TRANSACTION_SQL = (
    "WITH" + CASE_VIEW_SQL + f"\nSELECT {_CASE_SELECT} FROM cases WHERE transaction_id IN (SELECT transaction_id FROM case_reviews)"
)

RECENT_TRANSACTIONS_SQL = (
    "WITH" + CASE_VIEW_SQL + f"\nSELECT {_CASE_SELECT} FROM cases ORDER BY inserted_at DESC NULLS LAST, transaction_id LIMIT 50"
)

FRAUD_TRANSACTIONS_SQL = (
    "WITH"
    + CASE_VIEW_SQL
    + f"\nSELECT {_CASE_SELECT} FROM cases WHERE prediction = 1.0 ORDER BY inserted_at DESC NULLS LAST, transaction_id LIMIT 100"
)

QUERY_TRANSACTIONS_SQL = (
    "WITH"
    + CASE_VIEW_SQL
    + """
SELECT transaction_id, customer_id, kyc_tier, amount_src, prediction, fraud_probability, inserted_at, action,
       case_status, reviewed_by, reviewed_at
FROM cases WHERE kyc_tier = 'basic' AND amount_src > 1000
ORDER BY amount_src DESC NULLS LAST, transaction_id LIMIT 100"""
)

# DuckDB expression for the reasons of a stored row (columns of scored_txns).
REASONS_SQL_EXPR = """coalesce(nullif(array_to_string(list_slice(list_filter([
    CASE WHEN coalesce(CASE WHEN isnan(fraud_probability) THEN 0 ELSE fraud_probability END, 0) > 0.7
         THEN 'Model confidence: ' || format('{:.1f}', fraud_probability * 100) || '%' END,
    CASE WHEN amount_src > 3000 AND NOT isnan(amount_src) THEN 'Very high amount ($' || format('{:,.2f}', amount_src) || ')'
         WHEN amount_src > 1000 AND NOT isnan(amount_src) THEN 'High amount ($' || format('{:,.2f}', amount_src) || ')' END,
    CASE WHEN risk_score_internal > 0.6 AND NOT isnan(risk_score_internal) THEN 'High internal risk score (' || format('{:.2f}', risk_score_internal) || ')'
         WHEN risk_score_internal > 0.4 AND NOT isnan(risk_score_internal) THEN 'Elevated risk score (' || format('{:.2f}', risk_score_internal) || ')' END,
    CASE WHEN ip_risk_score > 0.5 AND NOT isnan(ip_risk_score) THEN 'High-risk IP (' || format('{:.2f}', ip_risk_score) || ')' END,
    CASE WHEN device_trust_score IS NOT NULL AND device_trust_score <> 0 AND device_trust_score < 0.3
         THEN 'Untrusted device (' || format('{:.2f}', device_trust_score) || ')' END,
    CASE WHEN new_device_flag = 1 THEN 'New/unrecognized device' END,
    CASE WHEN location_mismatch_flag = 1 THEN 'Location mismatch detected' END,
    CASE WHEN trunc(txn_velocity_1h) >= 5 AND NOT isnan(txn_velocity_1h) THEN 'High velocity: ' || CAST(CAST(trunc(txn_velocity_1h) AS BIGINT) AS VARCHAR) || ' txns in 1h'
         WHEN trunc(txn_velocity_1h) >= 3 AND NOT isnan(txn_velocity_1h) THEN 'Elevated velocity: ' || CAST(CAST(trunc(txn_velocity_1h) AS BIGINT) AS VARCHAR) || ' txns in 1h' END,
    CASE WHEN trunc(txn_velocity_24h) >= 15 AND NOT isnan(txn_velocity_24h) THEN 'Excessive 24h activity: ' || CAST(CAST(trunc(txn_velocity_24h) AS BIGINT) AS VARCHAR) || ' txns' END,
    CASE WHEN trunc(chargeback_history_count) >= 2 AND NOT isnan(chargeback_history_count) THEN 'Chargeback history (' || CAST(CAST(trunc(chargeback_history_count) AS BIGINT) AS VARCHAR) || ')' END,
    CASE WHEN corridor_risk > 0.5 AND NOT isnan(corridor_risk) THEN 'High-risk corridor (' || format('{:.2f}', corridor_risk) || ')' END
  ], lambda x: x IS NOT NULL), 1, 4), '; '), ''), 'Multiple low-level signals combined')"""

FLAG_REASONS_SQL = "WITH" + STORED_ROWS_SQL + f"\nSELECT transaction_id, {REASONS_SQL_EXPR} AS reasons FROM stored WHERE prediction = 1.0"

CASE_QUEUE_SQL = (
    "WITH"
    + CASE_VIEW_SQL
    + f""",
queue AS (
  SELECT * FROM cases WHERE prediction = 1.0 AND case_status = 'pending'
  ORDER BY inserted_at DESC NULLS LAST, transaction_id LIMIT 30
)
SELECT q.transaction_id, q.customer_id, q.amount_src, q.fraud_probability, q.action, q.case_status, q.inserted_at,
       (SELECT {REASONS_SQL_EXPR} FROM stored s2 WHERE s2.transaction_id = q.transaction_id) AS reasons
FROM queue q"""
)

MONITOR_KPIS_SQL = (
    "WITH"
    + CASE_VIEW_SQL
    + """
SELECT CAST(count(*) AS BIGINT) AS total_transactions, CAST(count_if(prediction = 1.0) AS BIGINT) AS total_fraud,
       CAST(count_if(coalesce(case_status = 'pending', false)) AS BIGINT) AS pending,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(prediction = 1.0) * 100.0 / count(*) END AS fraud_rate,
       coalesce(avg(amount_src), 0.0) AS avg_amount
FROM cases"""
)

TRIAGE_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """
SELECT transaction_id, prediction, fraud_probability,
       CASE WHEN prediction = 1.0 AND fraud_probability > 0.9 AND NOT isnan(fraud_probability) THEN 'pending_block'
            WHEN prediction = 1.0 THEN 'pending_review' ELSE 'allowed' END AS action,
       CASE WHEN prediction = 1.0 THEN 'pending' END AS case_status
FROM stored"""
)


def review_turnaround(stored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per reviewer: decisions, button decisions, and mean and longest minutes from insert to decision.

    Only applied reviews (a decision present) of stored transactions count; a
    missing reviewer is the default analyst, as in the case view.
    """
    applied = reviews.filter(F.col("decision").isNotNull()).select(
        "transaction_id", "decision", "reviewed_at", F.coalesce(F.col("reviewer"), F.lit(DEFAULT_REVIEWER)).alias("reviewer")
    )
    joined = applied.join(stored.select("transaction_id", "inserted_at"), "transaction_id", "inner")
    minutes = (F.unix_micros("reviewed_at") - F.unix_micros("inserted_at")) / F.lit(60_000_000.0)
    return joined.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(is_button(F.col("decision"))).alias("button_decisions"),
        F.avg(minutes).alias("mean_minutes"),
        F.max(minutes).alias("max_minutes"),
    )


REVIEW_TURNAROUND_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """,
r AS (
  SELECT coalesce(c.reviewer, 'analyst') AS reviewer, c.decision,
         (epoch_us(c.reviewed_at) - epoch_us(s.inserted_at)) / 60000000.0 AS minutes
  FROM case_reviews c JOIN stored s ON c.transaction_id = s.transaction_id
  WHERE c.decision IS NOT NULL
)
SELECT reviewer, CAST(count(*) AS BIGINT) AS decisions,
       CAST(count_if(decision IN ('block', 'alert', 'dismiss')) AS BIGINT) AS button_decisions,
       avg(minutes) AS mean_minutes, max(minutes) AS max_minutes
FROM r GROUP BY reviewer"""
)
