"""The operations summary as (section, metric, value) rows.

Each section is a small aggregate; they are stacked with ``unionByName``.
The case view and the stored rows feed several sections, and Spark reuses
the identical shuffle stages instead of recomputing them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _stack(section: str, one_row: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn named columns of a one-row frame into (section, metric, value) rows, skipping NULLs."""
    pairs = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    return (
        one_row.select(F.inline(pairs))
        .filter(F.col("value").isNotNull())
        .select(F.lit(section).alias("section"), "metric", "value")
    )


def summary_report(
    stats: DataFrame,
    actions: DataFrame,
    statuses: DataFrame,
    channels: DataFrame,
    latest: DataFrame,
    notice_stats: DataFrame,
) -> DataFrame:
    """Overview, actions, case status, channels, latest model and notifications."""
    overview = _stack(
        "overview",
        stats,
        ["total_transactions", "total_fraud", "total_amount", "fraud_amount", "avg_amount", "avg_fraud_probability", "fraud_rate"],
    )
    action_rows = _stack("actions", actions, ["blocked", "alerted", "dismissed"])
    status_rows = statuses.select(
        F.lit("case_status").alias("section"), F.col("case_status").alias("metric"), F.col("count").cast("double").alias("value")
    )
    name = F.coalesce(F.col("channel"), F.lit("unknown"))
    channel_rows = channels.select(
        F.inline(
            F.array(
                F.struct(F.concat(name, F.lit(".total")).alias("metric"), F.col("total").cast("double").alias("value")),
                F.struct(F.concat(name, F.lit(".fraud_count")).alias("metric"), F.col("fraud_count").cast("double").alias("value")),
                F.struct(F.concat(name, F.lit(".fraud_rate")).alias("metric"), F.col("fraud_rate").cast("double").alias("value")),
            )
        )
    ).select(F.lit("channels").alias("section"), "metric", "value")
    model_rows = _stack("model", latest, ["version", "auc_roc", "accuracy", "precision", "recall", "f1_score"])
    notice_rows = _stack("notifications", notice_stats, ["total", "blocked", "flagged", "alerts"])
    return (
        overview.unionByName(action_rows)
        .unionByName(status_rows)
        .unionByName(channel_rows)
        .unionByName(model_rows)
        .unionByName(notice_rows)
    )
