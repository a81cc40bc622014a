"""The append-only metrics history of training and evaluation runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALGORITHM = "logistic_regression_elastic_net"

RUN_COLUMNS = [
    "run_id",
    "version",
    "saved_at",
    "auc_roc",
    "accuracy",
    "precision",
    "recall",
    "f1_score",
    "train_size",
    "test_size",
    "fraud_count",
    "legit_count",
    "total_count",
]


def next_version(history: DataFrame) -> DataFrame:
    """One row, ``version``: the highest saved version plus 1, or 1 when empty."""
    return history.agg((F.coalesce(F.max("version"), F.lit(0)) + 1).cast("long").alias("version"))


def versioned_metrics(metrics: DataFrame, history: DataFrame, as_of: Column) -> DataFrame:
    """A metrics row stamped with the next version and ``saved_at`` = ``as_of``.

    The version is a scalar subquery over the history, evaluated once.
    """
    return metrics.withColumns({"version": next_version(history).scalar(), "saved_at": as_of})


def append_metrics(row: DataFrame, table_path: str) -> None:
    """Append a metrics row to the metrics table; columns missing from older rows read as NULL."""
    row.write.mode("append").option("mergeSchema", "true").parquet(table_path)


def latest_metrics(history: DataFrame) -> DataFrame:
    """The run with the latest ``saved_at`` (not the highest version); ties by version, then run id."""
    return history.orderBy(
        F.col("saved_at").desc_nulls_last(), F.col("version").desc_nulls_last(), F.col("run_id").desc_nulls_last()
    ).limit(1)


# Reference SQL (DuckDB).
LATEST_METRICS_SQL = """
SELECT run_id, version, saved_at, auc_roc, accuracy, precision, recall, f1_score, train_size, test_size,
       fraud_count, legit_count, total_count
FROM model_runs ORDER BY saved_at DESC NULLS LAST, version DESC NULLS LAST, run_id DESC NULLS LAST LIMIT 1"""
