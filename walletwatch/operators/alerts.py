"""Expiring fraud alerts and the live feed, as views over the stored rows.

An alert is a flagged stored transaction with a lifetime (one hour by
default) counted from its insert time; ``as_of`` decides which are active,
so results are reproducible instead of following the wall clock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletwatch.functions.rules import triage_action
from walletwatch.operators.cases import top_rows
from walletwatch.sources.store import STORED_ROWS_SQL

ALERT_TTL_SECONDS = 3600
FEED_SIZE = 200
ALERT_COLUMNS = [
    "transaction_id",
    "customer_id",
    "amount_src",
    "fraud_probability",
    "action",
    "status",
    "alerted_at",
    "expires_at",
]
FEED_COLUMNS = ["transaction_id", "customer_id", "amount_src", "prediction", "fraud_probability", "inserted_at", "action"]


def fraud_alerts(stored: DataFrame, ttl_seconds: int = ALERT_TTL_SECONDS) -> DataFrame:
    """One active alert per flagged stored transaction, expiring ``ttl_seconds`` after insert."""
    flagged = stored.filter(F.col("prediction") == 1.0)
    return flagged.select(
        "transaction_id",
        "customer_id",
        "amount_src",
        "fraud_probability",
        triage_action(F.col("prediction"), F.col("fraud_probability")).alias("action"),
        F.lit("active").alias("status"),
        F.col("inserted_at").alias("alerted_at"),
        (F.col("inserted_at") + F.make_interval(secs=F.lit(ttl_seconds))).alias("expires_at"),
    )


def clock(stored: DataFrame) -> Column:
    """The latest insert time of the store, as a scalar subquery evaluated once."""
    return stored.agg(F.max("inserted_at")).scalar()


def alert_count(alerts: DataFrame, as_of: Column) -> DataFrame:
    """Alerted ids in total, and those still active at ``as_of`` (a timestamp column or scalar).

    ``alerts`` holds one row per id (an upsert keyed by id), so plain counts
    are distinct counts and no extra shuffle is needed.
    """
    return alerts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("expires_at") > as_of).alias("active"),
    )


def recent_alerts(alerts: DataFrame, as_of: Column, count: int = 50) -> DataFrame:
    """The ``count`` newest alerts, then only those not yet expired at ``as_of``."""
    newest = top_rows(alerts, "alerted_at", count)
    return (
        newest.filter(F.col("expires_at") > as_of)
        .select(*ALERT_COLUMNS)
        .orderBy(F.col("alerted_at").desc(), "transaction_id")
    )


def recent_feed(stored: DataFrame, count: int = 30, keep: int = FEED_SIZE) -> DataFrame:
    """The newest ``count`` scored rows as triaged at scoring time; at most ``keep`` are kept."""
    rows = stored.select(
        "transaction_id",
        "customer_id",
        "amount_src",
        "prediction",
        "fraud_probability",
        "inserted_at",
        triage_action(F.col("prediction"), F.col("fraud_probability")).alias("action"),
    )
    return top_rows(rows, "inserted_at", min(count, keep))


def merge_feed(feed: DataFrame | None, batch: DataFrame, keep: int = FEED_SIZE) -> DataFrame:
    """The newest ``keep`` rows of the old feed and a new batch of feed rows."""
    rows = batch if feed is None else feed.unionByName(batch)
    return top_rows(rows, "inserted_at", keep)


# Reference SQL (DuckDB).
ALERTS_SQL = (
    STORED_ROWS_SQL
    + """,
alerts AS (
  SELECT transaction_id, customer_id, amount_src, fraud_probability,
         CASE WHEN fraud_probability > 0.9 AND NOT isnan(fraud_probability) THEN 'pending_block' ELSE 'pending_review' END AS action,
         'active' AS status, inserted_at AS alerted_at, inserted_at + INTERVAL 3600 SECOND AS expires_at
  FROM stored WHERE prediction = 1.0
),
clock AS (SELECT max(inserted_at) AS as_of FROM stored)"""
)

FRAUD_ALERTS_SQL = "WITH" + ALERTS_SQL + "\nSELECT * FROM alerts"

ALERT_COUNT_SQL = (
    "WITH"
    + ALERTS_SQL
    + """
SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) AS total,
       CAST(count(DISTINCT CASE WHEN expires_at > (SELECT as_of FROM clock) THEN transaction_id END) AS BIGINT) AS active
FROM alerts"""
)

RECENT_ALERTS_SQL = (
    "WITH"
    + ALERTS_SQL
    + """,
newest AS (SELECT * FROM alerts ORDER BY alerted_at DESC, transaction_id LIMIT 50)
SELECT * FROM newest WHERE expires_at > (SELECT as_of FROM clock) ORDER BY alerted_at DESC, transaction_id"""
)

RECENT_FEED_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """
SELECT transaction_id, customer_id, amount_src, prediction, fraud_probability, inserted_at,
       CASE WHEN prediction = 1.0 AND fraud_probability > 0.9 AND NOT isnan(fraud_probability) THEN 'pending_block'
            WHEN prediction = 1.0 THEN 'pending_review' ELSE 'allowed' END AS action
FROM stored ORDER BY inserted_at DESC, transaction_id LIMIT 30"""
)

RECENT_FEED_200_SQL = RECENT_FEED_SQL.replace("LIMIT 30", "LIMIT 200")
