"""Scoring the transaction topic as a stream.

Each micro-batch is decoded and validated, bad records go to a quarantine
table, repeated transaction ids are dropped (the first record to reach the
topic wins; keyed state remembers every id already stored), and the new ids
are scored with the saved model, triaged and appended to the scored store.

Writes are idempotent per batch id: the store gets a ``batch_id=N`` folder
that a replay of batch N overwrites with the same rows, so
``foreachBatch``'s at-least-once delivery stores each row exactly once.
Progress and state are kept in the checkpoint, so a stopped job resumes
where it left off.
"""

from __future__ import annotations

import datetime as dt
import logging
import os

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletwatch.functions.features import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES, engineer_features
from walletwatch.plans.training import score_rows
from walletwatch.sources.messages import FIRST_ARRIVAL, MESSAGE_SCHEMA, decode_messages, quarantine_bad_messages
from walletwatch.sources.store import batch_path, first_per_key, read_table_if_present
from walletwatch.streaming.state import changed_first_rows, first_seen

log = logging.getLogger(__name__)

SCORED_STREAM_COLUMNS = [
    "transaction_id",
    "customer_id",
    "username",
    "email",
    "timestamp",
    "channel",
    "ip_country",
    "kyc_tier",
    *NUMERIC_FEATURES,
    "is_fraud",
    "new_device_flag",
    "location_mismatch_flag",
    "prediction",
    "fraud_probability",
    "action",
    "case_status",
    "processed_at",
    "inserted_at",
]
TRIGGER_INTERVAL = "5 seconds"


def score_decoded(model: PipelineModel, decoded: DataFrame) -> DataFrame:
    """Features, model score and triage of decoded topic rows."""
    keep = ["transaction_id", "customer_id", "username", "email", "timestamp", *CATEGORICAL_FEATURES]
    features = engineer_features(decoded, keep=keep)
    return score_rows(model, features)


def process_batch(
    new_rows: DataFrame,
    batch_id: int,
    model: PipelineModel,
    store_path: str,
    summary_path: str,
) -> None:
    """Score and store one micro-batch of new transaction ids; empty batches write nothing."""
    if new_rows.isEmpty():
        return
    processed_at = dt.datetime.now(dt.timezone.utc)
    scored = score_decoded(model, new_rows).withColumn("processed_at", F.lit(processed_at))
    rows = scored.withColumn("inserted_at", F.lit(dt.datetime.now(dt.timezone.utc))).select(*SCORED_STREAM_COLUMNS)
    rows.write.mode("overwrite").parquet(batch_path(store_path, batch_id))
    stored = new_rows.sparkSession.read.parquet(batch_path(store_path, batch_id))
    summary = stored.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("prediction") == 1.0).alias("fraud_count"),
        F.count_if(F.col("action") == "pending_block").alias("high_risk"),
    ).withColumn("processed_at", F.lit(processed_at))
    summary.write.mode("overwrite").parquet(batch_path(summary_path, batch_id))
    log.info("batch %s: %s", batch_id, summary.first().asDict())


def start_scoring_stream(
    records: DataFrame,
    model: PipelineModel,
    workspace_path: str,
    trigger: dict | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the scoring and quarantine queries over a stream of topic records.

    Scoring keeps, per transaction id, the first record to reach the topic
    (earliest broker time, then partition, then offset) in keyed streaming
    state, so each micro-batch costs only its own rows however large the
    store grows; the new ids of a batch are scored and written to
    ``scored/batch_id=N``, and so is an id whose first record turns up late, whose new row then
    takes the place of the old one. Rejected records go to ``quarantine/`` through a
    file sink, exactly once. Per-batch counts go to ``batches/``.
    ``trigger`` defaults to every 5 seconds; ``{"availableNow": True}``
    drains what is there and stops.
    """
    store_path = os.path.join(workspace_path, "scored")
    quarantine_path = os.path.join(workspace_path, "quarantine")
    summary_path = os.path.join(workspace_path, "batches")
    trigger = trigger or {"processingTime": TRIGGER_INTERVAL}

    decoded = decode_messages(records)
    fields = [c for c in decoded.columns if c != "transaction_id"]
    firsts = first_seen(decoded, "transaction_id", list(FIRST_ARRIVAL), [], carry=fields)

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Persist the batch's new rows: the emptiness check and the write then
        # share one run of the stateful aggregate.
        rows = changed_first_rows(batch, "transaction_id", decoded.columns).drop("corrected").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            process_batch(rows, batch_id, model, store_path, summary_path)
        finally:
            rows.unpersist()

    scoring = (
        firsts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", os.path.join(workspace_path, "checkpoint"))
        .trigger(**trigger)
        .start()
    )
    quarantine = (
        quarantine_bad_messages(records)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", quarantine_path)
        .option("checkpointLocation", os.path.join(workspace_path, "quarantine_checkpoint"))
        .trigger(**trigger)
        .start()
    )
    return scoring, quarantine


def scored_table(spark, workspace_path: str) -> DataFrame:
    """The rows the scoring query has stored so far, the latest for each transaction id."""
    rows = read_table_if_present(spark, os.path.join(workspace_path, "scored"))
    if rows is None:
        kinds = {"prediction": "double", "fraud_probability": "double", "processed_at": "timestamp", "inserted_at": "timestamp"}
        kinds |= {f.name: f.dataType.simpleString() for f in MESSAGE_SCHEMA.fields} | dict.fromkeys(FLAG_FEATURES, "int")
        rows = spark.createDataFrame([], ", ".join(f"{c} {kinds.get(c, 'string')}" for c in SCORED_STREAM_COLUMNS))
        return rows.select(*SCORED_STREAM_COLUMNS)
    return first_per_key(rows, "transaction_id", [F.col("batch_id").desc()]).select(*SCORED_STREAM_COLUMNS)


def start_offsets_at(records: DataFrame, started_at) -> DataFrame:
    """Per (topic, partition), the last offset already in the topic at ``started_at``.

    Subscribing "from latest" means reading only offsets beyond these. A
    partition with nothing before the start has no row and is read from its
    earliest retained offset, so offsets lost to retention do not stop the query.
    """
    return (
        records.filter(F.col("timestamp") <= F.lit(started_at))
        .groupBy("topic", "partition")
        .agg(F.max("offset").alias("start_offset"))
    )


def after_start(records: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Records beyond the start offsets (a stream-static join on the small offsets table)."""
    # The offsets table has one row per topic partition, so it is always small.
    joined = records.join(F.broadcast(start_offsets), ["topic", "partition"], "left")
    return joined.filter(F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))).drop("start_offset")

