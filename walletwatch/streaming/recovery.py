"""Transactions that are on the topic but never reached the store, because a write failed."""

from __future__ import annotations

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletwatch.functions.features import CATEGORICAL_FEATURES, engineer_features
from walletwatch.plans.training import score_rows
from walletwatch.session import fresh_folder
from walletwatch.sources.lasting import LastingTable
from walletwatch.sources.messages import FIRST_ARRIVAL, decode_messages, unique_transactions
from walletwatch.streaming.scoring import SCORED_STREAM_COLUMNS

RECOVERED_COLUMNS = ["transaction_id", "partition", "offset", "broker_time", "fraud_probability", "prediction", "action", "case_status"]


def recover_lost_transactions(records: DataFrame, store: LastingTable, model: PipelineModel) -> DataFrame:
    """Score the transactions of topic ``records`` that ``store`` lacks, add them to it, and return them.

    Rows are added all at once or not at all, and what is missing is worked out from the store, so
    a repeated run, or one after a stop, adds nothing twice. Stored rows stay as they are.
    """
    spark = records.sparkSession
    lost = unique_transactions(decode_messages(records)).join(store.read().select("transaction_id"), "transaction_id", "left_anti")
    kept = ["transaction_id", "customer_id", "username", "email", "timestamp", *CATEGORICAL_FEATURES, *FIRST_ARRIVAL]
    now = F.current_timestamp()
    scored = score_rows(model, engineer_features(lost, keep=kept)).withColumns({"processed_at": now, "inserted_at": now})
    # Written before the store changes, as the rows count as lost only until then.
    path = fresh_folder(spark, "recovered")
    scored.write.parquet(path)
    recovered = spark.read.schema(scored.schema).parquet(path)
    if not recovered.isEmpty():
        store.add(f"recovered-{uuid.uuid4().hex}", recovered.select(*SCORED_STREAM_COLUMNS))
    return recovered.select(*RECOVERED_COLUMNS)
