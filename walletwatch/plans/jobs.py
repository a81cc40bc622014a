"""Jobs over a data folder: each reads the stored tables and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the Parquet
tables named in :mod:`walletwatch.tables`. Jobs that save models, tables or
files write below the session workspace (see :func:`walletwatch.session.workspace`).
"""

from __future__ import annotations

import hashlib
import os
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletwatch.functions.features import engineer_features, stored_features, with_boolean_flags, with_numeric_features, with_time_features
from walletwatch.functions.rules import flag_reasons, triage_action, triage_status
from walletwatch.operators import alerts as al
from walletwatch.operators import analytics as an
from walletwatch.operators import backlog as bl
from walletwatch.operators import calibration as ca
from walletwatch.operators import cases as cs
from walletwatch.operators import customers as cu
from walletwatch.operators import drift as dr
from walletwatch.operators import evaluation as ev
from walletwatch.operators import metrics_store as ms
from walletwatch.operators import notices as nt
from walletwatch.operators.report import summary_report
from walletwatch.plans import model as mdl
from walletwatch.plans import training as tr
from walletwatch.plans import tuning as tu
from walletwatch.plans import weekly as wk
from walletwatch.session import fresh_folder, workspace
from walletwatch.sources import export as ex
from walletwatch.sources import messages as msg
from walletwatch.sources.history import load_labelled_history
from walletwatch.sources.lasting import LastingTable
from walletwatch.sources.store import rebuild_scored_store, stored_rows, write_rebuilt_store
from walletwatch.streaming import scoring as sc
from walletwatch.streaming import state as ss
from walletwatch.streaming.sources import file_stream
from walletwatch.tables import read_table, table_path, table_state

# ---------------------------------------------------------------- inputs


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "scored_txns")


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_rows(_scored(spark, data_dir))


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "case_reviews")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_runs")


def _history(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_labelled_history(spark, table_path(data_dir, "txn_history"))


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_messages")


def _cases(spark: SparkSession, data_dir: str, extra: list[str] | None = None) -> DataFrame:
    return cs.case_view(_stored(spark, data_dir), _reviews(spark, data_dir), extra)


def _notices(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.review_notices(_stored(spark, data_dir), _reviews(spark, data_dir))


def data_key(data_dir: str) -> str:
    """A short stable name for a data folder, to keep its models apart from others'."""
    # The address of a remote folder does not depend on the working directory.
    norm = (data_dir if urlsplit(data_dir).scheme else os.path.abspath(data_dir)).rstrip("/")
    return f"{os.path.basename(norm)}-{hashlib.sha1(norm.encode()).hexdigest()[:10]}"


def model_path(spark: SparkSession, data_dir: str) -> str:
    """Where the model of a data folder's history is saved; a changed history has a model of its own."""
    return os.path.join(workspace(spark), "models", f"{data_key(data_dir)}-{table_state(spark, data_dir, 'txn_history')}")


def metrics_path(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(workspace(spark), "model_metrics", data_key(data_dir))


def saved_model(spark: SparkSession, data_dir: str, retrain: bool = False):
    """The model saved for this data folder; trained first when none is saved."""
    return tr.load_or_train(
        spark,
        _history(spark, data_dir),
        _runs(spark, data_dir),
        model_path(spark, data_dir),
        metrics_path(spark, data_dir),
        retrain=retrain,
    )


# ---------------------------------------------------------------- store analytics


def fraud_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.fraud_stats(_stored(spark, data_dir))


def fraud_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.fraud_by_channel(_stored(spark, data_dir))


def transactions_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.transactions_over_time(_stored(spark, data_dir), width_minutes=5)


def probability_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.probability_histogram(_stored(spark, data_dir))


def case_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.case_stats(_cases(spark, data_dir))


def action_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.action_counts(_cases(spark, data_dir))


def notification_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.notification_stats(_notices(spark, data_dir))


def table_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.table_counts(_scored(spark, data_dir), _runs(spark, data_dir))


def prediction_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.prediction_share(an.fraud_stats(_stored(spark, data_dir)))


def monitor_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.monitor_kpis(_cases(spark, data_dir))


def triage(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    return stored.select(
        "transaction_id",
        "prediction",
        "fraud_probability",
        triage_action(F.col("prediction"), F.col("fraud_probability")).alias("action"),
        triage_status(F.col("prediction")).alias("case_status"),
    )


def flag_reasons_job(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    return stored.filter(F.col("prediction") == 1.0).select("transaction_id", flag_reasons().alias("reasons"))


def case_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.case_queue(_cases(spark, data_dir, extra=cs.REASON_INPUTS), status="pending", limit=30)


def alert_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.alert_notice_parts(_notices(spark, data_dir))


def block_notice(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.block_notice_parts(_notices(spark, data_dir))


def display_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.display_rows(_cases(spark, data_dir))


def unknown_review_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.unknown_review_ids(_scored(spark, data_dir), _reviews(spark, data_dir))


def lookup_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    reviews = _reviews(spark, data_dir)
    return cs.lookup_transactions(cs.case_view(_stored(spark, data_dir), reviews), reviews)


def apply_case_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return _cases(spark, data_dir)


def send_review_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the notices and append them to the session's notification outbox."""
    notices = _notices(spark, data_dir)
    outbox = fresh_folder(spark, "notifications")
    notices.write.mode("append").parquet(outbox)
    return spark.read.parquet(outbox)


def build_summary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operations summary.

    The case view, with the stored columns every section needs, is written
    once to the workspace and read back, so the store is resolved and the
    reviews aggregated once; each section then scans only its own columns.
    """
    reviews = _reviews(spark, data_dir)
    cases = cs.case_view(_stored(spark, data_dir), reviews, extra=["channel", "email", "username"])
    path = fresh_folder(spark, "summary-cases")
    cases.write.parquet(path)
    cases = spark.read.parquet(path)
    return summary_report(
        an.fraud_stats(cases),
        cs.action_counts(cases),
        cs.case_stats(cases),
        an.fraud_by_channel(cases),
        ms.latest_metrics(_runs(spark, data_dir)),
        nt.notification_stats(nt.review_notices(cases, reviews)),
    )


def export_transactions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    path = fresh_folder(spark, "export-fraud")
    return ex.export_csv(_cases(spark, data_dir), _notices(spark, data_dir), path, export_type="fraud")


def query_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    cases = _cases(spark, data_dir, extra=["kyc_tier"])
    condition = (F.col("kyc_tier") == "basic") & (F.col("amount_src") > 1000)
    out = cs.query_transactions(cases, condition, sort_by="amount_src", limit=100)
    return out.select(
        "transaction_id",
        "customer_id",
        "kyc_tier",
        "amount_src",
        "prediction",
        "fraud_probability",
        "inserted_at",
        "action",
        "case_status",
        "reviewed_by",
        "reviewed_at",
    )


def recent_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.recent_transactions(_cases(spark, data_dir), limit=50)


def fraud_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.fraud_transactions(_cases(spark, data_dir), limit=100)


def recent_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return nt.recent_notifications(_notices(spark, data_dir), limit=20)


def latest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ms.latest_metrics(_runs(spark, data_dir)).select(*ms.RUN_COLUMNS)


def rebuild_scored_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store and write it, partitioned by processing day."""
    store = rebuild_scored_store(_scored(spark, data_dir))
    return write_rebuilt_store(store, fresh_folder(spark, "scored-store"))


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.batch_summary(_stored(spark, data_dir))


def global_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.global_counters(_stored(spark, data_dir))


def customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer session totals, written once (one row per customer) so the clock reads the written table."""
    path = fresh_folder(spark, "customer-sessions")
    cu.session_totals(_stored(spark, data_dir)).write.parquet(path)
    return cu.live_customers(spark.read.parquet(path))


def fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.fraud_alerts(_stored(spark, data_dir))


def alert_count(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    return al.alert_count(al.fraud_alerts(stored), al.clock(stored))


def recent_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    return al.recent_alerts(al.fraud_alerts(stored), al.clock(stored), count=50)


def recent_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return al.recent_feed(_stored(spark, data_dir), count=30)


# ---------------------------------------------------------------- metrics of stored predictions


def auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.auc_roc(_stored(spark, data_dir))


def auc_roc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.auc_roc_binned(_stored(spark, data_dir))


def auc_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.auc_pr(_stored(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(_stored(spark, data_dir))


def weighted_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.weighted_metrics(ev.confusion_matrix(_stored(spark, data_dir)))


def fraud_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.fraud_metrics(ev.confusion_matrix(_stored(spark, data_dir)))


def save_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the stored predictions, append the row to the metrics table and return it.

    ``as_of`` is the store's latest insert time.
    """
    stored = _stored(spark, data_dir)
    matrix = ev.confusion_matrix(stored)
    cols = ev.metric_columns(
        F.col("true_positives"), F.col("false_positives"), F.col("true_negatives"), F.col("false_negatives")
    )
    rates = matrix.select(*[cols[n].alias(n) for n in ("accuracy", "precision", "recall", "f1_score", "fraud_precision", "fraud_recall", "fraud_f1")])
    metrics = rates.withColumn("auc_roc", ev.auc_roc(stored).scalar())
    row = ms.versioned_metrics(metrics, _runs(spark, data_dir), al.clock(stored)).select(
        "version",
        "saved_at",
        F.lit(ms.ALGORITHM).alias("algorithm"),
        "auc_roc",
        "accuracy",
        "precision",
        "recall",
        "f1_score",
        "fraud_precision",
        "fraud_recall",
        "fraud_f1",
    )
    table = fresh_folder(spark, "model-metrics")
    ms.append_metrics(_runs(spark, data_dir), table)
    ms.append_metrics(row, table)
    saved = spark.read.option("mergeSchema", "true").parquet(table)
    return saved.where(F.col("version") == saved.agg(F.max("version")).scalar()).select(row.columns)


# ---------------------------------------------------------------- history and features


def load_labelled_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _history(spark, data_dir)


def engineer_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return engineer_features(_history(spark, data_dir), keep=["transaction_id", "customer_id", "channel", "ip_country", "kyc_tier"])


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_time_features(_history(spark, data_dir)).select("transaction_id", "timestamp", "hour_of_day", "day_of_week")


def boolean_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_boolean_flags(_history(spark, data_dir)).select(
        "transaction_id", "new_device", "location_mismatch", "new_device_flag", "location_mismatch_flag"
    )


def numeric_features(spark: SparkSession, data_dir: str) -> DataFrame:
    from walletwatch.functions.features import NUMERIC_FEATURES

    return with_numeric_features(_history(spark, data_dir)).select("transaction_id", *NUMERIC_FEATURES, "is_fraud")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.class_distribution(tr.history_features(_history(spark, data_dir)))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.train_test_split(tr.history_features(_history(spark, data_dir)))


def index_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.index_categories(tr.history_features(_history(spark, data_dir)))


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.assemble_features(tr.history_features(_history(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.standardize_features(tr.history_features(_history(spark, data_dir)))


def fit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return mdl.fit_coefficients(tr.history_features(_history(spark, data_dir)))


def train_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    _, result = tr.train_fraud_model(
        spark, _history(spark, data_dir), _runs(spark, data_dir), model_path(spark, data_dir), metrics_path(spark, data_dir)
    )
    return result


def evaluate_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.evaluate_saved_model(saved_model(spark, data_dir), _history(spark, data_dir))


def score_history_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.score_history_batch(saved_model(spark, data_dir), _history(spark, data_dir))


def model_roundtrip(spark: SparkSession, data_dir: str, retrain: bool = False) -> DataFrame:
    """Scores of the model in use, fitted first if none is saved or ``retrain`` is set, and of its saved copy."""
    model = saved_model(spark, data_dir, retrain)
    return tr.model_roundtrip(model, tr.load_model(spark, model_path(spark, data_dir)), _history(spark, data_dir))


def channel_fraud_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which channels carry the most flagged fraud: fit, score every history row, count per channel."""
    history = _history(spark, data_dir)
    model = saved_model(spark, data_dir)
    scored = tr.score_rows(model, tr.history_features(history))
    return tr.channel_fraud_slice(scored).orderBy(F.col("fraud_count").desc(), F.col("channel").asc_nulls_first())


# ---------------------------------------------------------------- topic records


def decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode_messages(_messages(spark, data_dir))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rejected records to a quarantine table and return them."""
    rejected = msg.quarantine_bad_messages(_messages(spark, data_dir))
    path = fresh_folder(spark, "quarantine")
    rejected.write.mode("append").parquet(path)
    return spark.read.parquet(path)


def unique_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.unique_transactions(msg.decode_messages(_messages(spark, data_dir)))


# A fixed replay clock (2026-04-01T00:00:00Z, epoch seconds) keeps the messages reproducible.
REPLAY_AS_OF = 1_775_001_600


def replay_history_as_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.encode_messages(_history(spark, data_dir), F.lit(float(REPLAY_AS_OF)))


def restamp_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.encode_messages(
        _history(spark, data_dir), F.unix_micros(F.current_timestamp()) / F.lit(1e6), restamp=True
    )


# ---------------------------------------------------------------- streams

DRAIN = {"availableNow": True}


def _topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "txn_messages")
    return file_stream(spark, path, spark.read.parquet(path).schema)


def _stored_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    path = table_path(data_dir, "scored_txns")
    return file_stream(spark, path, spark.read.parquet(path).schema)


def score_transaction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the topic through the streaming scorer and return the stored rows."""
    model = saved_model(spark, data_dir)
    ws = fresh_folder(spark, "scoring-stream")
    ss.run_to_end(*sc.start_scoring_stream(_topic_stream(spark, data_dir), model, ws, trigger=DRAIN))
    return sc.scored_table(spark, ws)


def subscribe_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score only the records that reached the topic after the subscription started.

    The subscription starts midway through the topic's append times: records
    already in the topic then are skipped, later ones are scored.
    """
    records = _messages(spark, data_dir)
    span = records.agg(F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")).first()
    started_at = span["lo"] + (span["hi"] - span["lo"]) / 2 if span["lo"] is not None else None
    model = saved_model(spark, data_dir)
    ws = fresh_folder(spark, "subscribe-latest")
    stream = _topic_stream(spark, data_dir)
    if started_at is not None:
        stream = sc.after_start(stream, sc.start_offsets_at(records, started_at))
    ss.run_to_end(*sc.start_scoring_stream(stream, model, ws, trigger=DRAIN))
    return sc.scored_table(spark, ws)


def transactions_over_time_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = fresh_folder(spark, "bins-stream")
    ss.run_to_end(ss.start_time_bins_stream(_stored_stream(spark, data_dir), ws, trigger=DRAIN))
    return ss.time_bins_table(spark, ws)


def fraud_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = fresh_folder(spark, "alerts-stream")
    ss.run_to_end(ss.start_alerts_stream(_stored_stream(spark, data_dir), ws, trigger=DRAIN))
    return ss.alerts_table(spark, ws)


def recent_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    ws = fresh_folder(spark, "feed-stream")
    ss.run_to_end(ss.start_feed_stream(_stored_stream(spark, data_dir), ws, trigger=DRAIN))
    return ss.feed_table(spark, ws)


def customer_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two chained queries: first stored rows to a sink, then customer state over that sink."""
    ws = fresh_folder(spark, "customers-stream")
    stored = _stored_stream(spark, data_dir)
    ss.run_to_end(ss.start_first_rows_stream(stored, ws, trigger=DRAIN))
    first_rows = ss.first_rows_stream(spark, ws, stored.schema)
    ss.run_to_end(ss.start_customer_stream(first_rows, ws, trigger=DRAIN))
    return ss.customer_table(spark, ws)


# ---------------------------------------------------------------- model and review monitoring


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.threshold_sweep(_stored(spark, data_dir)).orderBy("threshold")


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.weekly_score_drift(_stored(spark, data_dir))


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.fraud_by_hour(_stored(spark, data_dir))


def customer_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.customer_risk_ranking(_stored(spark, data_dir), limit=100)


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    return cs.review_turnaround(_stored(spark, data_dir), _reviews(spark, data_dir)).orderBy(F.col("decisions").desc(), "reviewer")


def global_counters_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counters kept from the stream of stored rows; their final values equal the batch counters."""
    ws = fresh_folder(spark, "counters-stream")
    ss.run_to_end(ss.start_counters_stream(_stored_stream(spark, data_dir), ws, trigger=DRAIN))
    return ss.counters_table(spark, ws)


# ---------------------------------------------------------------- weekly runs and their lasting tables


def lasting_table(spark: SparkSession, data_dir: str, name: str, schema) -> LastingTable:
    """A table kept for a data folder from run to run."""
    return LastingTable(spark, os.path.join(workspace(spark), "lasting", data_key(data_dir), name), schema)


def load_store_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every week of inserts that the lasting store lacks, and report all loads."""
    inserts = _scored(spark, data_dir)
    store = lasting_table(spark, data_dir, "store", inserts.schema)
    loads = lasting_table(spark, data_dir, "loads", wk.LOAD_SCHEMA)
    for monday, rows in wk.weeks_of(inserts, "inserted_at"):
        wk.load_week(rows, monday, store, loads)
    return wk.load_report(loads)


def keep_notice_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the notices of every week of reviews that the lasting outbox lacks, and report all runs.

    The reviewed transactions, a small share of the store, are written once for all weeks.
    """
    reviews = _reviews(spark, data_dir)
    path = fresh_folder(spark, "reviewed-transactions")
    _stored(spark, data_dir).join(reviews.select("transaction_id"), "transaction_id", "left_semi").write.parquet(path)
    stored = spark.read.parquet(path)
    outbox = lasting_table(spark, data_dir, "outbox", nt.review_notices(stored.limit(0), reviews.limit(0)).schema)
    sent = lasting_table(spark, data_dir, "sent", wk.SENT_SCHEMA)
    for monday, _ in wk.weeks_of(reviews, "reviewed_at"):
        wk.send_week(stored, reviews, monday, outbox, sent)
    return wk.outbox_report(sent)


def evaluate_store_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the weeks that the lasting metrics history lacks, and return all weekly evaluations."""
    history = lasting_table(spark, data_dir, "metrics", wk.HISTORY_SCHEMA)
    wk.start_history(history, _runs(spark, data_dir))
    return wk.evaluate_weeks(_stored(spark, data_dir), history)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grow a store by daily batches and compact it every week."""
    inserts = _scored(spark, data_dir)
    return wk.grow_and_compact(inserts, LastingTable(spark, fresh_folder(spark, "compacted-store"), inserts.schema))


# ---------------------------------------------------------------- checks of the model and its inputs


def recompute_velocities(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.recompute_velocities(_stored(spark, data_dir))


def lookup_customer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live totals of every customer with a pending case."""
    pending = _cases(spark, data_dir).where("prediction = 1.0 and case_status = 'pending'")
    return cu.lookup_customers(customer_stats(spark, data_dir), pending)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    return dr.feature_drift(tr.history_features(_history(spark, data_dir)), stored_features(_stored(spark, data_dir)))


def retrain_from_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on reviewed cases, saved beside the one in use, and compare the two."""
    stored = _scored(spark, data_dir)
    cases = _cases(spark, data_dir, extra=[c for c in stored.columns if c not in ("username", "email")])
    return tr.retrain_from_reviews(cases, model_path(spark, data_dir) + "-from-reviews")


def case_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    return bl.case_backlog(_stored(spark, data_dir), _reviews(spark, data_dir))


def calibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    return ca.calibrate_probabilities(_stored(spark, data_dir)).orderBy("min_probability")


def train_with_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.train_with_customer_history(_stored(spark, data_dir))


def tune_fraud_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return tu.tune_fraud_model(tr.history_features(_history(spark, data_dir)))
