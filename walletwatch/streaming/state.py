"""Live views of the stored rows, kept up to date from a stream.

Rows may arrive in any order and in any batches. A streaming aggregation keyed by transaction
id holds the first stored row of each id, when that row came and when the id was first and
last seen. So a batch's changes are the ids whose first row came in it: ids that are new, and
ids whose earlier row turned up late. This runs in the JVM with its state in the checkpoint,
once for all the views a query keeps. Every batch of first rows goes to a log; for a
correction, the row it replaces is looked up there and taken out of the view again. Each
batch of changes then updates the views:

* time bins: running per-bin sums, the previous version plus the batch's changes;
* fraud alerts: one per flagged id, appended per batch, with a withdrawal when its row
  is replaced;
* the live feed: the newest 200 of the old feed and the batch, taken from the log
  anew after a correction;
* counters: running totals of transactions and flagged fraud;
* customer totals: a second query reduces the new first rows to sums per
  customer and 24-hour bucket, from which sessions are worked out when read.

Append-style outputs (the log, alerts, first rows, customer sums) go to a ``batch_id=N`` folder that
a replay of batch N rewrites with the same rows; running views (bins, feed,
counters) keep two versions in alternating slots, each built
from the previous one. A restart resumes from the checkpoint.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from walletwatch.functions.rules import triage_action
from walletwatch.operators.alerts import ALERT_COLUMNS, FEED_COLUMNS, FEED_SIZE, fraud_alerts, merge_feed
from walletwatch.operators.analytics import time_bin
from walletwatch.operators.customers import customer_buckets, live_customers, merge_buckets, totals_of_buckets
from walletwatch.sources.store import FIRST_INSERT_ORDER, batch_path, first_per_key, is_complete, read_table_if_present

DEFAULT_TRIGGER = {"processingTime": "5 seconds"}


# ---------------------------------------------------------------- first row per key


def ordering_struct(order: list[str], tie_break: list[str], carry: list[str]) -> Column:
    """A struct whose minimum is the first row: order columns, then tie-break columns NULLs last.

    Each tie-break column is preceded by its NULL flag so that a present value
    sorts before a missing one. ``carry`` columns ride along untouched.
    """
    fields = [F.col(c).alias(c) for c in order]
    for c in tie_break:
        fields += [F.col(c).isNull().alias(f"_null_{c}"), F.col(c).alias(c)]
    fields += [F.col(c).alias(c) for c in carry if c not in order and c not in tie_break]
    return F.struct(*fields)


def first_seen(stream: DataFrame, key: str, order: list[str], tie_break: list[str], carry: list[str] | None = None) -> DataFrame:
    """Streaming aggregate per key: the first row with the time it came, and when the key was first and last seen.

    ``current_timestamp()`` is the micro-batch time in a streaming query, and
    is replayed unchanged when a batch is run again.
    """
    timed = stream.withColumn("_batch_time", F.current_timestamp())
    # The time comes last, so a copy that arrives later changes nothing.
    payload = ordering_struct(order, tie_break, [*(carry or []), "_batch_time"])
    marked = timed.select(F.col(key), payload.alias("_row"), "_batch_time")
    return marked.groupBy(key).agg(
        F.min("_row").alias("_first"),
        F.min("_batch_time").alias("_seen_first"),
        F.max("_batch_time").alias("_seen_last"),
    )


def new_first_rows(batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Of an update batch of :func:`first_seen`, the keys first seen in this batch, as rows."""
    return batch.filter(F.col("_seen_first") == F.col("_seen_last")).select(
        F.col(key), *[F.col("_first")[c].alias(c) for c in columns if c != key]
    )


def changed_first_rows(batch: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The keys whose first row came in this batch, as rows; ``corrected`` if another row stood for the key before."""
    return batch.filter(F.col("_first")["_batch_time"] == F.col("_seen_last")).select(
        F.col(key), *[F.col("_first")[c].alias(c) for c in columns if c != key], (F.col("_seen_first") < F.col("_seen_last")).alias("corrected")
    )


# Columns the live views need from a stored row.
VIEW_SCHEMA = (
    "transaction_id string, customer_id string, amount_src double, prediction double, fraud_probability double, "
    "processed_at timestamp, inserted_at timestamp"
)
VIEW_COLUMNS = ["transaction_id", "customer_id", "amount_src", "prediction", "fraud_probability", "processed_at", "inserted_at"]


def start_stored_view(
    stored: DataFrame,
    workspace_path: str,
    name: str,
    handle: Callable[[DataFrame, int], None],
    trigger: dict | None = None,
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for each update batch of the first stored rows (see :func:`first_seen`).

    Only the columns the views use are kept in state.
    """
    carry = [c for c in VIEW_COLUMNS if c != "transaction_id" and c not in FIRST_INSERT_ORDER]
    firsts = first_seen(stored, "transaction_id", list(FIRST_INSERT_ORDER), [], carry=carry)
    return (
        firsts.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", _checkpoint(workspace_path, name))
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


#: Updates a view at a path: its changes (rows with ``change`` 1, or -1 for rows to take out), the batch, and the log of
#: first rows if the batch corrects any.
ViewUpdate = Callable[[DataFrame, int, str, DataFrame | None], None]


def start_views_stream(
    stored: DataFrame, workspace_path: str, views: dict[str, ViewUpdate] | None = None, name: str = "views", trigger: dict | None = None
) -> StreamingQuery:
    """Keep several live views in one query, which holds the first rows once for all of them.

    ``views`` maps the name of each view to its update; by default all of :data:`VIEWS`. A table
    of a view is read with the function of its name, as if the view had a query of its own.
    """
    log_path = os.path.join(workspace_path, name, "log")
    updates = VIEWS if views is None else views

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changed_first_rows(batch, "transaction_id", VIEW_COLUMNS).write.mode("overwrite").parquet(batch_path(log_path, batch_id))
        rows = spark.read.parquet(batch_path(log_path, batch_id))
        changes, log = rows.select(*VIEW_COLUMNS, F.lit(1).alias("change")), None
        corrected = rows.where("corrected").select("transaction_id")
        if not corrected.isEmpty():
            log = spark.read.parquet(log_path).where(F.col("batch_id") <= batch_id)
            earlier = log.where(F.col("batch_id") < batch_id).join(corrected, "transaction_id", "left_semi")
            changes = changes.unionByName(_latest(earlier).select(*VIEW_COLUMNS, F.lit(-1).alias("change")))
        for view, update in updates.items():
            update(changes, batch_id, _output(workspace_path, view), log)

    return start_stored_view(stored, workspace_path, name, handle, trigger)


def _latest(log: DataFrame) -> DataFrame:
    """The row that stands for each id after the last batch of a log."""
    return first_per_key(log, "transaction_id", [F.col("batch_id").desc()])


def _checkpoint(workspace_path: str, name: str) -> str:
    return os.path.join(workspace_path, name, "_checkpoint")


def _output(workspace_path: str, name: str) -> str:
    return os.path.join(workspace_path, name, "data")


def _overwrite(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(path, batch_id))


def _slot_version(spark: SparkSession, path: str, slot: int, below: int | None) -> int | None:
    """The version held in one slot (older than ``below`` when given), read from its version column."""
    df = read_table_if_present(spark, os.path.join(path, f"slot={slot}"))
    if df is None:
        return None
    if below is not None:
        df = df.filter(F.col("version") < F.lit(int(below)))
    return df.agg(F.max("version")).first()[0]


def _previous_version(spark: SparkSession, path: str, batch_id: int) -> tuple[DataFrame | None, int]:
    """The newest version older than ``batch_id`` and the slot to write the next one into.

    A running view keeps two versions in two slots. The next version always
    goes into the slot that does not hold the one it is built from, so the
    source is never overwritten while it is read, a failed or replayed batch
    rebuilds from the same source, and reads list two folders however long
    the stream runs.
    """
    versions = {slot: _slot_version(spark, path, slot, batch_id) for slot in (0, 1)}
    held = {slot: v for slot, v in versions.items() if v is not None}
    if not held:
        return None, 0
    source = max(held, key=held.get)
    df = spark.read.parquet(os.path.join(path, f"slot={source}"))
    return df.filter(F.col("version") == F.lit(held[source])).drop("version"), 1 - source


def _write_version(df: DataFrame, path: str, slot: int, batch_id: int) -> None:
    df.withColumn("version", F.lit(int(batch_id))).write.mode("overwrite").parquet(os.path.join(path, f"slot={slot}"))


def _read_version(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest version of a two-slot running view; without rows, of ``schema``, before the first."""
    versions = {slot: _slot_version(spark, path, slot, None) for slot in (0, 1)}
    held = {slot: v for slot, v in versions.items() if v is not None}
    if not held:
        return spark.createDataFrame([], schema)
    source = max(held, key=held.get)
    df = spark.read.parquet(os.path.join(path, f"slot={source}"))
    return df.filter(F.col("version") == F.lit(held[source])).drop("version")


# ---------------------------------------------------------------- time bins


def update_bins(changes: DataFrame, batch_id: int, out: str, log: DataFrame | None, width_minutes: int = 5) -> None:
    """Running per-bin counts, fraud and amount sums: the previous bins plus the batch's changes."""
    change = F.col("change")
    own = changes.groupBy(time_bin(F.col("inserted_at"), width_minutes).alias("bin_start")).agg(
        F.sum(change).alias("total"),
        F.sum(F.when(F.col("prediction") == 1.0, change).otherwise(0)).alias("fraud_count"),
        F.sum(change * F.col("amount_src")).alias("amount_sum"),
        F.sum(F.when(F.col("amount_src").isNotNull(), change).otherwise(0)).alias("amount_n"),
    )
    previous, slot = _previous_version(changes.sparkSession, out, batch_id)
    merged = own if previous is None else previous.unionByName(own)
    running = merged.groupBy("bin_start").agg(
        F.sum("total").cast("long").alias("total"),
        F.sum("fraud_count").cast("long").alias("fraud_count"),
        F.sum("amount_sum").alias("amount_sum"),
        F.sum("amount_n").cast("long").alias("amount_n"),
    )
    _write_version(running, out, slot, batch_id)


def start_time_bins_stream(stored: DataFrame, workspace_path: str, width_minutes: int = 5, trigger: dict | None = None) -> StreamingQuery:
    """The series of time bins in a query of its own."""
    return start_views_stream(stored, workspace_path, {"bins": partial(update_bins, width_minutes=width_minutes)}, "bins", trigger)


def time_bins_table(spark: SparkSession, workspace_path: str) -> DataFrame:
    """The bin series as of the latest batch, oldest first."""
    schema = "bin_start timestamp, total long, fraud_count long, amount_sum double, amount_n long"
    bins = _read_version(spark, _output(workspace_path, "bins"), schema)
    return bins.where("total > 0").select(
        "bin_start", "total", "fraud_count", F.try_divide("amount_sum", "amount_n").alias("avg_amount")
    ).orderBy("bin_start")


# ---------------------------------------------------------------- alerts


def update_alerts(changes: DataFrame, batch_id: int, out: str, log: DataFrame | None, ttl_seconds: int = 3600) -> None:
    """An expiring alert for each new flagged row, and a withdrawal for each that was replaced."""
    issued = fraud_alerts(changes.where("change > 0"), ttl_seconds).withColumn("withdrawn", F.lit(False))
    withdrawn = fraud_alerts(changes.where("change < 0"), ttl_seconds).withColumn("withdrawn", F.lit(True))
    _overwrite(issued if log is None else issued.unionByName(withdrawn), out, batch_id)


def start_alerts_stream(stored: DataFrame, workspace_path: str, ttl_seconds: int = 3600, trigger: dict | None = None) -> StreamingQuery:
    """The fraud alerts in a query of their own."""
    return start_views_stream(stored, workspace_path, {"alerts": partial(update_alerts, ttl_seconds=ttl_seconds)}, "alerts", trigger)


def alerts_table(spark: SparkSession, workspace_path: str) -> DataFrame:
    """The alerts in force: the latest of each transaction id, unless that was withdrawn."""
    df = read_table_if_present(spark, _output(workspace_path, "alerts"))
    if df is None:
        return fraud_alerts(spark.createDataFrame([], VIEW_SCHEMA)).select(*ALERT_COLUMNS)
    latest = first_per_key(df, "transaction_id", [F.col("batch_id").desc(), F.col("withdrawn")])
    return latest.where("not withdrawn").select(*ALERT_COLUMNS)


# ---------------------------------------------------------------- live feed


def update_feed(changes: DataFrame, batch_id: int, out: str, log: DataFrame | None, keep: int = FEED_SIZE) -> None:
    """The newest ``keep`` rows of the old feed and the batch, or of all rows after a correction, which may bring one back."""
    previous, slot = _previous_version(changes.sparkSession, out, batch_id)
    rows = changes if log is None else _latest(log)
    feed_rows = rows.select(*FEED_COLUMNS[:-1], triage_action(F.col("prediction"), F.col("fraud_probability")).alias("action"))
    _write_version(merge_feed(previous if log is None else None, feed_rows, keep), out, slot, batch_id)


def start_feed_stream(stored: DataFrame, workspace_path: str, keep: int = FEED_SIZE, trigger: dict | None = None) -> StreamingQuery:
    """The live feed in a query of its own."""
    return start_views_stream(stored, workspace_path, {"feed": partial(update_feed, keep=keep)}, "feed", trigger)


def feed_table(spark: SparkSession, workspace_path: str) -> DataFrame:
    schema = "transaction_id string, customer_id string, amount_src double, prediction double, fraud_probability double, inserted_at timestamp, action string"
    return _read_version(spark, _output(workspace_path, "feed"), schema).select(*FEED_COLUMNS).orderBy(
        F.col("inserted_at").desc(), "transaction_id"
    )


# ---------------------------------------------------------------- global counters


def update_counters(changes: DataFrame, batch_id: int, out: str, log: DataFrame | None) -> None:
    """Running transaction and fraud counts: the previous ones plus the batch's changes."""
    change = F.col("change")
    counts = changes.agg(F.sum(change).alias("transactions"), F.sum(F.when(F.col("prediction") == 1.0, change).otherwise(0)).alias("frauds"))
    previous, slot = _previous_version(changes.sparkSession, out, batch_id)
    merged = counts if previous is None else previous.unionByName(counts)
    running = merged.agg(F.sum("transactions").cast("long").alias("transactions"), F.sum("frauds").cast("long").alias("frauds"))
    _write_version(running, out, slot, batch_id)


def start_counters_stream(stored: DataFrame, workspace_path: str, trigger: dict | None = None) -> StreamingQuery:
    """The all-time counters in a query of their own."""
    return start_views_stream(stored, workspace_path, {"counters": update_counters}, "counters", trigger)


def counters_table(spark: SparkSession, workspace_path: str) -> DataFrame:
    """The all-time counters as of the latest batch; a replayed batch rebuilt them from the previous version."""
    running = _read_version(spark, _output(workspace_path, "counters"), "transactions long, frauds long")
    totals = running.agg(
        F.coalesce(F.sum("transactions"), F.lit(0)).cast("long").alias("total_transactions"),
        F.coalesce(F.sum("frauds"), F.lit(0)).cast("long").alias("total_frauds"),
    )
    return totals.select(
        "total_transactions",
        "total_frauds",
        F.when((F.col("total_transactions") > 0) & (F.col("total_frauds") > 0), F.col("total_frauds") * 100.0 / F.col("total_transactions"))
        .otherwise(F.lit(0.0))
        .alias("fraud_rate"),
    )


#: The views that one query can keep together.
VIEWS: dict[str, ViewUpdate] = {"bins": update_bins, "alerts": update_alerts, "feed": update_feed, "counters": update_counters}


# ---------------------------------------------------------------- customer totals

CUSTOMER_BUCKET_SCHEMA = "customer_id string, bucket long, first_us long, last_us long, n long, amount double, fraud long"


def start_first_rows_stream(stored: DataFrame, workspace_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Write each batch's new first stored rows for the customer query to read as a stream.

    A replayed batch produces the same rows, so a batch folder that is
    already complete is left as it is and the reader never sees a row twice.
    The batch is computed all the same, because its state must be built again.
    """
    out = first_rows_path(workspace_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = new_first_rows(batch, "transaction_id", VIEW_COLUMNS)
        target = batch_path(out, batch_id)
        if is_complete(rows.sparkSession, target):
            rows.write.format("noop").mode("overwrite").save()
            return
        rows.write.mode("overwrite").parquet(target)

    return start_stored_view(stored, workspace_path, "first_rows", handle, trigger)


def first_rows_path(workspace_path: str) -> str:
    return _output(workspace_path, "first_rows")


def first_rows_stream(spark: SparkSession, workspace_path: str, stored_schema, files_per_batch: int | None = None) -> DataFrame:
    """The new first stored rows (the view columns), read as a stream of files from every batch folder."""
    from pyspark.sql.types import StructType

    schema = StructType([f for f in stored_schema.fields if f.name in VIEW_COLUMNS])
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(first_rows_path(workspace_path))


def start_customer_stream(first_rows: DataFrame, workspace_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each batch's rows as sums per (customer, 24-hour bucket of insert time).

    The input is the sink of :func:`start_first_rows_stream` read as a stream, so repeats are
    already gone. Sums can be added up in any order: a row counts however late it comes, a busy
    customer costs one small row per task, and no state is kept between batches.
    """
    out = _output(workspace_path, "customers")

    def write(batch: DataFrame, batch_id: int) -> None:
        _overwrite(customer_buckets(batch), out, batch_id)

    return (
        first_rows.writeStream.foreachBatch(write)
        .option("checkpointLocation", _checkpoint(workspace_path, "customers"))
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def customer_table(spark: SparkSession, workspace_path: str) -> DataFrame:
    """Latest totals per customer, for customers live at the latest insert time seen."""
    parts = read_table_if_present(spark, _output(workspace_path, "customers"))
    if parts is None:
        parts = spark.createDataFrame([], CUSTOMER_BUCKET_SCHEMA)
    return live_customers(totals_of_buckets(merge_buckets(parts)))


def run_to_end(*queries: StreamingQuery) -> None:
    """Wait for ``availableNow`` queries to drain their input, raising a query's error if it failed."""
    for query in queries:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
