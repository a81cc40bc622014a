"""Streams equal their batch forms, across batchings, restarts and a replayed batch."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same, spark_rows
from walletwatch.operators import alerts as al
from walletwatch.operators import analytics as an
from walletwatch.plans import jobs
from walletwatch.sources.store import stored_rows
from walletwatch.streaming import scoring as sc
from walletwatch.streaming import state as ss
from walletwatch.tables import read_table

DRAIN = {"availableNow": True}


def _split(df, order_col, parts, out):
    """Write ``df`` as ``parts`` files in time order, one folder each, so files arrive in order."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(out, f"part-{i:03d}"))


def _stage(src_dir, dest, names):
    for n in names:
        os.makedirs(dest, exist_ok=True)
        os.rename(os.path.join(src_dir, n), os.path.join(dest, n))


@pytest.fixture()
def scored_files(spark, sf0001, scratch):
    scored = read_table(spark, sf0001, "scored_txns")
    staged = os.path.join(scratch, "staged")
    _split(scored, "inserted_at", 4, staged)
    return scored, staged


def _forget_last_commit(commits):
    """Drop the newest commit record (and its checksum) so a restart runs that batch again."""
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        path = os.path.join(commits, name)
        if os.path.exists(path):
            os.remove(path)


def _stream_of(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(os.path.join(folder, "*"))


def test_scoring_stream_restart_replay_and_batch_agreement(spark, sf0001, scratch):
    records = read_table(spark, sf0001, "txn_messages")
    staged = os.path.join(scratch, "topic")
    _split(records, "timestamp", 3, staged)
    incoming = os.path.join(scratch, "topic-in")
    names = sorted(os.listdir(staged))
    model = jobs.saved_model(spark, sf0001)
    ws = os.path.join(scratch, "scoring")
    _stage(staged, incoming, names[:1])
    ss.run_to_end(*sc.start_scoring_stream(_stream_of(spark, incoming, records.schema), model, ws, trigger=DRAIN))
    _stage(staged, incoming, names[1:])
    commits = os.path.join(ws, "checkpoint", "commits")
    ss.run_to_end(*sc.start_scoring_stream(_stream_of(spark, incoming, records.schema), model, ws, trigger=DRAIN))
    _forget_last_commit(commits)
    ss.run_to_end(*sc.start_scoring_stream(_stream_of(spark, incoming, records.schema), model, ws, trigger=DRAIN))
    out = sc.scored_table(spark, ws)
    batch = jobs.unique_transactions(spark, sf0001)
    assert out.count() == batch.count()
    assert out.select("transaction_id").distinct().count() == out.count()
    assert out.select("transaction_id").exceptAll(batch.select("transaction_id")).count() == 0
    # Each id's probability equals batch scoring of the same values.
    again = sc.score_decoded(model, batch).select("transaction_id", F.col("fraud_probability").alias("p"))
    diff = out.join(again, "transaction_id").filter(F.abs(F.col("fraud_probability") - F.col("p")) > 1e-12)
    assert diff.count() == 0
    quarantined = spark.read.parquet(os.path.join(ws, "quarantine")).count()
    assert quarantined == jobs.quarantine_bad_messages(spark, sf0001).count()
    summary = spark.read.parquet(os.path.join(ws, "batches")).agg(F.sum("total")).first()[0]
    assert summary == out.count()


@pytest.mark.parametrize("folder", ["sf0001", "odd_resolved"])
def test_shared_views_do_not_depend_on_the_order_of_files(spark, request, folder, scratch):
    """Newest rows first, so that an id's earlier inserts keep turning up after later ones."""
    scored = read_table(spark, request.getfixturevalue(folder), "scored_txns")
    # Repeats made up for the test: flagged differently, with another amount, hours later.
    again = scored.where("crc32(transaction_id) % 5 = 0").withColumns(
        {
            "inserted_at": F.col("inserted_at") + F.expr("interval 30 hours"),
            "prediction": 1.0 - F.col("prediction"),
            "amount_src": F.col("amount_src") + 1,
        }
    )
    rows = scored.unionByName(again)
    ranked = rows.withColumn("_part", F.ntile(4).over(Window.orderBy(F.desc("inserted_at"))))
    staged = os.path.join(scratch, "backwards")
    for i in range(1, 5):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(staged, f"part-{i}"))
    ws = os.path.join(scratch, "ws-backwards")
    for attempt in range(2):
        ss.run_to_end(ss.start_views_stream(_stream_of(spark, staged, rows.schema), ws, trigger=DRAIN))
        stored = stored_rows(rows)
        assert_same(ss.time_bins_table(spark, ws), spark_rows(an.transactions_over_time(stored)))
        assert_same(ss.alerts_table(spark, ws), spark_rows(al.fraud_alerts(stored)))
        assert_same(ss.feed_table(spark, ws), spark_rows(al.recent_feed(stored, count=200)))
        assert_same(ss.counters_table(spark, ws), spark_rows(an.global_counters(stored)))
        if attempt == 0:
            _forget_last_commit(os.path.join(ws, "views", "_checkpoint", "commits"))


def test_scoring_takes_the_first_record_whenever_it_arrives(spark, sf0001, scratch):
    records = read_table(spark, sf0001, "txn_messages")
    # Later records made up for the test: the same transactions with another amount.
    later = records.where("crc32(key) % 3 = 0").withColumns(
        {
            "offset": F.col("offset") + 10_000_000,
            "timestamp": F.col("timestamp") + F.expr("interval 40 days"),
            "value": F.encode(F.regexp_replace(F.decode("value", "UTF-8"), '"amount_src": ?[0-9.]+', '"amount_src": 1.5'), "UTF-8"),
        }
    )
    staged = os.path.join(scratch, "late-topic")
    later.coalesce(1).write.parquet(os.path.join(staged, "part-1"))
    records.coalesce(1).write.parquet(os.path.join(staged, "part-2"))
    ws = os.path.join(scratch, "late-scoring")
    model = jobs.saved_model(spark, sf0001)
    ss.run_to_end(*sc.start_scoring_stream(_stream_of(spark, staged, records.schema), model, ws, trigger=DRAIN))
    columns = ["transaction_id", "customer_id", "amount_src", "fraud_probability", "action"]
    assert_same(sc.scored_table(spark, ws).select(*columns), spark_rows(sc.score_decoded(model, jobs.unique_transactions(spark, sf0001)).select(*columns)))
