"""Jobs on tables without rows, and the exact areas on very large counts."""

import os

import pytest
from pyspark.sql import functions as F

from walletwatch.functions.features import hour_of_day, parse_event_time
from walletwatch.operators.evaluation import ranking_areas
from walletwatch.plans import jobs
from walletwatch.sources.messages import parsed
from walletwatch.tables import TABLE_NAMES, read_table

#: Jobs and the table that is emptied for them, with the rows they then return (None: any number).
EMPTIED = [
    ("notification_stats", "case_reviews", 1),
    ("send_review_notices", "case_reviews", 0),
    ("recent_notifications", "case_reviews", 0),
    ("alert_notice", "case_reviews", 0),
    ("block_notice", "case_reviews", 0),
    ("build_summary_report", "case_reviews", None),
    ("export_transactions_csv", "case_reviews", None),
    ("auc_roc", "scored_txns", 1),
    ("auc_pr", "scored_txns", 1),
    ("rebuild_scored_store_job", "scored_txns", 0),
    ("transactions_over_time_stream", "scored_txns", 0),
    ("fraud_alerts_stream", "scored_txns", 0),
    ("recent_feed_stream", "scored_txns", 0),
    ("customer_stats_stream", "scored_txns", 0),
    ("score_transaction_stream", "txn_messages", 0),
]


@pytest.fixture(scope="module")
def emptied(spark, sf0001, tmp_path_factory):
    def folder(table):
        out = str(tmp_path_factory.mktemp(f"no-{table}"))
        for name in TABLE_NAMES:
            if name != table:
                os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(out, f"{name}.parquet"))
        read_table(spark, sf0001, table).limit(0).write.parquet(os.path.join(out, f"{table}.parquet"))
        return out

    return {table: folder(table) for table in {table for _, table, _ in EMPTIED}}


@pytest.mark.parametrize("job,table,rows", EMPTIED)
def test_job_without_rows(spark, emptied, job, table, rows):
    found = getattr(jobs, job)(spark, emptied[table]).collect()
    assert rows is None or len(found) == rows
    if job in ("auc_roc", "auc_pr"):
        assert found[0][0] is None
    if job == "notification_stats":
        assert set(found[0]) == {0}


def test_areas_of_billions_of_rows(spark):
    counts = spark.createDataFrame([(0.2, 500_000_000, 6_000_000_000, 0), (0.9, 1_000_000_000, 3_000_000_000, 1)], "score double, pos long, neg long, bucket int")
    assert ranking_areas(counts).first()["auc_roc"] == pytest.approx((0.5e9 * 3e9 + 1e9 * (6e9 + 1.5e9)) / (1.5e9 * 9e9))


def test_only_one_strict_object_is_a_message(spark):
    # Made-up broken records.
    good = ['{"transaction_id":"a"}', ' {"transaction_id":"a","x":{"y":[1]}}\n']
    bad = ['{"transaction_id":"a"}{"transaction_id":"b"}', '{"transaction_id":"a"} junk }', "{'transaction_id':'a'}", '{"transaction_id":"a\nb"}', '{"transaction_id":"a"},"end":0}', "[1]", "null", ""]
    records = spark.createDataFrame([(t.encode(),) for t in good + bad], "value binary")
    assert [r["_reason"] for r in parsed(records).collect()] == [None] * len(good) + ["not_json"] * len(bad)


def test_time_with_a_line_end_is_unreadable(spark):
    rows = spark.createDataFrame([("2024-01-07T10:00:00\n",), ("2024-01-07T10:00:00",)], "t string")
    assert [r[0] for r in rows.select(hour_of_day(parse_event_time(F.col("t")))).collect()] == [0, 10]
