"""Laws that hold across jobs, and plan properties: pruned scans and no Python in batch plans."""

import pytest
from pyspark.sql import functions as F

from walletwatch.plans import jobs

LAZY_JOBS = [
    jobs.fraud_stats, jobs.fraud_by_channel, jobs.transactions_over_time, jobs.probability_histogram,
    jobs.case_stats, jobs.action_counts, jobs.monitor_kpis, jobs.triage, jobs.flag_reasons_job,
    jobs.case_queue, jobs.display_rows, jobs.apply_case_reviews, jobs.customer_stats, jobs.fraud_alerts,
    jobs.recent_alerts, jobs.recent_feed, jobs.decode_messages, jobs.unique_transactions,
    jobs.engineer_features_job, jobs.batch_summary, jobs.query_transactions, jobs.review_turnaround,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_batch_plans_have_no_python(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_two_column_aggregate_reads_few_columns(spark, sf0001):
    plan = _plan(jobs.probability_histogram(spark, sf0001))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    assert scans and all("username" not in s and "email" not in s for s in scans)


def test_counts_add_up(spark, sf001):
    total = jobs.fraud_stats(spark, sf001).first()
    channels = jobs.fraud_by_channel(spark, sf001).agg(F.sum("total"), F.sum("fraud_count")).first()
    assert (channels[0], channels[1]) == (total.total_transactions, total.total_fraud)
    assert jobs.probability_histogram(spark, sf001).agg(F.sum("count")).first()[0] == total.total_transactions
    assert jobs.transactions_over_time(spark, sf001).agg(F.sum("total")).first()[0] == total.total_transactions
    assert jobs.batch_summary(spark, sf001).agg(F.sum("total")).first()[0] == total.total_transactions
    flagged = jobs.case_stats(spark, sf001).agg(F.sum("count")).first()[0]
    assert flagged == total.total_fraud
    share = jobs.prediction_share(spark, sf001).agg(F.sum("share")).first()[0]
    assert abs(share - 100.0) < 1e-9
    kpi = jobs.monitor_kpis(spark, sf001).first()
    assert kpi.pending <= kpi.total_transactions
    s = jobs.notification_stats(spark, sf001).first()
    kinds = {r.kind: r["count"] for r in jobs.send_review_notices(spark, sf001).groupBy("kind").count().collect()}
    assert s.total == s.alerts + kinds.get("block", 0)


def test_unknown_reviews_change_nothing(spark, sf001):
    from walletwatch.operators.cases import case_view
    from walletwatch.sources.store import stored_rows
    from walletwatch.tables import read_table

    scored = read_table(spark, sf001, "scored_txns")
    reviews = read_table(spark, sf001, "case_reviews")
    known = reviews.join(scored.select("transaction_id"), "transaction_id", "left_semi")
    a = case_view(stored_rows(scored), reviews)
    b = case_view(stored_rows(scored), known)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_case_view_join_reuses_the_dedupe_partitioning(spark, sf0001):
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(jobs.apply_case_reviews(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    assert "SortMergeJoin" in plan
    # One shuffle per side, both on the transaction id: the join adds none of its own.
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2 and all("transaction_id" in line for line in exchanges)


@pytest.mark.parametrize("job", LAZY_JOBS, ids=[j.__name__ for j in LAZY_JOBS])
def test_batch_plans_have_no_cross_joins(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
