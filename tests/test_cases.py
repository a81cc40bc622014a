"""Case review rules on hand-made stores and reviews."""

import datetime as dt

from walletwatch.operators.cases import apply_case_reviews, case_stats, unknown_review_ids
from walletwatch.sources.store import stored_rows

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
STORE_SCHEMA = (
    "transaction_id string, customer_id string, username string, email string, channel string, amount_src double, "
    "prediction double, fraud_probability double, processed_at timestamp, inserted_at timestamp"
)
REVIEW_SCHEMA = "review_id bigint, transaction_id string, decision string, reviewer string, reviewed_at timestamp"


def _store(spark):
    # Made-up customers, names and addresses for the test.
    h = dt.timedelta(hours=1)
    rows = [
        ("t1", "c1", "Ana", "ana@example.com", "web", 10.0, 1.0, 0.5, T0, T0),
        ("t1", "c1", "Ana", "ana@example.com", "web", 10.0, 1.0, 0.5, T0 + h, T0 + h),
        ("t2", "c2", None, None, None, 2.675, 1.0, 0.95, T0, T0),
        ("t3", "c3", "Bo", "bo@example.com", "atm", 5.0, 0.0, 0.1, T0, T0),
    ]
    return spark.createDataFrame(rows, STORE_SCHEMA)


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def test_dismiss_then_block_and_unknown_id(spark):
    reviews = _reviews(
        spark,
        [
            (1, "t1", "dismiss", "amy", T0 + dt.timedelta(hours=2)),
            (2, "t1", "block", None, T0 + dt.timedelta(hours=3)),
            (3, "zz", "block", "amy", T0),
            (4, "t2", "under_review", "amy", T0 + dt.timedelta(hours=1)),
            (5, "t3", None, "amy", T0),
        ],
    )
    cases = {r.transaction_id: r for r in apply_case_reviews(_store(spark), reviews).collect()}
    assert set(cases) == {"t1", "t2", "t3"}
    assert (cases["t1"].case_status, cases["t1"].action, cases["t1"].reviewed_by) == ("confirmed", "blocked", "analyst")
    assert (cases["t2"].case_status, cases["t2"].action) == ("under_review", "pending_block")
    assert (cases["t3"].case_status, cases["t3"].action, cases["t3"].reviewed_at) == (None, "allowed", None)
    assert [r.review_id for r in unknown_review_ids(_store(spark), reviews).collect()] == [3]
    stats = {r.case_status: r["count"] for r in case_stats(apply_case_reviews(_store(spark), reviews)).collect()}
    assert stats == {"pending": 0, "confirmed": 1, "false_positive": 0, "under_review": 1}


def test_same_instant_reviews_order_by_review_id(spark):
    reviews = _reviews(spark, [(11, "t1", "block", "a", T0), (10, "t1", "dismiss", "b", T0)])
    case = apply_case_reviews(_store(spark), reviews).filter("transaction_id = 't1'").first()
    assert (case.action, case.reviewed_by) == ("blocked", "a")


def test_empty_store_gives_zero_rows(spark):
    from walletwatch.operators.analytics import fraud_stats

    empty = _store(spark).limit(0)
    r = fraud_stats(empty).first()
    assert tuple(r) == (0, 0, 0.0, 0.0, 0.0, 0.0, 0.0)
    stats = {x.case_status: x["count"] for x in case_stats(apply_case_reviews(empty, _reviews(spark, []))).collect()}
    assert stats == {"pending": 0, "confirmed": 0, "false_positive": 0, "under_review": 0}


def test_queue_status_filter_and_listing_defaults(spark, sf001):
    from pyspark.sql import functions as F

    from walletwatch.operators.cases import REASON_INPUTS, case_queue, case_view, query_transactions
    from walletwatch.tables import read_table

    scored = read_table(spark, sf001, "scored_txns")
    reviews = read_table(spark, sf001, "case_reviews")
    cases = case_view(stored_rows(scored), reviews, extra=REASON_INPUTS)
    flagged = cases.filter("prediction = 1.0").count()
    assert case_queue(cases, status=None, limit=10_000).count() == flagged
    assert case_queue(cases, status="all", limit=10_000).count() == flagged
    confirmed = case_queue(cases, status="confirmed", limit=10_000)
    assert confirmed.filter(F.col("case_status") != "confirmed").count() == 0
    listing = query_transactions(cases).collect()
    assert len(listing) == 100
    times = [r.inserted_at for r in listing]
    assert times == sorted(times, reverse=True)


def test_empty_inputs_give_no_share_and_no_latest_run(spark):
    from walletwatch.operators.analytics import fraud_stats, prediction_share
    from walletwatch.operators.metrics_store import latest_metrics

    empty = _store(spark).limit(0)
    assert prediction_share(fraud_stats(empty)).count() == 0
    runs = spark.createDataFrame([], "run_id string, version bigint, saved_at timestamp")
    assert latest_metrics(runs).count() == 0


def test_rebuilt_store_write_is_idempotent(spark, sf0001, scratch):
    import os

    from walletwatch.sources.store import rebuild_scored_store, write_rebuilt_store
    from walletwatch.tables import read_table

    store = rebuild_scored_store(read_table(spark, sf0001, "scored_txns"))
    path = os.path.join(scratch, "store")
    first = write_rebuilt_store(store, path).collect()
    again = write_rebuilt_store(store, path)
    assert again.count() == len(first) == store.count()
    assert again.select("transaction_id").distinct().count() == len(first)
    assert again.exceptAll(spark.createDataFrame(first, again.schema)).count() == 0
