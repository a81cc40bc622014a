"""Customer sessions, alerts, bins and the probability histogram on hand-made rows."""

import datetime as dt

from walletwatch.operators.alerts import alert_count, clock, fraud_alerts, recent_feed
from walletwatch.operators.analytics import probability_histogram, transactions_over_time

T0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
SCHEMA = "transaction_id string, customer_id string, amount_src double, prediction double, fraud_probability double, inserted_at timestamp, processed_at timestamp"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_alerts_expire_but_still_count(spark):
    h = dt.timedelta(hours=1)
    rows = [("a", "c1", 1.0, 1.0, 0.95, T0, T0), ("b", "c1", 1.0, 1.0, 0.5, T0 + 2 * h, T0 + 2 * h), ("c", "c1", 1.0, 0.0, 0.1, T0 + 2 * h, T0 + 2 * h)]
    df = _rows(spark, rows)
    alerts = fraud_alerts(df)
    r = alert_count(alerts, clock(df)).first()
    assert (r.total, r.active) == (2, 1)
    actions = {x.transaction_id: x.action for x in alerts.collect()}
    assert actions == {"a": "pending_block", "b": "pending_review"}


def test_feed_keeps_newest(spark):
    rows = [(f"t{i:03d}", "c", 1.0, 0.0, 0.1, T0 + dt.timedelta(minutes=i), T0) for i in range(201)]
    feed = recent_feed(_rows(spark, rows), count=500).collect()
    assert len(feed) == 200
    assert "t000" not in {r.transaction_id for r in feed}


def test_seven_minute_bins_align_to_2000(spark):
    t = dt.datetime(2000, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("a", "c", 1.0, 0.0, 0.1, t, t), ("b", "c", 3.0, 1.0, 0.9, t + dt.timedelta(minutes=6, seconds=59), t)]
    out = transactions_over_time(_rows(spark, rows), width_minutes=7).collect()
    assert len(out) == 1
    assert out[0].bin_start.replace(tzinfo=None) == dt.datetime(2000, 1, 1) or out[0].bin_start == dt.datetime(2000, 1, 1)
    assert (out[0].total, out[0].fraud_count, out[0].avg_amount) == (2, 1, 2.0)


def test_histogram_edges(spark):
    ps = [0.0, 0.8999999999999999, 1.0, 1.01, -0.1, None, float("nan"), 0.1]
    rows = [(f"t{i}", "c", 1.0, 0.0, p, T0, T0) for i, p in enumerate(ps)]
    got = {r.bucket: r["count"] for r in probability_histogram(_rows(spark, rows)).collect()}
    assert got == {"0.0": 1, "0.8": 1, "0.9": 1, "0.1": 1, "other": 4}
