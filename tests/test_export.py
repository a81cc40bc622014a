"""CSV export round trip with awkward text."""

import datetime as dt
import os

from walletwatch.sources.export import export_csv
from walletwatch.plans import jobs

T0 = dt.datetime(2026, 2, 1, 12, 0, 0, 123456, tzinfo=dt.timezone.utc)
SCHEMA = (
    "transaction_id string, customer_id string, amount_src double, prediction double, fraud_probability double, "
    "inserted_at timestamp, action string, case_status string, reviewed_by string, reviewed_at timestamp"
)


def test_csv_round_trip_keeps_text(spark, scratch):
    # Made-up text for the test: commas, quotes, newlines, padding, non-ASCII and an empty string.
    rows = [
        ("t1", 'a, "quoted"\nnext line', 1.005, 1.0, 0.9, T0, "blocked", "  padded  ", "Zoë 数据 🙂", None),
        ("t2", "", -0.0, 1.0, None, T0 + dt.timedelta(seconds=1), None, None, None, T0),
    ]
    cases = spark.createDataFrame(rows, SCHEMA)
    out = export_csv(cases, cases.limit(0), os.path.join(scratch, "export"), export_type="fraud")
    assert sorted(map(tuple, out.collect())) == sorted(map(tuple, cases.collect()))
    files = [f for f in os.listdir(os.path.join(scratch, "export")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(scratch, "export", files[0]), encoding="utf-8") as fh:
        assert fh.readline().startswith("transaction_id,customer_id,")


def test_export_job_returns_newest_flagged(spark, sf001):
    out = jobs.export_transactions_csv(spark, sf001)
    cases = jobs.apply_case_reviews(spark, sf001).filter("prediction = 1.0")
    assert out.count() == min(10_000, cases.count())
    assert out.exceptAll(cases).count() == 0
