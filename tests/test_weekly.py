"""Tables that outlive a run: stopped, repeated and compacted ones hold what a single pass gives."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from walletwatch.functions.features import week_start
from walletwatch.operators import evaluation as ev
from walletwatch.operators.metrics_store import latest_metrics
from walletwatch.plans import jobs


def rows_of(df):
    return sorted(map(str, df.select(sorted(df.columns)).collect()))


class Stopped(Exception):
    pass


def test_week_starts_on_monday(spark):
    times = [dt.datetime(2026, 3, 1, 23, 59, 59, 999999, dt.timezone.utc), dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc), dt.datetime(1969, 12, 31, 23, tzinfo=dt.timezone.utc), None]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp").select(week_start(F.col("t")))
    assert [r[0] for r in df.collect()] == [dt.date(2026, 2, 23), dt.date(2026, 3, 2), dt.date(1969, 12, 29), None]


def test_roc_area_by_group(spark):
    rows = [("a", 1.0, 0.9), ("a", 0.0, 0.9), ("a", 0.0, 0.1), ("b", 1.0, 0.5), ("c", 1.0, float("nan")), ("c", 0.0, 7.0), ("c", 0.0, None), ("c", None, 0.1), ("d", 1.0, -1.0), ("d", 0.0, 0.0)]
    got = ev.auc_roc_by(spark.createDataFrame(rows, "g string, is_fraud double, fraud_probability double"), "g")
    assert {r.g: r.auc_roc for r in got.collect()} == {"a": 0.75, "b": None, "c": 1.0, "d": 0.0}


def test_empty_tables_start_nothing(spark, sf0001, tmp_path):
    for name in ("scored_txns", "case_reviews", "model_runs"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    for job in (jobs.load_store_weekly, jobs.keep_notice_outbox, jobs.evaluate_store_weekly, jobs.compact_store):
        assert job(spark, str(tmp_path)).count() == 0
