"""Feature rules on hand-made rows, including unreadable and dirty values."""

import math

from pyspark.sql import functions as F

from walletwatch.functions.features import clean_number, engineer_features, true_flag, with_time_features


def test_time_features_forms(spark):
    rows = [
        ("a", "2024-01-07T23:30:00", 23, 1),
        ("b", "junk", 0, 0),
        ("c", None, 0, 0),
        ("d", "0.0", 0, 0),
        ("e", "", 0, 0),
        ("f", "2026-02-30T01:00:00", 0, 0),
        ("g", " 2026-02-01 10:15 ", 10, 1),
        ("h", "2026-02-01T10:00:00Z", 10, 1),
        ("i", "2026-02-01T23:30:00-02:00", 1, 2),
        ("j", "2026-02-07", 0, 7),
        ("k", "2026-02-01T10:00:00.123456", 10, 1),
        ("l", "2026-02-01T10:00:00.1234567", 0, 0),
        ("m", "2026", 0, 0),
        ("n", "2026-2-1", 0, 0),
        ("o", "2026-02-01T24:00:00", 0, 0),
        ("p", "2026-02-01T10:00Z", 10, 1),
        ("q", "not-a-date", 0, 0),
    ]
    df = spark.createDataFrame([(r[0], r[1]) for r in rows], "transaction_id string, timestamp string")
    got = {r.transaction_id: (r.hour_of_day, r.day_of_week) for r in with_time_features(df).collect()}
    for tid, _, hour, dow in rows:
        assert got[tid] == (hour, dow), tid


def test_time_features_ignore_session_zone(spark):
    df = spark.createDataFrame([("a", "2024-01-07T23:30:00")], "transaction_id string, timestamp string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = with_time_features(df).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r.hour_of_day, r.day_of_week) == (23, 1)


def test_boolean_flags(spark):
    values = [("TRUE", 1), ("true", 1), ("True", 1), ("1", 0), ("yes", 0), (" TRUE", 0), (None, 0), ("FALSE", 0)]
    df = spark.createDataFrame(values, "v string, want int")
    for r in df.select(true_flag(F.col("v")).alias("got"), "want").collect():
        assert r.got == r.want
    b = spark.createDataFrame([(True,), (False,)], "v boolean").select(true_flag(F.col("v")).alias("f")).collect()
    assert [r.f for r in b] == [1, 0]


def test_numbers_fill_but_label_stays_null(spark):
    df = spark.createDataFrame(
        [("a", None, "x"), ("b", float("nan"), "1"), ("c", -5.0, None), ("d", 0.25, "0")],
        "transaction_id string, amount_src double, is_fraud string",
    )
    out = df.select("transaction_id", clean_number(F.col("amount_src")).alias("amount"), F.col("is_fraud").try_cast("double").alias("y"))
    got = {r.transaction_id: (r.amount, r.y) for r in out.collect()}
    assert got["a"] == (0.0, None)
    assert got["b"] == (0.0, 1.0)
    assert got["c"] == (-5.0, None)
    assert got["d"] == (0.25, 0.0)
    text = spark.createDataFrame([("abc",), ("5.0",)], "v string").select(clean_number(F.col("v")).alias("n")).collect()
    assert [r.n for r in text] == [0.0, 5.0]


def test_engineer_features_same_on_history_and_stream_shapes(spark, sf001):
    from walletwatch.sources.history import load_labelled_history
    from walletwatch.tables import table_path

    hist = load_labelled_history(spark, table_path(sf001, "txn_history"))
    feats = engineer_features(hist, keep=["transaction_id", "customer_id", "channel", "ip_country", "kyc_tier"])
    assert feats.count() == hist.count()
    nulls = feats.select([F.count_if(F.col(c).isNull() | F.isnan(c)).alias(c) for c in ["amount_src", "corridor_risk", "txn_velocity_1h"]]).first()
    assert all(v == 0 for v in nulls)
    # The stream carries the same text fields; booleans may arrive as JSON true.
    stream_like = hist.withColumn("new_device", F.when(F.upper("new_device") == "TRUE", F.lit("true")).otherwise(F.col("new_device")))
    a = engineer_features(stream_like, keep=["transaction_id"]).select("new_device_flag").collect()
    b = feats.select("new_device_flag").collect()
    assert a == b
    assert not math.isnan(feats.agg(F.avg("hour_of_day")).first()[0])


def test_csv_history_reads_with_declared_schema(spark, sf001, scratch):
    import os

    from walletwatch.sources.history import HISTORY_SCHEMA, load_labelled_history
    from walletwatch.tables import table_path

    parquet = load_labelled_history(spark, table_path(sf001, "txn_history"))
    path = os.path.join(scratch, "history-csv")
    parquet.coalesce(1).write.option("header", True).option("escape", '"').option("ignoreLeadingWhiteSpace", False).option(
        "ignoreTrailingWhiteSpace", False
    ).option("nullValue", "").csv(path)
    csv = load_labelled_history(spark, path, fmt="csv")
    assert csv.schema == HISTORY_SCHEMA
    assert csv.count() == parquet.count()
    # Padded and cased text survives: compare the text columns exactly.
    text = ["transaction_id", "channel", "ip_country", "new_device", "location_mismatch"]
    assert parquet.select(*text).exceptAll(csv.select(*text)).count() == 0


def test_time_parts_match_python_on_generated_text(spark):
    import datetime as dt

    from hypothesis import given, settings
    from hypothesis import strategies as st

    instants = st.datetimes(min_value=dt.datetime(1990, 1, 1), max_value=dt.datetime(2040, 12, 31))
    offsets = st.sampled_from([None, "Z", "+00:00", "+05:30", "-08:00", "+14:00"])
    shapes = st.sampled_from(["date", "hm", "hms", "frac"])
    seps = st.sampled_from(["T", " "])

    cases = []

    @settings(max_examples=300, deadline=None, database=None)
    @given(instants, offsets, shapes, seps)
    def collect(moment, offset, shape, sep):
        cases.append((moment, offset, shape, sep))

    collect()
    rows, expected = [], []
    for i, (moment, offset, shape, sep) in enumerate(cases):
        if shape == "date":
            text, offset = moment.strftime("%Y-%m-%d"), None
            local = dt.datetime(moment.year, moment.month, moment.day)
        elif shape == "hm":
            text = moment.strftime(f"%Y-%m-%d{sep}%H:%M")
            local = moment.replace(second=0, microsecond=0)
        elif shape == "hms":
            text = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S")
            local = moment.replace(microsecond=0)
        else:
            text = moment.strftime(f"%Y-%m-%d{sep}%H:%M:%S.%f")
            local = moment
        shift = dt.timedelta(0)
        if offset and offset != "Z":
            sign = 1 if offset[0] == "+" else -1
            shift = sign * dt.timedelta(hours=int(offset[1:3]), minutes=int(offset[4:6]))
        if offset:
            text += offset
        utc = local - shift
        rows.append((str(i), text))
        expected.append((utc.hour, utc.isoweekday() % 7 + 1))
    df = spark.createDataFrame(rows, "transaction_id string, timestamp string")
    got = {int(r.transaction_id): (r.hour_of_day, r.day_of_week) for r in with_time_features(df).collect()}
    for i, want in enumerate(expected):
        assert got[i] == want, (rows[i], got[i], want)
