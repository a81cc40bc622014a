"""Topic records: decoding, quarantine, first-wins dedupe and the replay round trip."""

import datetime as dt
import json

from pyspark.sql import functions as F

from walletwatch.sources.history import load_labelled_history
from walletwatch.sources.messages import MESSAGE_FIELDS, decode_messages, encode_messages, quarantine_bad_messages, unique_transactions
from walletwatch.tables import read_table, table_path

RECORD_SCHEMA = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"


def _records(spark, values):
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    rows = [
        (None, v, "t", 0, i, t0 + dt.timedelta(seconds=i), 0)
        for i, v in enumerate(values)
    ]
    return spark.createDataFrame(rows, RECORD_SCHEMA)


def test_decode_and_quarantine_edge_records(spark):
    # Made-up records for the test, including deliberately broken ones.
    values = [
        b"junk",
        b"",
        b"null",
        b'[{"transaction_id": "x"}]',
        b'{"transaction_id": "a", "amo',
        b'{"transaction_id": "b\\u00e9", "schema_rev": 3, "new_device": true, "corridor_risk": 0.25, "channel": 0.0, "account_age_days": 5.0, "amount_src": "12"}',
        b'{"customer_id": "c1"}',
        b'{"transaction_id": ""}',
        b'{"transaction_id": null}',
        b'{"transaction_id": "c", "txn": "\xff\xfe"}',
        b'{"transaction_id": "d"}' + b"\xc3\x28",
        b'{"transaction_id": "e"} trailing',
        b'  {"transaction_id": "f"}\n',
    ]
    recs = _records(spark, values)
    good = decode_messages(recs)
    bad = quarantine_bad_messages(recs)
    assert good.count() + bad.count() == len(values)
    reasons = {r.offset: r.reason for r in bad.collect()}
    assert reasons == {0: "not_json", 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json",
                       6: "missing_id", 7: "missing_id", 8: "missing_id", 9: "not_json", 10: "not_json",
                       11: "not_json"}
    assert good.filter(F.col("offset") == 12).first().transaction_id == "f"
    row = good.filter(F.col("offset") == 5).first()
    assert row.transaction_id == "bé"
    assert row.new_device == "true"
    assert row.corridor_risk == 0.25
    assert row.channel == "0.0"
    assert row.account_age_days == 5.0
    assert row.amount_src is None
    assert bad.filter(F.col("offset") == 0).first().value == bytearray(b"junk")


def test_first_record_wins(spark):
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    v = b'{"transaction_id": "a", "amount_src": 1.0}'
    rows = [
        (b"a", v, "t", 1, 7, t0 + dt.timedelta(seconds=5), 0),
        (b"a", v, "t", 0, 3, t0, 0),
        (b"a", v, "t", 2, 1, t0, 0),
        (b"b", b'{"transaction_id": "b"}', "t", 0, 4, t0, 0),
    ]
    out = unique_transactions(decode_messages(spark.createDataFrame(rows, RECORD_SCHEMA))).orderBy("transaction_id").collect()
    assert [(r.transaction_id, r.partition, r.offset) for r in out] == [("a", 0, 3), ("b", 0, 4)]


def test_replay_round_trip(spark, odd):
    hist = load_labelled_history(spark, table_path(odd, "txn_history"))
    msgs = encode_messages(hist, F.lit(1_775_001_600.0))
    assert msgs.count() == hist.count()
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    recs = msgs.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.lit(t0).alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    decoded = decode_messages(recs)
    assert decoded.count() == hist.count()
    fields = [f for f in MESSAGE_FIELDS if f in hist.columns]
    nan_as_null = [F.when(~F.isnan(c), F.col(c)).alias(c) if dict(hist.dtypes)[c] == "double" else F.col(c) for c in fields]
    expected = hist.select(*nan_as_null)
    got = decoded.select(*fields)
    assert expected.exceptAll(got).count() == 0
    assert got.exceptAll(expected).count() == 0
    sample = json.loads(msgs.first().value)
    assert sample["ingestion_time"] == 1_775_001_600.0


def test_decode_counts_on_table(spark, sf001):
    recs = read_table(spark, sf001, "txn_messages")
    assert decode_messages(recs).count() + quarantine_bad_messages(recs).count() == recs.count()


def test_split_law_and_first_wins_on_odd_records(spark, odd):
    recs = read_table(spark, odd, "txn_messages")
    good, bad = decode_messages(recs), quarantine_bad_messages(recs)
    assert good.count() + bad.count() == recs.count()
    assert good.join(bad, ["partition", "offset"], "inner").count() == 0
    firsts = unique_transactions(good)
    assert firsts.count() == good.select("transaction_id").distinct().count()
    # The kept record is the earliest arrival of its id.
    earliest = good.groupBy("transaction_id").agg(F.min("broker_time").alias("t"))
    assert firsts.join(earliest, "transaction_id").filter(F.col("broker_time") != F.col("t")).count() == 0


def test_subscription_skips_records_already_in_the_topic(spark, sf0001):
    from walletwatch.streaming.scoring import after_start, start_offsets_at

    recs = read_table(spark, sf0001, "txn_messages")
    start = recs.agg(F.expr("percentile_approx(timestamp, 0.5)")).first()[0]
    later = after_start(recs, start_offsets_at(recs, start))
    assert later.filter(F.col("timestamp") <= F.lit(start)).count() == 0
    assert later.count() == recs.filter(F.col("timestamp") > F.lit(start)).count()


def test_generated_text_survives_encode_then_decode(spark):
    import datetime as dt

    from hypothesis import given, settings
    from hypothesis import strategies as st

    from walletwatch.sources.history import HISTORY_SCHEMA

    texts = st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40)
    samples = []

    @settings(max_examples=200, deadline=None, database=None)
    @given(texts, texts, st.floats(allow_nan=True, allow_infinity=False, width=64))
    def collect(name, channel, amount):
        samples.append((name, channel, amount))

    collect()
    rows = []
    for i, (name, channel, amount) in enumerate(samples):
        row = {f.name: None for f in HISTORY_SCHEMA.fields}
        row.update({"transaction_id": f"t{i}", "customer_id": name, "channel": channel, "amount_src": amount, "timestamp": name})
        rows.append(tuple(row[f.name] for f in HISTORY_SCHEMA.fields))
    hist = spark.createDataFrame(rows, HISTORY_SCHEMA)
    msgs = encode_messages(hist, F.lit(0.0))
    t0 = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    recs = msgs.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), F.lit(t0).alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    got = {r.transaction_id: r for r in decode_messages(recs).collect()}
    assert len(got) == len(rows)
    for i, (name, channel, amount) in enumerate(samples):
        r = got[f"t{i}"]
        assert (r.customer_id, r.channel, r.timestamp) == (name, channel, name)
        assert (r.amount_src is None) if amount != amount else r.amount_src == amount


def test_repeated_keys_do_not_spoil_an_object(spark):
    # Records made up for the test.
    values = {
        '{"transaction_id":"a","note":1,"note":2}': None,
        ' {"transaction_id":"a","sub":{"x":1,"x":[2]}} ': None,
        '{"transaction_id":"a"} {}': "not_json",
        '{"transaction_id":"a"},0]': "not_json",
        '{"transaction_id":"a"},"b":{"c":1}': "not_json",
        '{"transaction_id":"a"}]': "not_json",
        '{"transaction_id":"a"}}': "not_json",
        '{"transaction_id":"a"}x': "not_json",
        "{'transaction_id':'a'}": "not_json",
        '[{"transaction_id":"a"}]': "not_json",
        '{"transaction_id":"a",}': "not_json",
        "": "not_json",
        '{"note":1,"note":1}': "missing_id",
    }
    from walletwatch.sources.messages import parsed

    found = parsed(spark.createDataFrame([(v.encode(),) for v in values], "value binary")).select(F.col("value").cast("string"), "_reason").collect()
    assert {r[0]: r[1] for r in found} == values
