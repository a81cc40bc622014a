"""Transaction topic records: decoding, quarantine, first-wins dedupe and encoding.

A record's value is UTF-8 JSON. Decoding is ``from_json`` with the stream
schema: text fields keep a JSON string's value (a JSON number or boolean
keeps its JSON text), numeric fields are doubles, and a field that does not
fit becomes NULL on its own. A record whose value is not valid UTF-8 or not
one JSON object, or that carries no transaction id, is quarantined with a
reason instead of being scored as zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletwatch.sources.history import HISTORY_SCHEMA
from walletwatch.sources.store import first_per_key

TEXT_FIELDS = [
    "transaction_id",
    "customer_id",
    "username",
    "email",
    "timestamp",
    "channel",
    "new_device",
    "ip_country",
    "location_mismatch",
    "kyc_tier",
]

# The stream schema: 21 nullable fields in message order.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("username", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ingestion_time", T.DoubleType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount_src", T.DoubleType()),
        T.StructField("new_device", T.StringType()),
        T.StructField("ip_country", T.StringType()),
        T.StructField("location_mismatch", T.StringType()),
        T.StructField("ip_risk_score", T.DoubleType()),
        T.StructField("kyc_tier", T.StringType()),
        T.StructField("account_age_days", T.DoubleType()),
        T.StructField("device_trust_score", T.DoubleType()),
        T.StructField("chargeback_history_count", T.DoubleType()),
        T.StructField("risk_score_internal", T.DoubleType()),
        T.StructField("txn_velocity_1h", T.DoubleType()),
        T.StructField("txn_velocity_24h", T.DoubleType()),
        T.StructField("corridor_risk", T.DoubleType()),
        T.StructField("is_fraud", T.DoubleType()),
    ]
)
MESSAGE_FIELDS = [f.name for f in MESSAGE_SCHEMA.fields]

# JSON reading options: quoted "NaN"/"Infinity" in a numeric field is text, hence NULL.
JSON_OPTIONS = {"allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

STRICT_JSON = {"allowSingleQuotes": "false", "mode": "PERMISSIVE"}


def _text(value: Column) -> Column:
    return F.when(F.is_valid_utf8(value), value.cast("string"))


def parsed(records: DataFrame) -> DataFrame:
    """Records with ``_text`` (the value as UTF-8 text or NULL), ``_msg`` and ``_reason``."""
    text = _text(F.col("value"))
    # One strict JSON object and nothing else. The parsers ignore what follows a value, but text that
    # holds more than one value, or a stray bracket, cannot stand both in an array and in an object.
    listed = F.size(F.from_json(F.concat(F.lit("["), text, F.lit(",0]")), "array<string>", STRICT_JSON)) == 2
    member = F.from_json(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')), "value string, end int", STRICT_JSON)["end"] == 0
    is_object = F.json_object_keys(text).isNotNull() & listed & member
    msg = F.from_json(text, MESSAGE_SCHEMA, JSON_OPTIONS)
    tid = msg["transaction_id"]
    reason = F.when(~F.coalesce(is_object, F.lit(False)), F.lit("not_json")).when(
        tid.isNull() | (tid == ""), F.lit("missing_id")
    )
    return records.withColumns({"_msg": F.when(is_object, msg), "_reason": reason})


def decode_messages(records: DataFrame) -> DataFrame:
    """Typed transaction rows of the records that carry a transaction id."""
    p = parsed(records)
    return p.filter(F.col("_reason").isNull()).select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        *[F.col("_msg")[f].alias(f) for f in MESSAGE_FIELDS],
    )


def quarantine_bad_messages(records: DataFrame) -> DataFrame:
    """Records that cannot be decoded or have no transaction id, with the reason."""
    p = parsed(records)
    return p.filter(F.col("_reason").isNotNull()).select(
        "partition",
        "offset",
        F.col("timestamp").alias("broker_time"),
        F.col("key").cast("string").alias("key"),
        "value",
        F.col("_reason").alias("reason"),
    )


FIRST_ARRIVAL = ("broker_time", "partition", "offset")


def unique_transactions(decoded: DataFrame) -> DataFrame:
    """One row per transaction id: the record that reached the topic first."""
    out = first_per_key(decoded, "transaction_id", [F.col(c).asc_nulls_last() for c in FIRST_ARRIVAL])
    return out.select("transaction_id", "partition", "offset", "broker_time", *[f for f in MESSAGE_FIELDS if f != "transaction_id"])


def encode_messages(history: DataFrame, ingestion_time: Column, restamp: bool = False, limit: int | None = None) -> DataFrame:
    """Keyed JSON messages for the topic from history rows.

    The value holds the 20 history columns under their own names plus
    ``ingestion_time``; NaN is sent as NULL, and NULL fields are left out.
    ``restamp`` replaces the id with a fresh UUID and the event time with the
    current time, as a producer replaying old data would. ``limit`` sends
    only the first rows, for a short replay; by default every row is sent.
    """
    if limit is not None:
        history = history.limit(int(limit))
    cols = []
    for field in HISTORY_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(history.schema[field.name].dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        cols.append(c.alias(field.name))
    rows = history.select(*cols)
    if restamp:
        rows = rows.withColumns(
            {
                "transaction_id": F.expr("uuid()"),
                "timestamp": F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"),
            }
        )
    value = F.to_json(F.struct(*[F.col(f.name) for f in HISTORY_SCHEMA.fields], ingestion_time.alias("ingestion_time")))
    return rows.select(F.col("transaction_id").alias("key"), value.alias("value"))


# Reference SQL (DuckDB) is not given for decoding: DuckDB's JSON reader
# differs from Spark's on malformed text, so decoding is tested by round trips.
