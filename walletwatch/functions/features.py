"""Model input columns: time parts, 0/1 flags and cleaned numbers.

The same expressions serve the labelled history and the decoded stream, so
training and scoring see identical values for identical inputs. All of them
are built-in Spark expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The nine numeric model inputs, in model order.
NUMERIC_FEATURES = [
    "amount_src",
    "ip_risk_score",
    "account_age_days",
    "device_trust_score",
    "chargeback_history_count",
    "risk_score_internal",
    "txn_velocity_1h",
    "txn_velocity_24h",
    "corridor_risk",
]
FLAG_FEATURES = ["new_device_flag", "location_mismatch_flag"]
TIME_FEATURES = ["hour_of_day", "day_of_week"]
CATEGORICAL_FEATURES = ["channel", "ip_country", "kyc_tier"]
LABEL = "is_fraud"

# Accepted event-time text: a date, optionally 'T' or a space and hh:mm or
# hh:mm:ss with up to six fraction digits, optionally 'Z' or a +hh:mm/-hh:mm offset.
EVENT_TIME_PATTERN = r"^(\d{4}-\d{2}-\d{2})(?:[T ](\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?(Z|[+-]\d{2}:\d{2})?)?\z"

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 86_400_000_000


def parse_event_time(text: Column) -> Column:
    """Parse event-time text to a timestamp, NULL when it is not readable.

    Text without an offset is read as UTC whatever the session time zone, by
    normalising it to ``YYYY-MM-DDThh:mm:ss[.f]Z`` before the parse.
    """
    s = F.trim(text.cast("string"))
    matched = s.rlike(EVENT_TIME_PATTERN)
    date_part = F.regexp_extract(s, EVENT_TIME_PATTERN, 1)
    hm = F.regexp_extract(s, EVENT_TIME_PATTERN, 2)
    sec = F.regexp_extract(s, EVENT_TIME_PATTERN, 3)
    zone = F.regexp_extract(s, EVENT_TIME_PATTERN, 4)
    normalised = F.concat(
        date_part,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
        F.when(zone == "", F.lit("Z")).otherwise(zone),
    )
    return F.when(matched, F.try_to_timestamp(normalised))


def hour_of_day(ts: Column) -> Column:
    """UTC hour 0-23 of a timestamp, 0 when NULL; independent of the session zone."""
    us = F.unix_micros(ts)
    return F.coalesce((F.pmod(us, F.lit(_MICROS_PER_DAY)) / F.lit(_MICROS_PER_HOUR)).cast("int"), F.lit(0))


def day_of_week(ts: Column) -> Column:
    """UTC weekday, 1 for Sunday to 7 for Saturday, 0 when NULL."""
    us = F.unix_micros(ts)
    days = ((us - F.pmod(us, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)).cast("long")
    # 1970-01-01 was a Thursday, weekday 5 when Sunday is 1.
    return F.coalesce((F.pmod(days + 4, F.lit(7)) + 1).cast("int"), F.lit(0))


def week_start(ts: Column) -> Column:
    """The Monday of a timestamp's UTC week, as a date; NULL when NULL."""
    days = F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")
    # Day 0 was a Thursday, three days after a Monday.
    return F.date_from_unix_date(days - F.pmod(days + 3, F.lit(7)))


def true_flag(value: Column) -> Column:
    """1 when the value upper-cased is exactly 'TRUE', else 0 (NULL included)."""
    return F.when(F.upper(value.cast("string")) == "TRUE", F.lit(1)).otherwise(F.lit(0)).cast("int")


def clean_number(value: Column) -> Column:
    """The value as a double, with NULL, NaN and non-numeric text replaced by 0.0."""
    return F.coalesce(F.nanvl(value.try_cast("double"), F.lit(0.0)), F.lit(0.0))


def label_value(value: Column) -> Column:
    """The label as a double; NULL and unreadable values stay NULL."""
    return value.try_cast("double")


def with_time_features(df: DataFrame, ts_col: str = "timestamp") -> DataFrame:
    parsed = parse_event_time(F.col(ts_col))
    return df.withColumns({"hour_of_day": hour_of_day(parsed), "day_of_week": day_of_week(parsed)})


def with_boolean_flags(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "new_device_flag": true_flag(F.col("new_device")),
            "location_mismatch_flag": true_flag(F.col("location_mismatch")),
        }
    )


def with_numeric_features(df: DataFrame) -> DataFrame:
    cols = {c: clean_number(F.col(c)) for c in NUMERIC_FEATURES}
    if LABEL in df.columns:
        cols[LABEL] = label_value(F.col(LABEL))
    return df.withColumns(cols)


def feature_columns() -> dict[str, Column]:
    """Expressions for every engineered column, keyed by output name."""
    parsed = parse_event_time(F.col("timestamp"))
    out = {c: clean_number(F.col(c)) for c in NUMERIC_FEATURES}
    out["new_device_flag"] = true_flag(F.col("new_device"))
    out["location_mismatch_flag"] = true_flag(F.col("location_mismatch"))
    out["hour_of_day"] = hour_of_day(parsed)
    out["day_of_week"] = day_of_week(parsed)
    return out


def engineer_features(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Time parts, boolean flags and cleaned numbers in one projection.

    ``keep`` lists pass-through columns (ids, categories, label...). The label,
    when kept, is cast to double and NULL stays NULL.
    """
    keep = list(keep) if keep is not None else ["transaction_id", "customer_id", *CATEGORICAL_FEATURES]
    exprs = feature_columns()
    cols = [F.col(c) for c in keep if c != LABEL and c not in exprs]
    feats = [exprs[c].alias(c) for c in NUMERIC_FEATURES]
    label = [label_value(F.col(LABEL)).alias(LABEL)] if LABEL in df.columns else []
    rest = [exprs[c].alias(c) for c in FLAG_FEATURES + TIME_FEATURES]
    return df.select(*cols, *feats, *label, *rest)


def stored_features(stored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The model inputs of stored rows: numbers and flags as stored, NaN as 0, time parts from the event time.

    ``keep`` lists more columns to carry along.
    """
    times = with_time_features(stored)
    numbers = [clean_number(F.col(c)).alias(c) for c in NUMERIC_FEATURES]
    return times.select("transaction_id", *(keep or []), *CATEGORICAL_FEATURES, *numbers, *FLAG_FEATURES, *TIME_FEATURES)


# Reference SQL (DuckDB) for the flag and number rules over the history table.
BOOLEAN_FLAGS_SQL = """
SELECT transaction_id, new_device, location_mismatch,
       CAST(CASE WHEN upper(new_device) = 'TRUE' THEN 1 ELSE 0 END AS INTEGER) AS new_device_flag,
       CAST(CASE WHEN upper(location_mismatch) = 'TRUE' THEN 1 ELSE 0 END AS INTEGER) AS location_mismatch_flag
FROM txn_history"""

NUMERIC_FEATURES_SQL = (
    "SELECT transaction_id, "
    + ", ".join(
        f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END, 0.0) AS {c}"
        for c in NUMERIC_FEATURES
    )
    + ", CAST(is_fraud AS DOUBLE) AS is_fraud FROM txn_history"
)

# Reference SQL (DuckDB) for the time parts: the same accepted forms, parsed as UTC.
_TIME_SQL_PARTS = f"""
parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(trim(timestamp), '{EVENT_TIME_PATTERN}') THEN
           TRY_CAST(regexp_extract(trim(timestamp), '{EVENT_TIME_PATTERN}', 1) || 'T'
                    || coalesce(nullif(regexp_extract(trim(timestamp), '{EVENT_TIME_PATTERN}', 2), ''), '00:00')
                    || coalesce(nullif(regexp_extract(trim(timestamp), '{EVENT_TIME_PATTERN}', 3), ''), ':00')
                    || coalesce(nullif(regexp_extract(trim(timestamp), '{EVENT_TIME_PATTERN}', 4), ''), 'Z') AS TIMESTAMPTZ)
         END AS _ts
  FROM txn_history
)"""

TIME_FEATURES_SQL = (
    "WITH"
    + _TIME_SQL_PARTS
    + """
SELECT transaction_id, timestamp,
       CAST(coalesce(hour(_ts AT TIME ZONE 'UTC'), 0) AS INTEGER) AS hour_of_day,
       CAST(coalesce(dayofweek(_ts AT TIME ZONE 'UTC') + 1, 0) AS INTEGER) AS day_of_week
FROM parsed"""
)

ENGINEER_FEATURES_SQL = (
    "WITH"
    + _TIME_SQL_PARTS
    + "\nSELECT transaction_id, customer_id, channel, ip_country, kyc_tier, "
    + ", ".join(
        f"coalesce(CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN 0.0 ELSE CAST({c} AS DOUBLE) END, 0.0) AS {c}"
        for c in NUMERIC_FEATURES
    )
    + """, CAST(is_fraud AS DOUBLE) AS is_fraud,
       CAST(CASE WHEN upper(new_device) = 'TRUE' THEN 1 ELSE 0 END AS INTEGER) AS new_device_flag,
       CAST(CASE WHEN upper(location_mismatch) = 'TRUE' THEN 1 ELSE 0 END AS INTEGER) AS location_mismatch_flag,
       CAST(coalesce(hour(_ts AT TIME ZONE 'UTC'), 0) AS INTEGER) AS hour_of_day,
       CAST(coalesce(dayofweek(_ts AT TIME ZONE 'UTC') + 1, 0) AS INTEGER) AS day_of_week
FROM parsed"""
)


def event_time_parts_sql(table: str) -> str:
    """DuckDB CTE body adding ``_ts`` (the parsed event time) to ``table``, with the same accepted forms."""
    return _TIME_SQL_PARTS.replace("FROM txn_history", f"FROM {table}")
