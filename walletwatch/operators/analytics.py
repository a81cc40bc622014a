"""Headline analytics over the stored transactions.

"Fraud" here is the stored prediction (1.0 flagged), not the label, and a
review never changes it. Every aggregate is a partial/final hash aggregate:
map-side combine first, so a hot customer or channel costs one small row
per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletwatch.functions.features import day_of_week, event_time_parts_sql, hour_of_day, parse_event_time
from walletwatch.functions.rules import is_flagged, triage_action
from walletwatch.sources.store import STORED_ROWS_SQL

# 2000-01-01T00:00:00Z in microseconds since the epoch: time bins are aligned to it.
BIN_ORIGIN_MICROS = 946_684_800_000_000

# Lower edges of the probability buckets, as written in the bucket labels;
# the last bucket runs from 0.9 up to, not including, 1.01.
PROBABILITY_EDGES = ["0.0", "0.1", "0.2", "0.3", "0.4", "0.5", "0.6", "0.7", "0.8", "0.9"]
PROBABILITY_TOP = "1.01"


def _rate(part: Column, whole: Column) -> Column:
    """100 * part / whole, 0.0 when whole is 0."""
    return F.coalesce(F.try_divide(part * F.lit(100.0), whole), F.lit(0.0))


def fraud_stats(stored: DataFrame) -> DataFrame:
    """Counts, amounts, mean probability and fraud rate in one row; zeros when empty."""
    flagged = is_flagged(F.col("prediction"))
    agg = stored.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(flagged).alias("total_fraud"),
        F.sum("amount_src").alias("total_amount"),
        F.sum(F.when(flagged, F.col("amount_src"))).alias("fraud_amount"),
        F.avg("amount_src").alias("avg_amount"),
        F.avg("fraud_probability").alias("avg_fraud_probability"),
    )
    return agg.select(
        F.col("total_transactions").cast("long"),
        F.col("total_fraud").cast("long"),
        F.coalesce(F.col("total_amount"), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.col("fraud_amount"), F.lit(0.0)).alias("fraud_amount"),
        F.coalesce(F.col("avg_amount"), F.lit(0.0)).alias("avg_amount"),
        F.coalesce(F.col("avg_fraud_probability"), F.lit(0.0)).alias("avg_fraud_probability"),
        _rate(F.col("total_fraud"), F.col("total_transactions")).alias("fraud_rate"),
    )


def fraud_by_channel(stored: DataFrame) -> DataFrame:
    """Rows and flagged rows per channel as stored (exact text), most fraud first."""
    agg = stored.groupBy("channel").agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_flagged(F.col("prediction"))).alias("fraud_count")
    )
    return agg.select(
        "channel", "total", "fraud_count", _rate(F.col("fraud_count"), F.col("total")).alias("fraud_rate")
    ).orderBy(F.col("fraud_count").desc(), F.col("channel").asc_nulls_first())


def time_bin(ts: Column, width_minutes: int = 5, origin_micros: int = BIN_ORIGIN_MICROS) -> Column:
    """Start of the fixed-width bin holding ``ts``; bins are aligned to 2000-01-01 UTC."""
    width = int(width_minutes) * 60_000_000
    us = F.unix_micros(ts)
    return F.timestamp_micros(us - F.pmod(us - F.lit(origin_micros), F.lit(width)))


def transactions_over_time(stored: DataFrame, width_minutes: int = 5, time_col: str = "inserted_at") -> DataFrame:
    """Rows, flagged rows and mean amount per time bin; empty bins are absent."""
    return (
        stored.groupBy(time_bin(F.col(time_col), width_minutes).alias("bin_start"))
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(is_flagged(F.col("prediction"))).alias("fraud_count"),
            F.avg("amount_src").alias("avg_amount"),
        )
        .orderBy("bin_start")
    )


def probability_bucket(p: Column) -> Column:
    """The bucket label of a probability: its lower edge, or 'other'."""
    uppers = PROBABILITY_EDGES[1:] + [PROBABILITY_TOP]
    expr = None
    for low, high in zip(PROBABILITY_EDGES, uppers):
        cond = (p >= F.lit(float(low))) & (p < F.lit(float(high)))
        expr = F.when(cond, F.lit(low)) if expr is None else expr.when(cond, F.lit(low))
    return F.coalesce(expr.otherwise(F.lit("other")), F.lit("other"))


def probability_histogram(stored: DataFrame) -> DataFrame:
    """Stored rows per probability bucket; empty buckets are absent."""
    return stored.groupBy(probability_bucket(F.col("fraud_probability")).alias("bucket")).agg(
        F.count(F.lit(1)).alias("count")
    )


def prediction_share(stats: DataFrame) -> DataFrame:
    """Legitimate against flagged rows with percentage shares; no rows on an empty store."""
    total = F.col("total_transactions")
    pairs = stats.filter(total > 0).select(
        F.inline(
            F.array(
                F.struct(F.lit("Legitimate").alias("label"), (total - F.col("total_fraud")).alias("count")),
                F.struct(F.lit("Fraud").alias("label"), F.col("total_fraud").alias("count")),
            )
        ),
        total.alias("_total"),
    )
    return pairs.select("label", F.col("count").cast("long"), (F.col("count") * 100.0 / F.col("_total")).alias("share"))


def monitor_kpis(cases: DataFrame) -> DataFrame:
    """The monitor's five figures in one aggregate over the case view.

    ``pending`` counts case rows whose status is exactly 'pending', flagged or not.
    """
    flagged = is_flagged(F.col("prediction"))
    agg = cases.agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(flagged).alias("total_fraud"),
        F.count_if(F.col("case_status") == F.lit("pending")).alias("pending"),
        F.avg("amount_src").alias("avg_amount"),
    )
    return agg.select(
        "total_transactions",
        "total_fraud",
        "pending",
        _rate(F.col("total_fraud"), F.col("total_transactions")).alias("fraud_rate"),
        F.coalesce(F.col("avg_amount"), F.lit(0.0)).alias("avg_amount"),
    )


def table_counts(scored: DataFrame, model_runs: DataFrame) -> DataFrame:
    """Distinct stored ids, raw inserts and metrics rows."""
    store = scored.agg(
        F.count_distinct("transaction_id").alias("transactions"), F.count(F.lit(1)).alias("raw_inserts")
    )
    return store.withColumn("model_metrics", model_runs.agg(F.count(F.lit(1))).scalar())


def batch_summary(stored: DataFrame) -> DataFrame:
    """Per micro-batch (rows sharing ``processed_at``): rows, flagged rows and high-risk cases."""
    action = triage_action(F.col("prediction"), F.col("fraud_probability"))
    return stored.groupBy("processed_at").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_flagged(F.col("prediction"))).alias("fraud_count"),
        F.count_if(action == F.lit("pending_block")).alias("high_risk"),
    )


def global_counters(stored: DataFrame) -> DataFrame:
    """All-time scored and flagged counts with the fraud rate."""
    agg = stored.agg(
        F.count(F.lit(1)).alias("total_transactions"), F.count_if(is_flagged(F.col("prediction"))).alias("total_frauds")
    )
    return agg.select(
        "total_transactions",
        "total_frauds",
        F.when(
            (F.col("total_transactions") > 0) & (F.col("total_frauds") > 0),
            F.col("total_frauds") * 100.0 / F.col("total_transactions"),
        )
        .otherwise(F.lit(0.0))
        .alias("fraud_rate"),
    )


# Reference SQL (DuckDB) for the aggregates above.
FRAUD_STATS_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """
SELECT CAST(count(*) AS BIGINT) AS total_transactions,
       CAST(count_if(prediction = 1.0) AS BIGINT) AS total_fraud,
       coalesce(sum(amount_src), 0.0) AS total_amount,
       coalesce(sum(CASE WHEN prediction = 1.0 THEN amount_src END), 0.0) AS fraud_amount,
       coalesce(avg(amount_src), 0.0) AS avg_amount,
       coalesce(avg(fraud_probability), 0.0) AS avg_fraud_probability,
       CASE WHEN count(*) = 0 THEN 0.0 ELSE count_if(prediction = 1.0) * 100.0 / count(*) END AS fraud_rate
FROM stored"""
)

FRAUD_BY_CHANNEL_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """
SELECT channel, CAST(count(*) AS BIGINT) AS total, CAST(count_if(prediction = 1.0) AS BIGINT) AS fraud_count,
       count_if(prediction = 1.0) * 100.0 / count(*) AS fraud_rate
FROM stored GROUP BY channel ORDER BY fraud_count DESC, channel NULLS FIRST"""
)

TRANSACTIONS_OVER_TIME_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """,
binned AS (
  SELECT *, epoch_us(inserted_at) AS us FROM stored
)
SELECT to_timestamp(0) + to_microseconds(us - (((us - 946684800000000) % 300000000) + 300000000) % 300000000) AS bin_start,
       CAST(count(*) AS BIGINT) AS total, CAST(count_if(prediction = 1.0) AS BIGINT) AS fraud_count,
       avg(amount_src) AS avg_amount
FROM binned GROUP BY 1 ORDER BY 1"""
)

PROBABILITY_HISTOGRAM_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """
SELECT CASE
         WHEN fraud_probability >= 0.0 AND fraud_probability < 0.1 THEN '0.0'
         WHEN fraud_probability >= 0.1 AND fraud_probability < 0.2 THEN '0.1'
         WHEN fraud_probability >= 0.2 AND fraud_probability < 0.3 THEN '0.2'
         WHEN fraud_probability >= 0.3 AND fraud_probability < 0.4 THEN '0.3'
         WHEN fraud_probability >= 0.4 AND fraud_probability < 0.5 THEN '0.4'
         WHEN fraud_probability >= 0.5 AND fraud_probability < 0.6 THEN '0.5'
         WHEN fraud_probability >= 0.6 AND fraud_probability < 0.7 THEN '0.6'
         WHEN fraud_probability >= 0.7 AND fraud_probability < 0.8 THEN '0.7'
         WHEN fraud_probability >= 0.8 AND fraud_probability < 0.9 THEN '0.8'
         WHEN fraud_probability >= 0.9 AND fraud_probability < 1.01 THEN '0.9'
         ELSE 'other' END AS bucket,
       CAST(count(*) AS BIGINT) AS count
FROM stored GROUP BY 1"""
)

PREDICTION_SHARE_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """,
s AS (SELECT count(*) AS total, count_if(prediction = 1.0) AS fraud FROM stored)
SELECT 'Legitimate' AS label, CAST(total - fraud AS BIGINT) AS count, (total - fraud) * 100.0 / total AS share FROM s WHERE total > 0
UNION ALL
SELECT 'Fraud', CAST(fraud AS BIGINT), fraud * 100.0 / total FROM s WHERE total > 0"""
)

TABLE_COUNTS_SQL = """
SELECT (SELECT CAST(count(DISTINCT transaction_id) AS BIGINT) FROM scored_txns) AS transactions,
       (SELECT CAST(count(*) AS BIGINT) FROM scored_txns) AS raw_inserts,
       (SELECT CAST(count(*) AS BIGINT) FROM model_runs) AS model_metrics"""

BATCH_SUMMARY_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """
SELECT processed_at, CAST(count(*) AS BIGINT) AS total, CAST(count_if(prediction = 1.0) AS BIGINT) AS fraud_count,
       CAST(count_if(coalesce(prediction = 1.0 AND fraud_probability > 0.9 AND NOT isnan(fraud_probability), false)) AS BIGINT) AS high_risk
FROM stored GROUP BY processed_at"""
)

GLOBAL_COUNTERS_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """
SELECT CAST(count(*) AS BIGINT) AS total_transactions, CAST(count_if(prediction = 1.0) AS BIGINT) AS total_frauds,
       CASE WHEN count(*) > 0 AND count_if(prediction = 1.0) > 0 THEN count_if(prediction = 1.0) * 100.0 / count(*)
            ELSE 0.0 END AS fraud_rate
FROM stored"""
)


def customer_risk_ranking(stored: DataFrame, limit: int = 100) -> DataFrame:
    """Customers with the most flagged transactions, for account-level review.

    One partial/final aggregate per customer (a very busy customer costs one
    row per task before the shuffle), then the top ``limit`` by flagged count,
    flagged share and customer id. Rows without a customer id are left out.
    """
    flagged = is_flagged(F.col("prediction"))
    per_customer = (
        stored.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("transactions"),
            F.count_if(flagged).alias("flagged"),
            F.sum("amount_src").alias("total_amount"),
            F.max("fraud_probability").alias("max_probability"),
            F.max("inserted_at").alias("last_seen"),
        )
        .withColumn("flagged_share", F.col("flagged") * 100.0 / F.col("transactions"))
    )
    return per_customer.orderBy(F.col("flagged").desc(), F.col("flagged_share").desc(), F.col("customer_id")).limit(limit).select(
        "customer_id", "transactions", "flagged", "flagged_share", "total_amount", "max_probability", "last_seen"
    )


CUSTOMER_RISK_RANKING_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS transactions, CAST(count_if(prediction = 1.0) AS BIGINT) AS flagged,
       count_if(prediction = 1.0) * 100.0 / count(*) AS flagged_share, sum(amount_src) AS total_amount,
       max(fraud_probability) AS max_probability, max(inserted_at) AS last_seen
FROM stored WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY flagged DESC, flagged_share DESC, customer_id LIMIT 100"""
)


def fraud_by_hour(stored: DataFrame) -> DataFrame:
    """Stored rows and flagged rows per event hour and weekday, the model's two time inputs.

    Event time is read with the feature rules, so unreadable times fall in
    hour 0, weekday 0, as they do for the model.
    """
    ts = parse_event_time(F.col("timestamp"))
    agg = stored.groupBy(hour_of_day(ts).alias("hour_of_day"), day_of_week(ts).alias("day_of_week")).agg(
        F.count(F.lit(1)).alias("total"), F.count_if(is_flagged(F.col("prediction"))).alias("fraud_count")
    )
    return agg.select(
        "hour_of_day", "day_of_week", "total", "fraud_count", _rate(F.col("fraud_count"), F.col("total")).alias("fraud_rate")
    ).orderBy("day_of_week", "hour_of_day")


FRAUD_BY_HOUR_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + ","
    + event_time_parts_sql("stored")
    + """
SELECT CAST(coalesce(hour(_ts AT TIME ZONE 'UTC'), 0) AS INTEGER) AS hour_of_day, CAST(coalesce(dayofweek(_ts AT TIME ZONE 'UTC') + 1, 0) AS INTEGER) AS day_of_week,
       CAST(count(*) AS BIGINT) AS total, CAST(count_if(prediction = 1.0) AS BIGINT) AS fraud_count,
       count_if(prediction = 1.0) * 100.0 / count(*) AS fraud_rate
FROM parsed GROUP BY 1, 2 ORDER BY 2, 1"""
)


# 2000-01-03T00:00:00Z (a Monday) in microseconds: weekly bins start on Mondays.
MONDAY_ORIGIN_MICROS = 946_857_600_000_000


def weekly_score_drift(stored: DataFrame) -> DataFrame:
    """Per week of insert time (Monday to Sunday, UTC): rows, mean probability, flagged share, labelled fraud share.

    A model whose scores drift shows a moving mean probability or flagged
    share while the labelled fraud share stays put.
    """
    week = time_bin(F.col("inserted_at"), width_minutes=7 * 24 * 60, origin_micros=MONDAY_ORIGIN_MICROS)
    labelled = F.col("is_fraud").isin(1.0, 0.0)
    agg = stored.groupBy(week.alias("week_start")).agg(
        F.count(F.lit(1)).alias("total"),
        F.avg("fraud_probability").alias("mean_probability"),
        F.count_if(is_flagged(F.col("prediction"))).alias("_flagged"),
        F.count_if(labelled).alias("_labelled"),
        F.count_if(labelled & (F.col("is_fraud") == 1.0)).alias("_fraud"),
    )
    return agg.select(
        "week_start",
        "total",
        "mean_probability",
        _rate(F.col("_flagged"), F.col("total")).alias("flagged_share"),
        _rate(F.col("_fraud"), F.col("_labelled")).alias("labelled_fraud_share"),
    ).orderBy("week_start")


WEEKLY_SCORE_DRIFT_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """,
w AS (SELECT *, epoch_us(inserted_at) AS us FROM stored)
SELECT to_timestamp(0) + to_microseconds(us - (((us - 946857600000000) % 604800000000) + 604800000000) % 604800000000) AS week_start,
       CAST(count(*) AS BIGINT) AS total, avg(fraud_probability) AS mean_probability,
       count_if(prediction = 1.0) * 100.0 / count(*) AS flagged_share,
       CASE WHEN count_if(is_fraud IN (1.0, 0.0)) > 0
            THEN count_if(is_fraud = 1.0) * 100.0 / count_if(is_fraud IN (1.0, 0.0)) ELSE 0.0 END AS labelled_fraud_share
FROM w GROUP BY 1 ORDER BY 1"""
)
