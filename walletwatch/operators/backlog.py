"""How the review queue grew, day by day.

A case's status at the end of a day is that of its last review so far. So each case is a few
spans of days on which it was pending, one at most for each day with reviews. Spans with the
same first and last day are added up before they are spread over their days: what grows with
the table is only the first step, and the rest depends on the number of days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletwatch.functions.rules import button_status
from walletwatch.operators.cases import CASE_VIEW_SQL, review_order


def day_number(ts: Column) -> Column:
    """Days from 1970-01-01 to a timestamp's UTC day."""
    return F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")


def pending_spans(flagged: DataFrame, reviews: DataFrame, until: Column) -> DataFrame:
    """For each case the days at whose end it is pending: ``first`` to ``last``, with its ``inserted_at``."""
    pending = F.max_by(button_status(F.col("decision")) == "pending", review_order())
    reviewed = reviews.where("decision is not null").groupBy("transaction_id", day_number(F.col("reviewed_at")).alias("day")).agg(pending.alias("pending"))
    cases = flagged.select("transaction_id", "inserted_at")
    # A case is pending from the start, whenever its first review came.
    opened = cases.select("transaction_id", "inserted_at", F.lit(None).cast("int").alias("day"), F.lit(True).alias("pending"))
    states = opened.unionByName(reviewed.join(cases, "transaction_id"))
    following = F.lead("day").over(Window.partitionBy("transaction_id").orderBy(F.col("day").asc_nulls_first()))
    spans = states.withColumns(
        {"first": F.greatest("day", day_number(F.col("inserted_at"))), "last": F.coalesce(following - 1, until)}
    )
    return spans.where("pending and first <= last").select("first", "last", "inserted_at")


def case_backlog(stored: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per UTC day: cases ``opened``, cases ``pending`` at its end, and ``oldest_pending``, the insert time of the oldest of these.

    Days run without gaps from the first to the last insert or review. Later reviews never
    change earlier days.
    """
    times = stored.select(F.col("inserted_at").alias("t")).unionByName(reviews.select(F.col("reviewed_at").alias("t")))
    range_ = times.agg(F.min("t").alias("low"), F.max("t").alias("high")).select(day_number(F.col("low")).alias("low"), day_number(F.col("high")).alias("high"))
    days = range_.where("low is not null").select(F.explode(F.sequence("low", "high")).alias("day"))
    flagged = stored.where("prediction = 1.0")
    opened = flagged.groupBy(day_number(F.col("inserted_at")).alias("day")).agg(F.count(F.lit(1)).alias("opened"))
    spans = pending_spans(flagged, reviews, range_.select("high").scalar())
    alike = spans.groupBy("first", "last").agg(F.count(F.lit(1)).alias("n"), F.min("inserted_at").alias("oldest"))
    waiting = alike.select(F.explode(F.sequence("first", "last")).alias("day"), "n", "oldest")
    waiting = waiting.groupBy("day").agg(F.sum("n").alias("pending"), F.min("oldest").alias("oldest_pending"))
    return days.join(opened, "day", "left").join(waiting, "day", "left").select(
        F.date_from_unix_date("day").alias("day"),
        F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
        F.coalesce("pending", F.lit(0)).cast("long").alias("pending"),
        "oldest_pending",
    )


# Reference SQL (DuckDB): the status of every case at every midnight.
CASE_BACKLOG_SQL = (
    "WITH"
    + CASE_VIEW_SQL
    + """,
times AS (SELECT inserted_at AS t FROM stored UNION ALL SELECT reviewed_at FROM case_reviews),
days AS (
  SELECT CAST(unnest(generate_series(CAST(min(t) AS DATE), CAST(max(t) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day FROM times
),
at_midnight AS (
  SELECT d.day, s.transaction_id, s.inserted_at, arg_max(a.decision, (a.reviewed_at, a.review_id)) AS decision
  FROM days d JOIN stored s ON s.prediction = 1.0 AND CAST(s.inserted_at AS DATE) <= d.day
  LEFT JOIN applied a ON a.transaction_id = s.transaction_id AND CAST(a.reviewed_at AS DATE) <= d.day
  GROUP BY ALL
),
waiting AS (
  SELECT day, count(*) AS pending, min(inserted_at) AS oldest_pending FROM at_midnight
  WHERE coalesce(decision, 'pending') = 'pending' GROUP BY day
),
opened AS (SELECT CAST(inserted_at AS DATE) AS day, count(*) AS opened FROM stored WHERE prediction = 1.0 GROUP BY 1)
SELECT day, CAST(coalesce(opened, 0) AS BIGINT) AS opened, CAST(coalesce(pending, 0) AS BIGINT) AS pending, oldest_pending
FROM days LEFT JOIN opened USING (day) LEFT JOIN waiting USING (day)"""
)
