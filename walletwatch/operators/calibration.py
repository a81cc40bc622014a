"""Whether fraud probabilities mean what they say: the rising curve that fits the known labels best.

Neighbouring probabilities are pooled for as long as their shares of fraud do not rise. Pooling
gives the same steps in whatever order neighbours meet, so ranges of probabilities are pooled by
separate tasks first, and then fewer and wider ranges of the steps that are left. Steps have
different fractions of whole rows as their shares, so n rows make fewer than about n^(2/3).
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletwatch.operators.evaluation import labelled
from walletwatch.session import fresh_folder
from walletwatch.sources.store import STORED_ROWS_SQL

STEP_SCHEMA = "low double, high double, n long, frauds long, total double"

#: How many ranges are joined into one from pass to pass.
RANGES_JOINED = 32

STEPS_PER_BATCH = 100_000


def pool_steps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Steps in rising order of probability, pooled until their shares of fraud rise.

    Shares are compared as whole numbers, so equal ones always meet.
    """
    steps: list[tuple] = []
    for batch in batches:
        for low, high, n, frauds, total in batch.itertuples(index=False, name=None):
            while steps and steps[-1][3] * n >= frauds * steps[-1][2]:
                low, _, before, frauds_before, total_before = steps.pop()
                n, frauds, total = n + before, frauds + frauds_before, total + total_before
            steps.append((low, high, n, frauds, total))
    for at in range(0, len(steps), STEPS_PER_BATCH):
        yield pd.DataFrame(steps[at : at + STEPS_PER_BATCH], columns=["low", "high", "n", "frauds", "total"])


def calibrate_probabilities(df: DataFrame, label: str = "is_fraud", score: str = "fraud_probability") -> DataFrame:
    """One row per step of the best-fitting rising curve, over the rows with a label and a probability."""
    spark = df.sparkSession
    value = F.col(score).cast("double")
    steps = labelled(df, label, score).where(~F.isnan(value)).groupBy(value.alias("low")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col(label) == 1.0).alias("frauds")
    )
    steps = steps.select("low", F.col("low").alias("high"), "n", "frauds", (F.col("low") * F.col("n")).alias("total"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions")) * RANGES_JOINED
    while ranges > 1:
        path = fresh_folder(spark, "calibration-steps")
        steps.write.parquet(path)
        ranges = max(1, ranges // RANGES_JOINED)
        steps = spark.read.schema(STEP_SCHEMA).parquet(path).repartitionByRange(ranges, "low").sortWithinPartitions("low")
        steps = steps.mapInPandas(pool_steps, STEP_SCHEMA)
    return steps.select(
        F.col("low").alias("min_probability"),
        F.col("high").alias("max_probability"),
        F.col("n").alias("row_count"),
        F.col("frauds").alias("fraud_count"),
        (F.col("frauds") / F.col("n")).alias("fraud_share"),
        (F.col("total") / F.col("n")).alias("mean_probability"),
    )


# Reference SQL (DuckDB): over all runs of neighbouring probabilities, the curve at p is the greatest, over the starts up to
# p, of the least share among the runs from that start that reach p.
CALIBRATE_PROBABILITIES_SQL = (
    "WITH"
    + STORED_ROWS_SQL
    + """,
g AS (
  SELECT fraud_probability AS p, count(*) AS n, count_if(is_fraud = 1.0) AS k FROM stored
  WHERE is_fraud IN (1.0, 0.0) AND NOT isnan(fraud_probability) GROUP BY 1
),
c AS (SELECT *, sum(n) OVER (ORDER BY p) AS cn, sum(k) OVER (ORDER BY p) AS ck FROM g),
runs AS (
  SELECT a.p AS start_p, b.p AS end_p, (b.ck - a.ck + a.k) / (b.cn - a.cn + a.n) AS share FROM c a JOIN c b ON a.p <= b.p
),
from_start AS (
  SELECT start_p, end_p, min(share) OVER (PARTITION BY start_p ORDER BY end_p DESC) AS lowest FROM runs
),
curve AS (SELECT end_p AS p, max(lowest) AS value FROM from_start GROUP BY 1)
SELECT min(p) AS min_probability, max(p) AS max_probability, CAST(sum(n) AS BIGINT) AS row_count,
       CAST(sum(k) AS BIGINT) AS fraud_count, sum(k) / sum(n) AS fraud_share, sum(p * n) / sum(n) AS mean_probability
FROM curve JOIN g USING (p) GROUP BY round(value, 12)"""
)
