"""Classifier metrics as DataFrame aggregates.

The confusion matrix is one aggregate of four conditional counts; every
ratio derived from it is a projection. The exact ROC and PR areas group the
rows by distinct score (a partial/final hash aggregate), then need running
totals over the scores in order. Running totals are computed in two levels
so no task holds every score: scores are split into range buckets, bucket
totals get a prefix sum (one row per bucket), and each bucket's own rows
get a window partitioned by bucket, offset by the totals of the buckets
before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletwatch.functions.features import week_start
from walletwatch.functions.ranges import with_quantile_range
from walletwatch.session import fresh_folder
from walletwatch.sources.store import STORED_ROWS_SQL

SCORE_BUCKETS = 1024


def labelled(df: DataFrame, label: str = "is_fraud", score: str | None = "fraud_probability") -> DataFrame:
    """Rows whose label is 1.0 or 0.0 (and, when given, whose score is not NULL)."""
    out = df.filter(F.col(label).isin(1.0, 0.0))
    if score is not None:
        out = out.filter(F.col(score).isNotNull())
    return out


def confusion_matrix(df: DataFrame, label: str = "is_fraud", prediction: str = "prediction") -> DataFrame:
    """TP, FP, TN and FN, fraud (1.0) being positive."""
    y = F.col(label)
    p = F.col(prediction) == 1.0
    return df.filter(y.isin(1.0, 0.0)).agg(
        F.count_if(p & (y == 1.0)).alias("true_positives"),
        F.count_if(p & (y == 0.0)).alias("false_positives"),
        F.count_if(~p & (y == 0.0)).alias("true_negatives"),
        F.count_if(~p & (y == 1.0)).alias("false_negatives"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return F.coalesce(F.try_divide(2.0 * p * r, p + r), F.lit(0.0))


def metric_columns(tp: Column, fp: Column, tn: Column, fn: Column) -> dict[str, Column]:
    """Accuracy, class-weighted and fraud-class metrics from the four counts."""
    n = tp + fp + tn + fn
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    w1, w0 = _ratio(tp + fn, n), _ratio(tn + fp, n)
    return {
        "accuracy": _ratio(tp + tn, n),
        "precision": w1 * p1 + w0 * p0,
        "recall": w1 * r1 + w0 * r0,
        "f1_score": w1 * f1_1 + w0 * f1_0,
        "fraud_precision": p1,
        "fraud_recall": r1,
        "fraud_f1": f1_1,
    }


def _from_matrix(matrix: DataFrame, names: list[str]) -> DataFrame:
    cols = metric_columns(
        F.col("true_positives"), F.col("false_positives"), F.col("true_negatives"), F.col("false_negatives")
    )
    return matrix.select(*[cols[n].alias(n) for n in names])


def weighted_metrics(matrix: DataFrame) -> DataFrame:
    return _from_matrix(matrix, ["accuracy", "precision", "recall", "f1_score"])


def fraud_metrics(matrix: DataFrame) -> DataFrame:
    return _from_matrix(matrix, ["fraud_precision", "fraud_recall", "fraud_f1"])


def score_counts(df: DataFrame, label: str = "is_fraud", score: str = "fraud_probability") -> DataFrame:
    """Positives and negatives per distinct score, with a range bucket for prefix sums.

    Bucket edges are approximate quantiles of the distinct scores, so each
    bucket holds about the same number of distinct scores however the
    scores cluster; only the edges (at most ``SCORE_BUCKETS``) reach the driver.
    """
    s = F.col(score).cast("double")
    grouped = labelled(df, label, score).groupBy(s.alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    )
    # Written once: the edges, the totals and the areas all read the counts, not the rows behind them.
    path = fresh_folder(df.sparkSession, "score-counts")
    grouped.write.parquet(path)
    counts = df.sparkSession.read.schema(grouped.schema).parquet(path)
    return with_quantile_range(counts, "score", SCORE_BUCKETS, "_bucket").withColumn("bucket", F.col("_bucket").cast("int")).drop("_bucket")


def with_running_totals(counts: DataFrame, descending: bool) -> DataFrame:
    """Add cumulative ``cum_pos``/``cum_neg`` (including the row) in score order.

    Also adds ``prev_pos``/``prev_neg``, the totals before the row.
    """
    bucket_order = F.col("bucket").desc() if descending else F.col("bucket").asc()
    score_order = F.col("score").desc() if descending else F.col("score").asc()
    per_bucket = counts.groupBy("bucket").agg(F.sum("pos").alias("b_pos"), F.sum("neg").alias("b_neg"))
    # One row per bucket: a single small window computes the offsets.
    offsets = per_bucket.select(
        "bucket",
        (F.sum("b_pos").over(Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("b_pos")).alias(
            "off_pos"
        ),
        (F.sum("b_neg").over(Window.orderBy(bucket_order).rowsBetween(Window.unboundedPreceding, 0)) - F.col("b_neg")).alias(
            "off_neg"
        ),
    )
    w = Window.partitionBy("bucket").orderBy(score_order).rowsBetween(Window.unboundedPreceding, 0)
    local = counts.withColumns({"l_pos": F.sum("pos").over(w), "l_neg": F.sum("neg").over(w)})
    # At most SCORE_BUCKETS + 2 offset rows (the quantile buckets, below-range and NaN).
    out = local.join(F.broadcast(offsets), "bucket")
    return out.withColumns(
        {
            "cum_pos": F.col("l_pos") + F.col("off_pos"),
            "cum_neg": F.col("l_neg") + F.col("off_neg"),
        }
    ).withColumns({"prev_pos": F.col("cum_pos") - F.col("pos"), "prev_neg": F.col("cum_neg") - F.col("neg")})


def ranking_metrics(df: DataFrame, label: str = "is_fraud", score: str = "fraud_probability") -> DataFrame:
    """Exact ROC and PR areas in one row, from one pass of running totals.

    ROC: the share of (fraud, legit) pairs ordered correctly, ties counting
    half. PR: trapezoids over distinct scores from the highest down, the
    curve starting at recall 0 with the precision of the highest score.
    Running totals are kept in ascending order; the descending totals the PR
    curve needs are the class totals minus the ascending ones.
    """
    return ranking_areas(score_counts(df, label, score))


def ranking_areas(counts: DataFrame) -> DataFrame:
    """The areas of :func:`ranking_metrics` from its per-score counts; products of counts are doubles, so they cannot overflow."""
    totals = with_running_totals(counts, descending=False)
    classes = counts.agg(F.struct(F.sum("pos").alias("p"), F.sum("neg").alias("n"))).scalar()
    t = totals.withColumns({"_p": classes["p"], "_n": classes["n"]})
    # Descending order: rows with a score >= this one, and those strictly above it.
    cum_pos = F.col("_p") - F.col("prev_pos")
    cum_neg = F.col("_n") - F.col("prev_neg")
    above_pos = F.col("_p") - F.col("cum_pos")
    above_neg = F.col("_n") - F.col("cum_neg")
    prec = cum_pos / (cum_pos + cum_neg)
    prev_prec = F.when(above_pos + above_neg > 0, above_pos / (above_pos + above_neg)).otherwise(prec)
    agg = t.agg(
        F.sum(F.col("pos").cast("double") * (F.col("prev_neg") + 0.5 * F.col("neg"))).alias("_wins"),
        F.sum((F.col("pos") / F.col("_p")) * (prec + prev_prec) / 2.0).alias("_area"),
        F.first("_p").alias("_p"),
        F.first("_n").alias("_n"),
    )
    return agg.select(
        F.when((F.col("_p") > 0) & (F.col("_n") > 0), F.col("_wins") / (F.col("_p").cast("double") * F.col("_n"))).alias("auc_roc"),
        F.when(F.col("_p") > 0, F.col("_area")).alias("auc_pr"),
    )


def auc_roc(df: DataFrame, label: str = "is_fraud", score: str = "fraud_probability") -> DataFrame:
    """Exact ROC area; NULL when either class is absent."""
    return ranking_metrics(df, label, score).select("auc_roc")


def auc_pr(df: DataFrame, label: str = "is_fraud", score: str = "fraud_probability") -> DataFrame:
    """Exact area under the precision-recall curve; NULL when there is no positive row."""
    return ranking_metrics(df, label, score).select("auc_pr")


def auc_roc_by(df: DataFrame, group: str, label: str = "is_fraud", score: str = "fraud_probability") -> DataFrame:
    """:func:`auc_roc` of every group in one pass: ``group`` and ``auc_roc``.

    Rows are counted per group and distinct score. Running totals are taken within ranges of
    scores and then over the ranges, so a large group is spread over many tasks.
    """
    value = F.col(score).cast("double")
    counts = labelled(df, label, score).groupBy(group, value.alias("score")).agg(
        F.count_if(F.col(label) == 1.0).alias("pos"), F.count_if(F.col(label) == 0.0).alias("neg")
    )
    # Wider or narrower, ranges are right as long as they follow the order of the scores; NaN is the highest.
    place = F.floor(F.least(F.greatest(F.col("score"), F.lit(0.0)), F.lit(1.0)) * SCORE_BUCKETS)
    ranged = counts.withColumn("range", F.when(F.isnan("score"), SCORE_BUCKETS + 1).otherwise(place))
    lower = Window.partitionBy(group, "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    negatives_below = F.coalesce(F.sum("neg").over(lower), F.lit(0))
    within = ranged.withColumn("below", negatives_below).groupBy(group, "range").agg(
        F.sum("pos").alias("pos"),
        F.sum("neg").alias("neg"),
        F.sum(F.col("pos").cast("double") * (F.col("below") + 0.5 * F.col("neg"))).alias("wins"),
    )
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("neg").over(earlier), F.lit(0))
    totals = within.withColumn("wins", F.col("wins") + F.col("pos").cast("double") * before).groupBy(group).agg(
        F.sum("wins").alias("wins"), F.sum("pos").cast("double").alias("pos"), F.sum("neg").alias("neg")
    )
    return totals.select(group, F.when((F.col("pos") > 0) & (F.col("neg") > 0), F.col("wins") / (F.col("pos") * F.col("neg"))).alias("auc_roc"))


def weekly_metrics(stored: DataFrame) -> DataFrame:
    """ROC area, weighted and fraud-class metrics of each week of insert time that has stored rows."""
    rows = stored.withColumn("week_start", week_start(F.col("inserted_at")))
    y, flagged = F.col("is_fraud"), F.col("prediction") == 1.0
    counts = rows.groupBy("week_start").agg(
        F.count_if(flagged & (y == 1.0)).alias("tp"),
        F.count_if(flagged & (y == 0.0)).alias("fp"),
        F.count_if(~flagged & (y == 0.0)).alias("tn"),
        F.count_if(~flagged & (y == 1.0)).alias("fn"),
    )
    rates = metric_columns(*(F.col(name) for name in ("tp", "fp", "tn", "fn")))
    return counts.join(auc_roc_by(rows, "week_start"), "week_start", "left").select(
        "week_start", "auc_roc", *(rate.alias(name) for name, rate in rates.items())
    )


def auc_roc_binned(df: DataFrame, label: str = "is_fraud", score: str = "fraud_probability", num_bins: int = 1000) -> DataFrame:
    """ROC area with scores down-sampled to at most ``num_bins`` thresholds.

    Uses Spark's own evaluator with the same binning; the single number it
    returns is put back into a one-row frame. NULL when either class is absent.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = labelled(df, label, score).select(
        F.col(score).cast("double").alias("rawPrediction"), F.col(label).cast("double").alias("label")
    )
    classes = rows.agg(F.count_if(F.col("label") == 1.0).alias("p"), F.count_if(F.col("label") == 0.0).alias("n")).first()
    spark = df.sparkSession
    value = None
    if classes["p"] and classes["n"]:
        value = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=num_bins).evaluate(rows)
    return spark.createDataFrame([(value,)], "auc_roc double")


# Reference SQL (DuckDB) over the stored rows.
_STORED_LABELLED = STORED_ROWS_SQL + """,
lab AS (SELECT * FROM stored WHERE is_fraud IN (1.0, 0.0))"""

CONFUSION_MATRIX_SQL = (
    "WITH"
    + _STORED_LABELLED
    + """
SELECT CAST(count_if(prediction = 1.0 AND is_fraud = 1.0) AS BIGINT) AS true_positives,
       CAST(count_if(prediction = 1.0 AND is_fraud = 0.0) AS BIGINT) AS false_positives,
       CAST(count_if(prediction <> 1.0 AND is_fraud = 0.0) AS BIGINT) AS true_negatives,
       CAST(count_if(prediction <> 1.0 AND is_fraud = 1.0) AS BIGINT) AS false_negatives
FROM lab"""
)

_MATRIX_CTE = (
    _STORED_LABELLED
    + """,
m AS (
  SELECT count_if(prediction = 1.0 AND is_fraud = 1.0)::DOUBLE AS tp, count_if(prediction = 1.0 AND is_fraud = 0.0)::DOUBLE AS fp,
         count_if(prediction <> 1.0 AND is_fraud = 0.0)::DOUBLE AS tn, count_if(prediction <> 1.0 AND is_fraud = 1.0)::DOUBLE AS fn
  FROM lab
),
r AS (
  SELECT *, tp + fp + tn + fn AS n,
         CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0
  FROM m
),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0,
            CASE WHEN n > 0 THEN (tp + fn) / n ELSE 0 END AS w1, CASE WHEN n > 0 THEN (tn + fp) / n ELSE 0 END AS w0
  FROM r
)"""
)

WEIGHTED_METRICS_SQL = (
    "WITH"
    + _MATRIX_CTE
    + """
SELECT CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS accuracy, w1 * p1 + w0 * p0 AS precision,
       w1 * r1 + w0 * r0 AS recall, w1 * f1_1 + w0 * f1_0 AS f1_score FROM f"""
)

FRAUD_METRICS_SQL = "WITH" + _MATRIX_CTE + "\nSELECT p1 AS fraud_precision, r1 AS fraud_recall, f1_1 AS fraud_f1 FROM f"

AUC_ROC_SQL = (
    "WITH"
    + _STORED_LABELLED
    + """,
s AS (SELECT * FROM lab WHERE fraud_probability IS NOT NULL),
pairs AS (
  SELECT sum(CASE WHEN p.fraud_probability > n.fraud_probability THEN 1.0
                  WHEN p.fraud_probability = n.fraud_probability THEN 0.5 ELSE 0.0 END) AS wins
  FROM s p JOIN s n ON p.is_fraud = 1.0 AND n.is_fraud = 0.0
)
SELECT CASE WHEN (SELECT count_if(is_fraud = 1.0) FROM s) > 0 AND (SELECT count_if(is_fraud = 0.0) FROM s) > 0
            THEN wins / ((SELECT count_if(is_fraud = 1.0) FROM s) * (SELECT count_if(is_fraud = 0.0) FROM s)) END AS auc_roc
FROM pairs"""
)

AUC_PR_SQL = (
    "WITH"
    + _STORED_LABELLED
    + """,
s AS (SELECT * FROM lab WHERE fraud_probability IS NOT NULL),
g AS (SELECT fraud_probability AS t, count_if(is_fraud = 1.0) AS pos, count_if(is_fraud = 0.0) AS neg FROM s GROUP BY 1),
c AS (
  SELECT t, pos, sum(pos) OVER (ORDER BY t DESC) AS cp, sum(neg) OVER (ORDER BY t DESC) AS cn FROM g
),
pts AS (
  SELECT t, cp / (SELECT sum(pos) FROM g) AS rec, cp / (cp + cn) AS prec FROM c
),
seg AS (
  SELECT rec - coalesce(lag(rec) OVER (ORDER BY t DESC), 0.0) AS dr,
         (prec + coalesce(lag(prec) OVER (ORDER BY t DESC), prec)) / 2 AS hp
  FROM pts
)
SELECT CASE WHEN (SELECT sum(pos) FROM g) > 0 THEN sum(dr * hp) END AS auc_pr FROM seg"""
)


# Thresholds of the sweep, as decimal literals: 0.05 to 0.95 in steps of 0.05.
SWEEP_THRESHOLDS = ["0.05", "0.10", "0.15", "0.20", "0.25", "0.30", "0.35", "0.40", "0.45", "0.50",
                    "0.55", "0.60", "0.65", "0.70", "0.75", "0.80", "0.85", "0.90", "0.95"]


def threshold_sweep(df: DataFrame, label: str = "is_fraud", score: str = "fraud_probability") -> DataFrame:
    """Precision, recall and flagged share if rows above each threshold were flagged.

    One pass: two conditional counts per threshold in a single aggregate, then
    one output row per threshold. A probability equal to a threshold is not
    flagged, as with the model's own rule.
    """
    rows = labelled(df, label, score)
    p = F.col(score).cast("double")
    y = F.col(label) == 1.0
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(y).alias("pos")]
    for i, t in enumerate(SWEEP_THRESHOLDS):
        above = (p > F.lit(float(t))) & ~F.isnan(p)
        aggs += [F.count_if(above).alias(f"f{i}"), F.count_if(above & y).alias(f"tp{i}")]
    wide = rows.agg(*aggs)
    per = F.array(
        *[
            F.struct(
                F.lit(float(t)).alias("threshold"),
                F.col(f"f{i}").alias("flagged"),
                F.col(f"tp{i}").alias("true_positives"),
            )
            for i, t in enumerate(SWEEP_THRESHOLDS)
        ]
    )
    long = wide.select("n", "pos", F.inline(per))
    return long.select(
        "threshold",
        "flagged",
        "true_positives",
        (F.col("flagged") - F.col("true_positives")).alias("false_positives"),
        _ratio(F.col("true_positives"), F.col("flagged")).alias("precision"),
        _ratio(F.col("true_positives"), F.col("pos")).alias("recall"),
        (_ratio(F.col("flagged"), F.col("n")) * 100.0).alias("flagged_share"),
    )


THRESHOLD_SWEEP_SQL = (
    "WITH"
    + _STORED_LABELLED
    + """,
s AS (SELECT * FROM lab WHERE fraud_probability IS NOT NULL),
t AS (SELECT CAST(x AS DOUBLE) AS threshold FROM (VALUES """
    + ", ".join(f"({t})" for t in SWEEP_THRESHOLDS)
    + """) v(x)),
c AS (
  SELECT t.threshold,
         CAST(count_if(s.fraud_probability > t.threshold AND NOT isnan(s.fraud_probability)) AS BIGINT) AS flagged,
         CAST(count_if(s.fraud_probability > t.threshold AND NOT isnan(s.fraud_probability) AND s.is_fraud = 1.0) AS BIGINT) AS true_positives,
         count(s.is_fraud) AS n, count_if(s.is_fraud = 1.0) AS pos
  FROM t LEFT JOIN s ON TRUE GROUP BY t.threshold
)
SELECT threshold, flagged, true_positives, flagged - true_positives AS false_positives,
       CASE WHEN flagged > 0 THEN true_positives / flagged ELSE 0.0 END AS precision,
       CASE WHEN pos > 0 THEN true_positives / pos ELSE 0.0 END AS recall,
       CASE WHEN n > 0 THEN flagged * 100.0 / n ELSE 0.0 END AS flagged_share
FROM c"""
)
