"""The fraud classifier: indexed categories, 16 standardized inputs, elastic-net logistic regression.

Training and scoring use the same MLlib ``Pipeline``; the fitted
``PipelineModel`` transforms batch and streaming frames alike. Features are
built by :mod:`walletwatch.functions.features` before the pipeline.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletwatch.functions.features import CATEGORICAL_FEATURES, FLAG_FEATURES, LABEL, NUMERIC_FEATURES, TIME_FEATURES

INDEX_COLUMNS = [f"{c}_index" for c in CATEGORICAL_FEATURES]
# The 16 model inputs in their fixed order.
MODEL_INPUTS = NUMERIC_FEATURES + FLAG_FEATURES + TIME_FEATURES + INDEX_COLUMNS

MAX_ITER = 100
REG_PARAM = 0.03
ELASTIC_NET = 0.5
THRESHOLD = 0.35
SPLIT_SEED = 42
TEST_PERCENT = 20


def labelled_rows(features: DataFrame) -> DataFrame:
    """Rows whose label is exactly 1 or 0; the rest take no part in fitting."""
    return features.filter(F.col(LABEL).isin(1.0, 0.0))


def class_distribution(features: DataFrame) -> DataFrame:
    """Fraud and legitimate counts with percentage shares (0.0 when there are none)."""
    agg = features.agg(
        F.count_if(F.col(LABEL) == 1.0).alias("fraud_count"), F.count_if(F.col(LABEL) == 0.0).alias("legit_count")
    )
    total = F.col("fraud_count") + F.col("legit_count")
    return agg.select(
        "fraud_count",
        "legit_count",
        total.alias("total_count"),
        F.coalesce(F.try_divide(F.col("fraud_count") * 100.0, total), F.lit(0.0)).alias("fraud_pct"),
        F.coalesce(F.try_divide(F.col("legit_count") * 100.0, total), F.lit(0.0)).alias("legit_pct"),
    )


def is_test_row(transaction_id: Column) -> Column:
    """Held-out fifth: a fixed 64-bit hash of the id (Spark's xxhash64, seed 42).

    The assignment depends on the id alone, never on partitioning or order,
    so training and evaluation agree and repeated lines fall on one side.
    """
    return F.coalesce(F.pmod(F.xxhash64(transaction_id), F.lit(100)) < TEST_PERCENT, F.lit(False))


def train_test_split(features: DataFrame) -> DataFrame:
    return labelled_rows(features).select("transaction_id", is_test_row(F.col("transaction_id")).alias("is_test"))


def category_indexer() -> StringIndexer:
    """Most frequent value first, ties alphabetical; NULL and unseen values map to n."""
    return StringIndexer(
        inputCols=CATEGORICAL_FEATURES, outputCols=INDEX_COLUMNS, handleInvalid="keep", stringOrderType="frequencyDesc"
    )


def assembler(more_inputs: Sequence[str] = ()) -> VectorAssembler:
    return VectorAssembler(inputCols=[*MODEL_INPUTS, *more_inputs], outputCol="raw_features", handleInvalid="skip")


def scaler() -> StandardScaler:
    return StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True)


def classifier() -> LogisticRegression:
    return LogisticRegression(
        featuresCol="features",
        labelCol=LABEL,
        maxIter=MAX_ITER,
        regParam=REG_PARAM,
        elasticNetParam=ELASTIC_NET,
        threshold=THRESHOLD,
    )


def preparation(more_inputs: Sequence[str] = ()) -> Pipeline:
    """The steps before the classifier: the 16 inputs, and any more, as one standardized vector."""
    return Pipeline(stages=[category_indexer(), assembler(more_inputs), scaler()])


def build_pipeline(more_inputs: Sequence[str] = ()) -> Pipeline:
    return Pipeline(stages=[*preparation(more_inputs).getStages(), classifier()])


def fit(features: DataFrame) -> PipelineModel:
    """Fit the pipeline on labelled feature rows."""
    return build_pipeline().fit(labelled_rows(features))


def fraud_probability(probability: Column) -> Column:
    """Element 1 of the probability vector; 0.0 when the vector is missing."""
    return F.coalesce(F.get(vector_to_array(probability), 1), F.lit(0.0))


def score(model: PipelineModel, features: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Model scores: ``fraud_probability`` and ``prediction`` (1.0 when above the threshold)."""
    scored = model.transform(features)
    p = fraud_probability(F.col("probability"))
    out = scored.withColumn("fraud_probability", p).withColumn(
        "prediction", F.when(F.col("fraud_probability") > F.lit(threshold), F.lit(1.0)).otherwise(F.lit(0.0))
    )
    return out.drop("raw_features", "features", "rawPrediction", "probability", *INDEX_COLUMNS)


def index_categories(features: DataFrame) -> DataFrame:
    """The category numbering the indexer learns, with each value's frequency.

    One row per (column, distinct value) plus one NULL row per column whose
    index is the number of distinct values. The ranking is a window over the
    aggregated distinct values only.
    """
    rows = labelled_rows(features)
    stacked = rows.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CATEGORICAL_FEATURES])
        )
    )
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("frequency"))
    seen = counts.filter(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.col("frequency").desc(), F.col("value").asc())
    ranked = seen.withColumn("index", (F.row_number().over(w) - 1).cast("double"))
    distinct = seen.groupBy("column_name").agg(F.count(F.lit(1)).cast("double").alias("n"))
    names = rows.sparkSession.range(1).select(F.explode(F.array(*[F.lit(c) for c in CATEGORICAL_FEATURES])).alias("column_name"))
    nulls = (
        names.join(counts.filter(F.col("value").isNull()), "column_name", "left")
        .join(distinct, "column_name", "left")
        .select(
            "column_name",
            F.lit(None).cast("string").alias("value"),
            F.coalesce(F.col("frequency"), F.lit(0)).cast("long").alias("frequency"),
            F.coalesce(F.col("n"), F.lit(0.0)).alias("index"),
        )
    )
    return ranked.select("column_name", "value", "frequency", "index").unionByName(nulls)


def assembled(features: DataFrame) -> tuple[DataFrame, PipelineModel]:
    """Labelled rows with their 16 inputs as one vector, and the fitted indexer stage."""
    rows = labelled_rows(features)
    prep = Pipeline(stages=[category_indexer(), assembler()]).fit(rows)
    return prep.transform(rows), prep


def assemble_features(features: DataFrame) -> DataFrame:
    vectors, _ = assembled(features)
    return vectors.select("transaction_id", vector_to_array("raw_features").alias("features"))


def standardize_features(features: DataFrame) -> DataFrame:
    vectors, _ = assembled(features)
    scaled = scaler().fit(vectors).transform(vectors)
    return scaled.select("transaction_id", vector_to_array("features").alias("scaled"))


def fit_coefficients(features: DataFrame) -> DataFrame:
    """Fit on every labelled row and report the 16 coefficients and the intercept."""
    rows = labelled_rows(features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = build_pipeline().fit(rows)
    finally:
        rows.unpersist()
    lr = model.stages[-1]
    coefs = lr.coefficients.toArray().tolist()
    data = [(name, i, float(coefs[i])) for i, name in enumerate(MODEL_INPUTS)]
    data.append(("intercept", len(MODEL_INPUTS), float(lr.intercept)))
    return rows.sparkSession.createDataFrame(data, "feature string, position int, coefficient double")


# Reference SQL (DuckDB) over the history table.
CLASS_DISTRIBUTION_SQL = """
WITH c AS (SELECT count_if(is_fraud = 1) AS f, count_if(is_fraud = 0) AS l FROM txn_history)
SELECT CAST(f AS BIGINT) AS fraud_count, CAST(l AS BIGINT) AS legit_count, CAST(f + l AS BIGINT) AS total_count,
       CASE WHEN f + l > 0 THEN f * 100.0 / (f + l) ELSE 0.0 END AS fraud_pct,
       CASE WHEN f + l > 0 THEN l * 100.0 / (f + l) ELSE 0.0 END AS legit_pct
FROM c"""

INDEX_CATEGORIES_SQL = """
WITH lab AS (SELECT channel, ip_country, kyc_tier FROM txn_history WHERE is_fraud IN (1, 0)),
stacked AS (
  SELECT 'channel' AS column_name, channel AS value FROM lab
  UNION ALL SELECT 'ip_country', ip_country FROM lab
  UNION ALL SELECT 'kyc_tier', kyc_tier FROM lab
),
counted AS (SELECT column_name, value, count(*) AS frequency FROM stacked GROUP BY ALL),
ranked AS (
  SELECT column_name, value, CAST(frequency AS BIGINT) AS frequency,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY frequency DESC, value) - 1 AS DOUBLE) AS index
  FROM counted WHERE value IS NOT NULL
),
names AS (SELECT * FROM (VALUES ('channel'), ('ip_country'), ('kyc_tier')) t(column_name))
SELECT * FROM ranked
UNION ALL
SELECT n.column_name, NULL,
       CAST(coalesce((SELECT frequency FROM counted c WHERE c.column_name = n.column_name AND c.value IS NULL), 0) AS BIGINT),
       CAST((SELECT count(*) FROM ranked r WHERE r.column_name = n.column_name) AS DOUBLE)
FROM names n"""
