"""The labelled transaction history, read with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 20 history columns in file order, with the types the features expect.
HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("channel", T.StringType()),
        T.StructField("amount_src", T.DoubleType()),
        T.StructField("device_id", T.StringType()),
        T.StructField("new_device", T.StringType()),
        T.StructField("ip_address", T.StringType()),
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


def conform(df: DataFrame, schema: T.StructType = HISTORY_SCHEMA) -> DataFrame:
    """Project a frame onto the declared schema: same names and order, declared types.

    Missing columns become NULL; unreadable values become NULL rather than
    failing the job (``try_cast``); NaN stays NaN.
    """
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            src = F.col(field.name)
            cols.append((src if df.schema[field.name].dataType == field.dataType else src.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def load_labelled_history(spark: SparkSession, path: str, fmt: str = "parquet", infer_schema: bool = False) -> DataFrame:
    """Read the history (Parquet or CSV with a header) into typed rows.

    CSV is read with the declared schema unless ``infer_schema`` asks for
    inference, and text is kept exactly: no trimming of padding.
    """
    if fmt == "csv":
        reader = spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        if infer_schema:
            raw = reader.option("inferSchema", True).csv(path)
        else:
            raw = reader.schema(HISTORY_SCHEMA).csv(path)
    else:
        raw = spark.read.parquet(path)
    return conform(raw)


# Reference SQL (DuckDB): the history in the declared column order and types.
LOAD_LABELLED_HISTORY_SQL = "SELECT " + ", ".join(
    f"CAST({f.name} AS DOUBLE) AS {f.name}" if isinstance(f.dataType, T.DoubleType) else f.name for f in HISTORY_SCHEMA.fields
) + " FROM txn_history"
