"""CSV exports of case rows and notices.

An export is bounded (10,000 rows by default), so the ordered top rows are
written as one file with a header. Text is quoted and escaped so commas,
quotes, newlines, padding and non-ASCII text survive a round trip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletwatch.operators.cases import top_rows

EXPORT_LIMIT = 10_000
EXPORT_TYPES = ("all", "fraud", "blocked", "notifications")
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "multiLine": "true",
    # NULL is written as \N so that an empty string stays an empty string.
    "nullValue": "\\N",
}


def export_rows(cases: DataFrame, notices: DataFrame, export_type: str = "all", limit: int = EXPORT_LIMIT) -> DataFrame:
    """The rows of one export type; an unknown type means 'all'.

    'all' and 'fraud' are the newest case rows (all, or flagged only),
    'blocked' the blocked cases in id order, 'notifications' the newest
    notices.
    """
    if export_type == "notifications":
        return notices.orderBy(F.col("created_at").desc_nulls_last(), F.col("review_id").desc()).limit(limit)
    if export_type == "blocked":
        return cases.filter(F.col("action") == "blocked").orderBy("transaction_id").limit(limit)
    if export_type == "fraud":
        return top_rows(cases.filter(F.col("prediction") == 1.0), "inserted_at", limit)
    return top_rows(cases, "inserted_at", limit)


def write_csv(rows: DataFrame, path: str) -> None:
    """Write the rows as a single CSV file with a header (the rows are already bounded)."""
    rows.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.options(**CSV_OPTIONS).schema(schema).csv(path)


def export_csv(cases: DataFrame, notices: DataFrame, path: str, export_type: str = "all", limit: int = EXPORT_LIMIT) -> DataFrame:
    """Write one export and return the rows as read back from the file."""
    rows = export_rows(cases, notices, export_type, limit)
    write_csv(rows, path)
    return read_csv(rows.sparkSession, path, rows.schema)
