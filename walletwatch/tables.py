"""Reading the stored tables of a data folder.

A data folder holds one Parquet table per name: ``txn_history``,
``txn_messages``, ``scored_txns``, ``case_reviews`` and ``model_runs``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("txn_history", "txn_messages", "scored_txns", "case_reviews", "model_runs")


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def table_state(spark: SparkSession, data_dir: str, name: str) -> str:
    """A short name for a table's present content: another one once any of its files has changed."""
    path = spark._jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
    files = path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(path)
    states = sorted(f"{file.getPath().getName()} {file.getLen()} {file.getModificationTime()}" for file in files)
    return hashlib.sha1("\n".join(states).encode()).hexdigest()[:10]
