"""Intermediate tables in the shared workspace, so that a lost executor costs only its own tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame

from walletwatch.session import fresh_folder


def stored(df: DataFrame, kind: str) -> DataFrame:
    """Write ``df`` to a new folder of the workspace and read it back."""
    path = fresh_folder(df.sparkSession, kind)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
