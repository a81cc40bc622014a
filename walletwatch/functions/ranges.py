"""Cutting a column's values into ranges of about equal size."""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_quantile_range(df: DataFrame, column: str, ranges: int, name: str) -> DataFrame:
    """Add the number of the range that holds a double ``column``; only the range edges reach the driver.

    Without rows, or with one range, there are no quantiles to cut at, and 0 stands in for them.
    """
    shares = [i / ranges for i in range(1, ranges)] or [0.5]
    edges = df.filter(~F.isnan(column)).agg(F.percentile_approx(column, shares, 10_000)).first()[0] or [0.0]
    splits = [float("-inf"), *sorted(set(edges)), float("inf")]
    return Bucketizer(splits=splits, inputCol=column, outputCol=name, handleInvalid="keep").transform(df)
