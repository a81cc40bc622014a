"""Drift of the model's inputs between the training history and live traffic.

Both sides are first counted per input and distinct value, in one pass each; everything after
works on those counts. A number is cut at the exact deciles of the history, which take a
running count over its values: within ranges of values first and then over the ranges, so no
task holds all values of an input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletwatch.functions.features import CATEGORICAL_FEATURES, FLAG_FEATURES, NUMERIC_FEATURES, TIME_FEATURES

NUMBERS = NUMERIC_FEATURES + FLAG_FEATURES + TIME_FEATURES

#: Smaller shares of rows count as this one, so that an empty bin has a finite index.
LEAST_SHARE = 0.0001

#: Ranges of values per input, at approximate quantiles of the history.
RANGES = 64


def value_counts(features: DataFrame) -> DataFrame:
    """Rows per input and distinct value: ``feature``, ``number`` or ``text``, and ``n``."""

    def entry(name: str, number: Column, text: Column) -> Column:
        return F.struct(F.lit(name).alias("feature"), number.cast("double").alias("number"), text.cast("string").alias("text"))

    none = F.lit(None)
    entries = [entry(c, F.col(c), none) for c in NUMBERS] + [entry(c, none, F.col(c)) for c in CATEGORICAL_FEATURES]
    return features.select(F.inline(F.array(*entries))).groupBy("feature", "number", "text").agg(F.count(F.lit(1)).alias("n"))


def deciles(counts: DataFrame) -> DataFrame:
    """The distinct deciles of each number, as ``feature`` and ``cuts``: the least values that k tenths of rows do not exceed."""
    numbers = counts.where("number is not null")
    edges = numbers.groupBy("feature").agg(F.percentile_approx("number", [i / RANGES for i in range(1, RANGES)], 10_000).alias("edges"))
    # One row per input, so the join is with a table of thirteen rows.
    ranged = numbers.join(F.broadcast(edges), "feature").withColumn("range", F.size(F.filter("edges", lambda edge: edge < F.col("number"))))
    within = Window.partitionBy("feature", "range").orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("feature").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("feature")
    sizes = ranged.groupBy("feature", "range").agg(F.sum("n").alias("size"))
    sizes = sizes.select("feature", "range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"), F.sum("size").over(whole).alias("total"))
    running = ranged.withColumn("within", F.sum("n").over(within)).join(sizes, ["feature", "range"])
    reached = (F.col("before") + F.col("within")) * 10
    cuts = [F.min(F.when(reached >= F.col("total") * k, F.col("number"))) for k in range(1, 10)]
    return running.groupBy("feature").agg(F.array_distinct(F.array(*cuts)).alias("cuts"))


def feature_drift(history: DataFrame, live: DataFrame) -> DataFrame:
    """The population stability index of each of the sixteen inputs: ``feature`` and ``psi``.

    Both frames hold model inputs. Texts have a bin per exact value, NULL included; numbers have
    the bins between the history's deciles, a value equal to a cut lying below it. Without rows
    on either side there is no index.
    """
    counts = value_counts(history).withColumn("live", F.lit(0)).unionByName(value_counts(live).withColumn("live", F.lit(1)))
    # At most nine cuts for each of thirteen inputs.
    binned = counts.join(F.broadcast(deciles(value_counts(history))), "feature", "left").withColumn(
        "bin", F.when(F.col("number").isNull(), F.col("text")).otherwise(F.size(F.filter("cuts", lambda cut: cut < F.col("number"))).cast("string"))
    )
    bins = binned.groupBy("feature", "bin").agg(
        F.sum(F.when(F.col("live") == 0, F.col("n")).otherwise(0)).alias("h"), F.sum(F.when(F.col("live") == 1, F.col("n")).otherwise(0)).alias("s")
    )
    whole = Window.partitionBy("feature")
    h, s = (F.greatest(F.try_divide(F.col(side), F.sum(side).over(whole)), F.lit(LEAST_SHARE)) for side in ("h", "s"))
    present = (F.sum("h").over(whole) > 0) & (F.sum("s").over(whole) > 0)
    terms = bins.select("feature", F.when(present, (s - h) * F.ln(s / h)).alias("term"))
    names = history.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, NUMBERS + CATEGORICAL_FEATURES))).alias("feature"))
    return names.join(terms.groupBy("feature").agg(F.sum("term").alias("psi")), "feature", "left")
