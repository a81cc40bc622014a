"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletwatch.llm.stored import stored


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Each linked node and the smallest node of its component: columns ``node`` and ``root``.

    Alternates two steps until nothing changes: every node points its larger
    neighbours at its smallest neighbour, then its smaller ones. Each step is an
    aggregate and a join; the number of rounds grows with the logarithm of the
    longest chain. Nodes without a link to another node are not returned.
    """
    ends = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
    edges = stored(ends.where("node > root").distinct(), "links")
    before = _signature(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least(F.col("node"), F.min("root")).alias("least"))
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(least, "node").select(
            F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root")
        )
        edges = stored(small.where("node > root").distinct(), "links")
        after = _signature(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.union(roots)
