"""Token counts of the documents in flat token files.

Such a file is one stream of ids without an index; an end-of-document id closes
each document. It is read as blocks, in any order and on any worker: one
vectorised search finds the separators of a block, and a prefix scan over the
blocks' small summaries stitches documents that cross their borders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletwatch.llm.stored import stored

#: Blocks scanned together; a long file is scanned in stretches of this many, and then over the stretches.
STRETCH = 1024


def separator_blocks(blocks: DataFrame, separator: int) -> DataFrame:
    """``file``, ``block``, ``size`` (ids) and ``ends`` (places of the separators) of each block."""

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [np.frombuffer(content or b"", np.dtype("<u4")) for content in batch["ids"]]
            ends = [np.flatnonzero(block == separator) for block in ids]
            yield pd.DataFrame({"file": batch["file"], "block": batch["block"], "size": [len(block) for block in ids], "ends": ends})

    return blocks.select(F.col("file").cast("string").alias("file"), F.col("block").cast("long").alias("block"), "ids").mapInPandas(
        search, "file string, block long, size long, ends array<long>"
    )


def count_tokens(blocks: DataFrame, separator: int) -> DataFrame:
    """Tokens of each document: ``file``, ``document`` (from 0), ``start`` (in the file's ids) and ``n_tokens``.

    ``blocks`` has ``file``, ``block`` (ascending within a file; gaps do no harm) and ``ids``
    (binary, little-endian unsigned 32-bit). Separators are not counted; two in a row close an
    empty document. Ids after the last separator are a document of their own. NULL or empty
    blocks hold nothing; a block that is given twice is read twice. Other columns are ignored.
    """
    searched = separator_blocks(blocks, separator).withColumn("stretch", F.floor(F.col("block") / STRETCH))
    found = stored(searched, "token-blocks")  # the steps below all read it, and the files only once
    sums = {"size": F.sum("size"), "closed": F.sum(F.size("ends"))}

    # Over stretches: ids and documents that come before each.
    totals = found.groupBy("file", "stretch").agg(*(value.alias(name) for name, value in sums.items()))
    earlier = Window.partitionBy("file").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("file").orderBy("stretch").rowsBetween(1, Window.unboundedFollowing)
    totals = totals.select(
        "file",
        "stretch",
        F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("ids_before"),
        F.coalesce(F.sum("closed").over(earlier), F.lit(0)).alias("closed_before"),
        F.coalesce(F.sum("size").over(later), F.lit(0)).alias("ids_later"),
    )

    # Within a stretch: the same for each block, so that separators get their place in the file.
    near = Window.partitionBy("file", "stretch").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy("file", "stretch").orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    placed = found.join(totals, ["file", "stretch"]).select(
        "file",
        "stretch",
        "block",
        (F.col("ids_before") + F.coalesce(F.sum("size").over(near), F.lit(0))).alias("first_id"),
        (F.col("closed_before") + F.coalesce(F.sum(F.size("ends")).over(near), F.lit(0))).alias("document"),
        (F.col("ids_later") + F.coalesce(F.sum("size").over(after), F.lit(0)) == 0).alias("last"),
        "size",
        "ends",
    )
    # The end of the file closes a document that no separator has closed.
    open_end = F.col("last") & (F.col("size") > 0) & (F.coalesce(F.try_element_at("ends", F.lit(-1)), F.lit(-1)) < F.col("size") - 1)
    closing = F.when(open_end, F.concat("ends", F.array("size"))).otherwise(F.col("ends"))
    placed = placed.withColumn("ends", F.transform(closing, lambda end: end + F.col("first_id")))

    # The last separator before each block, again over stretches and then within them.
    tops = placed.groupBy("file", "stretch").agg(F.max(F.try_element_at("ends", F.lit(-1))).alias("top"))
    tops = tops.select("file", "stretch", F.max("top").over(earlier).alias("top_before"))
    previous = F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(near), F.col("top_before"), F.lit(-1))
    stitched = placed.join(tops, ["file", "stretch"]).select("file", "document", "ends", previous.alias("previous")).where(F.size("ends") > 0)
    starts = F.concat(F.array(F.col("previous") + 1), F.transform("ends", lambda end: end + 1))
    documents = stitched.select("file", F.col("document").alias("first"), starts.alias("starts"), F.posexplode("ends").alias("place", "end"))
    start = F.get("starts", F.col("place"))
    return documents.select("file", (F.col("first") + F.col("place")).alias("document"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))
