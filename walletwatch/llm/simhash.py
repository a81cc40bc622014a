"""Near duplicates by SimHash fingerprints of word shingles.

A fingerprint has a bit set if over half of the text's shingle hashes have it.
Texts whose fingerprints differ in few bits are linked, and linked texts form
groups.

Links are found with the generalised pigeonhole principle: if the 64 bits are
cut into partitions with thresholds that sum to (distance - partitions + 1),
two fingerprints within the distance meet the threshold in at least one
partition. Correlated bits are put together, so that the other partitions stay
selective, and the thresholds (-1 leaves a partition out) are allotted by
dynamic programming on the estimated number of probes and candidates.
Fingerprints that meet in a partition are then compared in full.

Copies share a fingerprint and are reduced to it first. Where very many
different fingerprints meet in one key, they are linked through the values one
bit away instead: two fingerprints within two bits share such a value, and no
value has more than 65 of them, so no group grows with the data.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from walletwatch.llm.components import connected_components
from walletwatch.llm.stored import stored

BITS = 64

#: Words in a shingle, and bits in which linked fingerprints may differ.
SHINGLE_WORDS = 3
MAX_DISTANCE = 2

#: Different fingerprints compared with each other under one key; beyond it they meet by neighbouring values.
MAX_BUCKET = 512

HASH_SEED = 42


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer; 0 if it has no word.

    A-Z are lower-cased and words end at ASCII white space. Fewer words than a shingle
    takes form one shingle; repeated shingles count each time.
    """
    found = (text or "").encode("utf-8").lower().split()
    if not found:
        return 0
    grams = zip(*(found[i:] for i in range(words))) if len(found) >= words else [found]
    total = max(1, len(found) - words + 1)
    hashes = np.fromiter((xxh64_intdigest(gram, HASH_SEED) for gram in map(b" ".join, grams)), np.uint64, total)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, total, 65_536):
        counts += np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def fingerprints(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_col`` and ``fingerprint`` (long) of every whole text."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array([fingerprint(text, words) for text in batch.column(1).to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=[id_col, "fingerprint"])

    schema = T.StructType([df.schema[id_col], T.StructField("fingerprint", T.LongType(), False)])
    return df.select(id_col, text_col).mapInArrow(mark, schema)


def bit_statistics(prints: DataFrame) -> np.ndarray:
    """How often each two bits are set together, over all fingerprints: a 65 x 65 matrix.

    The last row and column belong to a bit that is always set, so they hold the counts of
    single bits and the number of fingerprints.
    """

    def together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS + 1, BITS + 1))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for at in range(0, len(values), 65_536):
                bits = np.unpackbits(values[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                bits = np.hstack([bits, np.ones((len(bits), 1))]).astype(np.float32)
                total += bits.T @ bits
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int64()), pa.array(total.ravel())], names=["cell", "n"])

    cells = prints.select("fingerprint").mapInArrow(together, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n"))
    out = np.zeros((BITS + 1) ** 2)
    for cell, n in cells.collect():
        out[cell] = n
    return out.reshape(BITS + 1, BITS + 1)


def correlated_groups(together: np.ndarray, groups: int) -> list[list[int]]:
    """Bits in ``groups`` of nearly equal size; each starts with a free bit and takes those most correlated with it."""
    n = max(1.0, together[-1, -1])
    share = together[:-1, -1] / n
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    strength = np.abs((together[:-1, :-1] / n - np.outer(share, share)) / np.outer(spread, spread))
    free, out = list(range(BITS)), []
    for left in range(groups, 0, -1):
        size = -(-len(free) // left)
        first = max(free, key=lambda bit: strength[bit, free].sum())
        taken = sorted(free, key=lambda bit: (bit != first, -strength[first, bit]))[:size]
        out.append(sorted(taken))
        free = [bit for bit in free if bit not in taken]
    return out


def within(share: np.ndarray, distance: int) -> float:
    """Estimated chance that two fingerprints differ in at most ``distance`` of some bits."""
    chances = np.zeros(distance + 1)
    chances[0] = 1.0
    for differs in 2 * share * (1 - share):
        chances = chances * (1 - differs) + np.concatenate(([0.0], chances[:-1])) * differs
    return float(chances.sum())


def allot(together: np.ndarray, groups: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds of the groups with the least estimated work, and that work in compared rows."""
    n = max(1.0, together[-1, -1])
    share = together[:-1, -1] / n

    def work(bits: list[int], threshold: int) -> float:
        if threshold < 0:
            return 0.0
        probes = sum(len(list(combinations(bits, k))) for k in range(threshold + 1))
        return n * probes + n * n * within(share[bits], threshold)

    # best[s]: least work of the groups so far whose thresholds, each raised by one, sum to s
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for bits in groups:
        costs = [work(bits, threshold) for threshold in range(-1, distance + 1)]
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for raised, more in enumerate(costs):
                if used + raised <= distance + 1 and (cost + more, chosen) < step.get(used + raised, (np.inf, [])):
                    step[used + raised] = (cost + more, [*chosen, raised - 1])
        best = step
    return best[distance + 1]


def plan_partitions(together: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """Groups of bits and their thresholds, over the number of groups that costs least."""
    plans = []
    for count in range(1, distance + 5):
        groups = correlated_groups(together, count)
        cost, thresholds = allot(together, groups, distance)
        plans.append((cost, count, [(bits, t) for bits, t in zip(groups, thresholds) if t >= 0]))
    return min(plans)[2]


def signed(bits: tuple[int, ...] | list[int]) -> int:
    """A mask of bits as Spark's signed long."""
    value = sum(1 << bit for bit in bits)
    return value - (1 << BITS) if value >> (BITS - 1) else value


def close_links(prints: DataFrame, distance: int = MAX_DISTANCE, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links ``a``, ``b`` that join all different fingerprints within ``distance`` bits.

    ``prints`` holds each fingerprint once. Not every pair is returned, but fingerprints are
    connected by the links exactly if they are connected by pairs within the distance.
    """
    plan = plan_partitions(bit_statistics(prints), distance)
    keys = []
    for part, (bits, threshold) in enumerate(plan):
        flips = [signed(some) for k in range(threshold + 1) for some in combinations(bits, k)]
        probe = F.explode(F.array(*map(F.lit, flips))).alias("flip")
        keys.append(
            prints.select("fingerprint", probe).select(
                F.lit(part).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(signed(bits))).bitwiseXOR(F.col("flip")).alias("key"), "fingerprint"
            )
        )
    probes = keys[0]
    for more in keys[1:]:
        probes = probes.union(more)
    sizes = probes.groupBy("part", "key").count().where("count > 1")
    crowded = stored(sizes.where(F.col("count") > max_bucket).select("part", "key"), "crowded-keys")
    shared = probes.join(crowded, ["part", "key"], "left_anti").groupBy("part", "key").agg(F.collect_list("fingerprint").alias("members"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = [link for members in batch["members"] for link in spanning_links(np.asarray(members, np.int64), distance)]
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    links = shared.where(F.size("members") > 1).select("members").mapInPandas(compare, "a long, b long")
    return links.union(dense_links(probes.join(crowded, ["part", "key"], "left_semi").select("fingerprint").distinct(), distance))


def spanning_links(values: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that join those of a few values which are connected within the distance."""
    bits = values.view(np.uint64)  # of signed numbers, numpy counts the bits of the absolute value
    rows, columns = np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= distance, 1))
    root = list(range(len(values)))

    def top(i: int) -> int:
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    links = []
    for i, j in zip(rows.tolist(), columns.tolist()):
        one, other = top(i), top(j)
        if one != other:
            root[other] = one
            links.append((int(values[i]), int(values[j])))
    return links


@lru_cache(maxsize=4)
def _ball(radius: int) -> tuple[int, ...]:
    return tuple(signed(some) for k in range(radius + 1) for some in combinations(range(BITS), k))


def dense_links(prints: DataFrame, distance: int) -> DataFrame:
    """Links among fingerprints that crowd together, by the values that lie between them.

    Two fingerprints within an even distance share a value half way between them, and all
    that share one are within the distance. An odd distance compares those that share a value.
    """
    half = -(-distance // 2)
    near = prints.select("fingerprint", F.explode(F.array(*map(F.lit, _ball(half)))).alias("flip"))
    groups = near.groupBy(F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("between")).agg(F.collect_set("fingerprint").alias("members"))
    groups = groups.where(F.size("members") > 1)
    first = F.element_at("members", 1)
    pairs = groups.select(first.alias("a"), F.explode("members").alias("b")) if distance % 2 == 0 else (
        groups.select(F.explode("members").alias("a"), "members").select("a", F.explode("members").alias("b"))
        .where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance)
    )
    return pairs.where("a <> b")


def near_duplicate_groups(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Every row's fingerprint and its group: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the smallest ``id_col`` that can be reached over links, the row's own
    included; NULL if no row of the group has an id. Texts without a word (NULL, empty) have
    fingerprint 0, which is linked like any other. Repeated rows stay, in one group. Other
    columns are ignored.
    """
    marked = stored(fingerprints(df, id_col, text_col, words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("first_id")), "distinct-fingerprints")
    roots = connected_components(close_links(prints, distance), "a", "b").withColumnRenamed("node", "fingerprint")
    rooted = prints.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    groups = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = stored(rooted.join(groups, "root").select("fingerprint", "component_id"), "fingerprint-groups")
    return marked.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def keep_one_of_each(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """The rows of ``df`` with one of each group of near duplicates: that with the smallest id.

    Rows without an id stay only if no row of their group has one, and then one of them does; of repeated
    rows one stays. All columns are kept.
    """
    row = F.struct(F.col(id_col).isNull().alias("without_id"), F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    keyed = df.withColumn("row_key_", row)
    groups = near_duplicate_groups(keyed, "row_key_", text_col, words, distance)
    first = groups.where(F.col("row_key_") == F.col("component_id")).select("row_key_").distinct()
    # The join has already brought equal keys together, so numbering them costs no further shuffle.
    repeats = Window.partitionBy("row_key_").orderBy("row_key_")
    kept = keyed.join(first, "row_key_", "left_semi").withColumn("repeat_", F.row_number().over(repeats))
    return kept.where("repeat_ = 1").select(df.columns)
