"""Nearest neighbours by inner product with vantage-point trees, one for each shard.

Vectors are dealt over shards of bounded size, and each shard holds a tree: a
node keeps the vectors within a radius of its vantage point apart from the
others. One more coordinate gives all vectors of a shard the same length, so
that the largest inner product is the smallest distance and the triangle
inequality can rule out whole branches.

A branch is skipped if it starts farther away than the distance to the worst
neighbour found so far, divided by ``relax``. With 1 the search is exact; larger
factors skip more and may miss neighbours.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletwatch.llm.stored import stored

#: Vectors in a shard, about, and in a leaf of its tree, at most.
SHARD_ROWS = 16_384
LEAF_ROWS = 256

#: Queries sent to the shards at a time, about.
QUERY_BLOCK = 20_000

#: Default pruning factor.
RELAX = 1.2


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, NaN or infinite component, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Tree:
    """Vantage-point tree over distinct vectors; ids of equal vectors are kept in order beside them."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.lexsort((ids, *vectors.T))
        ids, vectors = ids[order], vectors[order]
        first = np.append(True, (vectors[1:] != vectors[:-1]).any(axis=1))
        self.ids, self.bounds = ids, np.append(np.flatnonzero(first), len(ids))
        self.vectors = vectors[first]
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.length = float(np.sqrt(squares.max()))
        self.level = np.sqrt(np.maximum(self.length**2 - squares, 0))  # the added coordinate
        self.rows = np.arange(len(self.vectors))
        self.nodes: list[tuple[int, float, int, int, int, int]] = []  # vantage row, radius, near, far, from, to
        self._build(0, len(self.rows), np.random.default_rng(0))

    def to_bytes(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, ids=self.ids, bounds=self.bounds, vectors=self.vectors, length=self.length, rows=self.rows, nodes=np.array(self.nodes))
        return file.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> Tree:
        tree = cls.__new__(cls)
        with np.load(io.BytesIO(content)) as parts:
            tree.ids, tree.bounds, tree.vectors, tree.rows = (parts[name] for name in ("ids", "bounds", "vectors", "rows"))
            tree.length = float(parts["length"])
            tree.nodes = [(int(p), r, int(near), int(far), int(start), int(end)) for p, r, near, far, start, end in parts["nodes"].tolist()]
        return tree

    def _distances(self, rows: np.ndarray, point: int) -> np.ndarray:
        difference = self.vectors[rows] - self.vectors[point]
        return np.sqrt(np.einsum("ij,ij->i", difference, difference) + (self.level[rows] - self.level[point]) ** 2)

    def _build(self, start: int, end: int, random: np.random.Generator) -> int:
        number = len(self.nodes)
        self.nodes.append((-1, 0.0, -1, -1, start, end))
        if end - start > LEAF_ROWS:
            rows = self.rows[start:end]
            point = int(rows[self._distances(rows, int(random.choice(rows))).argmax()])
            distances = self._distances(rows, point)
            middle = len(rows) // 2
            split = np.argpartition(distances, middle)
            self.rows[start:end] = rows[split]
            near = self._build(start, start + middle, random)
            far = self._build(start + middle, end, random)
            self.nodes[number] = (point, float(distances[split[middle]]), near, far, start, end)
        return number

    def search(self, queries: np.ndarray, count: int, relax: float, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores and rows of the best ``count`` distinct vectors for each query, in no order; -inf where there are fewer.

        Vectors that score less than a query's ``floor`` need not be found.
        """
        lengths = np.sqrt(np.einsum("ij,ij->i", queries, queries))
        self.floor = floor * (self.length / lengths)
        self.scaled = queries * (self.length / lengths)[:, None]  # as long as the vectors; the order of products stays
        self.best = np.full((len(queries), count), -np.inf)
        self.found = np.full((len(queries), count), -1)
        self._visit(0, np.arange(len(queries)), relax)
        return self.best, self.found

    def _reach(self, some: np.ndarray) -> np.ndarray:
        """Distance to the worst neighbour found so far, in this tree or before it."""
        worst = np.maximum(self.best[some].min(axis=1), self.floor[some])
        return np.sqrt(np.maximum(2 * self.length**2 - 2 * worst, 0))

    def _visit(self, number: int, some: np.ndarray, relax: float) -> None:
        if not len(some):
            return
        point, radius, near, far, start, end = self.nodes[number]
        if point < 0:
            rows = self.rows[start:end]
            scores = np.hstack([self.best[some], self.scaled[some] @ self.vectors[rows].T])
            found = np.hstack([self.found[some], np.broadcast_to(rows, (len(some), len(rows)))])
            top = np.argpartition(-scores, self.best.shape[1] - 1, axis=1)[:, : self.best.shape[1]]
            self.best[some] = np.take_along_axis(scores, top, 1)
            self.found[some] = np.take_along_axis(found, top, 1)
            return
        distance = np.sqrt(np.maximum(2 * self.length**2 - 2 * (self.scaled[some] @ self.vectors[point]), 0))
        inside = distance < radius
        for group, first, second in ((inside, near, far), (~inside, far, near)):
            chosen, gap = some[group], np.abs(distance[group] - radius)
            self._visit(first, chosen, relax)
            self._visit(second, chosen[gap * relax <= self._reach(chosen) + 1e-9], relax)


def build_index(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """A stored index of every usable vector: one row for each shard and vector length."""
    vectors = df.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    shards = max(1, -(-vectors.count() // shard_rows))

    def grow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"id": [], "vector": []}), *batches])
        for size, same in rows.groupby(rows["vector"].map(len)):
            tree = Tree(same["id"].to_numpy(np.int64), np.stack(same["vector"].to_list()).astype(np.float64))
            yield pd.DataFrame({"size": [size], "tree": [tree.to_bytes()]})

    dealt = vectors.repartition(shards, F.xxhash64("id"))
    return stored(dealt.mapInPandas(grow, "size int, tree binary"), "vector-index")


def closest(found: pd.DataFrame, count: int) -> pd.DataFrame:
    """The best ``count`` rows of each query; equal scores go to the smaller id."""
    return found.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(count)


def nearest(tree: Tree, ids: np.ndarray, queries: np.ndarray, count: int, relax: float, known: pd.DataFrame | None = None) -> pd.DataFrame:
    """The best ``count`` vectors for each query, its own id left out, of one tree and those ``known`` from others."""
    floor = np.full(len(ids), -np.inf)
    if known is not None:
        worst = known.groupby("query_id")["score"].agg(["size", "min"])
        floor = worst["min"].where(worst["size"] >= count).reindex(ids).fillna(-np.inf).to_numpy()
    _, found = tree.search(queries, count + 1, relax, floor)
    query, place = np.nonzero(found >= 0)
    row = found[query, place]
    score = np.einsum("ij,ij->i", queries[query], tree.vectors[row])
    better = score >= floor[query]
    query, row, score = query[better], row[better], score[better]
    # Of equal vectors only the smallest ids can be among the best, and one more for the query's own.
    copies = np.minimum(tree.bounds[row + 1] - tree.bounds[row], count + 1)
    each = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
    out = pd.DataFrame({"query_id": np.repeat(ids[query], copies), "vec_id": tree.ids[np.repeat(tree.bounds[row], copies) + each], "score": np.repeat(score, copies)})
    out = out[out["query_id"] != out["vec_id"]]
    return closest(out if known is None else pd.concat([known, out]), count)


def search_index(index: DataFrame, queries: DataFrame, count: int, relax: float = RELAX, id_col: str = "vec_id", vector_col: str = "embedding", query_block: int = QUERY_BLOCK) -> DataFrame:
    """The ``count`` nearest indexed vectors of each query by inner product.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; equal scores go to the
    smaller ``vec_id``. A query finds vectors of its own length only, never its own id, and all
    of them if they are fewer than ``count``. Unusable queries find nothing; of queries with
    the same id one is searched.

    Queries reach the shards in blocks of about ``query_block``, each sent to the workers once. A
    task searches its shards one after the other: what it has found rules out branches of the
    next tree, and only the best of all its shards leave it.
    """
    spark = index.sparkSession
    asked = queries.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    asked = stored(asked.dropDuplicates(["id"]), "vector-queries")
    blocks = max(1, -(-asked.count() // query_block))
    parts = []
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).toPandas()
        sent = spark.sparkContext.broadcast({
            size: (same["id"].to_numpy(np.int64), np.stack(same["vector"].to_list()).astype(np.float64)) for size, same in rows.groupby(rows["vector"].map(len))
        })

        def look(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            best: dict[int, pd.DataFrame] = {}
            for batch in batches:
                for size, content in zip(batch["size"], batch["tree"]):
                    if size in sent.value:
                        best[size] = nearest(Tree.from_bytes(content), *sent.value[size], count, relax, best.get(size))
            yield from best.values()

        found = index.mapInPandas(look, "query_id long, vec_id long, score double")
        best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")
        parts.append(ranked if blocks == 1 else stored(ranked, "nearest-vectors"))
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out
