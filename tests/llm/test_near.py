"""Near duplicates and nearest neighbours against brute force."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletwatch.llm import simhash
from walletwatch.llm.components import connected_components
from walletwatch.llm.neighbours import Tree, build_index, nearest, search_index


def brute_groups(values, distance):
    root = list(range(len(values)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(values):
        for j in range(i):
            if bin((a ^ values[j]) & (2**64 - 1)).count("1") <= distance:
                one, other = sorted((top(i), top(j)))
                root[other] = one
    return [top(i) for i in range(len(values))]


def test_fingerprint_by_hand():
    from xxhash import xxh64_intdigest

    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0
    assert simhash.fingerprint("Ab É") & (2**64 - 1) == xxh64_intdigest("ab É".encode(), 42)
    hashes = [xxh64_intdigest(g, 42) for g in (b"a b c", b"b c a", b"c a b", b"a b c")]
    expected = sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) > 2)
    assert simhash.fingerprint("a b c a b\tC") & (2**64 - 1) == expected


@pytest.mark.parametrize("distance", [1, 2, 3])
@pytest.mark.parametrize("max_bucket", [1, 512])
def test_links_equal_brute_force(spark, distance, max_bucket):
    draw, values = random.Random(distance), []
    for _ in range(25):
        value = draw.getrandbits(64)
        for _ in range(draw.randint(1, 12)):
            values.append(value)
            for _ in range(draw.randint(1, 3)):
                value ^= 1 << draw.randrange(64)
    values = sorted({v - 2**64 if v >> 63 else v for v in values})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = {r.node: r.root for r in connected_components(simhash.close_links(prints, distance, max_bucket), "a", "b").collect()}
    assert [roots.get(v, v) for v in values] == [values[i] for i in brute_groups(values, distance)]


def test_groups_on_odd_tables(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text").collect()
    prints = [simhash.fingerprint(r.text) for r in docs]
    roots = brute_groups(prints, 2)
    smallest = {}
    for r, root in zip(docs, roots):
        smallest[root] = min(smallest.get(root, r.doc_id), r.doc_id)
    expected = sorted((r.doc_id, p, smallest[root]) for r, p, root in zip(docs, prints, roots))
    found = simhash.near_duplicate_groups(spark.read.parquet(f"{odd}/documents.parquet").withColumn("fingerprint", F.lit("x")))
    assert sorted(map(tuple, found.collect())) == expected


def test_one_of_each_group_stays(spark):
    text = " ".join(f"word{n}" for n in range(4000))
    rows = [(3, text), (1, text + " more"), (None, text), (5, None), (6, ""), (7, "something else entirely"), (7, "something else entirely"), (None, "without an id"), (None, "without an id")]
    kept = simhash.keep_one_of_each(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, fingerprint string"))
    assert sorted((r.doc_id or 0, (r.text or "")[:9]) for r in kept.collect()) == [(0, "without a"), (1, "word0 wor"), (5, ""), (7, "something")]
    assert simhash.keep_one_of_each(kept.limit(0)).count() == 0


def vectors(count, size=16):
    draw = np.random.default_rng(1)
    return draw.normal(size=(12, size))[draw.integers(12, size=count)] + draw.normal(scale=0.3, size=(count, size))


def test_tree_is_exact_with_factor_one():
    data = vectors(3000)
    data[100:900] = data[100]  # one vector with very many copies
    ids = np.arange(3000)[::-1].copy()
    found = nearest(Tree.from_bytes(Tree(ids, data).to_bytes()), ids[:60], data[:60], 10, 1.0)
    for row in range(60):
        scores = np.einsum("j,ij->i", data[row], data)
        order = [i for i in np.lexsort((ids, -scores.round(9))) if i != row][:10]
        got = found[found["query_id"] == ids[row]]
        assert np.allclose(got["score"], scores[order]) and list(got["vec_id"]) == list(ids[order])


def test_search_over_shards_and_query_blocks(spark):
    data = vectors(1500).astype("float32")
    rows = [(n, v.tolist(), "x") for n, v in enumerate(data)]
    rows += [(9001, None, "x"), (9002, [0.0] * 16, "x"), (9003, [float("nan")] * 16, "x"), (9004, [None] * 16, "x"), (9005, [1.0, 2.0], "x"), (9006, [], "x")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    found = search_index(build_index(frame, shard_rows=400), frame.where("vec_id % 50 = 0 or vec_id > 9000"), 5, query_block=10).toPandas()
    exact = data.astype(float) @ data.astype(float).T
    np.fill_diagonal(exact, -np.inf)
    hits = [len({*found[found["query_id"] == q]["vec_id"]} & {*np.argsort(-exact[q])[:5]}) for q in range(0, 1500, 50)]
    assert sum(hits) >= 0.9 * 5 * 30 and found["query_id"].max() < 9000
    assert search_index(build_index(frame.limit(0)), frame, 5).count() == 0


def test_shards_of_one_task_together_are_exact(spark):
    data = vectors(900).round(1)
    data[200:500] = data[200]  # copies in every shard
    frame = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(data)], "vec_id long, embedding array<double>")
    index = build_index(frame, shard_rows=100).coalesce(1)
    found = search_index(index, frame.where("vec_id % 30 = 0"), 7, relax=1.0).orderBy("query_id", "rank").toPandas()
    for query in range(0, 900, 30):
        scores = np.einsum("j,ij->i", data[query], data)
        order = [n for n in np.lexsort((np.arange(900), -scores.round(9))) if n != query][:7]
        got = found[found["query_id"] == query]
        assert np.allclose(got["score"], scores[order]) and sorted(got["score"], reverse=True) == list(got["score"])
        assert query not in set(got["vec_id"]) and len(set(got["vec_id"])) == 7
        if 200 <= query < 500:
            assert list(got["vec_id"]) == order
