"""Operators against brute-force versions on small rows built here."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import graph
from starmart.operators.graph import connected_components, follow_pointers, weighted_pagerank
from starmart.operators.keys import numbered_copies, with_dense_key
from starmart.operators.relational import expand_counts
from starmart.operators.topn import top_n_per_group


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_dense_key_equals_global_row_number(spark, uncoalesced, partitions):
    rnd = random.Random(partitions)
    # A third of the rows share one key, and NULL keys are mixed in.
    rows = [(7 if i % 3 == 0 else (None if i % 11 == 0 else rnd.randint(0, 50)), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, v long").repartition(partitions)
    numbered = with_dense_key(df, "key", [F.asc_nulls_last("k")])
    if partitions > 1:
        assert numbered.rdd.getNumPartitions() > 1
    keyed = numbered.collect()
    keys = sorted(r.key for r in keyed)
    assert keys == list(range(1, len(rows) + 1))
    # Every key of a tie group lies in the range a global numbering gives that group.
    expected = df.withColumn("rn", F.row_number().over(Window.orderBy(F.asc_nulls_last("k")))) \
        .groupBy("k").agg(F.min("rn").alias("lo"), F.max("rn").alias("hi")).collect()
    bounds = {r.k: (r.lo, r.hi) for r in expected}
    for r in keyed:
        lo, hi = bounds[r.k]
        assert lo <= r.key <= hi


def test_top_n_per_group_equals_window(spark):
    rnd = random.Random(3)
    rows = [("hot" if i % 2 else f"g{i % 7}", i, rnd.randint(0, 20)) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, id long, score long")
    got = top_n_per_group(df, ["g"], [F.desc("score"), F.asc("id")], 3, salt_on=["id"])
    w = Window.partitionBy("g").orderBy(F.desc("score"), F.asc("id"))
    expected = df.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_follow_pointers_depth_root_and_cycles(spark):
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 1), (6, 7), (7, 8), (8, 6), (9, 6), (10, None)]
    got = {r.node: (r.depth, r.root, r.cycle) for r in
           follow_pointers(spark.createDataFrame(rows, "node long, parent long")).collect()}
    assert got[1] == (0, 1, False)
    assert got[4] == (3, 1, False)
    assert got[5] == (1, 1, False)
    assert got[10] == (0, 10, False)
    for n in (6, 7, 8, 9):
        assert got[n] == (None, None, True)


def test_long_chain_resolves(spark):
    rows = [(i, i - 1 if i > 0 else None) for i in range(300)]
    got = {r.node: r.depth for r in follow_pointers(spark.createDataFrame(rows, "node long, parent long")).collect()}
    assert all(got[i] == i for i in range(300))


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(5)
    vertices = list(range(200))
    edges = [(rnd.randrange(200), rnd.randrange(200)) for _ in range(120)]
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for v in vertices:
        groups.setdefault(find(v), []).append(v)
    expected = {v: min(members) for members in groups.values() for v in members}
    got = connected_components(spark.createDataFrame([(v,) for v in vertices], "id long"),
                               spark.createDataFrame(edges, "src long, dst long"))
    assert {r.id: r.label for r in got.collect()} == expected


def test_long_chains_need_few_rounds(spark, monkeypatch):
    ids = random.Random(6).sample(range(1000), 400)
    cuts = []
    cut = graph.cut_lineage
    monkeypatch.setattr(graph, "cut_lineage", lambda df: cuts.append(1) or cut(df))
    got = connected_components(spark.createDataFrame([(v,) for v in ids], "id long"),
                               spark.createDataFrame(list(zip(ids, ids[1:])), "src long, dst long"))
    assert {r.label for r in got.collect()} == {min(ids)}
    assert len(cuts) < 15


def test_weighted_pagerank_solves_the_linear_system(spark):
    rnd = random.Random(9)
    edges = {(a, b): rnd.randint(1, 9) for a in range(12) for b in range(a + 1, 12) if rnd.random() < 0.4}
    nodes = sorted({n for e in edges for n in e})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), weight in edges.items():
        w[idx[a], idx[b]] = w[idx[b], idx[a]] = weight
    p = w / w.sum(axis=1, keepdims=True)
    exact = np.linalg.solve(np.eye(n) - 0.85 * p.T, np.full(n, 0.15 / n))
    got = weighted_pagerank(spark.createDataFrame([(a, b, float(x)) for (a, b), x in edges.items()],
                                                  "a long, b long, w double"))
    scores = {r.node: r.score for r in got.collect()}
    for node in nodes:
        assert math.isclose(scores[node], exact[idx[node]], rel_tol=1e-7)
    assert math.isclose(sum(scores.values()), 1.0, rel_tol=1e-9)


def brute_itemsets(baskets, min_count):
    items = sorted({i for b in baskets.values() for i in b})
    out = {}
    for size in range(1, len(items) + 1):
        found = False
        for combo in itertools.combinations(items, size):
            c = sum(1 for b in baskets.values() if set(combo) <= b)
            if c >= min_count:
                out[combo] = c
                found = True
        if not found:
            break
    return out


@pytest.mark.parametrize("chunk", [1, 7, 1 << 20])
def test_numbered_copies_equal_global_row_number(spark, uncoalesced, chunk):
    rnd = random.Random(chunk)
    rows = [(None if i % 13 == 0 else (3 if i % 3 == 0 else rnd.randint(0, 40)),) for i in range(2500)]
    df = spark.createDataFrame(rows, "k long").repartition(5)
    def order(row):
        return (row[0] is None, row[0] or 0, row[1])

    got = sorted((tuple(r) for r in numbered_copies(df, "n", "k", [F.asc_nulls_last("k")],
                                                    chunk=chunk).collect()), key=order)
    expected = sorted((tuple(r) for r in df.select(
        "k", F.row_number().over(Window.orderBy(F.asc_nulls_last("k"))).cast("long").alias("n"))
        .collect()), key=order)
    assert got == expected


def test_expand_counts_restores_every_copy(spark):
    df = spark.createDataFrame([("a", 1), ("b", 5), ("c", 12)], "k string, n long")
    got = sorted(tuple(r) for r in expand_counts(df, "n", "i", chunk=4).collect())
    assert got == [("a", 1)] + [("b", i) for i in range(1, 6)] + [("c", i) for i in range(1, 13)]


def test_weighted_pagerank_reads_its_edges_once(spark):
    read = spark.sparkContext.accumulator(0)

    def noted(weight):
        read.add(1)
        return weight

    edges = spark.createDataFrame([(0, i, 1.0) for i in range(1, 21)], "a long, b long, w double").withColumn(
        "w", F.udf(noted, "double")("w"))
    assert weighted_pagerank(edges).count() == 21
    assert read.value == 20
