"""Iterative graph operators expressed as DataFrame joins and aggregates.

Each round is a join plus a grouped aggregate, so the work is partitioned
like any other shuffle. Rounds are chained by a reliable checkpoint in the
shared checkpoint folder: the lineage stays one round deep, and a lost
executor recomputes at most one round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import cut_lineage


def follow_pointers(parents: DataFrame) -> DataFrame:
    """Walk ``node -> parent`` chains to their root by pointer jumping.

    ``parents`` has one row per node with its parent, NULL at a root; every
    non-NULL parent must itself be a node. Returns ``node, depth, root,
    cycle``: depth is the number of steps to the root. A chain that
    revisits a node never reaches a root; it gets ``cycle`` true and NULL
    depth and root. Each round doubles the distance a pointer covers, so
    ceil(log2(N)) + 1 rounds settle every chain of N nodes.
    """
    state = parents.select(
        "node", F.col("parent").alias("nxt"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("bigint").alias("dist"),
        F.coalesce(F.col("parent"), F.col("node")).alias("last"))
    state = cut_lineage(state)
    n = state.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2)))) + 1
    for _ in range(rounds):
        if state.where(F.col("nxt").isNotNull()).limit(1).count() == 0:
            break
        ahead = state.select(F.col("node").alias("_y"), F.col("nxt").alias("_y_nxt"),
                             F.col("dist").alias("_y_dist"), F.col("last").alias("_y_last"))
        moving = F.col("nxt").isNotNull()
        state = cut_lineage(state.join(ahead, F.col("nxt") == F.col("_y"), "left").select(
            "node",
            F.when(moving, F.col("_y_nxt")).alias("nxt"),
            F.when(moving, F.col("dist") + F.col("_y_dist")).otherwise(F.col("dist")).alias("dist"),
            F.when(moving, F.col("_y_last")).otherwise(F.col("last")).alias("last")))
    cycle = F.col("nxt").isNotNull()
    return state.select("node", F.when(~cycle, F.col("dist")).alias("depth"),
                        F.when(~cycle, F.col("last")).alias("root"), cycle.alias("cycle"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id of its connected component.

    ``vertices`` has column ``id``; ``edges`` has ``src`` and ``dst`` (either direction). Edges are
    turned into stars in two alternating steps: each vertex links its larger neighbours to the smallest
    vertex it knows, then its smaller ones. Rounds grow with the logarithm of the vertices, also on long chains.
    """
    links = edges.where("src != dst").select(
        F.greatest("src", "dst").alias("id"), F.least("src", "dst").alias("to")).distinct()
    links, before = cut_lineage(links), None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("id", "to")), F.sum(F.hash("id", "to"))).first()
        if now == before:
            break
        before = now
        both = links.unionByName(links.select(F.col("to").alias("id"), F.col("id").alias("to")))
        least = both.groupBy("id").agg(F.least("id", F.min("to")).alias("_least"))
        links = both.where(F.col("to") > F.col("id")).join(least, "id").select(
            F.col("to").alias("id"), F.col("_least").alias("to")).distinct()
        least = links.groupBy("id").agg(F.min("to").alias("_least"))
        links = cut_lineage(links.join(least, "id").where(F.col("to") != F.col("_least")).select(
            F.col("to").alias("id"), F.col("_least").alias("to")).unionByName(least.withColumnRenamed("_least", "to")).distinct())
    return cut_lineage(vertices.select("id").distinct().join(links, "id", "left").select("id", F.coalesce("to", "id").alias("label")))


def weighted_pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10,
                      block: int = 5) -> DataFrame:
    """Random-walk centrality on an undirected weighted graph.

    ``edges`` has ``a, b, w`` (one row per undirected edge). The score solves
    score(v) = (1 - d)/N + d * sum_u score(u) * w(u, v) / W(u), where W(u) is
    the total weight at u. Rounds run lazily in blocks of ``block``; after
    each block the scores are checkpointed and the L1 change of the block's
    last round is measured, stopping below ``tol``: the damping shrinks every
    change, so the rounds do end. Every node has an edge,
    so the scores sum to 1.
    """
    edges = cut_lineage(edges)  # read several times below, and often costly to count
    directed = edges.select(F.col("a").alias("u"), F.col("b").alias("v"), "w").unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"), "w"))
    totals = cut_lineage(directed.groupBy("u").agg(F.sum("w").alias("_W")))
    transitions = cut_lineage(directed.join(totals, "u")
                       .select("u", "v", (F.col("w") / F.col("_W")).cast("double").alias("p")))
    n = totals.count()
    # Start from the walk's stationary point without teleports (weighted degree
    # over total weight): on an undirected graph it is close to the answer, so
    # far fewer rounds are needed than from a uniform start.
    total_weight = totals.agg(F.sum("_W")).scalar()
    scores = cut_lineage(totals.select(F.col("u").alias("node"),
                                       (F.col("_W") / total_weight).alias("score")))

    def step(current: DataFrame) -> DataFrame:
        # Every node has a neighbour, so every node receives a share.
        return (transitions.join(current.withColumnRenamed("node", "u"), "u")
                .groupBy(F.col("v").alias("node"))
                .agg((F.lit((1 - damping) / n)
                      + F.lit(damping) * F.sum(F.col("score") * F.col("p"))).alias("score")))

    while True:
        current = scores
        for _ in range(block - 1):
            current = step(current)
        before = cut_lineage(current)
        after = cut_lineage(step(before))
        change = (after.join(before.withColumnRenamed("score", "_old"), "node")
                  .agg(F.sum(F.abs(F.col("score") - F.col("_old")))).first()[0])
        scores = after
        if change is None or change < tol:
            return scores
