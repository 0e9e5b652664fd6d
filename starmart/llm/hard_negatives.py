"""Hard negatives for contrastive training: near an anchor, but with another label.

The vectors are kept in a tree of split points (a GNAT). Each node gives a row to its nearest split
point, and each split point keeps the range of its distances to the rows of every sibling. A search for
scores within a window asks for rows at certain distances from the anchor, an annulus. By
the triangle inequality a subtree holds none of them if its range for any of the split points
lies off the annulus. What remains is searched row by row, so results are exact.

The tree's shape comes from a bounded sample; its ranges cover every row. Leaves are read in slices and anchors
in blocks, so that no task holds more than a slice and a block. A search first visits the
anchor's own leaf, and the scores found there narrow the window for the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.text import written
from starmart.operators.topn import top_n_per_group
from starmart.session import cut_lineage

SAMPLE = 4096  # rows from which the tree takes its split points
FANOUT = 8
LEAF = 64  # a node with fewer rows of the sample isn't split
SLICE = 1 << 15  # rows of a leaf searched at a time
BLOCK = 1 << 12  # anchors that search a slice at a time
NONE = np.iinfo(np.int64).min


def _matrix(vectors: pa.ListArray, dims: int) -> np.ndarray:
    """Vectors as rows of a matrix; short ones end in zeros."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(vectors), dims))
    out[np.arange(dims) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    return out


def _distances(x: np.ndarray, points: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(axis=1)[:, None] + (points * points).sum(axis=1) - 2 * x @ points.T, 0))


@dataclass
class _Node:
    """Split points and their subtrees, each a node or the number of a leaf."""

    number: int
    points: np.ndarray
    below: list = field(default_factory=list)
    least: np.ndarray | None = None  # distance of each split point to the rows of each subtree, then their norms
    most: np.ndarray | None = None


class _Tree:
    def __init__(self, sample: np.ndarray):
        self.nodes: list[_Node] = []
        self.leaves = 0
        self.dims = sample.shape[1]
        self.root = self._split(sample)

    def _split(self, rows: np.ndarray) -> _Node | int:
        if len(rows) > LEAF:
            far = [0]  # each further split point is the row farthest from those before it
            apart = _distances(rows, rows[:1])[:, 0]
            while len(far) < FANOUT and apart.max() > 0:
                far.append(int(apart.argmax()))
                apart = np.minimum(apart, _distances(rows, rows[far[-1:]])[:, 0])
            if len(far) > 1:
                node = _Node(len(self.nodes), rows[far])
                self.nodes.append(node)
                nearest = _distances(rows, node.points).argmin(axis=1)
                node.below = [self._split(rows[nearest == i]) for i in range(len(far))]
                return node
        self.leaves += 1
        return self.leaves - 1

    def place(self, x: np.ndarray, seen=None) -> np.ndarray:
        """The leaf of each vector. ``seen`` is told every node, subtree and the measures of the rows that go there."""
        leaf = np.zeros(len(x), np.int64)
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if not isinstance(node, _Node):
                leaf[rows] = node
                continue
            apart = _distances(x[rows], node.points)
            nearest = apart.argmin(axis=1)
            for i in np.unique(nearest).tolist():
                chosen = nearest == i
                todo.append((node.below[i], rows[chosen]))
                if seen:
                    norms = np.sqrt((x[rows[chosen]] ** 2).sum(axis=1))
                    seen(node.number, i, np.column_stack([apart[chosen], norms]))
        return leaf

    def visited(self, x: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of a vector and a leaf that may hold inner products from ``low`` to ``high`` with it."""
        norms, pairs = np.sqrt((x * x).sum(axis=1)), []
        todo = [(self.root, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if not isinstance(node, _Node):
                pairs.append(np.column_stack([rows, np.full(len(rows), node)]))
                continue
            apart = _distances(x[rows], node.points)
            for i, below in enumerate(node.below):
                least, most = node.least[i], node.most[i]
                if most[-1] < 0:
                    continue  # no row went there
                slack = 1e-6 * (1 + norms[rows] + most[-1])
                near = np.sqrt(np.maximum(norms[rows] ** 2 + least[-1] ** 2 - 2 * high[rows], 0)) - slack
                far = np.sqrt(np.maximum(norms[rows] ** 2 + most[-1] ** 2 - 2 * low[rows], 0)) + slack
                off = (most[:-1] < np.maximum(apart - far[:, None], near[:, None] - apart)) | (least[:-1] > apart + far[:, None])
                reach = norms[rows] * most[-1] + slack * most[-1] >= low[rows]
                kept = rows[~off.any(axis=1) & reach]
                if len(kept):
                    todo.append((below, kept))
        found = np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)
        return found[:, 0], found[:, 1]


def _ranges(batches: Iterator[pa.RecordBatch], tree: _Tree) -> Iterator[pa.RecordBatch]:
    """For every node and subtree: least and greatest distance to each split point, and norm."""
    found: dict[tuple[int, int], list] = {}

    def seen(node: int, below: int, measures: np.ndarray) -> None:
        low, high = measures.min(axis=0), measures.max(axis=0)
        if (node, below) in found:
            old = found[node, below]
            low, high = np.minimum(low, old[0]), np.maximum(high, old[1])
        found[node, below] = [low, high]

    for batch in batches:
        tree.place(_matrix(batch.column(0), tree.dims), seen)
    rows = [(n, b, i, low[i], high[i]) for (n, b), (low, high) in found.items() for i in range(len(low))]
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["node", "below", "point", "least", "most"])


def _best(rows: pa.Table, windows: pa.Table, dims: int, k: int, same: bool) -> pa.Table:
    """The first ``k`` rows of a slice for each window, by score, then id."""
    order = np.argsort(rows["id"].to_numpy(), kind="stable")
    ids, labels = rows["id"].to_numpy()[order], rows["label"].to_numpy()[order]
    x, q = _matrix(rows["vector"].combine_chunks(), dims)[order], _matrix(windows["vector"].combine_chunks(), dims)
    if len(x) and len(q) and np.abs(x).max() * np.abs(q).max() * dims >= 1 << 53:
        x, q = x.astype(np.int64), q.astype(np.int64)
    low, high, anchor, label = (windows[c].to_numpy()[:, None] for c in ("low", "high", "anchor", "anchor_label"))
    found = []
    step = max(1, (1 << 22) // max(len(ids), 1))
    for at in range(0, len(q) if len(ids) else 0, step):
        part = slice(at, at + step)
        scores = (q[part] @ x.T).astype(np.int64)
        fits = (scores >= low[part]) & (scores <= high[part]) & (ids != anchor[part]) & ((labels == label[part]) == same)
        scores[~fits] = NONE
        if len(ids) > k:
            fits &= scores >= np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k, None]
        row, column = np.nonzero(fits)
        score = scores[row, column]
        by = np.lexsort((column, -score, row))  # columns follow the ids
        row, column, score = row[by], column[by], score[by]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        first = place < k
        found.append(np.column_stack([row[first] + at, ids[column[first]], score[first]]))
    found = np.concatenate(found) if found else np.zeros((0, 3), np.int64)
    taken = pa.array(found[:, 0])
    return pa.table({"window": windows["window"].take(taken), "id": found[:, 1], "score": found[:, 2]})


class _Search:
    """A tree over all rows, and searches in it."""

    def __init__(self, rows: DataFrame):
        self.rows = rows
        dims = rows.agg(F.max(F.size("vector"))).first()[0] or 1
        sample = rows.select("vector").orderBy(F.xxhash64("id", "vector")).limit(SAMPLE).toArrow()["vector"].combine_chunks()
        tree = self.tree = _Tree(_matrix(sample, dims))
        for node in tree.nodes:
            node.least = np.full((len(node.points), len(node.points) + 1), np.inf)
            node.most = np.full((len(node.points), len(node.points) + 1), -1.0)
        # At most a few rows for each pair of split points, whatever the data.
        for r in (rows.select("vector").mapInArrow(lambda b: _ranges(b, tree), "node long, below long, point long, least double, most double")
                  .groupBy("node", "below", "point").agg(F.min("least").alias("least"), F.max("most").alias("most")).collect()):
            tree.nodes[r["node"]].least[r["below"], r["point"]] = r["least"]
            tree.nodes[r["node"]].most[r["below"], r["point"]] = r["most"]

        def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.append_column("leaf", pa.array(tree.place(_matrix(batch.column(2), tree.dims))))

        self.placed = written(rows.select("id", "label", "vector").mapInArrow(
            placed, "id long, label long, vector array<long>, leaf long"), "leaves")
        sizes = {r["leaf"]: r["count"] for r in self.placed.groupBy("leaf").count().collect()}
        self.slices = [sizes.get(leaf, 0) // SLICE + 1 for leaf in range(tree.leaves)]

    def _visits(self, windows: DataFrame, own: bool) -> DataFrame:
        """Windows with each leaf to search: the anchor's own one, or the others that may hold a score."""
        tree = self.tree

        def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x = _matrix(batch.column(3), tree.dims)
                home = tree.place(x)
                row, leaf = np.arange(len(x)), home
                if not own:
                    row, leaf = tree.visited(x, *(batch.column(i).to_numpy().astype(float) for i in (4, 5)))
                    row, leaf = row[leaf != home[row]], leaf[leaf != home[row]]
                if len(row):
                    yield batch.take(pa.array(row)).append_column("leaf", pa.array(leaf))

        return windows.select("window", "anchor", "anchor_label", "vector", "low", "high").mapInArrow(
            routed, "window long, anchor long, anchor_label long, vector array<long>, low long, high long, leaf long")

    def _found(self, windows: DataFrame, blocks: int, own: bool, k: int, same: bool) -> DataFrame:
        dims = self.tree.dims
        count = F.get(F.lit(self.slices), F.col("leaf").cast("int"))
        rows = self.placed.withColumns({
            "slice": F.pmod(F.xxhash64("id"), count.cast("long")), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))})
        visits = self._visits(windows, own).withColumns({
            "block": F.pmod(F.xxhash64("window"), F.lit(blocks)).cast("int"),
            "slice": F.explode(F.sequence(F.lit(0).cast("long"), count.cast("long") - 1))})
        keys = ["leaf", "slice", "block"]
        return rows.groupBy(*keys).cogroup(visits.groupBy(*keys)).applyInArrow(
            lambda a, b: _best(a, b, dims, k, same), "window long, id long, score long")

    def first(self, windows: DataFrame, k: int, same: bool) -> DataFrame:
        """The first ``k`` rows of each window (``window, id, score, place``), with the anchor's label or another one."""
        blocks = windows.count() // BLOCK + 1
        order = [F.desc("score"), F.asc("id")]
        near = cut_lineage(top_n_per_group(self._found(windows, blocks, True, k, same), ["window"], order, k, "place"))
        least = near.where(F.col("place") == k).select("window", F.col("score").alias("_least"))
        narrowed = windows.join(least, "window", "left").withColumn("low", F.greatest("low", F.coalesce("_least", "low")))
        rest = self._found(narrowed, blocks, False, k, same)
        return cut_lineage(top_n_per_group(near.drop("place").union(rest), ["window"], order, k, "place"))


def hard_negatives(vectors: DataFrame, anchor: Column, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                   positives: int = 5, negatives: int = 10, low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """For each anchor and each of its best ``positives``: the first ``negatives`` whose score is a part of the positive's.

    ``anchor`` says which rows are anchors. Scores are inner products of the vectors, whose
    components are multiplied by ``scale`` and rounded down. A negative has another label and a score from ``low`` to
    ``high`` percent of the positive's. Higher scores come first, ties by the smaller key.

    Rows without a key, label or vector, or with a component that is NULL or not finite, take no part.
    Of different lengths, the shorter vector counts as ending in zeros. Rows that share the anchor's key are no partners of it;
    other rows that share a key each count. Anchors without positives, or positives without such negatives, give no rows.
    """
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    taking = vectors.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & whole)
    rows = written(taking.select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("is_anchor")), "vectors")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if rows.isEmpty():
        return vectors.sparkSession.createDataFrame([], schema)
    search = _Search(rows)
    anchors = cut_lineage(rows.where("is_anchor").select(
        F.xxhash64("id", "label", "vector").alias("window"), F.col("id").alias("anchor"), F.col("label").alias("anchor_label"),
        "vector").dropDuplicates(["window"]))
    ends = F.lit(-(1 << 62)).alias("low"), F.lit(1 << 62).alias("high")
    best = search.first(anchors.select("*", *ends), positives, same=True)
    # A negative score's parts are greater than it, so that no window is left below zero.
    windows = cut_lineage(anchors.join(best.where("score >= 0"), "window").select(
        F.xxhash64("window", "place").alias("window"), "anchor", "anchor_label", "vector",
        F.expr(f"(score * {low} + 99) div 100").alias("low"), F.expr(f"(score * {high}) div 100").alias("high"),
        F.col("id").alias("positive"), "score"))
    found = search.first(windows.drop("positive", "score"), negatives, same=False)
    return windows.select("window", "anchor", "positive", F.col("score").alias("positive_score")).join(found, "window").select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), F.col("place").cast("int").alias("rank"),
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
