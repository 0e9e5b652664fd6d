"""Groups of near-copies: an exact similarity join in the metric space of Jaccard distance.

A document is its set of five-word shingles. Documents link when their sets share a
stated part of what both hold; groups are what links connect.

1. Documents with equal sets are one node.
2. Shingles are ranked from rare to frequent. Two nodes that link must share one of
   their rarest shingles, so those say who may lie near whom. The first node by id
   that holds such a shingle is the pivot for it, and all its holders join the
   pivot's region. A node near the border of regions is thereby in each of them.
3. Each region is joined by itself, again by pivots. A pivot is compared with the whole
   region. What lies within half the greatest distance of it is linked with each
   other by the triangle inequality, and is not compared again unless another
   pivot is near enough for links across. The rest goes on with the next pivot.
4. Regions return one row for each node. Links between regions meet in a graph.

Distances to pivots drawn from the corpus can't part documents that share nothing
with any of them, as most do: all lie at distance 1. Hence the regions of step 2.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.graph import connected_components
from starmart.session import cut_lineage

SHINGLE = 5
CELLS = 1 << 20  # counters of the frequency table, 4 MB whatever the corpus
REGION_SHINGLES = 4_000_000  # a region with more is joined by pairs of blocks
FILTER_BITS = 1 << 27  # of the filter of sought documents, 16 MB whatever the corpus
MOST_BROADCAST = 500_000  # pairs of two numbers
TABLES_ADDED = 256  # frequency tables that one task adds up at once

_BYTES = np.array([b + 33 if 0x41 <= b <= 0x5A else b + 1 for b in range(256)], np.uint64)
_SPACE = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])
_BASE = 0x9E3779B97F4A7C15
_PLACES = np.array([0xD6E8FEB86659FD93, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n, base, np.uint64)]))


def _word_hashes(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of joined UTF-8 texts, A-Z in lower case, and where it starts.

    ``first`` holds where texts begin; words don't reach over that. Sums of powers give
    every word's polynomial hash at once.
    """
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[first] = inside[first]
    starts = np.flatnonzero(begins)
    stops = np.append(~inside, True)
    stops[first] = True
    stops = np.flatnonzero(stops)
    ends = stops[np.searchsorted(stops, starts, side="right")]
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * _powers(_BASE, len(data))[:len(data)]))
    return _mixed((sums[ends] - sums[starts]) * _powers(pow(_BASE, -1, 1 << 64), len(data))[starts]), starts


def shingle_sets(texts: pa.Array, chunk: int = 1 << 20) -> Iterator[np.ndarray]:
    """The set of shingles of each text, as sorted 64-bit hashes.

    Texts with fewer than five words have one shingle of all their words; NULL and
    texts without words have none.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(texts):
        end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + chunk, side="right")) - 1)
        places = offsets[at:end + 1] - offsets[at]
        part = data[offsets[at]:offsets[end]]
        begun = places[:-1][np.diff(places) > 0]
        words, starts = _word_hashes(part, begun) if len(part) else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
        n = len(words) - SHINGLE + 1
        runs = _mixed(sum(words[i:n + i] * _PLACES[i] for i in range(SHINGLE))) if n > 0 else words[:0]
        limits = np.searchsorted(starts, places)
        for a, b in zip(limits[:-1].tolist(), limits[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(runs[a:b - SHINGLE + 1])
            else:
                yield _mixed((words[a:b] * _PLACES[:b - a]).sum(keepdims=True) + np.uint64(b - a))[:b - a]
        at = end


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _node(shingles: np.ndarray) -> int | None:
    """A document's node: a hash of its set, NULL for the empty set."""
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's set size and node; then how many shingles fell into each cell of the frequency table."""
    names, cells = ["id", "copy", "size", "node", "part", "task", "counts"], np.zeros(CELLS, np.int32)
    for batch in batches:
        sizes, nodes, held = [], [], []
        for s in shingle_sets(batch.column(2)):
            sizes.append(len(s))
            nodes.append(_node(s))
            held.append(s)
            if len(held) == 1000:
                cells += np.bincount((np.concatenate(held) % CELLS).astype(np.int64), minlength=CELLS).astype(np.int32)
                held = []
        if held:
            cells += np.bincount((np.concatenate(held) % CELLS).astype(np.int64), minlength=CELLS).astype(np.int32)
        none = pa.nulls(len(sizes), pa.int32())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(
            nodes, pa.int64()), none, none, pa.nulls(len(sizes), pa.binary())], names)
    parts = cells.reshape(64, -1)
    none = pa.nulls(len(parts), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, none, none, pa.array(range(len(parts)), pa.int32()), pa.array(
        [TaskContext.get().partitionId()] * len(parts), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary())], names)


def _added(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(x.as_py(), np.int32).astype(np.int64) for x in table["counts"])
    ranks = np.minimum(total, np.iinfo(np.int32).max).astype(np.int32)
    return pa.table({"part": table["part"][:1], "task": table["task"][:1], "counts": pa.array([ranks.tobytes()], pa.binary())})


def _table(pieces: DataFrame) -> bytes:
    """The frequency table of the corpus from the tables of all tasks, added up level by level; empty without any."""
    tasks = (pieces.agg(F.max("task")).first()[0] or 0) + 1
    while True:
        pieces = pieces.withColumn("task", F.floor(F.col("task") / TABLES_ADDED).cast("int")).groupBy("part", "task").applyInArrow(
            lambda t: _added(t), "part int, task int, counts binary")
        tasks = -(-tasks // TABLES_ADDED)
        if tasks == 1:
            return b"".join(bytes(r["counts"]) for r in pieces.orderBy("part").collect())


def _filter(ids: DataFrame) -> bytes:
    """A bit for each hash ``bit`` in ``ids``, so that other documents can be left out where they are read."""
    width = FILTER_BITS // 1024

    def fill(table: pa.Table) -> pa.Table:
        bits = np.zeros(width, np.uint8)
        bits[table["bit"].to_numpy() % width] = 1
        return pa.table({"part": table["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()], pa.binary())})

    parts = ids.distinct().withColumn("part", F.floor(F.col("bit") / width).cast("int")).groupBy("part").applyInArrow(
        fill, "part int, bits binary")
    found = {r["part"]: bytes(r["bits"]) for r in parts.collect()}
    return b"".join(found.get(part, bytes(width // 8)) for part in range(1024))


def _prefix(size: int, percent: int) -> int:
    """So many of its rarest shingles are sure to hold one of any set that it links with."""
    return size - (percent * size + 99) // 100 + 1


def _sets(docs: DataFrame, side: DataFrame, few: bool) -> DataFrame:
    """``side`` with the packed ``shingles`` of its documents. Texts stay where they are, however many there are.

    A few documents are sought by a broadcast of ``side``. Of more, a filter of fixed size leaves
    out most others, and the sets of the rest meet ``side`` in a shuffle.
    """
    spark = docs.sparkSession
    bit = F.xxhash64("id", "copy").bitwiseAND(F.lit(FILTER_BITS - 1)).alias("bit")
    held = None if few else spark.sparkContext.broadcast(_filter(side.select(F.col("_id").alias("id"), F.col("_copy").alias("copy")).select(bit)))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if held:
                at = batch.column(3).to_numpy()
                batch = batch.filter(pa.array((np.frombuffer(held.value, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(
                    [s.tobytes() for s in shingle_sets(batch.column(2))], pa.binary())], ["id", "copy", "shingles"])

    def matched(rows: DataFrame, others: DataFrame, how: str = "inner") -> DataFrame:
        return rows.join(others, (rows["copy"] == others["_copy"]) & rows["id"].eqNullSafe(others["_id"]), how)

    rows = docs.select("id", "copy", "text", bit)
    if few:
        rows, side = matched(rows, F.broadcast(side.select("_id", "_copy")), "left_semi"), F.broadcast(side)
    return matched(rows.mapInArrow(packed, "id long, copy long, shingles binary"), side)


class _Region:
    """Joins the sets of one region by pivots."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.percent, self.sizes = percent, np.array([len(s) for s in sets])
        self.starts = np.concatenate([[0], np.cumsum(self.sizes)])
        _, self.held = np.unique(np.concatenate(sets), return_inverse=True)
        self.parent = np.arange(len(sets))

    def likeness(self, pivot: int) -> tuple[np.ndarray, np.ndarray]:
        """Sizes of the intersection and union of the pivot with every set."""
        marked = np.zeros(self.held.max() + 1, np.int64)
        marked[self.held[self.starts[pivot]:self.starts[pivot + 1]]] = 1
        both = np.add.reduceat(marked[self.held], self.starts[:-1])
        return both, self.sizes + self.sizes[pivot] - both

    def groups(self) -> np.ndarray:
        """The first member of each set's group."""
        # In percent, the greatest distance of linked sets; sets within half of it of a pivot link with each other.
        reach = 100 - self.percent
        ball_of = np.full(len(self.sizes), -1)
        pivots, near = np.zeros(0, np.int64), []

        def compare(q: int) -> tuple[np.ndarray, np.ndarray]:
            both, union = self.likeness(q)
            linked = np.flatnonzero(100 * both >= self.percent * union)
            groups = np.unique(self.parent[linked])
            if len(groups) > 1:
                self.parent[np.isin(self.parent, groups)] = groups[0]
            return both, union

        for q in range(len(self.sizes)):
            if ball_of[q] >= 0:
                continue
            both, union = compare(q)
            ball_of[(200 * (union - both) <= reach * union) & (ball_of < 0)] = q
            close = pivots[100 * (union - both)[pivots] <= 2 * reach * union[pivots]]
            near.append(np.stack([close, np.full(len(close), q)], axis=1))
            pivots = np.append(pivots, q)
        # Members of two balls may link although their pivots don't, if the balls are close. Pivots are done.
        others = np.bincount(ball_of, minlength=len(ball_of)) > 1
        pairs = np.concatenate(near)
        compared = set(pivots.tolist())
        for p, q in pairs[others[pairs].all(axis=1)].tolist():
            if self.parent[p] != self.parent[q]:
                for x in min((np.flatnonzero(ball_of == x).tolist() for x in (p, q)), key=len):
                    if x not in compared:
                        compared.add(x)
                        compare(x)
        return self.parent


def _links(docs: DataFrame, info: DataFrame, ranks: bytes, percent: int) -> DataFrame:
    """Pairs (``src``, ``dst``) of nodes that connect the nodes of each group."""
    spark = docs.sparkSession
    shared_ranks = spark.sparkContext.broadcast(ranks)

    def rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks, seen = np.frombuffer(shared_ranks.value, np.int32), set()
        for batch in batches:
            out: list[tuple] = []
            for s in shingle_sets(batch.column(2)):
                node = _node(s)
                if node is None or node in seen:
                    continue
                seen.add(node)
                n = _prefix(len(s), percent)
                out.append((s[np.argsort(ranks[(s % CELLS).astype(np.int64)], kind="stable")[:n]], node, len(s), n))
            if out:
                counts = [n for *_, n in out]
                yield pa.RecordBatch.from_arrays([
                    _long(np.concatenate([s for s, *_ in out])), pa.array(np.repeat([x[1] for x in out], counts)),
                    pa.array(np.repeat([x[2] for x in out], counts).astype(np.int32)),
                    pa.array(np.concatenate([np.arange(n, dtype=np.int32) for n in counts]))],
                    ["shingle", "node", "size", "place"])

    tokens = docs.mapInArrow(rare, "shingle long, node long, size int, place int")
    shared = (tokens.groupBy("shingle").agg(F.min("node").alias("_a"), F.max("node").alias("_b"))
              .where("_a != _b").select("shingle"))
    # Sets that link differ in size by the stated part at most. By classes of size, holders of a shingle meet
    # those of their own class, the next and the last one, if enough shingles follow in both to link.
    step = 100 / percent
    level = F.floor(F.log(F.col("size")) / F.log(F.lit(step)))

    def meets(key: Column, least: Column) -> Column:
        enough = (100 + percent) * (F.col("size") - F.col("place")) >= percent * (F.col("size") + least * (1 - 1e-9))
        return F.when(enough, key)

    keys = F.array(meets(2 * level, F.pow(F.lit(step), level)), meets(2 * level + 1, F.pow(F.lit(step), level + 1)),
                   meets(2 * level - 1, F.col("size") / step))
    holders = cut_lineage(tokens.join(shared, "shingle").select("shingle", "node", F.explode(F.array_compact(keys)).alias("key")))
    pivots = (holders.groupBy("shingle", "key").agg(F.min("node").alias("pivot"), F.max("node").alias("_b"))
              .where("pivot != _b").drop("_b"))
    members = cut_lineage(holders.join(pivots, ["shingle", "key"]).select("pivot", "node").distinct())

    sizes = info.groupBy("node").agg(F.min("size").alias("size"), F.min(F.struct("id", "copy")).alias("one"))
    sized = members.join(sizes, "node")
    blocks = cut_lineage(sized.groupBy("pivot").agg(F.ceil(F.sum("size") / REGION_SHINGLES).alias("blocks")))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda other: F.struct(
        F.col("pivot"), F.least(own, other).alias("a"), F.greatest(own, other).alias("b")))
    regions = F.filter(pairs, lambda p: (p["a"] != p["b"]) | (F.col("blocks") == 1))
    wanted = cut_lineage(sized.join(blocks, "pivot").select("node", "one", F.explode(regions).alias("region"))
                         .groupBy("node").agg(F.first("one").alias("one"), F.collect_set("region").alias("regions")))
    side = wanted.select("node", "regions", "one.*").withColumnsRenamed({"id": "_id", "copy": "_copy"})
    sets = _sets(docs, side, wanted.count() <= MOST_BROADCAST)

    def join(table: pa.Table) -> pa.Table:
        nodes, first = np.unique(table["node"].to_numpy(), return_index=True)
        held = table["shingles"]
        groups = _Region([np.frombuffer(held[int(i)].as_py(), np.uint64) for i in first], percent).groups()
        return pa.table({"src": nodes, "dst": nodes[groups]})

    return (sets.select("node", "shingles", F.explode("regions").alias("r")).select("node", "shingles", "r.*")
            .groupBy("pivot", "a", "b").applyInArrow(join, "src long, dst long").where("src != dst").distinct())


def groups(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """One row for each document: ``id``, ``copy`` (a hash of its text), ``size`` of its set and ``group``.

    Two documents link when their intersection holds ``percent`` of their union. The
    group is the smallest id that links lead to. Documents without words are alone;
    an empty table gives an empty one. Rows may share an id or have none: a group's
    id is then the smallest one that isn't NULL.
    """
    return _grouped(docs, key, text, percent).drop("label")


def _grouped(docs: DataFrame, key: str, text: str, percent: int) -> DataFrame:
    """The rows of ``groups`` with a ``label`` that parts groups whose smallest ids are equal.

    For documents without words it's the hash of the text.
    """
    docs = docs.select(F.col(key).cast("long").alias("id"), F.xxhash64(text).alias("copy"), F.col(text).alias("text"))
    surveyed = cut_lineage(docs.mapInArrow(
        _survey, "id long, copy long, size long, node long, part int, task int, counts binary"))
    info = surveyed.where("part is null").select("id", "copy", "size", "node")
    table = _table(surveyed.where("part is not null").select("part", "task", "counts"))
    if not table:
        return info.select("id", "copy", "size", F.col("id").alias("group"), F.col("copy").alias("label"))
    edges = cut_lineage(_links(docs, info, table, percent))
    ends = edges.select(F.col("src").alias("id")).union(edges.select("dst")).distinct()
    labels = connected_components(ends, edges).withColumnRenamed("id", "node")
    nodes = info.where("node is not null").groupBy("node").agg(F.min("id").alias("_first"))
    linked = nodes.join(labels, "node")
    firsts = linked.groupBy("label").agg(F.min("_first").alias("_group"))
    named = nodes.join(linked.join(firsts, "label").select("node", "_group", "label"), "node", "left").select(
        "node", F.coalesce("_group", "_first").alias("_group"), F.coalesce("label", "node").alias("label"))
    return info.join(named, "node", "left").select(
        "id", "copy", "size", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("_group")).alias("group"),
        F.coalesce("label", "copy").alias("label"))


def one_of_each_group(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """``docs`` with a single row of each group, one with the group's id, and with the columns of ``docs``.

    Rows without words are alone, so only those that repeat another's id and text go.
    """
    found = cut_lineage(_grouped(docs, key, text, percent))
    first = F.col("id").eqNullSafe(F.col("group"))
    # Rows that share their group's id: those with the smallest hash of a text stay, and one of them in the end.
    shared = cut_lineage(found.where(first & (F.col("id").isNotNull() | (F.col("size") > 0))).groupBy("label", "id").agg(
        F.min("copy").alias("_least"), F.count("*").alias("_rows")).where("_rows > 1"))
    gone = found.where(~first).select(F.col("id").alias("_id"), F.col("copy").alias("_copy"))
    repeated = not shared.isEmpty()
    if repeated:
        others = found.join(shared.withColumnRenamed("id", "_id"), "label").where(
            F.col("id").eqNullSafe(F.col("_id")) & (F.col("copy") != F.col("_least")))
        gone = gone.union(others.select("id", "copy"))
    kept = _matched(docs, key, text, cut_lineage(gone.distinct()), "left_anti")
    if not repeated:
        return kept
    pairs = shared.select(F.col("id").alias("_id"), F.col("_least").alias("_copy")).distinct()
    hashed = max(docs.columns, key=len) + "_hash"  # no column of the table has this name
    once = _matched(kept, key, text, pairs, "left_semi").withColumn(hashed, F.xxhash64(text)).dropDuplicates([key, hashed])
    return _matched(kept, key, text, pairs, "left_anti").unionByName(once.drop(hashed))


def _matched(docs: DataFrame, key: str, text: str, pairs: DataFrame, how: str) -> DataFrame:
    """``docs`` joined with pairs of an id and a text's hash."""
    side = F.broadcast(pairs) if pairs.count() <= MOST_BROADCAST else pairs
    return docs.join(side, docs[key].eqNullSafe(side["_id"]) & (F.xxhash64(docs[text]) == side["_copy"]), how)
