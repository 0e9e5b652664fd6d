"""Mixing sources to target weights.

Every document has a fixed hash. From each source the mix takes whole copies of
all documents, and once more those whose hash lies under the source's threshold.
Thresholds come from histograms: words are summed by source and hash bucket, the
running sum shows the bucket in which the budget ends, and only that bucket is
split again. No documents are sorted, a smaller budget takes a subset of what a
larger one takes, and every run takes the same documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import WORD, whole
from starmart.operators.keys import with_dense_key
from starmart.session import cut_lineage

HASH_BITS, STEP_BITS = 60, 12
MOST_BROADCAST = 50_000  # sources; beyond this the join is left to adaptive execution


def size_in_words(text: str | Column) -> Column:
    """Number of words of a text; NULL has none."""
    return F.regexp_count(whole(text), F.lit(WORD)).cast("long")


def place(*columns: str) -> Column:
    """A document's fixed place among all hashes. Rows equal in ``columns`` share it."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 64 - HASH_BITS)


def targets(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """Per source (``source``, ``source_size``, ``target``) of ``sized`` (``source``, ``size``).

    Sources in code point order, NULL last, take ``weights`` in turn and share
    the size of all documents by them. A target stops at ``most`` times its
    source's size; what is left over is shared again by weight until none is above.
    """
    sources = with_dense_key(sized.groupBy("source").agg(F.sum("size").alias("source_size")),
                             "_rank", [F.asc_nulls_last("source")])
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("_rank") - 1) % len(weights)).cast("int"))
    sources = cut_lineage(sources.select("source", "source_size", weight.alias("_weight")))
    unit, stopped = 0.0, -1
    while True:
        full = F.col("_weight") * unit > most * F.col("source_size")
        row = sources.agg(F.count_if(full).alias("stopped"), F.sum("source_size").alias("all"),
                          F.sum(F.when(full, most * F.col("source_size")).otherwise(0.0)).alias("given"),
                          F.sum(F.when(~full, F.col("_weight"))).alias("weight")).first()
        if row["stopped"] == stopped:
            break
        stopped = row["stopped"]
        unit = ((row["all"] or 0) - (row["given"] or 0)) / row["weight"] if row["weight"] else unit
    return sources.select("source", "source_size", F.least(
        F.col("_weight") * unit, most * F.col("source_size")).alias("target"))


def _with_sources(rows: DataFrame, sources: DataFrame, n_sources: int) -> DataFrame:
    """Join by source, NULL included, without moving ``rows`` while the sources are few."""
    side = sources.withColumnRenamed("source", "_source")
    side = F.broadcast(side) if n_sources <= MOST_BROADCAST else side
    return rows.join(side, rows["source"].eqNullSafe(side["_source"])).drop("_source")


def thresholds(placed: DataFrame, goals: DataFrame) -> DataFrame:
    """Add ``copies`` and ``below`` to ``goals``: whole copies, and the hash under which documents come once more.

    ``placed`` has ``source``, ``size`` and ``place``. What is taken differs from the
    target by half the size of one document at most (of one group of equal rows).
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = cut_lineage(goals.withColumns({"copies": copies.cast("long"), "below": F.lit(0).cast("long")}).withColumns({
        "_left": F.col("target") - F.col("copies") * F.col("source_size"), "_open": F.col("source_size") > 0}))
    n_sources = state.count()
    for used in range(0, HASH_BITS, STEP_BITS):
        if state.where("_open").isEmpty():
            break
        wide, width = 1 << (HASH_BITS - used), 1 << (HASH_BITS - used - STEP_BITS)
        inside = _with_sources(placed, state.where("_open").select("source", "below", "_left"), n_sources).where(
            (F.col("place") >= F.col("below")) & (F.col("place") - F.col("below") < wide))
        buckets = inside.groupBy("source", "_left", F.shiftright("place", width.bit_length() - 1).alias("_bucket")).agg(
            F.sum("size").alias("_size"), (F.min("place") == F.max("place")).alias("_single"))
        so_far = F.sum("_size").over(Window.partitionBy("source").orderBy("_bucket"))
        ends = (buckets.withColumn("_after", so_far).where(F.col("_after") > F.col("_left"))
                .groupBy("source").agg(F.min_by(F.struct("_bucket", "_size", "_after", "_single"), "_bucket").alias("_end")))
        end, left = F.col("_end"), F.col("_left") - (F.col("_end")["_after"] - F.col("_end")["_size"])
        start = end["_bucket"] * width
        last = end["_single"] | F.lit(width == 1)
        ends = ends.withColumnRenamed("source", "_source")
        state = cut_lineage(state.join(ends, state["source"].eqNullSafe(ends["_source"]), "left").select(
            "source", "source_size", "target", "copies",
            F.when(end.isNull(), F.col("below"))
            .when(last & (left >= end["_size"] / 2), start + width).otherwise(start).alias("below"),
            F.when(end.isNull(), F.col("_left")).otherwise(left).alias("_left"),
            (F.col("_open") & end.isNotNull() & ~last).alias("_open")))
    return state.drop("_left", "_open")


def taken(placed: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0) -> DataFrame:
    """``placed`` (``source``, ``size``, ``place`` and others) with ``source_size``, ``target`` and ``times``.

    ``times`` says how often the mix takes the document. An empty table stays empty.
    """
    placed = cut_lineage(placed)
    goals = thresholds(placed, targets(placed, weights, most))
    return _with_sources(placed, goals, goals.count()).withColumn(
        "times", F.col("copies") + F.when(F.col("place") < F.col("below"), 1).otherwise(0)).drop("copies", "below")


def mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most: float = 3.0,
        source: str = "source", text: str = "text", key: str = "doc_id") -> DataFrame:
    """The mixed corpus: rows of ``docs`` as often as the mix takes them, with the columns of ``docs``.

    Documents without words are left out, since they take no part in the sizes.
    Exact copies of a row are taken or left together.
    """
    def placed(*more: Column) -> DataFrame:
        return docs.select(F.col(source).alias("source"), size_in_words(text).alias("size"),
                           place(key, text).alias("place"), *more)

    small = cut_lineage(placed())
    goals = thresholds(small, targets(small, weights, most))
    rows = _with_sources(placed(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")), goals, goals.count())
    times = F.col("copies") + F.when(F.col("place") < F.col("below"), 1).otherwise(0)
    return (rows.where((F.col("size") > 0) & (times > 0))
            .select("_doc", F.explode(F.sequence(F.lit(1).cast("long"), times))).select("_doc.*"))
