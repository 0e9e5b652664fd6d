"""How the sources of a corpus differ in the words that they use.

Each task sorts pointers to the words of its texts, not the words: equal words come to lie
next to each other, and each run of them says how often and in how many documents a source
uses the word. Only these sums are shuffled. A source's share of a word is compared with
the share in its whole language, which lists the words that mark it, and with the other
sources, which shows who lies far from whom. Shares are whole numbers of billionths, so
results don't depend on the order of sums.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.text import whole, written
from starmart.operators.topn import top_n_per_group

UNIT = 1_000_000_000
SHARD = 1 << 23  # bytes of text sorted at a time
SLICE = 4096  # words compared between all sources of a language at a time

# Words are runs of ASCII letters and of all characters beyond ASCII; A-Z count as a-z.
_IN_WORD = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_LOWER = np.array([b + 32 if 0x41 <= b <= 0x5A else b for b in range(256)], np.uint8)
_FIRST_BYTES = np.array([(1 << 64) - (1 << (64 - 8 * n)) for n in range(9)], np.uint64)


def _shards(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows of about ``SHARD`` bytes of text each, one row at least."""
    ends = np.cumsum(pc.binary_length(batch.column(2)).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(batch):
        stop = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SHARD, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def _sorted_words(lower: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words by their bytes, and the places in it where another word begins.

    Words are compared by slices of eight bytes. Each round sorts only the runs that are
    still equal and have more bytes. Equal words stay in the order of the text.
    """
    slices = np.ndarray(len(lower) - 7, ">u8", lower, strides=(1,))

    def keys(words: np.ndarray, depth: int) -> np.ndarray:
        left = np.clip(sizes[words] - depth, 0, 8)
        return slices[np.minimum(starts[words] + depth, len(slices) - 1)].astype(np.uint64) & _FIRST_BYTES[left]

    first = keys(np.arange(len(starts)), 0)
    order = np.argsort(first, kind="stable")
    new = np.append(True, np.diff(first[order]) != 0)
    depth = 8
    while True:
        alone = new & np.append(new[1:], True)
        open_ = np.flatnonzero((sizes[order] >= depth) & ~alone)
        if not len(open_):
            return order, new
        words, run = order[open_], np.cumsum(new)[open_]
        key = keys(words, depth)
        within = np.lexsort((key, run))
        order[open_] = words[within]
        new[open_[1:]] |= np.diff(key[within]) != 0
        # A run's first word keeps its mark; a mark between two runs was there before.
        depth += 8


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of texts (lang, source, text): each source's words with their occurrences and documents."""
    for shard in (s for batch in batches for s in _shards(batch)):
        shard = pa.table(shard).sort_by([(shard.schema.names[0], "ascending"), (shard.schema.names[1], "ascending")]).combine_chunks()
        langs, sources, texts = (shard.column(i).combine_chunks() for i in range(3))
        texts = texts.cast(pa.large_string())
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        inside = np.append(_IN_WORD[data], False)
        begins, stops = inside.copy(), ~inside
        begins[1:] &= ~inside[:-1]
        begins[offsets] = inside[offsets]
        stops[offsets] = True
        starts, stops = np.flatnonzero(begins), np.flatnonzero(stops)
        if not len(starts):
            continue
        sizes = stops[np.searchsorted(stops, starts, side="right")] - starts
        lower = np.append(_LOWER[data], np.zeros(8, np.uint8))
        order, new = _sorted_words(lower, starts, sizes)
        doc = np.searchsorted(offsets, starts[order], side="right") - 1
        group = np.cumsum(np.append(0, _differs(langs) | _differs(sources)))[doc]
        new_doc = new | np.append(True, np.diff(doc) != 0)
        segments = np.flatnonzero(new | np.append(True, np.diff(group) != 0))
        owner = pa.array(doc[segments])
        yield pa.RecordBatch.from_arrays([
            langs.take(owner), sources.take(owner), _strings(lower, starts[order[segments]], sizes[order[segments]]),
            pa.array(np.diff(np.append(segments, len(order)))), pa.array(np.add.reduceat(new_doc.astype(np.int64), segments))],
            ["lang", "source", "term", "n", "docs"])


def _differs(values: pa.Array) -> np.ndarray:
    """Whether each value but the first differs from the one before."""
    return pc.not_equal(values[1:], values[:-1]).to_numpy(zero_copy_only=False).astype(bool)


def _strings(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    ends = np.cumsum(sizes)
    places = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
    offsets = np.append(0, ends).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[places])]).cast(pa.string())


def _share(n: Column, total: Column, terms: Column) -> Column:
    """``1 + floor(UNIT * (n + 1) / (total + terms))``, exact also for counts beyond 10^9."""
    return F.lit(1) + F.call_function("div", (n + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)"), (total + terms).cast("decimal(20,0)"))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _between_sources(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances between all sources of a language over a slice of its words."""
    names, parts = groups["source"].combine_chunks(), []
    totals, kept = groups["total"].to_numpy(), groups["terms"].to_numpy()
    sums = np.zeros((len(names), len(names)), np.int64)
    step = max(1, (1 << 21) // len(names))
    for at in range(0, len(terms), step):
        held = terms["held"].slice(at, step).combine_chunks()
        n = np.zeros((len(held), len(names)), np.int64)
        flat = held.flatten()
        n[pc.list_parent_indices(held).to_numpy(), pc.index_in(flat.field("source"), names).to_numpy()] = flat.field("n").to_numpy()
        left, share = n + 1, np.zeros_like(n)
        for _ in range(3):  # three digits at a time, so that no product overflows
            left = left * 1000
            share = share * 1000 + left // (totals + kept)
            left %= totals + kept
        share += 1
        for i in range(len(names)):
            gap = share[:, i:i + 1] - share
            sums[i] += (gap * gap // share).sum(axis=0)
    for i in range(len(names)):
        others = np.flatnonzero(np.arange(len(names)) != i)
        parts.append(pa.table({"lang": groups["lang"].combine_chunks().take(pa.array(others)), "source": names.take(pa.array(np.full(len(others), i))),
                               "item": names.take(pa.array(others)), "value": sums[i, others]}))
    return pa.concat_tables(parts)


def divergence(docs: DataFrame, lang: str = "lang", source: str = "source", text: str = "text",
               min_docs: int = 3, top: int = 200) -> DataFrame:
    """What sets each source apart, by language: ``lang, source, part, item, value, rank``.

    Rows with ``part`` "term" list the ``top`` words that a source uses more than its language does,
    rows with "pair" all other sources of the language, the most distant first. With shares
    p and q of a word, the distance is (p - q)^2 / q. Words count from ``min_docs`` documents
    of the language on. NULL counts as the empty text, in all three columns. A source without
    such words still has its pairs; an empty table gives an empty one. Ties follow the item's bytes.
    """
    docs = docs.select(whole(lang).alias("lang"), whole(source).alias("source"), whole(text).alias("text"))
    counted = docs.mapInArrow(_word_counts, "lang string, source string, term string, n long, docs long")
    counts = counted.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = written(counts.groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("held")).where(F.col("docs") >= min_docs), "terms")
    uses = terms.select("lang", "term", F.explode("held").alias("_u")).select("lang", "term", "_u.*")

    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = written(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kept, "lang", "left")
                     .na.fill(0, ["total", "terms"]), "groups")
    langs = written(groups.groupBy("lang").agg(F.sum("total").alias("all"), F.max("terms").alias("terms")), "langs")

    p, q = _share(F.col("n"), F.col("total"), F.col("terms")), _share(F.col("n_all"), F.col("all"), F.col("terms"))
    in_all = terms.select("lang", "term", F.aggregate("held", F.lit(0).cast("long"), lambda s, h: s + h["n"]).alias("n_all"), F.explode("held").alias("_u"))
    marks = (in_all.select("lang", "term", "n_all", "_u.*").join(langs.select("lang", "all"), "lang").join(groups, ["lang", "source"])
             .select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q")).where("p > q")
             .select("lang", "source", "item", _distance(F.col("p"), F.col("q")).alias("value")))

    slices = (F.floor(F.col("terms") / SLICE) + 1).cast("long")
    dealt = terms.join(langs.select("lang", slices.alias("_slices")), "lang").select(
        "lang", F.pmod(F.xxhash64("term"), F.col("_slices")).alias("slice"), "held")
    sides = groups.select("*", F.explode(F.sequence(F.lit(0).cast("long"), slices - 1)).alias("slice"))
    pairs = dealt.groupBy("lang", "slice").cogroup(sides.groupBy("lang", "slice")).applyInArrow(
        _between_sources, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (top_n_per_group(marks, ["lang", "source"], [F.desc("value"), F.asc("item")], top, "rank").withColumn("part", F.lit("term"))
            .unionByName(pairs.withColumns({"rank": F.row_number().over(order), "part": F.lit("pair")}))
            .select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank")))
