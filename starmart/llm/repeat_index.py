"""Long passages that repeat anywhere in a corpus, found with a family of sorted suffix lists.

A passage counts as repeated when ``length`` bytes of it also start at another place, in
the same text or in another. Sorting the suffixes of every byte would take many times
the corpus, so only anchors count: of the places in a window of ``length`` bytes, the
one whose next ``CORE`` bytes hash lowest. What a window holds decides its anchor alone, so
equal windows have equal anchors, about one for every hundred bytes.

1. New texts get a list of the suffixes that start at their anchors, each with the range
   of windows it stands for. Suffixes are ordered by the hash of their first ``CORE`` bytes.
2. The list is merged with the levels that are not much larger than what has been merged so far, and
   scanned against the larger ones. A text is thus merged about as often as the
   number of levels, which grows with the logarithm of the corpus.
3. Suffixes that agree in their first bytes are compared further: windows whose common text
   repeats as a whole are settled at once, others by ever smaller ranges, the last of
   them single windows. No list of a suffix's partners is ever made, so passages that
   a third of all texts share cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import whole
from starmart.session import new_run_folder

CORE = 200  # bytes by which suffixes are ordered
PIECE = 1 << 19  # bytes read at a time
_PLACE = np.uint64((1 << 22) - 1)  # room for a place in a piece, beside the hash
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(0).integers(0, 1 << 64, 256, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@cache
def _powers(base: int, doublings: int) -> np.ndarray:
    return np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full((1 << doublings) - 1, base, np.uint64)]))


class _Hashed:
    """Hashes of any stretches of some bytes, from sums of powers."""

    def __init__(self, data: np.ndarray):
        size = max(int(len(data)).bit_length(), 20)
        self.back = _powers(pow(_BASE, -1, 1 << 64), size)
        self.sums = np.append(np.uint64(0), np.cumsum(_BYTES[data] * _powers(_BASE, size)[:len(data)]))

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Joined stretches of UTF-8 texts: their bytes, and the row, first byte and size of each stretch.

    Long texts are cut so that every window lies in exactly one stretch.
    """
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    held: list[tuple[int, int, int]] = []
    size = 0
    for row in np.flatnonzero(np.diff(offsets) >= length).tolist():
        n = int(offsets[row + 1] - offsets[row])
        for at in range(0, n - length + 1, PIECE):
            held.append((row, at, min(n - at, PIECE + length - 1)))
            size += held[-1][2]
            if size >= PIECE:
                yield _joined(data, offsets, held)
                held, size = [], 0
    if held:
        yield _joined(data, offsets, held)


def _joined(data: np.ndarray, offsets: np.ndarray, held: list) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    rows, at, sizes = np.array(held, np.int64).T
    starts = offsets[rows] + at
    return np.concatenate([data[a:b] for a, b in zip(starts.tolist(), (starts + sizes).tolist())]), rows, at, sizes


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive keys."""
    blocks = np.concatenate([keys, np.full(-len(keys) % width, ~np.uint64(0))]).reshape(-1, width)
    before = np.minimum.accumulate(blocks, axis=1).ravel()
    after = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - width + 1
    return np.minimum(after[:n], before[width - 1:width - 1 + n])


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


RANGE = ["id", "copy", "anchor", "first", "last"]  # a suffix and the windows that it stands for


def _suffixes(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Of each text (id, copy, text): the suffixes at its anchors."""
    for batch in batches:
        for data, rows, at, sizes in _pieces(batch.column(2), length):
            hashed, ends = _Hashed(data), np.cumsum(sizes)
            places = np.arange(len(data) - CORE + 1)
            keys = hashed.of(places, places + CORE) & ~_PLACE | places.astype(np.uint64)
            anchors = (_lowest(keys, length - CORE + 1) & _PLACE).astype(np.int64)
            windows = np.flatnonzero(np.arange(len(anchors)) + length <= np.repeat(ends, sizes)[:len(anchors)])
            cuts = np.flatnonzero(np.diff(anchors[windows])) + 1
            first, last = windows[np.append(0, cuts)], windows[np.append(cuts, len(windows)) - 1]
            anchor = anchors[first]
            piece = np.searchsorted(ends, first, side="right")
            shift = at[piece] - (ends - sizes)[piece]
            owner = pa.array(rows[piece])
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(owner), batch.column(1).take(owner), *[pa.array(x + shift) for x in (anchor, first, last)],
                _long(hashed.of(anchor, anchor + CORE)), _long(hashed.of(first, last + length))], [*RANGE, "core", "whole"])


def _parts(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[pa.RecordBatch]:
    """Cuts ranges of windows, given with their text, by their distance to the anchor, into parts of ``size`` windows.

    ``core`` is the text that all windows of a full part share, ``whole`` the text that they cover.
    """
    for batch in (b.slice(at, 1000) for b in batches for at in range(0, len(b), 1000)):
        texts = batch.column(5).cast(pa.large_binary())
        begins = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
        hashed = _Hashed(np.frombuffer(texts.buffers()[2] or b"", np.uint8)[begins[0]:begins[-1]])
        anchor, first, last = (batch.column(i).to_numpy() for i in (2, 3, 4))
        nearest = (anchor - last) // size
        counts = (anchor - first) // size - nearest + 1
        row = np.repeat(np.arange(len(anchor)), counts)
        part = nearest[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        high = anchor[row] - part * size
        low = high - size + 1
        start, end = np.maximum(low, first[row]), np.minimum(high, last[row])
        shift = (begins[:-1] - begins[0] - first)[row]
        yield pa.RecordBatch.from_arrays([
            batch.column(0).take(pa.array(row)), batch.column(1).take(pa.array(row)), pa.array(anchor[row]), pa.array(start),
            pa.array(end), _long(hashed.of(high + shift, low + length + shift)),
            _long(hashed.of(start + shift, end + length + shift))], [*RANGE, "core", "whole"])


def _merged(lists: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, lists).groupBy("core").agg(F.sum("n").alias("n"), F.max("new").alias("new"))


class RepeatIndex:
    """Suffix lists of all texts added so far, in levels of growing size below ``folder``.

    ``key`` names the column that identifies a text; rows may share it or have none. Texts
    shorter than ``length`` bytes, empty and NULL ones hold no repeats. A text that
    is added twice repeats itself. The lists are written to the shared folder, so that a lost
    executor costs a part of one step.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, length: int = 400):
        if length <= CORE:
            raise ValueError(f"length must be above {CORE}")
        self.spark, self.length = spark, length
        self.folder = folder or new_run_folder(spark, "repeat_index")
        self.levels: list[tuple[str, int]] = []  # folder and rows, largest first
        self.batches: list[DataFrame] = []
        self.repeated: list[DataFrame] = []

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.option("compression", "zstd").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _schema(self, docs: DataFrame) -> str:
        return (f"id {docs.schema['id'].dataType.simpleString()}, copy int, anchor long, first long, last long, "
                "core long, whole long")

    def add(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> None:
        """Add texts, and note which suffixes begin like another one in them or in the levels."""
        number, length = len(self.batches), self.length
        docs = _named(docs, key, text)
        suffixes = self._stored(docs.mapInArrow(lambda b: _suffixes(b, length), self._schema(docs)), f"suffixes/{number}")
        self.batches.append(suffixes)
        new = suffixes.groupBy("core").agg(F.count("*").alias("n")).withColumn("new", F.lit(True))
        rows, lists = suffixes.count(), [new]
        while self.levels and 2 * self.levels[-1][1] <= 3 * rows:
            path, n = self.levels.pop()
            rows += n
            lists.append(self.spark.read.parquet(path).withColumn("new", F.lit(False)))
        level = self._stored(_merged(lists), f"levels/{number}")
        scans = [level.where("new and n > 1").select("core")]
        for path, _ in self.levels:
            scans.append(level.where("new").join(self.spark.read.parquet(path), "core", "left_semi").select("core"))
        self.levels.append((f"{self.folder}/levels/{number}", rows))
        self.repeated.append(self._stored(reduce(DataFrame.union, scans), f"repeated/{number}"))

    def _settled(self, parts: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        """Ranges whose whole text repeats; then one range for each text of those that begin alike but differ."""
        texts = self._stored(parts.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min(F.struct(*RANGE)).alias("one")), name)
        several = self._stored(texts.groupBy("core").agg(F.count("*").alias("_n")).where("_n > 1").select("core"), f"{name}_apart")
        settled = parts.join(texts.where("n > 1").select("core", "whole"), ["core", "whole"], "left_semi")
        return settled.select("id", "copy", "first", "last"), texts.join(several, "core", "left_semi").select("one.*")

    def _cut(self, ranges: DataFrame, size: int) -> DataFrame:
        length = self.length
        return self._stored(ranges.select(*RANGE, "text").mapInArrow(lambda b: _parts(b, length, size), self._schema(ranges)), f"parts/{size}")

    def repeats(self, docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
        """Ranges of windows (``id``, ``copy``, ``first``, ``last``) that repeat; ``docs`` are all texts added."""
        if not self.batches:
            raise ValueError("no texts were added")
        # Stored first, so that the join can split a passage that very many texts share.
        cores = self._stored(reduce(DataFrame.union, self.repeated).distinct(), "cores")
        found = self._stored(reduce(DataFrame.union, self.batches).join(cores, "core", "left_semi"), "found")
        settled, unsure = self._settled(found, "ranges")
        of_text = unsure.groupBy("id", "copy").agg(F.collect_list(F.struct("anchor", "first", "last")).alias("_ranges"))
        texts = _joined_texts(_named(docs, key, text), of_text, "inner").withColumn("text", F.col("text").cast("binary"))
        pieces = self._stored(texts.select("id", "copy", "text", F.explode("_ranges").alias("_r")).select(
            "id", "copy", "_r.*", _windows("text", F.col("_r.first"), F.col("_r.last"), self.length)), "texts")
        more, unsure = self._settled(self._cut(pieces, 16), "parts_of_ranges")
        own = reduce(lambda a, b: a & b, [pieces[c].eqNullSafe(unsure[c]) for c in ("id", "copy", "anchor")])
        own = own & (unsure["first"] >= pieces["first"]) & (unsure["last"] <= pieces["last"])
        narrow = pieces.join(unsure, own).select(*[unsure[c] for c in RANGE], _windows(
            pieces["text"], unsure["first"] - pieces["first"], unsure["last"] - pieces["first"], self.length))
        single, _ = self._settled(self._cut(narrow, 1), "windows")
        return settled.union(more).union(single)


def _windows(text: str | Column, first: Column, last: Column, length: int) -> Column:
    """The bytes of the windows from ``first`` to ``last``."""
    return F.substring(text, (first + 1).cast("int"), (last - first + length).cast("int")).alias("text")


def _named(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.col(key).alias("id"), F.hash(text).alias("copy"), whole(text).alias("text"))


def _joined_texts(docs: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    ranges = ranges.withColumnsRenamed({"id": "_id", "copy": "_copy"})
    return docs.join(ranges, docs["id"].eqNullSafe(ranges["_id"]) & (docs["copy"] == ranges["_copy"]), how).drop("_id", "_copy")


def _without(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for text, ranges in zip(batch.column(1).cast(pa.large_binary()), batch.column(2)):
            data, runs = text.as_buffer(), []
            if ranges.is_valid:
                first = ranges.values.field("first").to_numpy()
                order = np.argsort(first)
                first, end = first[order], np.maximum.accumulate(ranges.values.field("last").to_numpy()[order]) + length
                new = np.append(0, np.flatnonzero(first[1:] > end[:-1]) + 1)
                runs = list(zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))
            edges = [0, *[x for run in runs for x in run], data.size]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            spans.append([{"start": a, "end": b} for a, b in runs])
        yield pa.RecordBatch.from_arrays([
            batch.column(0), pc.binary_length(batch.column(1).cast(pa.large_binary())).cast(pa.int64()),
            pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
            ["id", "n_bytes", "removed", "kept"])


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 400, batches: int = 4) -> DataFrame:
    """Each text without the bytes of repeated passages: ``id``, ``n_bytes``, ``removed`` and ``kept``.

    ``removed`` lists the stretches taken out, by bytes; ``kept`` are the other bytes, which
    may begin or end within a character. All copies of a passage go, judged on the
    texts as given. The texts are added in ``batches`` dealt by id. NULL counts as the empty text;
    rows that share an id are judged apart, and equal rows of ``length`` bytes or more lose everything.
    Columns other than ``key`` and ``text`` don't matter. An empty table gives an empty one.
    """
    index = RepeatIndex(docs.sparkSession, length=length)
    for number in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64(key), F.lit(batches)) == number), key, text)
    ranges = index.repeats(docs, key, text).groupBy("id", "copy").agg(F.collect_list(F.struct("first", "last")).alias("_ranges"))
    named = _named(docs, key, text)
    return _joined_texts(named, ranges, "left").select("id", "text", "_ranges").mapInArrow(
        lambda b: _without(b, length),
        f"id {named.schema['id'].dataType.simpleString()}, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
