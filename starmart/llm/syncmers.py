"""Document fingerprints from closed syncmers.

A text is read as a row of words. Of all runs of five words, only those are
anchors whose smallest word, by hash, stands at the start or the end: two in five. Whether a
run is an anchor depends on the run alone, so an edit moves or removes only the
anchors that it touches. Of any four neighbouring runs one at least is an anchor. The fingerprint holds the anchors with the smallest
hashes, each with its position, and two fingerprints are compared by shared
anchors that lie equally far apart in both texts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.text import bind, words

# Thai to Burmese, Khmer, kana and Han characters: scripts written without spaces. Each counts as a word.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u9FFF\uF900-\uFAFF]"

# An anchor is one number: the upper 40 bits of its hash over 24 bits for its position.
PLACE_BITS = 24
PLACE = (1 << PLACE_BITS) - 1
NONE = (1 << 63) - 1


RUN = 5  # words


def anchors(text: Column) -> Column:
    """Every closed syncmer of a text as ``hash | position``, unsorted, with fillers for other runs.

    In texts of fewer than ten words all runs are anchors, and those of fewer than five
    have one anchor that covers them whole. NULL and texts without words have none.
    Positions beyond 16.7 million are cut to that.
    """
    def of(keys: Column) -> Column:
        def anchor(x: Column, i: Column) -> Column:
            run = [x, *[F.get(keys, i + j) for j in range(1, RUN)]]
            closed = F.least(run[0], run[-1]) <= F.least(*run[1:-1])
            mark = F.xxhash64(*run).bitwiseAND(F.lit(~PLACE)).bitwiseOR(F.least(i, F.lit(PLACE)).cast("long"))
            return F.when(run[-1].isNotNull() & (closed | (F.size(keys) < 2 * RUN)), mark).otherwise(F.lit(NONE))

        short = F.transform(F.slice(keys, 1, 1), lambda x: F.xxhash64(keys).bitwiseAND(F.lit(~PLACE)))
        return F.when(F.size(keys) < RUN, short).otherwise(F.transform(keys, anchor))

    text = F.coalesce(text, F.lit(""))
    spaced = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(text)
    return bind(F.transform(words(spaced), lambda x: F.xxhash64(x)), of)


def sketch(marks: Column, size: int = 64) -> Column:
    """The ``size`` smallest different anchors, each at its first position."""
    def first_ones(a: Column) -> Column:
        return F.filter(a, lambda x, i: (x != NONE) & ~F.coalesce(
            x.bitwiseXOR(F.get(a, i - 1)).between(0, PLACE), F.lit(False)))

    return F.slice(bind(F.sort_array(marks), first_ones), 1, size)


def as_text(marks: Column) -> Column:
    """A sketch as text, sixteen hexadecimal digits for each anchor."""
    return F.array_join(F.transform(marks, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column, size: int = 64, slack: float = 0.1) -> Column:
    """Likeness of two sketches from 0 to 1.

    It estimates which share of the two texts is common to both, from the smallest
    anchors of both together: those found in both texts at matching positions,
    counted for either text. Positions match if their distance lies within
    ``slack`` of the farthest position, and 8 tokens, from the most usual one
    (the median). Two texts without anchors are alike; one such text is like no other.
    """
    def hashes(x: Column) -> Column:
        return F.transform(x, lambda v: F.shiftright(v, PLACE_BITS))

    def compare(s: Column) -> Column:
        both = F.array_intersect(F.array_intersect(s["ha"], s["hb"]), s["all"])
        shifts = F.sort_array(F.transform(both, lambda h: (
            F.get(s["a"], (F.array_position(s["ha"], h) - 1).cast("int")).bitwiseAND(F.lit(PLACE))
            - F.get(s["b"], (F.array_position(s["hb"], h) - 1).cast("int")).bitwiseAND(F.lit(PLACE)))))
        reach = 8 + slack * F.array_max(F.transform(s["a"], lambda v: v.bitwiseAND(F.lit(PLACE))))
        matched = bind(shifts, lambda d: bind(F.get(d, F.floor(F.size(d) / 2).cast("int")), lambda middle: F.size(
            F.filter(d, lambda x: F.abs(x - middle) <= reach))))
        return F.when(F.size(s["all"]) == 0, 1.0).when(F.size(both) == 0, 0.0).otherwise(
            2 * matched / (F.size(s["all"]) + matched))

    parts = bind(F.struct(a.alias("a"), b.alias("b"), hashes(a).alias("ha"), hashes(b).alias("hb")), lambda s: F.struct(
        s["a"].alias("a"), s["b"].alias("b"), s["ha"].alias("ha"), s["hb"].alias("hb"),
        F.slice(F.array_sort(F.array_union(s["ha"], s["hb"])), 1, size).alias("all")))
    return bind(parts, compare)
