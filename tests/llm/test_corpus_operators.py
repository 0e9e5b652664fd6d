"""Repeated passages, hard negatives and source divergence against brute force.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.llm import hard_negatives, repeat_index, source_terms

WORDS = ["alpha", "beta", "gamma", "ünder", "x", "yy", "longerword", "漢字", "1234", "Delta"]


def prose(rng, low, high):
    return " ".join(rng.choices(WORDS, k=rng.randint(low, high)))


def without_repeats(texts, length=400):
    """(bytes, bytes removed, what is kept) of each text, from a count of all windows."""
    data = [(t or "").encode() for t in texts]
    windows = Counter(b[i:i + length] for b in data for i in range(len(b) - length + 1))
    out = []
    for b in data:
        gone = bytearray(len(b))
        for i in range(len(b) - length + 1):
            if windows[b[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((len(b), sum(gone), bytes(x for x, g in zip(b, gone) if not g)))
    return out


def texts_with_repeats():
    rng = random.Random(5)
    shared = [prose(rng, 50, 150) for _ in range(6)]
    texts = [None, "", "a" * 399, "a" * 400, "a" * 1500, "ab" * 900, "x" * 500]
    for _ in range(60):
        parts = [rng.choice(shared) if rng.random() < .4 else prose(rng, 5, 120) for _ in range(rng.randint(1, 5))]
        texts.append(" ".join(parts))
        if rng.random() < .3:  # a near copy
            text = texts[rng.randrange(7, len(texts))]
            at = rng.randrange(len(text))
            texts.append(text[:at] + "#" + text[at + 1:])
    return texts


def test_repeated_passages_equal_a_count_of_all_windows(spark):
    texts = texts_with_repeats() + [prose(random.Random(8), 90_000, 90_000)]
    texts.append(texts[-1][300_000:301_000])
    # The last row repeats the id and text of another; `copy` and `core` are names the operator uses itself.
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(20, texts[20], 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy int, core string")
    got = repeat_index.without_repeats(docs).collect()
    want = without_repeats([r[1] for r in rows])
    assert sorted((r["id"], r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), bytes(r["kept"])) for r in got) == sorted(
        (row[0], *w) for row, w in zip(rows, want))


def test_levels_merge_as_they_grow(spark):
    index = repeat_index.RepeatIndex(spark)
    rng = random.Random(2)
    for number, levels in enumerate([1, 1, 2, 1]):
        index.add(spark.createDataFrame([(number * 10 + i, prose(rng, 300, 300)) for i in range(10)], "doc_id long, text string"))
        assert len(index.levels) == levels
    assert index.levels[0][1] == sum(b.count() for b in index.batches)


def test_no_texts_have_no_repeats(spark):
    assert repeat_index.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def negatives(rows):
    whole = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, label, v in whole:
        if i % 100 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, other, w in whole if j != i)
            for p, j, _ in [x for x in scores if x[2] == label][:5]:
                fits = [(n, -s) for s, n, other in scores if other != label and 30 * -p <= 100 * -s <= 90 * -p]
                out += [(i, j, rank, n, -p, s) for rank, (n, s) in enumerate(fits[:10], 1)]
    return out


def test_hard_negatives_equal_a_full_comparison(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    rows = [[i, [float(np.float32(x)) for x in (centres[rng.integers(12)] + rng.normal(size=16) * .3) / 5], int(rng.integers(6))]
            for i in range(1500)]
    for i in range(50, 90):
        rows[i][1] = rows[100][1]  # ties
    rows[200][1], rows[5][2], rows[600][2] = None, None, 99
    rows[300][1] = [*rows[300][1][:5], None, *rows[300][1][6:]]
    rows[400][1], rows[401][1], rows[500][1] = [float("nan")] * 16, rows[401][1][:7], [0.0] * 16
    df = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, leaf string")
    got = hard_negatives.hard_negatives(df, F.col("vec_id") % 100 == 0)
    assert sorted(map(tuple, got.collect())) == sorted(negatives(rows))
    assert hard_negatives.hard_negatives(df.limit(0), F.lit(True)).count() == 0


def test_subtrees_off_the_window_are_left_out():
    rng = np.random.default_rng(1)
    x = np.repeat(rng.normal(size=(20, 8)) * 100, 50, axis=0) + rng.normal(size=(1000, 8))
    tree = hard_negatives._Tree(x)
    for node in tree.nodes:
        node.least, node.most = np.full((len(node.points), len(node.points) + 1), np.inf), np.full((len(node.points), len(node.points) + 1), -1.)

    def seen(number, below, measures):
        tree.nodes[number].least[below], tree.nodes[number].most[below] = measures.min(axis=0), measures.max(axis=0)

    leaf = tree.place(x, seen)
    scores = x[:50] @ x.T
    low, high = np.quantile(scores, .9, axis=1), scores.max(axis=1)
    pairs = set(zip(*(a.tolist() for a in tree.visited(x[:50], low, high))))
    needed = {(i, int(leaf[j])) for i, j in zip(*np.nonzero((scores >= low[:, None]) & (scores <= high[:, None])))}
    assert needed <= pairs
    assert len(pairs) < 50 * tree.leaves / 2


def divergence(rows, top):
    word = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    held, used, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in ((a or "", b or "", c or "") for a, b, c in rows):
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in word.findall(text)]
        groups.add((lang, source))
        held[lang].update(set(words))
        used[lang, source].update(words)
    out = []
    for lang in {g[0] for g in groups}:
        kept = [w for w, n in held[lang].items() if n >= 3]
        sources = [s for other, s in groups if other == lang]

        def shares(counts):
            total = sum(counts[w] for w in kept) + len(kept)
            return {w: 1 + 10**9 * (counts[w] + 1) // total for w in kept}

        p, q = {s: shares(used[lang, s]) for s in sources}, shares(sum((used[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][w] - p[t][w])**2 // p[t][w] for w in kept), t.encode(), t) for t in sources if t != s]
            marks = [(-((p[s][w] - q[w])**2 // q[w]), w.encode(), w) for w in kept if used[lang, s][w] and p[s][w] > q[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                out += [(lang, s, part, item, -v, rank) for rank, (v, _, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("top", [200, 5])
def test_divergence_equals_a_plain_count(spark, top):
    rng = random.Random(4)
    vocabulary = ["Alpha", "alpha", "straße", "漢字", "internationalization", "internationalise", "a", "Zz", "abcdefgh", "abcdefghi",
                  "abcdefghijklmnop", "abcdefghijklmnopq"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rows = [(None, None, None), ("", "x", ""), ("en", "empty", None), ("de", "only", "12 3 !!"), ("en", "long", "ab" * 50_000 + " alpha")]
    rows += [(rng.choice(["en", "de", None]), rng.choice(["s1", "s2", None, "é"]),
              rng.choice([" ", "-", "_", "9"]).join(rng.choices(vocabulary, k=rng.randint(0, 40)))) for _ in range(300)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, source string, text string, term string, n int")
    assert sorted(map(tuple, source_terms.divergence(docs, top=top).collect())) == sorted(divergence(rows, top))
    assert source_terms.divergence(docs.limit(0)).count() == 0


def test_counts_beyond_a_billion_stay_exact():
    import pyarrow as pa
    held = pa.array([[{"source": "a", "n": 40_000_000_000}, {"source": "b", "n": 3}], [{"source": "b", "n": 70_000_000_000}]])
    groups = pa.table({"lang": ["en"] * 2, "source": ["a", "b"], "total": [40_000_000_000, 70_000_000_003], "terms": [2, 2]})
    got = {(r["source"], r["item"]): r["value"] for r in source_terms._between_sources(pa.table({"held": held}), groups).to_pylist()}
    p = {s: [1 + 10**9 * (n + 1) // (total + 2) for n in ns] for s, total, ns in (
        ("a", 40_000_000_000, [40_000_000_000, 0]), ("b", 70_000_000_003, [3, 70_000_000_000]))}
    assert got == {(s, t): sum((a - b)**2 // b for a, b in zip(p[s], p[t])) for s, t in (("a", "b"), ("b", "a"))}
