"""Token counts for a lower-casing BPE vocabulary with word ends.

Words that haven't been seen are encoded together. Their symbols lie in one
ragged array; in each round every word merges all places of its lowest-rank pair
at once, and words without a known pair leave with the number of symbols left.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import in_chunks

NO_RANK = np.iinfo(np.int64).max
MOST_CHUNKS = 1_000_000  # kept for reuse in each Python worker


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself if printable, else the next from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class MergeCounter:
    """Counts tokens as the tokenizer described by a JSON file does."""

    def __init__(self, description: str):
        d = json.loads(description)
        model = d["model"]
        steps = [s["type"] for s in d["normalizer"]["normalizers"]]
        if model["type"] != "BPE" or steps != ["NFC", "Replace", "Lowercase"]:
            raise ValueError("only BPE after NFC, white space and lower case is supported")
        vocab, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        symbols = _byte_symbols()
        self.inner = np.array([vocab[s] for s in symbols], np.int64)
        self.final = np.array([vocab[s + suffix] for s in symbols], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        self.base = max(vocab.values()) + 1
        keys = np.array([vocab[a] * self.base + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.split = regex.compile(d["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        special = [t["content"] for t in d["added_tokens"]]
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def chunks(self, text: str) -> tuple[list[str], int]:
        """A text cut at spaces and line breaks, and the number of special strings in it.

        No word of the vocabulary reaches over white space, so chunks can be counted alone.
        """
        parts = self.special.split(text) if self.special else [text]
        found: list[str] = []
        for part in parts:
            # Lower case is taken letter by letter: a sigma at the end of a word is like any other.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += part.replace("\n", " ").split(" ")
        return found, len(parts) - 1

    def learn(self, chunks: list[str]) -> None:
        """Count the tokens of new chunks."""
        words = [self.split.findall(c) for c in chunks]
        unseen = list(set().union(*words))
        counts = dict(zip(unseen, self.count_words(unseen).tolist()))
        self.known.update((c, sum(map(counts.__getitem__, w))) for c, w in zip(chunks, words))

    def _ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """Rank of each symbol's pair with the next one of the same word."""
        pair = symbols[:-1] * self.base + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pair), len(self.keys) - 1)
        known = (self.keys[at] == pair) & (owner[:-1] == owner[1:])
        return np.append(np.where(known, self.ranks[at], NO_RANK), NO_RANK)

    def count_words(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each word."""
        data = [w.encode() for w in words]
        lengths = np.fromiter(map(len, data), np.int64, len(data))
        counts = np.zeros(len(data), np.int64)
        codes = np.frombuffer(b"".join(data), np.uint8)
        symbols, owner = self.inner[codes], np.repeat(np.arange(len(data)), lengths)
        ends = np.cumsum(lengths)[lengths > 0] - 1
        symbols[ends] = self.final[codes[ends]]
        while len(symbols):
            ranks = self._ranks(symbols, owner)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            sizes = np.diff(np.append(starts, len(symbols)))
            lowest = np.minimum.reduceat(ranks, starts)
            done = lowest == NO_RANK
            counts[owner[starts[done]]] = sizes[done]
            hit = (ranks == np.repeat(lowest, sizes)) & (ranks != NO_RANK)
            # In a run of one symbol, pairs overlap: every second one merges, from the left.
            place = np.arange(len(hit))
            run = place - np.maximum.accumulate(np.where(hit, -1, place))
            hit &= run % 2 == 1
            symbols[hit] = self.merged[ranks[hit]]
            keep = np.repeat(~done, sizes)
            keep[1:] &= ~hit[:-1]
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        out: list[int] = []
        for start, end in in_chunks(texts):
            cut = [self.chunks(t) for t in texts[start:end]]
            self.learn(list(set().union(*(c for c, _ in cut)).difference(self.known)))
            out += [sum(map(self.known.__getitem__, c)) + n for c, n in cut]
            if len(self.known) > MOST_CHUNKS:
                self.known.clear()
        return out


@lru_cache(2)
def _counter(description: str) -> MergeCounter:
    return MergeCounter(description)


def token_count(spark: SparkSession, text: Column, path: str) -> Column:
    """Tokens of each whole text, without added begin or end tokens. NULL and empty texts have none."""
    with open(path, encoding="utf-8") as file:
        description = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf("long")
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _counter(description.value)
        for batch in texts:
            yield pa.array(counter.count([x or "" for x in batch.to_pylist()]), pa.int64())

    return run(text)
