"""Byte-level BPE by prefixes.

The encoding of a text's prefix ends in exactly one token that can stand there:
the one that the prefix before it can be followed by. Storing that last token for
every prefix gives the whole encoding by walking back from the end, in time
linear in the length. Bytes can be appended at the end, and after an edit only
the prefixes behind it are computed again.
"""

from __future__ import annotations

import base64
import hashlib
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# How a text is split before encoding: endings, then letters, digits or signs with one space before, then white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
MOST_WORDS = MOST_PAIRS = 300_000  # kept for reuse in each Python worker
NEVER = 1 << 60  # above every rank


class PrefixEncoder:
    """Tokens of byte strings by the ranks of a vocabulary (lower ranks merge first)."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        # Finds all tokens that end at each byte; bytes are read as characters of the same number.
        self.endings = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.endings.add_word(token.decode("latin-1"), (rank, len(token)))
        self.endings.make_automaton()
        self._edges: dict[int, tuple[list, list, bool]] = {}
        self._pairs: dict[int, bool] = {}

    def _growth(self, token: int) -> tuple[list, list, bool]:
        """How a token's first and last part grow, each with the rank of the merge, and whether it forms at all."""
        known = self._edges.get(token)
        if known is None:
            data = self.tokens[token]
            parts = [data[i:i + 1] for i in range(len(data))]
            first, last = [(0, parts[0])], [(0, parts[-1])]
            while len(parts) > 1:
                rank, i = min((self.ranks.get(a + b, NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == NEVER:
                    break
                parts[i:i + 2] = [parts[i] + parts[i + 1]]
                if i == 0:
                    first.append((rank, parts[0]))
                if i == len(parts) - 1:
                    last.append((rank, parts[-1]))
            known = self._edges[token] = first + [(NEVER, b"")], last + [(NEVER, b"")], len(parts) == 1
        return known

    def _fits(self, before: int, token: int) -> bool:
        """Whether two tokens stay apart: no merge across their border comes before those inside them."""
        left, right, i, j = self._growth(before)[1], self._growth(token)[0], 0, 0
        while True:
            across = self.ranks.get(left[i][1] + right[j][1], NEVER)
            next_left, next_right = left[i + 1][0], right[j + 1][0]
            if across < next_left and across <= next_right and across != NEVER:
                return False
            if next_left == next_right == NEVER:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1

    def extend(self, data: bytes, last: list[int], start: int = 0) -> list[int]:
        """Last tokens of all prefixes of ``data``; those of the first ``start`` bytes are kept from ``last``.

        To append, pass the longer data and the old length; after an edit, the
        place of the first changed byte.
        """
        del last[start:]
        done, pairs = start, self._pairs
        for end, (token, length) in self.endings.iter(data.decode("latin-1")):
            if end != done:
                continue
            if length > end:
                fits = self._growth(token)[2]
            else:
                before = last[end - length]
                key = before << 32 | token
                fits = pairs.get(key)
                if fits is None:
                    fits = pairs[key] = self._growth(token)[2] and self._fits(before, token)
            if fits:
                last.append(token)
                done += 1
        if done < len(data):
            raise ValueError("the vocabulary lacks some bytes of the text")
        if len(pairs) > MOST_PAIRS:
            pairs.clear()
        return last

    def walk(self, last: list[int]) -> list[int]:
        """The encoding that the last tokens of all prefixes stand for."""
        out, end = [], len(last)
        while end:
            out.append(last[end - 1])
            end -= len(self.tokens[last[end - 1]])
        return out[::-1]

    def encode(self, piece: bytes) -> list[int]:
        """Tokens of one piece. A piece that is itself in the vocabulary is one token."""
        whole = self.ranks.get(piece)
        return [whole] if whole is not None else self.walk(self.extend(piece, []))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class TextEncoder(dict):
    """Encodes whole texts. As a dict it holds the packed ids of each word after a space.

    The split never joins what a space parts, except in runs of white space. So a
    text without such runs is cut at its spaces and its words are looked up.
    """

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.pieces = PrefixEncoder(ranks)
        self.split = regex.compile(SPLIT)
        self.runs = re.compile(r"\s ")
        self.piece = lru_cache(200_000)(lambda p: array("I", self.pieces.encode(p.encode())).tobytes())

    def packed(self, text: str) -> bytes:
        """Ids of a text, split piece by piece, as 32-bit integers."""
        return b"".join(map(self.piece, self.split.findall(text)))

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self.packed(" " + word)
        return ids

    def encode(self, text: str) -> array:
        """Ids of a whole text."""
        ids = array("I")
        if self.runs.search(text):
            ids.frombytes(self.packed(text))
        else:
            first, *rest = text.split(" ")
            ids.frombytes(self.packed(first) + b"".join(map(self.__getitem__, rest)))
        if len(self) > MOST_WORDS:
            self.clear()
        return ids


def read_ranks(lines: bytes) -> dict[bytes, int]:
    """A vocabulary from lines of base64 token and rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@lru_cache(2)
def _encoder(lines: bytes) -> TextEncoder:
    return TextEncoder(read_ranks(lines))


def _column(spark: SparkSession, path: str, returns: str, of_ids) -> object:
    with open(path, "rb") as file:
        lines = spark.sparkContext.broadcast(file.read())

    @F.arrow_udf(returns)
    def run(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(lines.value)
        for batch in texts:
            yield of_ids((encoder.encode(x.as_py() or "") for x in batch), encoder.pieces)

    return run


def encoded(spark: SparkSession, text: Column, path: str) -> Column:
    """The ids of each text as ``array<int>``. NULL and empty texts have none."""
    def lists(texts: Iterator[array], _: PrefixEncoder) -> pa.Array:
        ids, ends = array("I"), [0]
        for x in texts:
            ids.extend(x)
            ends.append(len(ids))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.asarray(ids).view(np.int32)))

    return _column(spark, path, "array<int>", lists)(text)


def round_trip(spark: SparkSession, text: Column, path: str) -> Column:
    """``n_tokens``, and SHA-256 digests of the ids (32-bit, little-endian) and of the bytes decoded from them."""
    def digest(ids, encoder: PrefixEncoder) -> pa.Array:
        rows = [(len(x), hashlib.sha256(x.tobytes()).hexdigest(), hashlib.sha256(encoder.decode(x)).hexdigest())
                for x in ids]
        n, a, b = zip(*rows) if rows else ((), (), ())
        return pa.StructArray.from_arrays([pa.array(n, pa.int64()), pa.array(a, pa.string()), pa.array(b, pa.string())],
                                          ["n_tokens", "ids_sha256", "decoded_sha256"])

    return _column(spark, path, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)(text)
