"""Licences named in texts, found by their rarest words.

Each licence notice is a short row of words. An index maps a few of its rarest
words, by document frequency in the scanned corpus, to their places in the notice.
Where such a word occurs in a text, the index says where the notice would start;
starts that enough rare words agree on are compared word by word, and count only
if the notice's key phrases stand there too. Bare licence names, like "MIT License",
must stand whole; the version that follows one is read with it.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import product

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words are ASCII letters in lower case, digits and all characters beyond ASCII.
_KEPT = {*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)}
WORD_BYTES = bytes((b + 32 if 0x41 <= b <= 0x5A else b if b in _KEPT else 0x20) for b in range(256))
CASED_BYTES = bytes((b if 0x41 <= b <= 0x5A else WORD_BYTES[b]) for b in range(256))


def split_words(text: str) -> list[bytes]:
    return text.encode().translate(WORD_BYTES).split()


def split_cased(text: str) -> list[bytes]:
    """The same words as ``split_words`` gives, in their own case."""
    return text.encode().translate(CASED_BYTES).split()


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and phrases that must stand in place.

    ``base`` marks phrases that count as such wherever they stand whole. ``name`` marks
    bare licence names, which must stand whole too; one of ``versions`` after the name
    is added to the label. ``capitals`` are words that must be written so, as "MIT" is
    also the German "with".
    """

    label: str
    text: str
    keys: tuple[str, ...] = ()
    base: bool = False
    name: bool = False
    versions: tuple[str, ...] = ()
    capitals: tuple[str, ...] = ()
    words: tuple[bytes, ...] = field(init=False)

    def __post_init__(self):
        object.__setattr__(self, "words", tuple(split_words(self.text)))


def _names(label: str, *texts: str, versions: tuple[str, ...] = (), capitals: tuple[str, ...] = ()) -> list[Notice]:
    return [Notice(label, text, name=True, versions=versions, capitals=capitals) for text in texts]


def _licence_called(label: str, name: str, capitals: tuple[str, ...] = ()) -> list[Notice]:
    """Usual ways to say that something has the licence of a name that means other things when alone."""
    return [*_names(label, f"{name} License", f"{name} Licence", f"{name} licensed"),
            *_names(label, f"{name} Lizenz", f"License {name}", f"Licence {name}", f"Lizenz {name}", f"Licencia {name}",
                    f"License Identifier {name}", f"licensed under {name}", f"licensed under the {name}",
                    f"released under {name}", f"released under the {name}", capitals=capitals)]


def _creative_commons() -> list[Notice]:
    """The six licences that ask for attribution, by their short and their full names."""
    spelled = {"nc": ("NonCommercial", "Non Commercial"), "sa": ("ShareAlike", "Share Alike"),
               "nd": ("NoDerivatives", "No Derivatives", "NoDerivs", "No Derivs")}
    versions = ("1.0", "2.0", "2.1", "2.5", "3.0", "4.0")
    found = []
    for terms in ((), ("sa",), ("nd",), ("nc",), ("nc", "sa"), ("nc", "nd")):
        short = " ".join(("by", *terms))
        full = [" ".join(("Attribution", *x)) for x in product(*(spelled[t] for t in terms))]
        found += _names("-".join(("cc", "by", *terms)), f"CC {short}", f"Creative Commons {short}",
                        f"creativecommons.org/licenses/{short}",
                        *(f"Creative Commons {x}" for x in full), *(full if terms else ()), versions=versions)
    return found


NAMES = (
    *_licence_called("mit", "MIT", capitals=("MIT",)),
    *_names("mit", "opensource.org/licenses/MIT"),
    *_licence_called("bsd", "BSD"),
    *(n for k in "234" for n in _names(f"bsd-{k}-clause", f"BSD {k} Clause", f"{k} Clause BSD")),
    *_licence_called("isc", "ISC"),
    *_names("apache", "Apache License", "Apache Licence", "Apache Software License", "Apache Public License",
            "Apache Lizenz", versions=("1.0", "1.1", "2.0")),
    *_names("apache-2.0", "Apache 2.0", "Apache v2", "Apache v2.0", "Apache version 2.0", "Apache 2 License",
            "Apache 2 Licence", "Apache2 License", "Apache 2 licensed",
            "apache.org/licenses/LICENSE-2.0"),
    *_names("gpl", "GPL", "General Public License", "General Public Licence", versions=("1.0", "2.0", "3.0")),
    *_names("lgpl", "LGPL", "Lesser GPL", "GNU Lesser General Public License", "Lesser General Public License",
            "Lesser General Public Licence", "Library General Public License", versions=("2.0", "2.1", "3.0")),
    *_names("agpl", "AGPL", "Affero GPL", "Affero General Public License", "Affero General Public Licence",
            versions=("1.0", "3.0")),
    *(n for label, version in (("gpl", "2"), ("gpl", "3"), ("lgpl", "2"), ("lgpl", "2.1"), ("lgpl", "3"), ("agpl", "3"))
      for n in _names(f"{label}-{version}" + ".0" * ("." not in version), f"{label}v{version}", f"{label}{version}")),
    *_names("mpl", "Mozilla Public License", "Mozilla Public Licence", versions=("1.0", "1.1", "2.0")),
    *(n for v in ("1.0", "1.1", "2.0") for n in _names(f"mpl-{v}", f"MPL {v}", f"MPL v{v}", f"MPL version {v}")),
    *_names("mpl-2.0", "MPLv2", "MPL2"),
    *_names("epl", "Eclipse Public License", "Eclipse Public Licence", versions=("1.0", "2.0")),
    *(n for v in ("1.0", "2.0") for n in _names(f"epl-{v}", f"EPL {v}", f"EPL v{v}")),
    *_names("eupl", "EUPL", "European Union Public Licence", "European Union Public License", versions=("1.0", "1.1", "1.2")),
    *_names("bsl-1.0", "Boost Software License", "Boost Software Licence", "BSL 1.0"),
    *_names("artistic", "Artistic License", "Artistic Licence", versions=("1.0", "2.0")),
    *_licence_called("zlib", "zlib"),
    *_names("unlicense", "The Unlicense", "unlicense.org", "License Unlicense", "License Identifier Unlicense"),
    *_creative_commons(),
    *_names("cc0", "CC0", "CC Zero", "Creative Commons Zero"),
)

NOTICES = (
    Notice("cc-by", "cc by", base=True),
    Notice("gpl", "general public license", base=True),
    Notice("reserved", "all rights reserved", base=True),
    Notice("mit", "released under the MIT License", ("mit license",)),
    Notice("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
           ("permission is hereby granted", "free of charge")),
    Notice("apache-2.0", "Licensed under the Apache License, Version 2.0", ("apache license", "2 0")),
    Notice("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted",
           ("redistribution and use", "source and binary forms")),
    Notice("gpl-3.0", "licensed under the GNU General Public License, version 3", ("gnu general public license", "version 3")),
    Notice("gpl-2.0", "licensed under the GNU General Public License, version 2", ("gnu general public license", "version 2")),
    Notice("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0", ("mozilla public license", "2 0")),
    Notice("cc-by-4.0", "Licensed under CC BY 4.0", ("cc by 4 0",)),
    Notice("cc-by-sa-4.0", "Licensed under CC BY-SA 4.0", ("cc by sa 4 0",)),
    Notice("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0", ("cc by nc 4 0",)),
    Notice("cc-by", "licensed under a Creative Commons Attribution License", ("creative commons attribution license",)),
    Notice("isc", "distribute this software for any purpose with or without fee is hereby granted", ("with or without fee",)),
    Notice("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be "
           "held liable for any damages arising from the use of this software.", ("as is without any express or implied warranty",
                                                                                  "in no event will the authors")),
    Notice("bsl-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
           "and accompanying documentation covered by this license", ("person or organization", "accompanying documentation")),
    Notice("unlicense", "This is free and unencumbered software released into the public domain.",
           ("free and unencumbered software",)),
    Notice("cc0", "To the extent possible under law, the author has waived all copyright", ("waived all copyright",)),
    *NAMES,
)


def _version(words: Sequence[bytes], at: int, known: Sequence[str]) -> tuple[str, int]:
    """The known version that stands at a place, after words like "version", and where it ends."""
    end = at
    while words[end:end + 1] and words[end] in (b"license", b"licence", b"version", b"v"):
        end += 1
    major, minor = [*(w.decode() for w in words[end:end + 2]), "", ""][:2]
    major = major.removeprefix("v")
    if f"{major}.{minor}" in known:
        return f"{major}.{minor}", end + 2
    other = len(minor) == 1 and minor.isdigit()  # a version such as 2.4; longer numbers are dates
    return (f"{major}.0", end + 1) if f"{major}.0" in known and not other else ("", at)


def _places(words: Sequence[bytes], phrase: Sequence[bytes], start: int, end: int) -> bool:
    """Whether ``phrase`` stands somewhere in ``words[start:end]``."""
    n = len(phrase)
    return any(tuple(words[i:i + n]) == tuple(phrase) for i in range(max(start, 0), min(end, len(words)) - n + 1))


class NoticeIndex:
    """Places of the rarest words of each notice."""

    def __init__(self, notices: Sequence[Notice], frequency: dict[bytes, int], documents: int,
                 rare: int = 4, least: float = 0.8):
        self.notices, self.least = notices, least
        self.idf = {w: math.log((documents + 1) / (frequency.get(w, 0) + 1)) for n in notices for w in n.words}
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        self.needed = []
        for k, notice in enumerate(notices):
            rarest = sorted(range(len(notice.words)), key=lambda i: (-self.idf[notice.words[i]], i))
            chosen = rarest[:1 if notice.base or notice.name else rare]
            self.needed.append((len(chosen) + 1) // 2)
            for i in chosen:
                self.postings[notice.words[i]].append((k, i))
        self.capitals = [{w.encode() for w in n.capitals} for n in notices]
        self.keys = [[split_words(key) for key in n.keys] for n in notices]

    def scan(self, text: str, words: list[bytes]) -> tuple[list[tuple[int, str]], list[tuple[int, str]], float]:
        """Places of base phrases, those of the other notices, and the largest share of a notice's words in place.

        A notice inside a longer one is left out, as "CC BY-NC" is in "CC BY-NC-SA".
        """
        postings = self.postings
        agreed: Counter = Counter()
        for i, w in enumerate(words):
            if w in postings:
                agreed.update((k, i - at) for k, at in postings[w])
        base, others, score = [], [], 0.0
        for (k, start), votes in agreed.items():
            notice, n = self.notices[k], len(self.notices[k].words)
            if votes < self.needed[k]:
                continue
            if notice.base or notice.name:
                if start < 0 or tuple(words[start:start + n]) != notice.words or (
                        notice.capitals and not self.capitals[k] <= {*split_cased(text)[start:start + n]}):
                    continue
                score = 1.0
                if notice.base:
                    base.append((start, notice.label))
                else:
                    version, end = _version(words, start + n, notice.versions)
                    others.append((start, end, f"{notice.label}-{version}" if version else notice.label))
                continue
            same = sum(a == b for a, b in zip(notice.words[max(-start, 0):], words[max(start, 0):start + n]))
            if same >= self.least * n and all(_places(words, key, start, start + n + 2) for key in self.keys[k]):
                others.append((start, start + n, notice.label))
                score = max(score, same / n)
        # By start, the longest first: a notice lies inside another if one before it ends no earlier.
        longest, last = [], (0, 0)
        for start, end, label in sorted(set(others), key=lambda x: (x[0], -x[1])):
            if end > last[1] or (start, end) == last:
                longest.append((start, label))
                last = start, end
        return base, longest, score


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, found array<struct<start: long, label: string>>")


def _frequency(docs: DataFrame, text: str, notices: Sequence[Notice]) -> tuple[dict[bytes, int], int]:
    """In how many documents each word of the notices occurs, and the number of documents."""
    vocabulary = frozenset(w for n in notices for w in n.words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()
        for batch in batches:
            for x in batch.column(0):
                total.update(vocabulary.intersection(split_words(x.as_py() or "")))
            total[b""] += len(batch)
        yield pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())],
                                         ["word", "n"])

    rows = docs.select(text).mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()
    found = {bytes(r["word"]): r["n"] for r in rows}
    return found, found.pop(b"", 0)


def licenses(docs: DataFrame, text: str = "text", notices: Sequence[Notice] = NOTICES) -> Column:
    """A column for ``docs`` with the licences of each whole text, as a struct (see ``RESULT``).

    Words count from 0. ``found`` lists every notice with its first word's place,
    ``score`` is the best match, 1 for a notice that stands word for word. NULL and
    empty texts have no words, empty labels and score 0.
    """
    index = NoticeIndex(notices, *_frequency(docs, text, notices))

    def row(content: str) -> tuple:
        words = split_words(content)
        base, others, score = index.scan(content, words)
        starts = [start for start, _ in base]
        names = {label for _, label in base}
        found = sorted({*base, *others})
        return (len(words), len(base), min(starts, default=None), max(starts, default=None), ",".join(sorted(names)),
                ",".join(sorted({label for _, label in found})),
                score, [{"start": max(start, 0), "label": label} for start, label in found])

    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [
        pa.float64(), pa.list_(pa.struct([("start", pa.int64()), ("label", pa.string())]))]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "found"]

    @F.arrow_udf(RESULT)
    def scan(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            columns = list(zip(*[row(x.as_py() or "") for x in batch])) or [()] * len(kinds)
            yield pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return scan(F.col(text))
