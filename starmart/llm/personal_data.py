"""Personal data in texts, disguised or not.

Plain e-mail addresses, IP addresses, card and phone numbers are found in the text
as it is. Disguises are undone in a second reading: look-alike letters, "at" and
"dot" written out, and digits spelled as words. That reading remembers which
source characters each of its characters came from, so that what is found in it
is reported at its place in the source.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int]

LOCAL_END = re.compile(r"[A-Za-z0-9._%+-]*")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first: what stands before each at-sign, if a domain follows."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def _is_ip(text: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in text.split("."))


def _is_card(text: str) -> bool:
    digits = _digits(text)
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def _matches(pattern: re.Pattern, fits: Callable[[str], bool]) -> Callable[[str], Iterator[Span]]:
    return lambda text: (m.span() for m in pattern.finditer(text) if fits(m[0]))


FINDERS: dict[str, Callable[[str], Iterator[Span]]] = {
    "email": emails,
    "ip": _matches(IP, _is_ip),
    "card": _matches(CARD, _is_card),
    "phone": _matches(PHONE, lambda m: 8 <= len(_digits(m)) <= 15),
}

# Letters of other scripts, each above the Latin one that it looks like.
LOOKS = "АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧοѵ"
LATIN = "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXov"
PLAIN = {ord(a): b for a, b in zip(LOOKS, LATIN)} | {c: chr(c - 0xFEE0) for c in range(0xFF01, 0xFF5F)}
# Digits of other scripts, and the letters and digits that Unicode keeps for formulas.
PLAIN |= {c: str(unicodedata.decimal(chr(c))) for c in range(0x80, 0x10000) if chr(c).isdecimal()}
PLAIN |= {c: plain for c in range(0x1D400, 0x1D800) if (plain := unicodedata.normalize("NFKC", chr(c))).isascii()}
# Digits spelled in English, German, French and Spanish.
SPELLED = {word: str(i) for words in (
    "zero one two three four five six seven eight nine", "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf", "cero uno dos tres cuatro cinco seis siete ocho nueve",
) for i, word in enumerate(words.split())} | {"oh": "0"}

_DIGIT = "(?:" + "|".join(sorted(SPELLED, key=len, reverse=True)) + ")"
_BRACKETED = r"\s?[\[({{<]\s?{}\s?[\])}}>]\s?"
DOT = _BRACKETED.format(r"(?:dot|\.)") + r"|(?<=[a-z0-9])(?: dot |-dot-|_dot_)(?=[a-z0-9])"
# A bare "at" counts only before a domain with a disguised dot: "look at example.com" is ordinary prose.
AT = _BRACKETED.format("(?:at|@)") + rf"|(?<=[a-z0-9])(?: at |-at-|_at_)(?=[a-z0-9-]+(?:\.[a-z0-9-]+)*(?:{DOT}))"
DISGUISE = re.compile(
    rf"(?P<digits>\b(?:plus[ -])?{_DIGIT}(?:[ ,.-]{{1,2}}{_DIGIT}){{6,}}\b)|(?P<at>{AT})|(?P<dot>{DOT})", re.IGNORECASE)
# Formula letters are one range: singly, they would make the search many times slower.
LOOK_ALIKE = re.compile("[" + "".join(chr(c) for c in PLAIN if c < 0x10000) + "\U0001D400-\U0001D7FF]")
PARTED_DOT = re.compile(" dot |-dot-|_dot_")
BRACKETS = re.compile(r"[\[({<]\s?(?:at|@|dot|\.)\s?[\])}>]")



def _lowered(text: str) -> str:
    """The text in lower case, with the other letters that match i and s when case is ignored replaced by these."""
    lowered = text.lower()
    return lowered if lowered.isascii() else lowered.replace("i\u0307", "i").replace("ı", "i").replace("ſ", "s")


# Bytes of ASCII letters, digits and the underscore; all others part words.
_WORD_PARTS = bytes(b if chr(b).isalnum() and b < 0x80 or b == 0x5F else 0x20 for b in range(256))


def _word_parts(lowered: str) -> list[bytes]:
    return lowered.encode("ascii", "replace").translate(_WORD_PARTS).split()


# Each spelled digit by its longest part in ASCII, like "nf" of "fünf".
_SPELLED_PARTS = frozenset(max(_word_parts(word), key=len) for word in SPELLED)


def may_hide(text: str) -> bool:
    """Whether the second reading can differ from the text: quick to tell, and false for most texts.

    It's true for every text in which ``DISGUISE`` or ``LOOK_ALIKE`` finds something.
    """
    lowered = _lowered(text)
    if "dot" in lowered and PARTED_DOT.search(lowered) or BRACKETS.search(lowered) or not text.isascii() and LOOK_ALIKE.search(text):
        return True
    return sum(map(_SPELLED_PARTS.__contains__, _word_parts(lowered))) >= 7


def undisguised(text: str) -> tuple[str, list[int], list[int], list[Span]]:
    """The second reading, with where its parts start in it and in the source, and the changed parts of the source.

    Look-alikes are replaced one for one, so only parts of other lengths need a place.
    """
    plain = text.translate(PLAIN)
    out, there, here, changed, size, last = [], [0], [0], [], 0, 0
    for m in DISGUISE.finditer(plain):
        if m["digits"]:
            words = re.findall(r"\w+", _lowered(m[0]))
            new = "".join("+" if w == "plus" else SPELLED[w] for w in words)
        else:
            new = "@" if m["at"] else "."
        out += [plain[last:m.start()], new]
        size += m.start() - last
        there += [size, size + len(new)]
        here += [m.start(), m.end()]
        size, last = size + len(new), m.end()
        changed.append(m.span())
    changed += [m.span() for m in LOOK_ALIKE.finditer(text)]
    return "".join([*out, plain[last:]]), there, here, sorted(changed)


def disguised(text: str) -> Iterator[tuple[str, int, int]]:
    """Kinds and places in the source of what only the second reading shows."""
    reading, there, here, changed = undisguised(text)
    if not changed:
        return

    def source(place: int, end: bool) -> int:
        """The source place of a place in the reading; inside a changed part, the part's start or end."""
        i = bisect_right(there, place - end) - 1
        if i % 2:
            return here[i + 1] if end else here[i]
        return here[i] + place - there[i]

    starts = [start for start, _ in changed]
    for kind, find in FINDERS.items():
        for a, b in find(reading):
            start, end = source(a, False), source(b, True)
            i = bisect_right(starts, end - 1) - 1
            if i >= 0 and changed[i][1] > start:
                yield kind, start, end
    for m in DISGUISE.finditer(text.translate(PLAIN)):
        if m["digits"] and 7 <= len(re.findall(r"\w+", m[0])) <= 15:
            yield "phone", *m.span()


def find(text: str) -> tuple[list[list[Span]], list[list[Span]]]:
    """Spans by kind, in code points with the end left out: the plain ones, and all with the disguised ones."""
    plain = [list(FINDERS[kind](text)) for kind in KINDS]
    every = [set(spans) for spans in plain]
    if may_hide(text):
        for kind, start, end in disguised(text):
            every[KINDS.index(kind)].add((start, end))
    return plain, [sorted(spans) for spans in every]


def listed(spans: list[list[Span]]) -> str:
    """Spans as ``kind:start:end``, comma-joined, by kind and start."""
    return ",".join(f"{kind}:{a}:{b}" for kind, group in zip(KINDS, spans) for a, b in group)


def masked(text: str) -> str:
    """The text with each stretch of personal data replaced by its kind, like ``<EMAIL>``."""
    marks = sorted((a, b, kind) for kind, group in zip(KINDS, find(text)[1]) for a, b in group)
    out, last = [], 0
    for start, end, kind in marks:
        if start >= last:
            out += [text[last:start], f"<{kind.upper()}>"]
        last = max(last, end)
    return "".join([*out, text[last:]])


def _span_rows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    names = [f"n_{k}" for k in KINDS] + ["base_spans", "spans"]
    for batch in texts:
        rows = []
        for x in batch:
            plain, every = find(x.as_py() or "")
            rows.append((*map(len, plain), listed(plain), listed(every)))
        columns = list(zip(*rows)) or [()] * len(names)
        yield pa.StructArray.from_arrays(
            [pa.array(c, pa.int64() if i < len(KINDS) else pa.string()) for i, c in enumerate(columns)], names)


def _masked_rows(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in texts:
        yield pa.array([None if x is None else masked(x) for x in batch.to_pylist()], pa.string())


def spans(text: Column) -> Column:
    """Personal data of each whole text: numbers of plain finds by kind, their places, and all places.

    NULL and empty texts have none.
    """
    returns = ", ".join(f"n_{k} long" for k in KINDS) + ", base_spans string, spans string"
    return F.arrow_udf(_span_rows, returns)(text)


def without_personal_data(text: Column) -> Column:
    """Each text with its personal data masked; NULL stays NULL."""
    return F.arrow_udf(_masked_rows, "string")(text)
