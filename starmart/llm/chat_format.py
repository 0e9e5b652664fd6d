"""Chats of many layouts as one training format.

Records come as VARIANT values. The names and nesting of a record's fields, without
their types and values, are its layout; a hash of that layout picks the mapping
that says where its turns are. New layouts are added as data, see ``LAYOUTS``.

The format puts each turn between control strings. Where a text holds a control
string itself, a backslash goes behind its first character (one more if there are
some already), which is undone on reading.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.llm.text import bind

START, END = "<|im_start|>", "<|im_end|>\n"
_TAILS = r"(\|im_start\|>|\|im_end\|>|\|endoftext\|>|/?s>|/?INST\])"
TURN = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Messages:
    """A list of messages, each with fields for the speaker and the text."""

    messages: str
    role: str
    text: str

    def layouts(self) -> list[str]:
        inner = ", ".join(sorted([self.role, self.text]))
        return [f"OBJECT<{self.messages}: ARRAY<OBJECT<{inner}>>>"]

    def turns(self, record: Column) -> Column:
        kind = f"struct<`{self.messages}`: array<struct<`{self.role}`: string, `{self.text}`: string>>>"
        return F.transform(F.variant_get(record, "$", kind)[self.messages],
                           lambda m: F.struct(m[self.role].alias("role"), m[self.text].alias("text")))


@dataclass(frozen=True)
class Fields:
    """One field for each turn, in order; those in ``optional`` may be missing or empty."""

    fields: tuple[tuple[str, str], ...]
    optional: tuple[str, ...] = ()

    def layouts(self) -> list[str]:
        names = {name for _, name in self.fields}
        return ["OBJECT<" + ", ".join(sorted(names - set(gone))) + ">"
                for n in range(len(self.optional) + 1) for gone in combinations(self.optional, n)]

    def turns(self, record: Column) -> Column:
        turns = [F.struct(F.lit(role).alias("role"), F.try_variant_get(record, F.lit(f"$.{name}"), "string").alias("text"))
                 for role, name in self.fields]
        needed = [name not in self.optional for _, name in self.fields]
        return F.filter(F.array(*turns), lambda t, i: F.get(F.lit(needed), i) | (F.coalesce(t["text"], F.lit("")) != ""))


LAYOUTS: tuple[Messages | Fields, ...] = (
    Messages("messages", "role", "content"),
    Messages("messages", "role", "text"),
    Messages("conversations", "from", "value"),
    Fields((("user", "prompt"), ("assistant", "response"))),
    Fields((("user", "prompt"), ("assistant", "completion"))),
    Fields((("user", "question"), ("assistant", "answer"))),
    Fields((("system", "system"), ("user", "instruction"), ("user", "input"), ("assistant", "output")), ("system", "input")),
)
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def layout(record: Column) -> Column:
    """Names and nesting of a record's fields, like ``OBJECT<messages: ARRAY<OBJECT<role, text>>>``."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY|OBJECT)[A-Z_]+(\([0-9, ]+\))?", "")


def fingerprint(record: Column) -> Column:
    """Hash of a record's layout."""
    return F.xxhash64(layout(record))


def turns(record: Column, layouts: Sequence[Messages | Fields] = LAYOUTS) -> Column:
    """The turns of a record as an array of ``role`` and ``text``; NULL for unknown layouts.

    Usual other names of roles are replaced; NULL roles and texts are read as empty.
    """
    def choose(key: Column) -> Column:
        chosen = F.lit(None).cast(TURN)
        for mapping in reversed(layouts):
            known = [key == F.xxhash64(F.lit(x)) for x in mapping.layouts()]
            hit = known[0]
            for other in known[1:]:
                hit = hit | other
            chosen = F.when(hit, mapping.turns(record)).otherwise(chosen)
        return chosen

    names = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.transform(bind(fingerprint(record), choose), lambda t: F.struct(
        F.coalesce(names[t["role"]], t["role"], F.lit("")).alias("role"),
        F.coalesce(t["text"], F.lit("")).alias("text")))


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + _TAILS, r"$1$2\\$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + _TAILS, "$1$2$3")


def formatted(chat: Column) -> Column:
    """``text``, the formatted chat, and ``mask`` for the loss.

    The mask has one entry for each turn: how many characters to pass over from
    the end of the turn before, and how many to train on. Those are the
    assistant's words; other turns have none. A chat without turns gives an empty text.
    """
    def piece(turn: Column) -> Column:
        role = F.replace(F.replace(turn["role"], F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A"))
        return F.struct(F.concat(F.lit(START), escaped(role), F.lit("\n")).alias("head"), escaped(turn["text"]).alias("body"),
                        (turn["role"] == "assistant").alias("learn"))

    return bind(F.transform(chat, piece), lambda pieces: F.struct(
        F.array_join(F.transform(pieces, lambda p: F.concat(p["head"], p["body"], F.lit(END))), "").alias("text"),
        F.transform(pieces, lambda p: F.struct(
            F.char_length(p["head"]).alias("skip"),
            F.when(p["learn"], F.char_length(p["body"])).otherwise(0).alias("learn"))).alias("mask")))


def _segments(text: Column) -> Column:
    """The turns of a formatted chat as they stand, without their end marks."""
    return F.filter(F.split(text, r"<\|im_end\|>\n"), lambda s: s != "")


def read_turns(text: Column) -> Column:
    """The turns of a formatted chat, as they were before formatting."""
    def turn(segment: Column) -> Column:
        head = F.substring_index(segment, "\n", 1)
        role = unescaped(F.substring(head, F.lit(len(START) + 1), F.char_length(head)))
        role = F.replace(F.replace(role, F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))
        return F.struct(role.alias("role"), unescaped(
            F.substring(segment, F.char_length(head) + 2, F.char_length(segment))).alias("text"))

    return F.transform(_segments(text), turn)


def learned_text(text: Column, mask: Column) -> Column:
    """All text under the loss mask, in order, as it was before formatting."""
    return F.array_join(F.zip_with(_segments(text), mask, lambda segment, m: unescaped(
        F.substring(segment, m["skip"] + 1, m["learn"]))), "")
