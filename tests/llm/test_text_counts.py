"""Counts, places and digests of the text operators against plain Python versions.

All texts, chats and addresses here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart.llm import host_trust, jobs, license_scan, personal_data, quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [None, "", " ", "\n\n", "\r\n#\r\n#", "漢字 かな\n漢字 かな", "a" * 5000, "x\ty\x0bz\x0cx y z x y z", "# #\n# #\n \n# # "]


def mixtures(parts, n, longest, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, longest))) for _ in range(n)]


def test_text_signals_equal_plain_counts(spark):
    parts = ["a", "b ", "c ", " ", "\n", "\n", "#", "$%", "&|", "<>", "é ", "🙂", "\t", "\r", " ", "\x85", "\x00"]
    values = ODD + mixtures(parts, 400, 150, 1)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(values)], "doc_id long, text string, words string")
    rows = quality_rules.with_signals(docs).select("doc_id", "_signals.*", quality_rules.base_failed().alias("failed")).collect()
    assert len(rows) == len(values)
    for row in rows:
        text = values[row["doc_id"]] or ""
        words = WORD.findall(text)
        lines = [line for line in text.split("\n") if WORD.search(line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        repeated = len({j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)})
        assert [row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated], repr(text)
        assert row["failed"] == (len(words) < 50 or 100 * repeated > 50 * len(words))


def plain_spans(text):
    def luhn(digits):
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0

    def digits(found):
        return re.sub("[^0-9]", "", found)

    finds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    }
    return [[m.span() for m in re.finditer(pattern, text) if fits(m[0])] for pattern, fits in finds.values()]


def test_plain_personal_data_equals_its_patterns():
    parts = ["a", "b.", "@", "@c.d", ".", "..", "-", "+", "+4", "1", "25", "255", "256", "007", " ", "(", ")", "é", "\n", "٣",
             "4111 1111 1111 1111", "10.0.0.1", "%", "_", "𝖺"]
    found = Counter()
    for text in mixtures(parts, 20000, 25, 2):
        plain, every = personal_data.find(text)
        assert plain == plain_spans(text), repr(text)
        assert all(set(a) <= set(b) for a, b in zip(plain, every))
        found.update(kind for kind, spans in zip(personal_data.KINDS, plain) if spans)
    assert min(found[kind] for kind in personal_data.KINDS) > 100


def test_licence_phrases_equal_a_plain_search():
    phrases = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}
    parts = ["cc ", "by ", "CC-BY", "General ", "public/", "License", "all ", "RIGHTS ", "reserved", "-", "é", " ", "4.0 ", "İ", "nc "]
    index = license_scan.NoticeIndex(license_scan.NOTICES, {}, 1)
    found = 0
    for text in mixtures(parts, 20000, 20, 3):
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        expected = sorted((i, label) for label, phrase in phrases.items() for i in range(len(words))
                          if words[i:i + len(phrase.split())] == phrase.split())
        base, _, _ = index.scan(text, license_scan.split_words(text))
        assert sorted(base) == expected, repr(text)
        found += len(expected)
    assert found > 1000


def test_url_rules_equal_a_plain_reading(spark):
    parts = ["http", "://", "://", "a.", "EXAMPLE.", "example.", "net", "com", "org", "/en/", "/de/", "/fr/", "/", "?", "#", "x", "\n", "."]
    urls = [None, "", "://", "http://NET", "http://net/", "http://sub.example.net/en/x?y#z", "http://example.net/en", "http://xnet/",
            "http://example.com/de/", "//example.com/de/"] + mixtures(parts, 1500, 9, 4)
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]
    pages = spark.createDataFrame([(i, u, None, "x") for i, u in enumerate(urls)], "page_id long, url string, html string, host string")
    seen = Counter()
    for row in host_trust.judged(pages).collect():
        url = urls[row["page_id"]] or ""
        rest = url.partition("://")[2]
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
        fits = [(len(h + p), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        _, rule, verdict = max(fits, default=(0, None, None))
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule), repr(url)
        assert verdict in (None, row["verdict"])
        seen[rule] += 1
    assert len(seen) == 5 and sum(seen.values()) == len(urls)


@pytest.mark.parametrize("extra", [(), ("messages", "record")], ids=["plain", "clashing names"])
def test_chats_read_back_from_the_training_format(spark, extra):
    parts = ["</s>", "<s>", "[INST]", "[/INST]", "<|im_end|>", "<|im_start|>user", "\\", "​", "\n", " ", "a", "é", "🙂", "<", "|", "&lt;"]
    rng, chats, rows = random.Random(5), {}, []
    for conv, n in enumerate([1, 2, 2, 3, 5, 8] * 20):
        texts = mixtures(parts, n, 12, conv)
        turns = [(rng.choice(["user", "assistant", "system"]), rng.choice([t, t, t, None])) for t in texts]
        chats[conv] = [(role, text or "") for role, text in turns]
        rows += [(conv, i, role, text) for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").withColumns({name: F.lit("x") for name in extra})
    got = {r["conv_id"]: r for r in jobs.chat_digests(table).collect()}
    assert got.keys() == chats.keys()
    for conv, turns in chats.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        whole = "".join(f"{role}\n{text}\n" for role, text in turns)
        row = got[conv]
        assert (row["n_turns"], row["turns_sha256"], row["loss_chars"], row["loss_sha256"]) == (
            len(turns), hashlib.sha256(whole.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest()), turns
