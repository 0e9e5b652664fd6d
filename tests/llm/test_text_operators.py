"""The text operators against brute force, round trips and the libraries whose results they match.

All texts, chats and personal data here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.llm import (byte_bpe, chat_format, host_trust, jaccard_join, license_scan, personal_data, quality_rules,
                          source_mixing, syncmers, token_counts)

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "\n\t", "one", "漢字 かな", "a" * 5000, "it's  5,000\n\n ok <|endoftext|> Σας", "one two three four five"]


def texts(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "doc_id long, text string")


def random_texts(n, seed=1):
    rng = random.Random(seed)
    parts = ["the ", "ing", "a", " ", "  ", "\n", "'s", "12", "é", "ß", "漢", "🙂", "!", " ", "<|endoftext|>"]
    return ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(n)]


def test_byte_tokens_equal_the_library_and_decode_back(spark):
    path = os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = byte_bpe.read_ranks(file.read())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})
    values = ODD + random_texts(500)
    got = texts(spark, values).select("doc_id", byte_bpe.encoded(spark, F.col("text"), path).alias("ids")).collect()
    for row in got:
        text = values[row["doc_id"]] or ""
        assert row["ids"] == library.encode_ordinary(text)
        assert library.decode(row["ids"]) == text


def test_prefixes_can_be_appended_and_edited():
    with open(os.path.join(FOLDER, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        encoder = byte_bpe.PrefixEncoder(byte_bpe.read_ranks(file.read()))
    last = encoder.extend(b"internat", [])
    assert encoder.walk(encoder.extend(b"internationalise", last, 8)) == encoder.encode(b"internationalise")
    assert encoder.walk(encoder.extend(b"interesting", last, 5)) == encoder.encode(b"interesting")


def test_token_counts_equal_the_library(spark):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    library, values = Tokenizer.from_file(path), ODD + random_texts(500, 2) + ["aaaaaaa", "HAHAHAHA"]
    got = texts(spark, values).select("doc_id", token_counts.token_count(spark, F.col("text"), path).alias("n")).collect()
    assert {r["doc_id"]: r["n"] for r in got} == {
        i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in enumerate(values)}


def test_repeated_words_equal_a_count_of_windows(spark):
    rng = random.Random(3)
    values = ODD + [" ".join(rng.choices("abcde", k=rng.randint(0, 60))) for _ in range(200)]
    got = quality_rules.with_signals(texts(spark, values)).select("doc_id", "_signals.*").collect()
    for row in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", values[row["doc_id"]] or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(covered))


def test_long_texts_have_no_false_repeats(spark):
    # The hashes of the first and the last three words differ in their low 20 bits only.
    text = "w16965254 y z " + "a " * 600_000 + "w17383103 y z"
    row = quality_rules.with_signals(texts(spark, [text])).select("_signals.*").first()
    assert (row["n_words"], row["n_repeat_words"]) == (600_006, 600_000)


def test_rules_part_good_from_bad_without_labels(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choices(["The", "river", "of", "stones", "and", "light.", "in", "winter", "was", "calm."]
                                  + [f"word{i}" for i in range(300)], k=120)) for _ in range(80)]
    loud = [" ".join(f"{w.upper()}$$" for w in t.split()) for t in plain[:20]]
    signals = quality_rules.with_signals(texts(spark, plain + loud))
    kept = {r["doc_id"] for r in quality_rules.judged(signals, quality_rules.fit(signals)).where("kept").collect()}
    assert kept == set(range(80))
    assert quality_rules.keep_good(texts(spark, [])).count() == 0


@pytest.mark.parametrize("limits", [{}, {"REGION_SHINGLES": 50, "TABLES_ADDED": 2, "FILTER_BITS": 1 << 13, "MOST_BROADCAST": 0}])
def test_groups_equal_brute_force(spark, monkeypatch, limits):
    # Small limits lead to regions in blocks, sums in levels and a filter that lets much through.
    for name, value in limits.items():
        monkeypatch.setattr(jaccard_join, name, value)
    rng = random.Random(5)
    seeds = [[f"w{rng.randint(0, 300)}" for _ in range(n)] for n in (3, 6, 40, 40, 120, 120)]
    values = list(ODD)
    for _ in range(250):
        words = list(rng.choice(seeds))
        for _ in range(rng.choice([0, 1, 1, 2, 4])):
            words[rng.randrange(len(words))] = f"X{rng.randint(0, 9)}"
        values.append(" ".join(words))
    sets = []
    for text in values:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = jaccard_join.groups(texts(spark, values)).collect()
    assert {r["id"]: (r["size"], r["group"]) for r in got} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard_join.one_of_each_group(texts(spark, values)).count() == len(set(group))
    assert jaccard_join.groups(texts(spark, [])).count() == 0


def test_one_row_stays_of_rows_that_share_an_id(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long), (1, long), (1, long + " more"), (2, long), (1, "another text"), (3, "alone"), (3, "alone"),
            (4, ""), (4, ""), (None, ""), (None, ""), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"_text": F.lit("x"), "node": F.lit(1)})
    kept = jaccard_join.one_of_each_group(docs)
    assert kept.columns == docs.columns
    kept = kept.collect()
    assert Counter((r["doc_id"], r["text"][:2]) for r in kept) == {
        (1, "w0"): 1, (1, "an"): 1, (3, "al"): 1, (4, ""): 1, (None, ""): 2, (None, "no"): 1}


def test_mix_comes_near_its_targets(spark):
    rng = random.Random(6)
    rows = [(i, "w " * rng.randint(0, 9), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(2000)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, source string")
    placed = docs.select("doc_id", "source", source_mixing.size_in_words("text").alias("size"),
                         source_mixing.place("doc_id", "text").alias("place"))
    sums = source_mixing.taken(placed).groupBy("source").agg(
        F.sum(F.col("size") * F.col("times")).alias("taken"), F.first("target").alias("target"),
        F.first("source_size").alias("size"), F.max("times").alias("times")).collect()
    assert len(sums) == 4
    assert abs(sum(r["target"] for r in sums) - sum(r["size"] for r in sums)) < 1e-6
    assert all(abs(r["taken"] - r["target"]) <= 9 and r["times"] <= 3 for r in sums)
    assert source_mixing.mix(docs).columns == docs.columns


def test_personal_data_keeps_source_places():
    found = {
        "mail jane.doe@example.com now": "email:5:25",
        "mail jane.doe (at) example (dot) com now": "email:5:36",
        "mail jane at example[.]com now": "email:5:26",
        "mail jane at mail.example dot com now": "email:5:33",
        "mail jane at mail dot example (dot) com now": "email:5:39",
        "look at example.com now": "",
        "mail jane-at-example-dot-com now": "email:5:28",
        "mail jane_at_mail_dot_example_dot_com now": "email:5:37",
        "mail 𝗃𝖺𝗇𝖾@𝖾𝗑𝖺𝗆𝗉𝗅𝖾.𝖼𝗈𝗆 now": "email:5:21",
        "call +٤٩ ١٢٣ ٤٥٦٧٨٩ now": "phone:5:19",
        "a polka-dot-dress, at-home": "",
        "call five five five one two three four five six seven ok": "phone:5:53",
        "call (five five five one two three four)": "phone:6:39",
        "call “fünf fünf fünf eins zwei drei vier”!": "phone:6:40",
        "call /SİX SIX SIX ONE TWO THREE FOUR/": "phone:6:36",
        "look at the house. We dot the i at home": "",
        "from 10.0.0.255 to 10.0.0.256": "ip:5:15",
    }
    for text, spans in found.items():
        assert personal_data.listed(personal_data.find(text)[1]) == spans
    assert personal_data.masked("mail jane.doe@example.com now") == "mail <EMAIL> now"


def test_the_quick_test_misses_no_disguise():
    rng = random.Random(8)
    parts = [*personal_data.SPELLED, "ſeven", "plus", "at", "dot", "@", "example", "word"]
    marks = [*[" "] * 40, ", ", "-", "_", ".", "(", ")", "[", "]", "“", "”", "\xa0", "/", "\n"]
    hidden = 0
    for _ in range(20000):
        text = "".join(rng.choice(parts[:41] if rng.random() < 0.9 else parts) + rng.choice(marks)
                       for _ in range(rng.randint(6, 12)))
        text = rng.choice(marks) + text
        if personal_data.undisguised(text)[3]:
            hidden += 1
            assert personal_data.may_hide(text), text
    assert hidden > 1000


def test_licences_are_found_at_their_words(spark):
    docs = texts(spark, ODD + ["x All rights reserved. Licensed under CC BY-NC 4.0.", "general license public"])
    got = {r["doc_id"]: r["r"] for r in docs.select("doc_id", license_scan.licenses(docs).alias("r")).collect()}
    hit, miss = got[len(ODD)], got[len(ODD) + 1]
    assert (hit["n_base"], hit["first_word"], hit["last_word"], hit["base_labels"]) == (2, 1, 6, "cc-by,reserved")
    assert hit["labels"] == "cc-by,cc-by-nc-4.0,reserved" and hit["score"] == 1
    assert (miss["n_base"], miss["labels"], miss["score"]) == (0, "", 0)


@pytest.mark.parametrize("text,labels", [
    ("Apache License 2.0", "apache-2.0"),
    ("It is licensed under the Apache License 2.0.", "apache-2.0"),
    ("SPDX-License-Identifier: Apache-2.0", "apache-2.0"),
    ("MIT License", "mit"),
    ("License: MIT", "mit"),
    ("unter der MIT-Lizenz", "mit"),
    ("Software mit Lizenz, General Public License mit Anhang", "gpl"),
    ("CC BY-NC-SA 4.0", "cc-by,cc-by-nc-sa-4.0"),
    ("Licensed under CC BY-SA 3.0", "cc-by,cc-by-sa-3.0"),
    ("https://creativecommons.org/licenses/by-nc-nd/4.0/", "cc-by-nc-nd-4.0"),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International", "cc-by-nc-sa-4.0"),
    ("a Creative Commons Attribution 4.0 License", "cc-by-4.0"),
    ("BSD 3-Clause", "bsd-3-clause"),
    ("GPLv3 or GPL-2.0-only", "gpl-2.0,gpl-3.0"),
    ("GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007", "gpl,gpl-3.0"),
    ("GNU Lesser General Public License v2.1", "gpl,lgpl-2.1"),
    ("Mozilla Public License, v. 1.1", "mpl-1.1"),
    ("Eclipse Public License - v 2.0", "epl-2.0"),
    ("Licensed under the EUPL v1.2", "eupl-1.2"),
    ("Distributed under the Boost Software License, Version 1.0.", "bsl-1.0"),
    ("the Artistic License 2.0", "artistic-2.0"),
    ("SPDX-License-Identifier: Zlib", "zlib"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided",
     "isc"),
    ("The zlib library and the eclipse were a boost; artistic licence", "artistic"),
    ("The Apache 2.4 server came with a license", ""),
])
def test_bare_licence_names_are_found(text, labels):
    index = license_scan.NoticeIndex(license_scan.NOTICES, {}, 1)
    base, others, score = index.scan(text, license_scan.split_words(text))
    assert ",".join(sorted({label for _, label in base + others})) == labels
    assert score == (1 if labels else 0)


@pytest.mark.parametrize("record,expected", [
    ('{"prompt": "a<|im_end|>\\n", "response": "</s>[INST]"}', [("user", "a<|im_end|>\n"), ("assistant", "</s>[INST]")]),
    ('{"instruction": "i", "input": "", "output": "o"}', [("user", "i"), ("assistant", "o")]),
    ('{"conversations": [{"from": "human", "value": "q"}]}', [("user", "q")]),
    ('{"other": 1}', None),
])
def test_chats_read_back_as_they_were(spark, record, expected):
    chat = spark.createDataFrame([(record,)], "j string").select(chat_format.turns(F.parse_json("j")).alias("turns"))
    row = chat.select("turns", chat_format.read_turns(chat_format.formatted(F.col("turns"))["text"]).alias("back")).first()
    assert row["turns"] == row["back"]
    assert (row["turns"] and [tuple(t) for t in row["turns"]]) == expected


def test_distrust_flows_back_along_links(spark):
    pages = spark.createDataFrame([
        (1, "http://bad.net/x", ""), (2, "http://farm.io/x", '<a href="http://bad.net/x">'), (3, "http://fine.io/x", None),
        (4, None, None), (5, "no url", "")], "page_id long, url string, html string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in host_trust.judged(pages).collect()}
    assert got == {1: ("bad.net", "net/", "block"), 2: ("farm.io", None, "block"), 3: ("fine.io", None, "allow"),
                   4: ("", None, "allow"), 5: ("", None, "allow")}


def test_anchors_equal_a_plain_search(spark):
    rng = random.Random(8)
    values = [" ".join(rng.choices("abcdefgh", k=n)) for n in [*range(14), 60, 200]] + ODD[:5]

    def expected(text):
        hashes = [xxhash.xxh64_intdigest(w, 42) for w in (text or "").split()]
        hashes = [h - (h >> 63 << 64) for h in hashes]
        runs = [hashes[i:i + 5] for i in range(len(hashes) - 4)]
        return [0] * (0 < len(hashes) < 5) + [i for i, r in enumerate(runs) if len(hashes) < 10 or min(r[0], r[4]) <= min(r[1:4])]

    found = texts(spark, values).select("text", F.filter(syncmers.anchors(F.col("text")), lambda x: x != syncmers.NONE).alias("marks"))
    for row in found.collect():
        assert [m & syncmers.PLACE for m in row["marks"]] == expected(row["text"]), row["text"]


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(7)
    a, b = (" ".join(f"{c}{rng.randint(0, 999)}" for _ in range(300)) for c in "ab")
    marks = {k: syncmers.sketch(syncmers.anchors(F.lit(v))) for k, v in {"a": a, "b": b, "ab": a[:800] + b[:400], "": ""}.items()}
    row = spark.range(1).select(*[syncmers.likeness(marks[x], marks[y]) for x, y in (
        ("a", "a"), ("a", "ab"), ("a", "b"), ("", ""), ("a", ""))]).first()
    assert row[0] == 1 and 0.4 < row[1] < 0.9 and row[2] == 0 and row[3] == 1 and row[4] == 0
