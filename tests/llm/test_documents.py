"""Document jobs against plain brute-force versions on small made-up corpora."""

from __future__ import annotations

import collections
import os
import random
import re
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from billwise.llm import decontaminate, license_scan, personal_data, quality, repeated_passages, tokens
from billwise.llm.near_duplicates import near_duplicate_groups
from billwise.llm.repeated_passages import without_repeated_passages

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
# Extra columns named like the jobs' own must do no harm.
SCHEMA = "doc_id long, text string, key string, block string, ids string, spans string"


def corpus() -> list[tuple[int | None, str | None]]:
    """Made-up texts: copies, near copies, shared passages, odd characters, empty and long ones."""
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdeéñß", k=rng.randint(2, 8))) for _ in range(400)]
    texts: list[str | None] = [None, "", " ", "\n\n", "one two", "One TWO", "x" * 60, "ab " * 4000]
    base = [rng.choice(words) for _ in range(300)]
    passage = " ".join(rng.choices(words, k=60))
    texts += [" ".join(base)] * 3
    for changes in (1, 2, 4, 8, 12, 20):
        copy = list(base)
        for i in rng.sample(range(300), changes):
            copy[i] = rng.choice(words)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choices(words, k=rng.randint(1, 90))) + "\n" + passage + "." for _ in range(12)]
    texts += ["it's 'S <|endoftext|> we'll  \t go 🙂🙂 ½ x²", "a  'd\n'd\n\n 1'm", "Zürich\r\n\x1c x"]
    rows = [(i, t) for i, t in enumerate(texts)]
    return [*rows, rows[9], (None, "no id at all, but some words here"), (None, texts[12])]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "k", "b", "i", "s") for i, t in corpus()], SCHEMA).repartition(3)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeated_passages(spark, docs, tmp_path):
    docs.write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    last = 2**63 - 1
    rows = [(last if i is None else i, (t or "").encode()) for i, t in corpus()]
    first: dict[bytes, int] = {}
    for i, t in rows:
        for p in range(len(t) - 49):
            first[t[p:p + 50]] = min(first.get(t[p:p + 50], last), i)
    want = collections.Counter()
    for i, t in rows:
        gone = bytearray(len(t))
        for p in range(len(t) - 49):
            if first[t[p:p + 50]] < i:
                gone[p:p + 50] = b"\1" * 50
        want[i, len(t), sum(gone), len(re.findall(b"\1+", gone)), bytes(c for c, g in zip(t, gone) if not g)] += 1
    got = collections.Counter((last if r[0] is None else r[0], r[1], r[2], r[3], bytes(r[4]))
                              for r in without_repeated_passages(stored).collect())
    assert got == want
    assert without_repeated_passages(empty(spark)).count() == 0


def test_a_phrase_that_most_documents_share_is_spread(spark, tmp_path, monkeypatch):
    rng = random.Random(5)
    phrase = "as everybody in the whole town knew well"
    letters = lambda: "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=60))
    texts = [letters() + phrase + letters() for _ in range(14_000)]  # made up
    texts[9_000] = "now " + texts[20][30:130]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(str(tmp_path / "docs"))
    found = repeated_passages.repeated_spans

    def bounded(bucket, holder, lengths, content, text):
        sizes = collections.Counter()
        for b, n in zip(bucket.tolist(), lengths.tolist()):
            sizes[b] += n
        assert max(sizes.values()) < 130_000
        return found(bucket, holder, lengths, content, text)

    monkeypatch.setattr(repeated_passages, "repeated_spans", bounded)
    monkeypatch.setattr(repeated_passages, "WHOLE_BUCKET", 1000, raising=False)
    cut = without_repeated_passages(spark.read.parquet(str(tmp_path / "docs"))).where("n_removed > 0").collect()
    assert [(r["doc_id"], r["n_removed"], bytes(r["kept"])) for r in cut] == [(9_000, 100, b"now ")]


def test_near_duplicates(spark, docs):
    sets = []
    for i, t in corpus():
        words = re.findall(r"[^\x20\x09-\x0D]+", (t or "").translate(ASCII_LOWER))
        shingles = {tuple(words[j:j + 5]) for j in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} - {()}
        sets.append((i, shingles))
    root = {i: i for i, _ in sets if i is not None}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if None not in (i, j) and a and b and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    got = near_duplicate_groups(docs).where("doc_id IS NOT NULL").collect()
    assert collections.Counter(map(tuple, got)) == collections.Counter(
        (i, len(s), find(i)) for i, s in sets if i is not None)
    assert sum(r[2] != r[0] for r in got) >= 6
    assert near_duplicate_groups(empty(spark)).count() == 0


def test_token_ids_equal_the_tokenizer_and_decode_to_the_text(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    exact, vocabulary = Tokenizer.from_file(path), tokens.Vocabulary.load(path)
    encoded = tokens.encode(docs, vocabulary, decoded="back").withColumn("text", tokens.decode(F.col("ids"), vocabulary))
    assert encoded.where("NOT back <=> text").count() == 0
    got = collections.Counter((r[0], bytes(r[1]), bytes(r[2]).decode()) for r in encoded.collect())
    assert got == collections.Counter(
        (i, b"".join(n.to_bytes(4, "little") for n in exact.encode(t or "", add_special_tokens=False).ids), t or "")
        for i, t in corpus())
    assert tokens.encode(empty(spark), vocabulary).count() == 0


def brute_hits(text: str, items: dict[str, str]) -> tuple[int, set[int], set[str]]:
    words, hit, found = re.findall(WORD, text.translate(ASCII_LOWER)), set(), set()
    for item, other in items.items():
        theirs = re.findall(WORD, other.translate(ASCII_LOWER))
        size = min(13, len(theirs))
        windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if tuple(words[i:i + size]) in windows:
                hit |= set(range(i, i + size))
                found.add(item)
    return len(words), hit, found


@pytest.mark.parametrize("block_bytes", [1, 1 << 20])
def test_benchmark_hits(spark, docs, block_bytes):
    texts = [t for _, t in corpus()]
    items = {"10": texts[-7][-90:], "9": "ONE, two", "8": "", "7": " ".join(texts[8].split()[20:50]), "6": "never seen here"}
    benchmark = spark.createDataFrame([(k, v) for k, v in items.items()] + [("5", None)], "item_id string, text string")
    found = decontaminate.with_benchmark_hits(docs, benchmark, into="found", block_bytes=block_bytes).collect()
    for row in found:
        n, hit, names = brute_hits(row["text"] or "", items)
        assert (row["found"]["n_words"], row["found"]["n_hit"], row["found"]["items"]) == (n, len(hit), sorted(names))
        for h in row["found"]["hits"]:  # character offsets cut out exactly the words
            cut = re.findall(WORD, row["text"][h["char_start"]:h["char_end"]].translate(ASCII_LOWER))
            assert cut == re.findall(WORD, row["text"].translate(ASCII_LOWER))[h["first_word"]:h["end_word"]]
    assert any(r["found"]["n_hit"] for r in found)


def test_licenses(spark):
    texts = {  # made up
        "Licensed under the MIT License. under the mit license": (9, 2, 1, 5, "mit"),
        "Apache License, Version 2.0": (5, 1, 0, 0, "apache-2"),
        "CC BY-NC cc by nc": (6, 2, 0, 3, "cc-by-nc"),
        "released under the GNU General Public License, version 3": (9, 0, None, None, "gpl-3"),
        "licensed under CC BY-NC-SA 4.0": (8, 1, 2, 2, "cc-by-nc,cc-by-nc-sa"),
        "the summit licenses nothing": (4, 0, None, None, ""),
        None: (0, 0, None, None, ""), "": (0, 0, None, None, ""), "!?": (0, 0, None, None, "")}
    rows = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for text, found in rows:
        starts = [p["first"] for p in found["base"]]
        assert (found["n_words"], len(starts), min(starts, default=None), max(starts, default=None),
                ",".join(found["labels"])) == texts[text], text
        assert 0 <= found["score"] <= 1 and (found["score"] > 0) == bool(found["labels"])


def test_common_license_notices(spark):
    gpl = ("you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the "
           "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    bsd = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
           "following conditions are met: 1. Redistributions of source code must retain the above copyright notice.")
    texts = {
        gpl.format("", 3): "gpl-3", gpl.format("", 2): "gpl-2", gpl.format("Lesser ", "2.1"): "lgpl-2.1",
        gpl.format("Affero ", 3): "agpl-3", "under the terms of version 2 of the GNU General Public License": "gpl-2",
        "Released under the GPL.": "gpl", "distributed under the BSD license": "bsd", "Licensed under the Apache License.": "apache",
        "licensed under the Apache License, Version 2.0 (the License)": "apache-2", "under the new BSD license": "bsd-3",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the Software), to deal": "mit",
        bsd: "bsd-2", bsd + " 3. Neither the name of the owner nor the names of its contributors may be used": "bsd-3",
        bsd + " 3. All advertising materials must say so. 4. Neither the name of the owner may be used": "bsd-4",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License": "cc-by-nc-sa",
        "licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "This is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2"}
    rows = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {t: ",".join(found["labels"]) for t, found in rows} == texts


def test_personal_data(spark):
    # Made-up addresses, numbers and tokens.
    texts = [f"customer ref: {c}" for c in ("a.b@example.org", "4111 1111 1111 1111", "10.0.0.255", "+49 (30) 1234-5678")]
    texts += ["customer ref: QX-77812", "the year 20245 ended", "999.1.1.1 a@b @c.d x@y.z@q.r", None, "", "é" * 50 + " a@b.co"]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string"))
    spans = {r["n"]: [(s["kind"], (texts[r["n"]])[s["start"]:s["end"]]) for s in r["spans"]] for r in found.collect()}
    assert [spans[i][0][0] for i in range(4)] == ["email", "card", "ip", "phone"]
    assert spans[4] == [("identifier", "QX-77812")]  # the context alone tells
    assert spans[5] == [] and spans[7] == [] and spans[8] == []
    assert spans[6] == [("email", "x@y.z")] and spans[9] == [("email", "a@b.co")]
    assert personal_data.mask("to a@b.co!", [{"start": 3, "end": 9, "kind": "email"}]) == "to [EMAIL]!"


def test_found_identifiers_lead_to_further_ones(spark):
    # Made-up addresses and identifiers.
    texts = [f"customer ref: user{i}@example.org" for i in range(12)]
    texts += [f"customer ref: QX-7781{i}" for i in range(8)]
    texts += [f"billed to account QX-7781{i}" for i in range(8)] + [f"billed to account ZK-5520{i}" for i in range(6)]
    texts += [f"see old file ZK-5520{i}" for i in range(6)] + ["see old file MM-90017", "room number A-20017"]
    found = personal_data.find_personal_data(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, text string"))
    spans = {r["n"]: [texts[r["n"]][s["start"]:s["end"]] for s in r["spans"]] for r in found.collect()}
    assert all(spans[i] == [t.split()[-1]] for i, t in enumerate(texts[:-1])) and spans[len(texts) - 1] == []


def test_quality_on_held_out_texts(spark):
    rng = random.Random(3)
    plain = lambda: " ".join(rng.choices(["the", "river", "runs", "past", "old", "mills", "slowly"], k=12)).capitalize() + "."
    junk = lambda: " ".join(w + "$$$" for w in rng.choices(["buy", "now", "cheap"], k=12))
    made = [("\n".join([plain() for _ in range(4)] + [junk() for _ in range(3 * (i % 2))]), 1 - i % 2) for i in range(300)]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made)] + [(300, None), (301, ""), (302, "z " * 9000)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(made[:200])], "doc_id long, quality int")
    scores = {r["doc_id"]: r["s"] for r in quality.with_quality(docs, quality.fit(docs, labels), into="s").collect()}
    assert all((scores[i] >= 0.5) == (made[i][1] == 1) for i in range(200, 300))
    assert all(0 <= s <= 1 for s in scores.values())
    assert quality.fit(docs, labels.limit(0)).score([b"x"])[0] == 0.5


def test_more_text_is_shared_by_more_tasks(spark, monkeypatch):
    # Made-up texts: every second document ends in the same 60 bytes.
    docs = spark.range(40).selectExpr("id AS doc_id", "concat(repeat(sha2(string(id), 256), 3), if(id % 2 = 0, repeat('common', 10), '')) AS text")
    whole = sorted(repeated_passages.without_repeated_passages(docs).collect())
    monkeypatch.setattr(repeated_passages, "RANGE_BYTES", 400)
    cut = repeated_passages.without_repeated_passages(docs)
    assert repeated_passages._ranges(docs) == -(-(40 * 192 + 20 * 60) // 400) > 8
    assert sorted(cut.collect()) == whole and [r.doc_id for r in whole if r.n_removed >= 60] == list(range(2, 40, 2))


def test_equal_strings_are_found_in_little_memory():
    text = np.random.default_rng(1).integers(0, 4, 1 << 20, np.uint8)
    at = np.arange(len(text) - repeated_passages.WIDTH)
    tracemalloc.start()
    repeated_passages.first_holders(text, at, at // 5000)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 * len(text)
