"""The corpus operators against brute force on small made-up rows, odd ones included."""

import base64
import collections
import hashlib
import math
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from driftload.llm import bpe, decontaminate, licenses, quality, rollups, sharding, simhash, topk, warc

LONG = " ".join(f"w{i % 700}" for i in range(30_000))
# Made-up texts: ties, repeats, null, empty, white space only, odd characters, very long.
TEXTS = ["a b c d e f g", "A  b\tc d e f g", "a b c d e f h", None, "", " \n", "x", "x y", "it's ÉCOLE ΣΑΣ İx 12 <|endoftext|> \x00!", LONG, LONG + " tail"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "s", 1) for i, t in enumerate(TEXTS)] + [(None, "a b c d e f g", None, 2)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, id int").repartition(3)


def test_fingerprints_and_components(docs):
    def slow(text):
        w = (text or "").encode().lower().split()
        hashes = [xxhash.xxh64_intdigest(b" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: slow(t) for i, t in enumerate(TEXTS)}
    root = {i: i for i in prints}
    for _ in prints:
        for i in prints:
            root[i] = min(root[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 2)
    found = {r["id"]: (r["fingerprint"] % 2**64, r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    assert found.pop(None) == (prints[0], None)
    assert found == {i: (prints[i], root[i]) for i in prints}


def test_links_connect_what_all_pairs_connect():
    rng = np.random.default_rng(1)
    seeds = rng.integers(0, 2**63, 20, dtype=np.uint64)
    values = np.unique(seeds[rng.integers(0, 20, 400)] ^ (np.uint64(1) << rng.integers(0, 12, 400).astype(np.uint64)))

    def groups(pairs):
        root = {int(v): int(v) for v in values}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for a, b in pairs:
            x, y = find(int(a)), find(int(b))
            root[max(x, y)] = min(x, y)
        return {v: find(v) for v in root}

    every = [(a, b) for a in values for b in values if int(a ^ b).bit_count() <= 2]
    a, b = simhash.spanning_links(values, values, 2)
    assert groups(zip(a, b, strict=True)) == groups(every) and len(a) < 2 * len(values)


def test_benchmark_items_in_long_documents(spark):
    item = " ".join(f"q{i}" for i in range(24))
    near = item.replace("q11", "other")  # 15 of 20 shingles: too few
    rows = [(1, f"{LONG} {item.upper()}, {LONG}"), (2, near), (3, item.replace("q23", "other")), (4, None), (5, "tiny item"), (None, item)]
    found = decontaminate.contained_items(
        spark.createDataFrame(rows, "doc_id bigint, text string"), spark.createDataFrame([(7, item), (8, "Tiny item!"), (9, ""), (10, None)], "item_id bigint, text string")
    )
    assert sorted(map(tuple, found.collect())) == [(1, 7, 20, 20), (3, 7, 19, 20), (5, 8, 1, 1)]


def test_quality_on_held_out_documents(spark):
    rng = np.random.default_rng(2)
    rows, labels = [], []
    for i in range(400):  # made-up prose, shouting and insults
        bad, toxic = i % 5 == 0, i % 7 == 0
        words = [f"w{n}" for n in rng.integers(0, 80, 40)] + ["loser"] * toxic
        rows.append((i, " ".join(w.upper() + "!!" if bad else w for w in words), "host" if i % 3 else None, "en"))
        labels.append((i, int(not bad), int(toxic)))
    docs = spark.createDataFrame([*rows, (None, None, None, None)], "doc_id bigint, text string, source string, lang string").withColumns({"quality": F.lit("clashing"), "toxic": F.lit("clashing")})
    known = spark.createDataFrame(labels[:250], "doc_id bigint, quality int, toxic int")
    keep = {r["doc_id"]: r["keep"] for r in quality.classify(docs, known).collect()}
    assert len(keep) == 401
    assert np.mean([keep[i] == bool(q and not t) for i, q, t in labels[250:]]) > 0.95
    assert all(r["keep"] for r in quality.classify(docs, known.limit(0)).collect())


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer file")
def test_tokens_equal_those_of_the_whole_text(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    found = {r["id"]: r for r in bpe.decode(bpe.encode(docs, path, block_words=50), path).collect()}
    for i, text in enumerate(TEXTS):
        ids = whole.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i]["tokens"], np.uint32).tolist() == ids
        assert found[i]["text"] == whole.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer file")
def test_token_counts_equal_those_of_the_whole_text(docs, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(bpe, "REMEMBERED_WORDS", 5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    found = {tuple(r) for r in bpe.count_tokens(docs.select("text", "doc_id", "source"), path).where("doc_id IS NOT NULL").collect()}
    assert found == {(i, "s", len(whole.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs the tokenizer file")
def test_words_with_any_latin_character_are_split_as_in_the_whole_text():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        whole = bpe.load(f.read())
    split = bpe.word_splitter(whole)
    for text in ["Əli", *(f"{chr(c)}li a{chr(c)}b {chr(c)}" for c in range(0x250))]:
        ids = [i for word in split(text) for i in whole.encode(word, add_special_tokens=False).ids]
        assert ids == whole.encode(text, add_special_tokens=False).ids, ascii(text)


def test_archives_round_trip_in_chunks(spark, tmp_path):
    payloads = {1: b"same", 2: b"same", 3: b"", 4: None, 5: bytes(range(256)) * 40, 6: b"\r\n\r\nWARC/1.1\r\n"}
    rows = spark.createDataFrame([(k, "http://made.up/ page", v) for k, v in payloads.items()], "id bigint, url string, payload binary")
    manifest = warc.write_archives(rows, str(tmp_path / "a"), chunk_bytes=1000, file_bytes=500)
    assert warc.read_archives(manifest).select(F.spark_partition_id()).distinct().count() > 1
    chunks = collections.defaultdict(list)
    for r in warc.read_archives(manifest, chunk_bytes=700).orderBy("chunk").collect():
        chunks[int(r["record"].split(":")[-1])].append(r)
    assert {k: c[0]["refers_to"] for k, c in chunks.items() if c[0]["record_type"] == "revisit"} == {2: "urn:record:1", 4: "urn:record:3"}
    for k, own in chunks.items():
        data = payloads[k] or b""
        assert own[-1]["bytes_so_far"] == len(data) and own[-1]["digest_so_far"] == base64.b32encode(hashlib.sha1(data).digest()).decode()
        if own[0]["record_type"] == "response":
            assert b"".join(c["data"] for c in own) == data and all(len(c["data"]) <= 700 for c in own)


def test_shards_are_even_and_stable(spark):
    names = [f"n{i}" for i in range(10)]
    before, after = sharding.lookup_table(names, 1009), sharding.lookup_table(names[:-1], 1009)
    assert max(collections.Counter(before).values()) - min(collections.Counter(before).values()) <= 1
    assert sum(a != b for a, b in zip(before, after, strict=True) if a != 9) < 200
    placed = sharding.place(spark.createDataFrame([(1, "x"), (1, "y"), (None, "z")], "slot_key int, other string"), "slot_key", names).collect()
    assert len(placed) == 3 and placed[0]["shard"] in names
    clashing = sharding.place(spark.createDataFrame([(1, "x", "y")], "k int, shard string, slot string"), "k", names)
    assert clashing.columns == ["k", "slot", "shard"] and clashing.first()["shard"] in names


def test_top_k_equals_full_scores(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(300, 8)).round(2)
    vectors[100:200] = vectors[100]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(500, None), (501, [None] * 8), (502, [float("nan")] * 8)]
    found = topk.search(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"), F.col("vec_id") % 50 == 0, k=5).collect()
    x = np.floor(256 * vectors).astype(int)
    want = set()
    for q in range(0, 300, 50):
        best = [i for i in np.lexsort((np.arange(300), -(x @ x[q]))) if i != q][:5]
        want |= {(q, r + 1, int(i), int(x[i] @ x[q])) for r, i in enumerate(best)}
    assert {tuple(r) for r in found} == want


def test_bounds_settle_top_k_before_lists_end():
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(2000, 64))
    vectors = np.floor(256 * vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    found = topk.settled(vectors[:40], vectors, 6)
    for q, near in enumerate(found):
        assert near is not None and len(near) <= 250 and set(np.argsort(-(vectors @ vectors[q]), kind="stable")[:6]) <= set(near)


def test_token_totals_count_each_batch_once(spark, tmp_path):
    schema = "change string, source string, lang string, tokenizer string, tokens bigint, tokens_before bigint"
    totals = rollups.TokenTotals(spark, str(tmp_path / "totals"))
    first = spark.createDataFrame([("insert", "a", "en", "t1", 10, None), ("insert", "a", "en", "t1", 5, None), ("insert", None, "en", "t1", None, None)], schema)
    second = spark.createDataFrame([("delete", "a", "en", "t1", 5, None), ("revise", "a", "en", "t1", 12, 10)], schema)
    assert totals.totals().count() == 0
    assert [totals.apply("1", first), totals.apply("1", first), totals.apply("2", second)] == [True, False, True]
    assert {tuple(r) for r in totals.totals().collect()} == {("a", "en", "t1", 1, 12), (None, "en", "t1", 1, 0)}


def test_licence_notices(spark):
    rows = [(1, "MIT License\nand the Apache-License"), (2, "Text.\nLicensed under CC BY-NC 4.0.\nMore"), (3, None), (4, LONG + " general public license " + LONG), (5, "licensed under by")]
    found = {r[0]: tuple(r)[1:] for r in licenses.scan(spark.createDataFrame(rows, "doc_id bigint, text string"), licenses.NOTICES, licenses.PHRASES).collect()}
    assert found[1] == (6, 2, 0, 4, "apache,mit", "apache,mit", 1.0)
    assert found[2] == (9, 0, None, None, "", "cc-by-nc", 1.0)
    assert found[3] == found[3][:1] + (0, None, None, "", "", 0.0) and found[5][-2] == ""
    assert found[4][:4] == (60_003, 1, 30_000, 30_000)


def test_licence_notices_across_lines(spark):
    whole = " ".join(f"clause{i % 90} term{i}" for i in range(400))  # a made-up licence of 800 words
    notices = [*licenses.NOTICES, ("whole", whole)]
    by, share_alike = "Licensed under CC BY 4.0", "Licensed under CC BY-SA 4.0"
    texts = {
        "mpl": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy was not distributed */",
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the Software)",
        "whole": LONG + "\n" + whole.replace(" clause7 ", "\n\n") + "\n" + LONG,
        "cc-by-sa": share_alike.replace(" ", "\n"),
        "cc-by,cc-by-sa": f"{by}\n{share_alike}",
        "": "mozilla public license " + LONG + " this source code form is subject to the terms of the v 2 0",
    }
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string")
    found = {r["doc_id"]: r["labels"] for r in licenses.scan(docs, notices, licenses.PHRASES).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts)
