"""Find licence notices in documents: fixed phrases, and notices that an exact set-similarity join matches.

The join finds every text block that holds at least a given share of a notice's distinct words. Blocks slide over
the words of the whole text one by one, wherever its lines end, and are twice as long as the notice, so a notice is
found when it is wrapped, indented or interspersed with other words. Words are ordered
by how often they occur in the whole corpus, the rarest first. A block that misses all of a notice's first
words in that order (its prefix) misses too many words, so only the text around prefix words is looked
at. Of this, stretches too short to qualify fall to the length filter, and stretches whose first match comes so late in
the order that too few words remain fall to the positional filter. What is left is compared in full.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.text import ALPHANUMERIC, plain_words, slices, text_bytes, word_hashes

#: Label of each phrase whose mention is reported wherever it stands.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Notices by label, as they stand above or below published texts and code.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
]

# Words in a block per word of the notice.
BLOCK_LENGTHS = 2


@dataclass
class Notice:
    """A notice's label, its distinct words, how many of them a block needs, and the length of a block."""

    label: str
    words: list[bytes]
    needed: int
    block: int

    @property
    def prefix(self) -> list[bytes]:
        """The first words, of which a block must hold one."""
        return self.words[: len(self.words) - self.needed + 1]


def prepared(notices: list[tuple[str, str]], threshold: float) -> list[Notice]:
    """The notices, of any length, as they are sought."""
    out = []
    for label, text in notices:
        words = plain_words(text.lower().encode(), ALPHANUMERIC)
        if not words:
            raise ValueError(f"a notice needs words: {text!r}")
        distinct = sorted(set(words))
        out.append(Notice(label, distinct, max(1, math.ceil(threshold * len(distinct) - 1e-9)), BLOCK_LENGTHS * len(words)))
    return out


def hashes_of(words: list[bytes]) -> np.ndarray:
    """The hash of each word, as texts are hashed."""
    return word_hashes(*text_bytes(pa.array(words, pa.binary())), ALPHANUMERIC)[0]


def corpus_counts(texts: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """How often each of the given words occurs in the one text column."""
    order = np.argsort(known := hashes_of(words))
    known = known[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in slices(batches, 0):
            found = word_hashes(*text_bytes(batch.column(0)), ALPHANUMERIC)[0]
            at = np.minimum(np.searchsorted(known, found), len(known) - 1)
            total += np.bincount(at[known[at] == found], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(order), pa.array(total)], ["word", "n"])

    counts = dict.fromkeys(words, 0)
    for i, n in texts.mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n")).collect():  # a row per word of the notices
        counts[words[i]] = n
    return counts


def stretches(places: list[int], block: int) -> Iterator[tuple[int, int]]:
    """Start and end of the text that blocks around these places cover; where they overlap, as one."""
    start = end = None
    for at in places:
        if end is None or at - block + 1 > end:
            if end is not None:
                yield start, end
            start = max(0, at - block + 1)
        end = at + block
    if end is not None:
        yield start, end


def may_match(words: list[bytes], notice: Notice) -> bool:
    """Whether a stretch passes the length and positional filters."""
    if len(words) < notice.needed:
        return False
    held = set(words)
    first = next((i for i, w in enumerate(notice.words) if w in held), len(notice.words))
    return len(notice.words) - first >= notice.needed


def matches(words: list[bytes], near: list[int], notice: Notice) -> list[tuple[int, int, int]]:
    """First word, last word and number of the notice's distinct words, for each last word of a block that holds enough of them.

    ``near`` has the places of prefix words. Each match is as short as its last word allows, and both its ends rise.
    """
    own, prefix, out = set(notice.words), set(notice.prefix), []
    for start, end in stretches([i for i in near if words[i] in prefix], notice.block):
        if not may_match(stretch := words[start:end], notice):
            continue
        held, counts = deque(), Counter()
        for i, w in enumerate(stretch, start):
            if w not in own:
                continue
            held.append(i)
            counts[w] += 1
            while held[0] <= i - notice.block or counts[words[held[0]]] > 1:
                gone = words[held.popleft()]
                counts[gone] -= 1
                if not counts[gone]:
                    del counts[gone]
            if len(counts) >= notice.needed:
                out.append((held[0], i, len(counts)))
    return out


def covered(match: tuple[int, int, int], longer: list[tuple[int, int, int]]) -> bool:
    """Whether one of the longer notice's matches holds the whole match."""
    at = bisect_left(longer, match[1], key=lambda m: m[1])
    return at < len(longer) and longer[at][0] <= match[0]


def scan(docs: DataFrame, notices: list[tuple[str, str]], phrases: dict[str, str], id_column: str = "doc_id", text_column: str = "text", threshold: float = 0.9) -> DataFrame:
    """Per row: the id, the number of words, where phrases stand and their labels, all labels, and a score.

    A notice whose words are all part of a longer one that matches at the same place gives no label.
    ``score`` is 1 for a phrase, else the highest containment of a notice that meets the threshold,
    else 0. Null texts are empty; null ids and repeated rows stay as they are.
    """
    narrow = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("binary"))
    named = prepared(notices, threshold)
    counts = corpus_counts(narrow.select(text_column), sorted({w for n in named for w in n.words}))
    for notice in named:
        notice.words.sort(key=lambda w: (counts[w], w))
    prefix = {w for n in named for w in n.prefix}
    longer = [[k for k, other in enumerate(named) if set(n.words) < set(other.words)] for n in named]
    sought = [(plain_words(p.encode(), ALPHANUMERIC), label) for p, label in phrases.items()]
    triggers = np.unique(hashes_of(sorted(prefix | {words[-2 if len(words) > 1 else -1] for words, _ in sought})))

    def look(text: bytes) -> tuple:
        words = plain_words(text, ALPHANUMERIC)
        places, base = [], set()
        for phrase, label in sought:
            at = [i for i, w in enumerate(words) if w == phrase[0] and words[i : i + len(phrase)] == phrase]
            places += at
            base |= {label} if at else set()
        labels, score = set(base), float(bool(base))
        near = [i for i, w in enumerate(words) if w in prefix]
        met = [matches(words, near, n) for n in named]
        for notice, own, others in zip(named, met, longer, strict=True):
            if any(not any(covered(m, met[k]) for k in others) for m in own):
                labels.add(notice.label)
            score = max([score, *(n / len(notice.words) for *_, n in own)])
        return len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)), ",".join(sorted(labels)), score

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words, bounds = word_hashes(*text_bytes(batch.column(1)), ALPHANUMERIC)
            at = np.minimum(np.searchsorted(triggers, words), len(triggers) - 1)
            found = np.concatenate([[0], np.cumsum(triggers[at] == words)])[bounds]
            rows = [look(batch.column(1)[i].as_py()) if found[i + 1] > found[i] else (0, None, None, "", "", 0.0) for i in range(len(batch))]
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.diff(bounds), pa.int64()), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    return narrow.mapInArrow(run, "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document mentions or carries a notice of."""
    return scan(spark.read.parquet(f"{folder}/documents.parquet"), NOTICES, PHRASES)
