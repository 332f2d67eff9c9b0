"""Encode texts with a word-level BPE tokenizer, and decode them, encoding every distinct word once.

Tasks split their documents into words and keep, for each block of documents, its distinct words and every text as
positions in that list. Equal words of all blocks meet in one task, so the tokenizer sees each distinct word once. Ids
then return to their blocks and replace the positions. Only a block's distinct words are shuffled,
not each occurrence. Decoding looks every id up in the tokenizer's own table of pieces.

For tokenizer files of the ``tokenizers`` library that lower-case text, split it with the pattern
``PATTERN`` and have no decoder.
"""

from __future__ import annotations

import json
import math
import os
import re
import secrets
import unicodedata
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from driftload.llm.storage import filesystem
from driftload.llm.text import slices
from driftload.session import scratch_folder, written

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# Characters below this are split here; texts that hold others once lower-cased are split by the tokenizer itself.
PLAIN_BELOW = 0x250
# A block of documents is closed when it holds this many words.
BLOCK_WORDS = 1 << 20
# Bytes of text per part of the distinct words.
PART_BYTES = 1 << 25
ENCODED_AT_ONCE = 1 << 14
# Words whose number of tokens a task remembers before it starts anew.
REMEMBERED_WORDS = 1 << 20


def load(definition: str) -> Tokenizer:
    """The tokenizer of a JSON definition, checked to be of the supported kind, without truncation or padding."""
    parts = json.loads(definition)
    patterns = [p["pattern"]["Regex"] for p in parts["pre_tokenizer"].get("pretokenizers", []) if "pattern" in p]
    if patterns != [PATTERN] or parts["decoder"] is not None:
        raise ValueError("this tokenizer splits or decodes text in another way")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _class(kind: str) -> str:
    return "".join(re.escape(chr(c)) for c in range(PLAIN_BELOW) if unicodedata.category(chr(c))[0] == kind)


def word_splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """A function that splits a text into the words the tokenizer encodes one by one, special tokens included."""
    letters, numbers, space = _class("L"), _class("N"), r"\t-\r \x85\xa0"
    words = re.compile(f"'s|'t|'re|'ve|'m|'ll|'d|[{letters}]+|[{numbers}]|[^{space}{letters}{numbers}]+").findall
    beyond = re.compile(f"[^\x00-{chr(PLAIN_BELOW - 1)}]").search
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    cut = re.compile("(" + "|".join(map(re.escape, sorted(special, key=len, reverse=True))) + ")")

    def plain(text: str) -> bool:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return not beyond(text)
        return True

    def split(text: str) -> list[str]:
        if special and any(s in text for s in special):
            return [w for part in cut.split(text) for w in ([part] if part in special else split(part))]
        lowered = unicodedata.normalize("NFC", text).lower()  # a small letter can lie beyond where its capital doesn't
        if plain(lowered):
            return words(lowered)
        text = tokenizer.normalizer.normalize_str(text)
        return [text[s:e] for _, (s, e) in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    return split


class Numbering(dict):
    """Numbers keys in order of first use."""

    def __missing__(self, key: str) -> int:
        self[key] = number = len(self)
        return number


def _split_into_blocks(docs: DataFrame, definition, folder: str, parts: int, block_words: int) -> DataFrame:
    """One row per block with its documents' ids and word counts and the file of their positions, and one row for each part of its distinct words.

    Positions stay where they are written; only words are dealt out, by hash, to be encoded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = word_splitter(load(definition.value))
        ids, texts, numbers, total = [], [], Numbering(), 0

        def block() -> pa.RecordBatch:
            positions = np.concatenate(texts)
            planes = positions.view(np.uint8).reshape(-1, 4).T.tobytes()  # like bytes together compress better
            number = secrets.randbits(63)
            system, root = filesystem(folder)
            system.create_dir(root, recursive=True)
            with system.open_output_stream(f"{root}/{number}") as out:
                out.write(pa.compress(planes, "zstd"))
            rows = [{"part": -1, "block": number, "ids": ids, "counts": [len(t) for t in texts]}]
            words = list(numbers)
            part = np.fromiter((zlib.crc32(w.encode()) % parts for w in words), np.int32, len(words))
            for p in np.unique(part).tolist():
                at = np.flatnonzero(part == p).astype(np.int32)
                rows.append({"part": p, "block": number, "at": pack(at), "data": pack(np.frombuffer("\n".join([words[i] for i in at]).encode(), np.uint8))})
            return pa.RecordBatch.from_pylist(rows, schema=schema)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = split(text.as_py() or "")
                ids.append(key)
                texts.append(np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)))
                total += len(words)
                if total >= block_words:
                    yield block()
                    ids, texts, numbers, total = [], [], Numbering(), 0
        if ids:
            yield block()

    schema = pa.schema([("part", pa.int32()), ("block", pa.int64()), ("ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int32())), ("at", pa.binary()), ("data", pa.binary())])
    return docs.mapInArrow(run, "part int, block bigint, ids array<bigint>, counts array<int>, at binary, data binary")


def pack(values: np.ndarray) -> bytes:
    """An array's bytes, compressed, after their length."""
    raw = values.tobytes()
    return len(raw).to_bytes(8, "little") + pa.compress(raw, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True), kind)


def _encode_words(words: DataFrame, definition) -> DataFrame:
    """``(block, at, counts, ids)``: each block's words of a part as packed ids. Equal words share a part, where each is encoded once."""

    def run(table: pa.Table) -> pa.Table:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load(definition.value)
        numbers, own = Numbering(), []
        for data in table["data"]:
            some = unpack(data.as_py(), np.uint8).tobytes().decode().split("\n")
            own.append(np.fromiter(map(numbers.__getitem__, some), np.int32, len(some)))
        distinct, found = list(numbers), []
        for s in range(0, len(distinct), ENCODED_AT_ONCE):
            found += [np.array(e.ids, np.uint32) for e in tokenizer.encode_batch(distinct[s : s + ENCODED_AT_ONCE], add_special_tokens=False)]
        counts = np.fromiter(map(len, found), np.int32, len(found))
        starts, ids = np.cumsum(counts, dtype=np.int64) - counts, np.concatenate(found)
        packed = [(pack(counts[n]), pack(ids[spans(starts[n], counts[n])])) for n in own]
        return pa.table({"block": table["block"], "at": table["at"], "counts": pa.array([c for c, _ in packed], pa.binary()), "ids": pa.array([i for _, i in packed], pa.binary())})

    return words.groupBy("part").applyInArrow(run, "block bigint, at binary, counts binary, ids binary")


def spans(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of every span, one span after another."""
    ends = np.cumsum(counts, dtype=np.int64)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def _fill_blocks(folder: str, blocks: pa.Table, encoded: pa.Table) -> pa.Table:
    """The token ids of a block's documents: positions replaced by the ids of the words there."""
    at, counts, ids = (
        np.concatenate([np.zeros(0, kind), *(unpack(x, kind) for x in encoded[name].to_pylist())]) for name, kind in (("at", np.int32), ("counts", np.int32), ("ids", np.uint32))
    )
    size, start = np.zeros(len(at), np.int64), np.zeros(len(at), np.int64)
    size[at], start[at] = counts, np.cumsum(counts, dtype=np.int64) - counts
    keys, tokens = [], []
    system, root = filesystem(folder)
    for row in blocks.to_pylist():
        with system.open_input_stream(f"{root}/{row['block']}", compression=None) as f:
            planes = pa.decompress(f.read(), 4 * sum(row["counts"]), "zstd", asbytes=True)
        positions = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view(np.int32).reshape(-1)
        done = 0
        for key, n in zip(row["ids"], row["counts"], strict=True):
            own = positions[done : done + n]
            keys.append(key)
            tokens.append(ids[spans(start[own], size[own])].tobytes() if n else b"")
            done += n
    return pa.table({"id": pa.array(keys, pa.int64()), "tokens": pa.array(tokens, pa.binary())})


def encode(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(id, tokens)`` per row: the ids of the whole text as little-endian unsigned 32-bit numbers.

    The ids are those of the tokenizer without added special tokens; special tokens written in the text are kept.
    A null text is empty and has no ids. Null ids and repeated rows stay as they are.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    load(definition)
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    narrow = docs.select(F.col(id_column).cast("bigint"), F.col(text_column).cast("string"))
    size = narrow.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    folder = scratch_folder(docs.sparkSession, "text-positions")
    rows = written(_split_into_blocks(narrow, shared, folder, max(8, math.ceil(size / PART_BYTES)), block_words), "text-blocks")
    encoded = _encode_words(rows.where("part >= 0").select("part", "block", "at", "data"), shared)
    texts = rows.where("part < 0").select("block", "ids", "counts")
    return texts.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(lambda b, e: _fill_blocks(folder, b, e), "id bigint, tokens binary")


def count_tokens(docs: DataFrame, tokenizer_file: str, text_column: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` in place of the text: how many ids ``encode`` would give. A null text has none.

    Tasks remember the number of tokens of the words they have met, so no word is dealt out and hardly any is encoded twice.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    load(definition)
    shared, others = docs.sparkSession.sparkContext.broadcast(definition), [c for c in docs.columns if c != text_column]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = load(shared.value)
        split, known = word_splitter(tokenizer), {}
        for batch in slices(batches, len(others)):
            texts = [split(t.as_py() or "") for t in batch.column(len(others))]
            new = list({w for words in texts for w in words} - known.keys())
            if len(known) > REMEMBERED_WORDS:
                new, known = list({w for words in texts for w in words}), {}
            for s in range(0, len(new), ENCODED_AT_ONCE):
                some = new[s : s + ENCODED_AT_ONCE]
                known.update(zip(some, (len(e.ids) for e in tokenizer.encode_batch(some, add_special_tokens=False)), strict=True))
            counts = [sum(map(known.__getitem__, words)) for words in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(counts, pa.int64())], [*others, "n_tokens"])

    narrow = docs.select(*others, F.col(text_column).cast("string"))
    return narrow.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in narrow.schema.fields[:-1]), "n_tokens bigint"]))


def decode(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``encoded`` with ``text``: the pieces of its ``tokens``, special ones included, joined as the tokenizer joins them.

    The table of pieces has one row per id of the vocabulary, so every task can hold it.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = load(f.read())
    pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size(with_added_tokens=True))]
    shared, at = encoded.sparkSession.sparkContext.broadcast(pieces), encoded.columns.index("tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece = shared.value.__getitem__
        for batch in slices(batches, at):
            texts = [" ".join(map(piece, np.frombuffer(t.as_py() or b"", np.uint32).tolist())) for t in batch.column(at)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return encoded.mapInArrow(run, ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields), "text string"]))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def token_digests(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` per row, to compare corpora without their tokens."""
    return decode(encode(docs, tokenizer_file), tokenizer_file).select(
        F.col("id").alias("doc_id"), (F.length("tokens") / 4).cast("bigint").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"), F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256")
    )


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents as token ids: ``(doc_id, n_tokens, tokens)``."""
    del spark, folder
    encoded = encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select(F.col("id").alias("doc_id"), (F.length("tokens") / 4).cast("bigint").alias("n_tokens"), "tokens")
