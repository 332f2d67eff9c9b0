"""Near-duplicate texts by SimHash: 64-bit fingerprints compared exactly, tile by tile.

A text's fingerprint takes a bit from the majority of its shingles' hashes. Texts whose
fingerprints differ in few bits are linked, and linked texts form components.

The comparison is exact. Fingerprints with equal bit counts in each of their four 16-bit parts
form a tile. The bit counts of two fingerprints differ by no more than their bits do, so tiles whose counts
differ by more than the radius are never compared. The rest are compared by exclusive-or and bit counts in numpy. A
tile with many members is split into blocks of bounded size. Each task returns links that
connect whatever it found linked, not every pair, so large groups of copies stay cheap.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators.components import connected_components
from driftload.session import written

PARTS = 4
PART_BITS = 16
# Each part's bit count takes this many bits of a tile's number, with room for offsets.
DIGIT = 32
# Most fingerprints on either side of one comparison block, on average.
BLOCK_ROWS = 8192
# Fingerprints compared with a whole block at a time.
STRIP_ROWS = 64
SHINGLE_STEP = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text as an unsigned number.

    Words are runs of anything but ASCII white space, A-Z in lower case; every shingle counts
    as often as it occurs. A text with fewer words than a shingle is one shingle; without words it gets 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    ones, total = np.zeros(64, np.int64), max(1, len(words) - shingle_words + 1)
    for at in range(0, total, SHINGLE_STEP):
        some = words[at : at + SHINGLE_STEP + shingle_words - 1]
        shingles = zip(*(some[i:] for i in range(shingle_words)), strict=False) if total > 1 or len(words) == shingle_words else [words]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(s), seed) for s in shingles), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3) -> DataFrame:
    """``(id, fingerprint bigint)`` of every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(t.as_py() or b"", shingle_words) for t in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_column).cast("bigint").alias("id"), F.col(text_column).cast("binary").alias("text"))
    return narrow.mapInArrow(run, "id bigint, fingerprint bigint")


def tile_number(column) -> F.Column:
    """The tile of a fingerprint: the bit counts of its parts as digits."""
    total = F.lit(0)
    for i in range(PARTS):
        count = F.bit_count(F.shiftrightunsigned(column, PART_BITS * i).bitwiseAND(F.lit((1 << PART_BITS) - 1)))
        total = total + (count + F.lit(DIGIT // 4)) * F.lit(DIGIT**i)
    return total.cast("int")


def tile_offsets(radius: int) -> list[int]:
    """What to add to a tile's number to get each tile within ``radius`` that doesn't come before it."""
    steps = itertools.product(range(-radius, radius + 1), repeat=PARTS)
    numbers = (sum(d * DIGIT**i for i, d in enumerate(s)) for s in steps if sum(map(abs, s)) <= radius)
    return sorted(n for n in numbers if n >= 0)


def spanning_links(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints at most ``radius`` bits apart that connect all that such pairs connect."""
    label = np.arange(len(right))
    a, b = [], []
    for at in range(0, len(left), STRIP_ROWS):
        strip = left[at : at + STRIP_ROWS]
        near = np.bitwise_count(strip[:, None] ^ right[None, :]) <= radius
        for i in np.flatnonzero(near.sum(axis=1) > 0):
            partners = np.flatnonzero(near[i])
            groups, first = np.unique(label[partners], return_index=True)
            others = right[partners[first]]
            a.append(np.full(len(others), strip[i]))
            b.append(others)
            if len(groups) > 1:
                label[np.isin(label, groups)] = groups[0]
    if not a:
        return left[:0], right[:0]
    a, b = np.concatenate(a), np.concatenate(b)
    return a[a != b], b[a != b]


def links(distinct: DataFrame, radius: int = 2, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links ``(a, b)`` between distinct fingerprints (column ``fingerprint``), enough to connect every
    two that a chain of pairs at most ``radius`` bits apart connects."""
    if not 0 <= radius < DIGIT // 4:
        raise ValueError(f"radius must be from 0 to {DIGIT // 4 - 1}")
    members = distinct.select("fingerprint", tile_number(F.col("fingerprint")).alias("tile"))
    offsets = F.array(*(F.lit(n) for n in tile_offsets(radius)))
    # At most 17 ** PARTS tiles exist, so these tables have a fixed bound.
    sizes = members.groupBy("tile").agg(F.count("*").alias("n"))
    nearby = sizes.select("n", F.explode(F.transform(offsets, lambda d: F.col("tile") - d)).alias("tile")).groupBy("tile").agg(F.sum("n").alias("near"))
    tiles = F.broadcast(
        sizes.join(nearby, "tile").select(
            F.col("tile").alias("home"),
            F.ceil(F.col("n") / block_rows).cast("int").alias("rows"),
            F.ceil(F.col("near") / block_rows).cast("int").alias("columns"),
        )
    )
    spread = F.xxhash64("fingerprint")
    here = members.join(tiles, F.col("tile") == F.col("home")).select(
        "home", F.pmod(spread, "rows").cast("int").alias("row"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1)).alias("column"), F.lit(True).alias("here"), "fingerprint"
    )
    there = (
        members.select("fingerprint", F.explode(F.transform(offsets, lambda d: F.col("tile") - d)).alias("near_tile"))
        .join(tiles, F.col("near_tile") == F.col("home"))
        .select("home", F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("row"), F.pmod(spread, "columns").cast("int").alias("column"), F.lit(False).alias("here"), "fingerprint")
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, here, prints in sorted_runs(batches):
            del block
            prints = prints.view(np.uint64)
            a, b = spanning_links(prints[here], prints[~here], radius)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    block = F.struct("home", "row", "column")
    return (
        here.unionByName(there)
        .select(F.xxhash64(block).alias("block"), "here", "fingerprint")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of equal first values in sorted batches: the value and the other two columns of the run."""
    key, held = None, []
    for batch in batches:
        if not len(batch):
            continue
        keys = batch.column(0).to_numpy()
        rest = batch.column(1).to_numpy(zero_copy_only=False), batch.column(2).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1), len(keys)]
        for s, e in itertools.pairwise(cuts):
            if keys[s] != key and held:
                yield key, *(np.concatenate(x) for x in zip(*held, strict=True))
                held = []
            key = keys[s]
            held.append(tuple(x[s:e].copy() for x in rest))
    if held:
        yield key, *(np.concatenate(x) for x in zip(*held, strict=True))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """``(id, fingerprint, component_id)`` per row; ``component_id`` is the smallest id among all
    rows reachable over links of at most ``radius`` differing bits.

    Rows without an id get a fingerprint but link with nothing; their component is null. Repeated
    rows each get a result. Texts without words share the fingerprint 0 and so one component.
    """
    prints = written(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = written(prints.where("id IS NOT NULL").groupBy("fingerprint").agg(F.min("id").alias("first_id")), "distinct-fingerprints")
    groups = connected_components(links(distinct, radius))
    rooted = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_print = rooted.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint", "left").select("id", "fingerprint", F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"))


def documents_by_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and the group of documents within two bits, directly or through others."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle_words=3, radius=2)
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without near copies: of each group the one with the smallest id stays.

    Rows without an id stay as they are. Of repeated rows with one id, one stays.
    """
    del spark, folder
    found = near_duplicates(docs, shingle_words=3, radius=2)
    keep = found.where("id = component_id").select("id").distinct()
    named = docs.join(keep, docs["doc_id"] == keep["id"], "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id IS NULL"))
