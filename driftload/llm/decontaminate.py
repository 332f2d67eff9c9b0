"""Find test items of benchmarks inside documents, however long the documents are.

An item is found in a document that holds at least ``threshold`` of the item's distinct
five-word shingles. MinHash sketches find the candidates. A sketch is an item's smallest shingle
hashes. Items are partitioned by size, and a partition's sketches are long enough that a document
short of every sketched shingle must lack too many shingles: no match is missed. Documents
of any length are probed with all of their shingles, so a short item isn't lost in a long text.
Candidates are then verified on the shingles' text.

Tasks screen documents with bitmaps of a fixed size whatever the number of items; what passes by chance is
removed by the joins that follow.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.llm.text import ALPHANUMERIC, combine, plain_words, slices, text_bytes, word_hashes
from driftload.session import written

# Bits of a screening bitmap (8 MiB).
SCREEN_BITS = 1 << 26
# Bits of one bitmap row that Spark's bitmap functions build.
BITMAP_ROW = 1 << 15


def sketch_length(shingles: int, threshold: float) -> int:
    """Sketched hashes of an item with so many shingles: the same for all items of a size partition
    (from one power of two to the next), and one more than any of them may lack."""
    largest = (1 << shingles.bit_length()) - 1
    return largest - math.ceil(threshold * largest - 1e-9) + 1


def shingle_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words; runs that cross texts are for the caller to leave out."""
    h = words[: max(0, len(words) - width + 1)]
    for i in range(1, width):
        h = combine(h, words[i : i + len(h)])
    return h


def item_shingles(items: DataFrame, id_column: str, text_column: str, width: int, threshold: float) -> DataFrame:
    """``(item_id, width, needed, total, shingle, hash, sketched)``: each item's distinct shingles.

    An item with fewer than ``width`` words is one shingle of all its words; without words it has none.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch.column(0), batch.column(1), strict=True):
                words = plain_words(text.as_py() or b"", ALPHANUMERIC)
                if not words:
                    continue
                size = min(width, len(words))
                joined = b" ".join(words)
                hashes = shingle_hashes(word_hashes(np.frombuffer(joined, np.uint8), np.array([0, len(joined)]), ALPHANUMERIC)[0], size)
                found = {int(h): b" ".join(words[i : i + size]).decode("utf-8", "replace") for i, h in enumerate(hashes)}
                cut = sketch_length(len(found), threshold)
                needed = math.ceil(threshold * len(found) - 1e-9)
                rows += [
                    {"item_id": item.as_py(), "width": size, "needed": needed, "total": len(found), "shingle": s, "hash": np.uint64(h).astype(np.int64), "sketched": k < cut}
                    for k, (h, s) in enumerate(sorted(found.items()))
                ]
            yield pa.RecordBatch.from_pylist(rows, schema=schema)

    schema = pa.schema([("item_id", pa.int64()), ("width", pa.int32()), ("needed", pa.int32()), ("total", pa.int32()), ("shingle", pa.string()), ("hash", pa.int64()), ("sketched", pa.bool_())])
    narrow = items.select(F.col(id_column).cast("bigint"), F.lower(text_column).cast("binary"))
    return narrow.mapInArrow(run, "item_id bigint, width int, needed int, total int, shingle string, hash bigint, sketched boolean")


def screen(hashes: DataFrame) -> np.ndarray:
    """A bitmap of ``SCREEN_BITS`` bits in which the bit of every value of column ``hash`` is set."""
    at = F.pmod(F.col("hash"), F.lit(SCREEN_BITS))
    rows = hashes.groupBy(F.floor(at / BITMAP_ROW).cast("int").alias("row")).agg(F.bitmap_construct_agg(at % BITMAP_ROW).alias("bits"))
    out = np.zeros((SCREEN_BITS // BITMAP_ROW, BITMAP_ROW // 8), np.uint8)
    for row, bits in rows.collect():  # at most as many rows as the bitmap has
        out[row] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def passing(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Positions of the hashes whose bit is set."""
    at = hashes & np.uint64(SCREEN_BITS - 1)
    return np.flatnonzero(bitmap[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1)


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    shingle_words: int = 5,
    threshold: float = 0.8,
) -> DataFrame:
    """``(doc_id, item_id, shared, total)`` for every document that holds at least ``threshold`` of an
    item's distinct shingles.

    Case and ASCII punctuation don't count. Null texts are empty; items without words match
    nothing; rows without an id are left out. Repeated rows of one id count as one document.
    """
    spark = docs.sparkSession
    parts = written(item_shingles(items.where(F.col(item_id_column).isNotNull()), item_id_column, item_text_column, shingle_words, threshold), "benchmark-shingles")
    widths = sorted(w for (w,) in parts.select("width").distinct().collect())
    masks = spark.sparkContext.broadcast((screen(parts.where("sketched")), screen(parts)))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches, everything = masks.value
        for batch in slices(batches, 1):
            words, bounds = word_hashes(*text_bytes(batch.column(1)), ALPHANUMERIC)
            ids, shingles, sketched = [], [], []
            split: dict[int, list[bytes]] = {}
            for width in widths:
                hashes = shingle_hashes(words, width)
                hit = passing(sketches, hashes)
                row = np.searchsorted(bounds, hit, "right") - 1
                for r in np.unique(row[hit + width <= bounds[row + 1]]):
                    own = hashes[bounds[r] : max(bounds[r], bounds[r + 1] - width + 1)]
                    if r not in split:
                        split[r] = plain_words(batch.column(1)[int(r)].as_py(), ALPHANUMERIC)
                    first = set(passing(sketches, own).tolist())
                    found: dict[bytes, bool] = {}
                    for i in passing(everything, own).tolist():
                        found[b" ".join(split[r][i : i + width])] = i in first
                    ids += [batch.column(0)[int(r)].as_py()] * len(found)
                    shingles += [s.decode("utf-8", "replace") for s in found]
                    sketched += found.values()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(shingles, pa.string()), pa.array(sketched, pa.bool_())], ["id", "shingle", "sketched"])

    narrow = docs.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("bigint"), F.lower(text_column).cast("binary"))
    shared = written(narrow.mapInArrow(probe, "id bigint, shingle string, sketched boolean"), "shared-shingles")
    candidates = shared.where("sketched").join(parts.where("sketched").select("shingle", "item_id"), "shingle").select("id", "item_id").distinct()
    return (
        candidates.join(shared.select("id", "shingle").distinct(), "id")
        .join(parts.select("item_id", "shingle", "needed", "total"), ["item_id", "shingle"])
        .groupBy("id", "item_id", "needed", "total")
        .agg(F.count("*").alias("shared"))
        .where("shared >= needed")
        .select(F.col("id").alias("doc_id"), "item_id", "shared", "total")
    )


def benchmark_items_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found inside a document, with the share of the item's five-word shingles it holds."""
    found = contained_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
    return found.withColumn("containment", F.col("shared") / F.col("total"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that hold no benchmark item. Rows without an id stay."""
    found = contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)
