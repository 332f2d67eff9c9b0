"""Place records on shards by a lookup table that changes little when shards come and go.

Every shard prefers the slots of a prime-sized table in an order of its own. The shards take turns, each claiming the
first slot it prefers among those left, until the table is full. So shards own equal numbers of slots, give or take one, and
without one shard most slots keep their owner. A record's slot is a hash of its key; the table has a fixed
size, so it is broadcast and placement takes one lookup.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A prime, well above the number of shards.
TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The owner of each slot as a position in ``shards``. ``size`` must be a prime."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > size:
        raise ValueError("shards need distinct names, at least one and at most one per slot")
    offset = [xxhash.xxh64_intdigest(s, 0) % size for s in shards]
    skip = [xxhash.xxh64_intdigest(s, 1) % (size - 1) + 1 for s in shards]
    owner, free = [-1] * size, size
    while True:
        for i in range(len(shards)):
            while owner[offset[i]] >= 0:
                offset[i] = (offset[i] + skip[i]) % size
            owner[offset[i]] = i
            free -= 1
            if not free:
                return owner


def place(records: DataFrame, key: str, shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """``records`` with ``slot`` and ``shard``, in place of columns of these names. Equal keys share a shard, null keys too."""
    owner = lookup_table(shards, size)
    table = records.sparkSession.createDataFrame([(slot, shards[i]) for slot, i in enumerate(owner)], "_slot int, _shard string")
    slots = records.withColumn("_slot", F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(size)).cast("int"))
    own = [c for c in records.columns if c.lower() not in ("slot", "shard")]
    return slots.join(F.broadcast(table), "_slot").select(*own, F.col("_slot").alias("slot"), F.col("_shard").alias("shard"))


def document_shards(spark: SparkSession, folder: str, shards: int = 256) -> DataFrame:
    """The training shard of every document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return place(docs.select("doc_id"), "doc_id", [f"shard-{i:05d}" for i in range(shards)])
