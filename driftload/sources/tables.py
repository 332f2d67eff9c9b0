"""Reading the loader's input tables (Parquet) by name from a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators.transform import SHARD_RECORD_KEY

# Columns of one record of the sharded stream, in the order the stream source delivers them.
ENVELOPE_COLUMNS = [
    "stream_name",
    "shard_id",
    "sequence_number",
    "sub_sequence_number",
    "partition_key",
    "arrival_ts",
    "payload",
]


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_records(spark: SparkSession, folder: str, stream: str | None = None) -> DataFrame:
    """Every delivered row of the record stream, optionally of one stream only."""
    df = read_named(spark, folder, "shard_records").select(*ENVELOPE_COLUMNS)
    return df if stream is None else df.filter(F.col("stream_name") == stream)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record: rows equal in (shard_id, sequence_number, sub_sequence_number) are
    redelivered copies of one record."""
    return records.dropDuplicates(SHARD_RECORD_KEY)


def sequence_key(seq) -> F.Column:
    """Sequence numbers zero-padded to 128 digits, so that text order is integer order; longer ones stay whole."""
    return F.lpad(seq, F.greatest(F.length(seq), F.lit(128)), F.lit("0"))
