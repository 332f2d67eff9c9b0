"""The limits of a stream record's own fields, apart from what its payload says."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.functions.payload import byte_length

MAX_SEQUENCE_DIGITS = 128
MAX_PARTITION_KEY_CHARS = 256
MAX_PAYLOAD_BYTES = 1_048_576


def broken_rules() -> Column:
    """The names of the fields that break their limits, as an array; a null field breaks its own."""
    key_length, size = F.char_length("partition_key"), byte_length(F.col("payload"))
    kept = {
        "shard_id": F.col("shard_id").rlike(r"^shardId-[0-9]{12}\z"),
        "sequence_number": F.col("sequence_number").rlike(r"^[0-9]{1,%d}\z" % MAX_SEQUENCE_DIGITS),
        "sub_sequence_number": F.col("sub_sequence_number") >= 0,
        "partition_key": key_length.between(1, MAX_PARTITION_KEY_CHARS),
        "payload": size.between(1, MAX_PAYLOAD_BYTES),
        "stream_name": F.length("stream_name") > 0,
    }
    return F.array_compact(F.array(*[F.when(~F.coalesce(holds, F.lit(False)), F.lit(name)) for name, holds in kept.items()]))
