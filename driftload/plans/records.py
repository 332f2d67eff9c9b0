"""Record-level jobs over the recorded stream: decoding, envelope checks, load profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.functions.payload import byte_length, decode_utf8, is_valid_utf8
from driftload.operators.envelope import broken_rules
from driftload.operators.transform import SHARD_RECORD_KEY
from driftload.plans.common import STREAM_LOADER_JOBS, interval_start, job_config
from driftload.sources.tables import ENVELOPE_COLUMNS, distinct_records, shard_records


def decode_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct record's payload as UTF-8 text (invalid bytes replaced by U+FFFD), with
    ``valid_utf8`` telling whether any replacement happened."""
    recs = distinct_records(shard_records(spark, folder))
    return recs.select(
        *SHARD_RECORD_KEY,
        decode_utf8(F.col("payload")).alias("text"),
        is_valid_utf8(F.col("payload")).alias("valid_utf8"),
    )


def message_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered row mapped to the message envelope: shard id left empty, partition key,
    sequence and sub-sequence numbers as text, and the body decoded as UTF-8."""
    recs = shard_records(spark, folder)
    return recs.select(
        F.lit(None).cast("string").alias("shard_id"),
        F.col("partition_key"),
        F.col("sequence_number").alias("seq_num"),
        F.col("sub_sequence_number").cast("string").alias("sub_seq_num"),
        decode_utf8(F.col("payload")).alias("json"),
    )


def envelope_violations(records: DataFrame) -> DataFrame:
    """One row per distinct record and envelope rule it breaks: ``rule`` names the field."""
    return distinct_records(records).select(*SHARD_RECORD_KEY, F.explode(broken_rules()).alias("rule"))


def validate_envelope(spark: SparkSession, folder: str) -> DataFrame:
    """Envelope rules each record breaks. A load whose settings check the envelope sets such records aside."""
    return envelope_violations(shard_records(spark, folder))


def redelivered_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records delivered more than once, with the number of copies and whether all copies are
    identical in every column. Partial aggregation keeps a hot record cheap."""
    recs = shard_records(spark, folder)
    others = [c for c in ENVELOPE_COLUMNS if c not in SHARD_RECORD_KEY]
    same = F.lit(True)
    aggs = [F.count(F.lit(1)).alias("copies")]
    for c in others:
        aggs += [F.min(c).alias(f"min_{c}"), F.max(c).alias(f"max_{c}")]
    grouped = recs.groupBy(*SHARD_RECORD_KEY).agg(*aggs).filter(F.col("copies") > 1)
    for c in others:
        same = same & (F.col(f"min_{c}") == F.col(f"max_{c}"))
    return grouped.select(*SHARD_RECORD_KEY, "copies", same.alias("same_content"))


def shard_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard: distinct records, payload bytes, share of its stream and load over the mean
    shard of that stream."""
    recs = distinct_records(shard_records(spark, folder))
    per_shard = recs.groupBy("shard_id", "stream_name").agg(
        F.count(F.lit(1)).alias("records"), F.sum(byte_length(F.col("payload"))).alias("payload_bytes")
    )
    w = Window.partitionBy("stream_name")
    return per_shard.select(
        "shard_id",
        "stream_name",
        "records",
        F.col("payload_bytes").cast("bigint").alias("payload_bytes"),
        (F.col("records") / F.sum("records").over(w)).alias("share"),
        (F.col("records") / F.avg("records").over(w)).alias("over_mean"),
    )


# DuckDB SQL stating the same result over the tables shard_records and job_configs.
STREAM_THROUGHPUT_SQL = """
WITH records AS (
  SELECT DISTINCT ON (shard_id, sequence_number, sub_sequence_number) * FROM shard_records
), placed AS (
  SELECT r.*, j.batch_interval_s AS s, epoch_us(arrival_ts) AS us
  FROM records r JOIN job_configs j ON j.source_name = r.stream_name AND j.job_id IN (1, 2)
)
SELECT shard_id, make_timestamp(us - us % (s * 1000000)) AS batch_start, stream_name, count(*) AS records,
  sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes, count(*) / s AS records_per_second,
  sum(coalesce(octet_length(payload), 0)) / s AS bytes_per_second
FROM placed GROUP BY shard_id, us - us % (s * 1000000), stream_name, s
"""


def stream_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Per shard and batch interval: distinct records, payload bytes, and both per second.

    Each stream is cut as its loader cuts it. Counting aggregates partially before the shuffle, so
    a busy shard costs one row per task and interval.
    """
    jobs = [job_config(spark, folder, i) for i in STREAM_LOADER_JOBS]
    seconds = F.element_at(F.create_map(*[F.lit(x) for j in jobs for x in (j.source_name, j.batch_interval_s)]), F.col("stream_name"))
    recs = distinct_records(shard_records(spark, folder)).withColumn("seconds", seconds).where("seconds IS NOT NULL")
    counted = recs.groupBy("shard_id", interval_start(F.col("arrival_ts"), F.col("seconds")).alias("batch_start"), "stream_name", "seconds").agg(
        F.count(F.lit(1)).alias("records"),
        F.coalesce(F.sum(byte_length(F.col("payload"))), F.lit(0)).cast("bigint").alias("payload_bytes"),
    )
    return counted.select(
        "shard_id", "batch_start", "stream_name", "records", "payload_bytes",
        (F.col("records") / F.col("seconds")).alias("records_per_second"),
        (F.col("payload_bytes") / F.col("seconds")).alias("bytes_per_second"),
    )


def hot_partition_keys(spark: SparkSession, folder: str, top: int = 10) -> DataFrame:
    """The ``top`` partition keys by distinct records in each stream, ties by key text.

    Counting aggregates partially before the shuffle, so a key holding a large share of the
    stream costs no more than any other; the per-stream ranking keeps only the top rows of
    each partition before it is gathered.
    """
    recs = distinct_records(shard_records(spark, folder))
    per_key = recs.groupBy("stream_name", "partition_key").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("stream_name").orderBy(F.col("records").desc(), F.col("partition_key"))
    totals = recs.groupBy("stream_name").agg(F.count(F.lit(1)).alias("stream_records"))
    ranked = per_key.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.join(totals, "stream_name").select(
        "stream_name",
        F.col("rank").cast("int").alias("rank"),
        "partition_key",
        "records",
        (F.col("records") / F.col("stream_records")).alias("share"),
    )


def approx_payload_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile and exact maximum of payload bytes per
    stream, over distinct records. The sketch keeps rank error well under 1%."""
    recs = distinct_records(shard_records(spark, folder))
    size = byte_length(F.col("payload"))
    q = F.percentile_approx(size, [0.5, 0.9, 0.99], 10000)
    return recs.groupBy("stream_name").agg(q.alias("q"), F.max(size).cast("bigint").alias("max_bytes")).select(
        "stream_name",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
        "max_bytes",
    )


def preview(spark: SparkSession, folder: str, rows_per_batch: int = 10) -> DataFrame:
    """Up to ``rows_per_batch`` decoded payloads of each web-events batch (by the web job's
    batch interval of arrival time), in no defined order."""
    job = job_config(spark, folder, 1)
    recs = distinct_records(shard_records(spark, folder, job.source_name))
    batched = recs.withColumn("batch_start", interval_start(F.col("arrival_ts"), job.batch_interval_s))
    w = Window.partitionBy("batch_start").orderBy("shard_id", "sequence_number", "sub_sequence_number")
    return (
        batched.withColumn("_n", F.row_number().over(w))
        .filter(F.col("_n") <= rows_per_batch)
        .select("batch_start", decode_utf8(F.col("payload")).alias("text"))
    )


# Expected-result SQL over the input tables (DuckDB dialect) for the jobs above whose result plain
# SQL states directly; the tests compare the Spark jobs with them.
SHARD_SKEW_SQL = """
WITH r AS (SELECT DISTINCT ON (shard_id, sequence_number, sub_sequence_number) * FROM shard_records),
s AS (SELECT shard_id, stream_name, count(*) AS records, sum(octet_length(payload)) AS payload_bytes
      FROM r GROUP BY shard_id, stream_name)
SELECT shard_id, stream_name, records, payload_bytes::BIGINT AS payload_bytes,
       records / sum(records) OVER (PARTITION BY stream_name) AS share,
       records / avg(records) OVER (PARTITION BY stream_name) AS over_mean
FROM s
"""

HOT_PARTITION_KEYS_SQL = """
WITH r AS (SELECT DISTINCT ON (shard_id, sequence_number, sub_sequence_number) * FROM shard_records),
k AS (SELECT stream_name, partition_key, count(*) AS records FROM r GROUP BY ALL),
t AS (SELECT stream_name, count(*) AS total FROM r GROUP BY ALL),
ranked AS (SELECT k.*, row_number() OVER (PARTITION BY stream_name ORDER BY records DESC, partition_key) AS rank FROM k)
SELECT ranked.stream_name, rank::INT AS rank, partition_key, records, records / total AS share
FROM ranked JOIN t USING (stream_name) WHERE rank <= 10
"""

REDELIVERED_RECORDS_SQL = """
SELECT shard_id, sequence_number, sub_sequence_number, count(*) AS copies,
       count(DISTINCT (stream_name, partition_key, arrival_ts, payload)) = 1 AS same_content
FROM shard_records GROUP BY shard_id, sequence_number, sub_sequence_number HAVING count(*) > 1
"""

VALIDATE_ENVELOPE_SQL = """
WITH r AS (SELECT DISTINCT ON (shard_id, sequence_number, sub_sequence_number) * FROM shard_records),
rules AS (
  SELECT shard_id, sequence_number, sub_sequence_number, 'shard_id' AS rule FROM r
    WHERE NOT regexp_full_match(shard_id, 'shardId-[0-9]{12}')
  UNION ALL SELECT shard_id, sequence_number, sub_sequence_number, 'sequence_number' FROM r
    WHERE NOT regexp_full_match(sequence_number, '[0-9]{1,128}')
  UNION ALL SELECT shard_id, sequence_number, sub_sequence_number, 'sub_sequence_number' FROM r
    WHERE sub_sequence_number < 0
  UNION ALL SELECT shard_id, sequence_number, sub_sequence_number, 'partition_key' FROM r
    WHERE length(partition_key) NOT BETWEEN 1 AND 256
  UNION ALL SELECT shard_id, sequence_number, sub_sequence_number, 'payload' FROM r
    WHERE octet_length(payload) NOT BETWEEN 1 AND 1048576
  UNION ALL SELECT shard_id, sequence_number, sub_sequence_number, 'stream_name' FROM r
    WHERE length(stream_name) = 0)
SELECT * FROM rules
"""
