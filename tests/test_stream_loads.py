"""Loads of a stream whose records come again, or whose checkpoint is lost. All records are made up."""

import datetime
import json
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from driftload.operators.evolution import CatalogTable
from driftload.operators.loaded import merged
from driftload.plans.common import JobConfig
from driftload.plans.events import event_time
from driftload.sources.shard_stream import ShardStreamReader, position
from driftload.streaming.loader import BatchLoader, LoadSettings
from driftload.streaming.runner import load_available

ENVELOPE = "shard_id string, sequence_number string, sub_sequence_number bigint, arrival_ts timestamp, payload binary"
NOW = datetime.datetime(2026, 3, 2, 12)


def write_records(spark, folder, numbers):
    rows = [("s-1", str(n), 0, NOW, bytearray(json.dumps({"messageId": f"m{n}", "n": n}).encode())) for n in numbers]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


def loaded(target):
    return sorted(json.loads(r[0]) for r in target.read().select(F.to_json("MESSAGEID")).collect())


@pytest.fixture()
def stream(spark, tmp_path):
    folder = str(tmp_path / "stream")
    target = CatalogTable(spark, "stream_loads", "T" + tmp_path.name.replace("-", "_"))

    def load(checkpoint):
        source = spark.readStream.schema(ENVELOPE).parquet(folder)
        load_available(source, BatchLoader(target, LoadSettings(roots=[]), "run"), str(tmp_path / checkpoint))

    return folder, target, load


def test_a_new_checkpoint_neither_removes_nor_repeats_rows(spark, stream):
    folder, target, load = stream
    write_records(spark, folder, [1, 2, 3])
    load("first")
    write_records(spark, folder, [4, 10])
    load("second")
    assert loaded(target) == ["m1", "m10", "m2", "m3", "m4"]


def test_a_record_sent_again_in_a_later_batch_loads_once(spark, stream):
    folder, target, load = stream
    write_records(spark, folder, [8, 9])
    load("one")
    write_records(spark, folder, [9, 10])
    load("one")
    assert loaded(target) == ["m10", "m8", "m9"]


def test_event_times_with_long_fractions_and_long_milliseconds(spark):
    rows = [("2026-03-02T10:00:00.123456789Z", "string"), ("2026-03-02T10:00:00.5+01:00", "string"), ("1000000000000000", "integer"), ("9" * 30, "integer")]
    micros = spark.createDataFrame(rows, "text string, kind string").select(F.unix_micros(event_time(F.col("text"), F.col("kind")))).collect()
    assert [m[0] for m in micros] == [1772445600123456, 1772442000500000, 10**18, None]


def test_a_shard_is_read_piece_by_piece_in_stream_order(tmp_path):
    shard = tmp_path / "shard_id=s-1"
    shard.mkdir()
    for name, numbers in {"b": range(500), "a": range(500, 900), "c": range(890, 1000)}.items():  # the last two overlap
        rows = [{"stream_name": "web", "sequence_number": str(n), "sub_sequence_number": 0, "partition_key": "k", "arrival_ts": NOW, "payload": b"{}", "_pos": position(str(n), 0)} for n in numbers]
        pq.write_table(pa.Table.from_pylist(rows), shard / f"{name}.parquet", row_group_size=50)
    reader = ShardStreamReader({"path": str(tmp_path)})
    (part,) = reader.partitions({"s-1": position("9", 0)}, reader.latestOffset())
    batches = list(reader.read(part))
    assert [int(n) for b in batches for n in b["sequence_number"].to_pylist()] == sorted([*range(10, 1000), *range(890, 900)])
    assert max(map(len, batches)) <= 150


def write_shard(folder, shard, numbers, **columns):
    """A file of made-up records in the layout that the shard source reads."""
    (folder / f"shard_id={shard}").mkdir(parents=True, exist_ok=True)
    rows = [
        {"stream_name": "web", "sequence_number": str(n), "sub_sequence_number": 0, "partition_key": "k", "arrival_ts": NOW, "payload": json.dumps({"messageId": f"{shard[-1]}{n}"}).encode(), "_pos": position(str(n), 0)} | columns
        for n in numbers
    ]
    pq.write_table(pa.Table.from_pylist(rows), folder / f"shard_id={shard}" / f"{min(numbers)}.parquet", row_group_size=20)


A, B = "shardId-000000000001", "shardId-000000000002"


def config(name="made-up", **changes):
    fields = dict(job_id=1, app_name=name, source_name="web", target_table="T", roots=[], batch_interval_s=1, initial_position="LATEST", max_new_columns=None, enabled=True, key_field="messageId", drop_field="_metadata")
    return JobConfig(**fields | changes)


def expected(*parts):
    return sorted(f"{shard[-1]}{n}" for shard, numbers in parts for n in numbers)


def test_ranges_are_merged():
    assert merged([("5", "7"), ("1", "3"), ("2", "4"), ("6", "6"), ("9", "9")]) == [("1", "4"), ("5", "7"), ("9", "9")]
