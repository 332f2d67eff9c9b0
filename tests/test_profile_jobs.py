"""Profiles of the stream against plain counts over its cells and records."""

import collections

import pytest

from driftload.plans import events, records, warehouse
from driftload.plans.common import job_config, shard_batch
from driftload.sources.tables import read_named


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def delivered(spark, folder):
    """Every distinct record by its key."""
    return {(r.shard_id, r.sequence_number, r.sub_sequence_number): r for r in read_named(spark, folder, "shard_records").collect()}


@pytest.fixture(scope="module")
def cells(spark, folder):
    """``(stream, record, event, column, kind, arrival)`` of every destination cell."""
    t = shard_batch(spark, folder).cells
    return [tuple(r) for r in t.select("stream_name", "record_ref", "event_ref", "upper_name", "kind", "arrival_ts").collect()]


def test_columns_are_profiled_per_stream(spark, folder, cells):
    by_column = collections.defaultdict(list)
    for stream, _, event, column, kind, arrival in cells:
        by_column[stream, column].append((event, kind, arrival))
    seen = {(r.stream_name, r.column_name): (r.first_arrival, r.last_arrival, r.events) for r in events.schema_drift_timeline(spark, folder).collect()}
    assert seen == {k: (min(a for *_, a in v), max(a for *_, a in v), len({e for e, *_ in v})) for k, v in by_column.items()}
    mixed = {(r.stream_name, r.column_name): r.json_types for r in events.type_conflicts(spark, folder).collect()}
    assert mixed == {k: ",".join(sorted({t for _, t, _ in v})) for k, v in by_column.items() if len({t for _, t, _ in v}) > 1}
    loaded = collections.Counter(r[0] for r in shard_batch(spark, folder).events.select("stream_name").collect())
    rates = {(r.stream_name, r.column_name): (r.events_with_value, r.events_total, r.fill_rate) for r in events.column_fill_rates(spark, folder).collect()}
    assert rates == {k: (len(v), loaded[k[0]], len(v) / loaded[k[0]]) for k, v in by_column.items()}


def test_batches_are_counted_and_previewed(spark, folder, delivered):
    job = job_config(spark, folder, 1)
    web = {k: r for k, r in delivered.items() if r.stream_name == job.source_name}
    size = collections.Counter(int(r.arrival_ts.timestamp()) // job.batch_interval_s for r in web.values())
    metrics = {int(r.batch_start.timestamp()) // job.batch_interval_s: r for r in warehouse.batch_metrics(spark, folder).collect()}
    assert {b: r.records for b, r in metrics.items()} == size
    t = shard_batch(spark, folder, job.source_name)
    assert sum(r.events for r in metrics.values()) == t.events.count()
    assert sum(r.rejects for r in metrics.values()) == events.quarantine_rejects(spark, folder).join(t.records.select("shard_id", "sequence_number", "sub_sequence_number"), ["shard_id", "sequence_number", "sub_sequence_number"]).count()
    assert sum(r.new_columns for r in metrics.values()) == warehouse.schema_diff(spark, folder).count()
    shown = collections.Counter(int(r.batch_start.timestamp()) // job.batch_interval_s for r in records.preview(spark, folder).collect())
    assert shown == {b: min(10, n) for b, n in size.items()}


def test_the_final_schema_has_every_column_of_the_batch(spark, folder):
    start = warehouse.table_columns(spark, folder, "ANALYTICS.WEB_EVENTS")
    found = sorted(map(tuple, warehouse.final_table_schema(spark, folder).collect()))
    assert [r[0] for r in found] == list(range(1, len(found) + 1))
    assert [r[1:] for r in found[: len(start)]] == [(c.name, c.data_type) for c in start]
    added = {r.column_name for r in warehouse.schema_diff(spark, folder).collect()}
    assert {r[1] for r in found[len(start) :]} == added and {r[2] for r in found[len(start) :]} <= {"VARIANT"}


def test_envelopes_have_every_delivered_row(spark, folder):
    source = read_named(spark, folder, "shard_records").collect()
    expected = collections.Counter((None, r.partition_key, r.sequence_number, str(r.sub_sequence_number), bytes(r.payload).decode(errors="replace")) for r in source)
    assert collections.Counter(map(tuple, records.message_envelope(spark, folder).collect())) == expected
