"""Event-level jobs against brute-force versions over the odd tables."""

import datetime as dt
import math
import re
from collections import defaultdict

import pytest

import brute
from driftload.plans import events, records, warehouse


@pytest.fixture(scope="module")
def odd_events(spark, data_dir):
    """(event_ref, event dict, stream, arrival, shard, seq, sub, element) of every accepted event."""
    rows = spark.read.parquet(f"{data_dir}/odd/shard_records.parquet").dropDuplicates(
        ["shard_id", "sequence_number", "sub_sequence_number"]
    ).collect()
    out = []
    for r in rows:
        reason, evs = brute.parse(brute.decode(bytes(r.payload)))
        for i, ev in enumerate(evs):
            ref = f"{r.shard_id}/{r.sequence_number}/{r.sub_sequence_number}/{i}"
            out.append((ref, ev, r.stream_name, r.arrival_ts, r.shard_id, r.sequence_number, r.sub_sequence_number, i))
    return out


def test_dedupe_by_message_id(spark, data_dir, odd_events):
    groups = defaultdict(list)
    expected = {}
    for ref, ev, _, arr, shard, seq, sub, el in odd_events:
        mid = brute.text_of(ev.get("messageId"))
        if mid is None:
            expected[ref] = (None, 1)
        else:
            groups[mid].append(((arr, shard, seq.zfill(128), sub, el), ref))
    for mid, evs in groups.items():
        expected[min(evs)[1]] = (mid, len(evs))
    got = {r.event_ref: (r.message_id, r.copies) for r in events.dedupe_by_message_id(spark, f"{data_dir}/odd").collect()}
    assert got == expected


def test_duplicate_messages_daily(spark, data_dir, odd_events):
    per = defaultdict(lambda: [0, 0, set()])
    for ref, ev, stream, arr, *_ in odd_events:
        k = (stream, arr.date())
        per[k][0] += 1
        mid = brute.text_of(ev.get("messageId"))
        if mid is not None:
            per[k][1] += 1
            per[k][2].add(mid)
    expected = {k: (v[0], v[1], len(v[2]), v[1] - len(v[2])) for k, v in per.items()}
    got = {
        (r.stream_name, r.day): (r.events, r.with_id, r.distinct_ids, r.repeats)
        for r in events.duplicate_messages_daily(spark, f"{data_dir}/odd").collect()
    }
    assert got == expected


def _event_time(v):
    import re

    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime.fromtimestamp(v / 1000, dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, str):
        if re.fullmatch(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})", v):
            return dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
        if re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", v):
            return dt.datetime.fromisoformat(v)
    return None


def test_late_events(spark, data_dir, odd_events):
    expected = {}
    for ref, ev, _, arr, *_ in odd_events:
        if ev.get("timestamp") is None:
            continue
        t = _event_time(ev["timestamp"])
        if t is not None:
            expected[ref] = t
    got = {r.event_ref: r.event_ts for r in events.late_events(spark, f"{data_dir}/odd").collect()}
    assert got == expected


def test_distinct_users_estimate_error(spark, data_dir, odd_events):
    users = defaultdict(set)
    for ref, ev, stream, arr, *_ in odd_events:
        u = brute.text_of(ev.get("userId")) or brute.text_of(ev.get("anonymousId"))
        if u is not None:
            users[(stream, arr.date())].add(u)
    got = {(r.stream_name, r.day): r.users_estimate for r in events.approx_distinct_users(spark, f"{data_dir}/odd").collect()}
    assert set(got) == set(users)
    errors = [abs(got[k] - len(v)) / len(v) for k, v in users.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= math.ceil(0.95 * len(errors))


def test_payload_size_quantiles(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/odd/shard_records.parquet").dropDuplicates(
        ["shard_id", "sequence_number", "sub_sequence_number"]
    ).collect()
    sizes = defaultdict(list)
    for r in rows:
        sizes[r.stream_name].append(len(bytes(r.payload)))

    def rank(xs, p):
        xs = sorted(xs)
        k = max(1, math.ceil(p * len(xs)))
        return xs[k - 1]

    for r in records.approx_payload_size_quantiles(spark, f"{data_dir}/odd").collect():
        xs = sizes[r.stream_name]
        assert r.max_bytes == max(xs)
        for p, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert rank(xs, p - 0.01) <= v <= rank(xs, min(1.0, p + 0.01))


def test_cross_source_check(spark, data_dir):
    from driftload.plans.warehouse import cross_source_check

    folder = f"{data_dir}/odd"

    def cells(texts):
        out = {}
        for t in texts:
            reason, evs = brute.parse(t)
            if reason:
                continue
            for ev in evs:
                cs = list(brute.flatten_event(ev, ["context", "properties"]))
                names = defaultdict(set)
                for p, v in cs:
                    names[brute.column_name(p).upper()].add(tuple(p))
                if any(len(x) > 1 for x in names.values()):
                    continue
                mid = brute.text_of(ev.get("messageId"))
                if mid is not None:
                    out.setdefault(mid, set()).update((brute.column_name(p).upper(), brute.text_of(v)) for p, v in cs)
        return out

    recs = spark.read.parquet(f"{folder}/shard_records.parquet").filter("stream_name = 'web-events'").collect()
    lines = spark.read.parquet(f"{folder}/archive_lines.parquet").collect()
    s = cells(brute.decode(bytes(r.payload)) for r in recs)
    a = cells(r.line[:-1] if r.line.endswith("\r") else r.line for r in lines)
    expected = set()
    for m in set(s) & set(a):
        expected |= {("stream_only", m, c, v) for c, v in s[m] - a[m]}
        expected |= {("archive_only", m, c, v) for c, v in a[m] - s[m]}
    assert {tuple(r) for r in cross_source_check(spark, folder).collect()} == expected


def test_cross_source_check_names_the_side_of_each_difference(spark, tmp_path):
    # Made-up events: "a" differs in one value and one column, "b" is the same, "c" and "d" came by one way only.
    sent = ['{"messageId":"a","x":1,"y":2}', '{"messageId":"b","x":1}', '{"messageId":"c","x":1}', '{"x":5}']
    kept = ['{"messageId":"a","X":3}', '{"messageId":"b","x":1}', '{"messageId":"b","x":1}', '{"messageId":"d","x":1}']
    at = dt.datetime(2024, 1, 1)
    records = [("web-events", "s", str(i), 0, "k", at, bytearray(t.encode())) for i, t in enumerate(sent)]
    spark.createDataFrame(
        records, "stream_name string, shard_id string, sequence_number string, sub_sequence_number bigint, partition_key string, arrival_ts timestamp, payload binary"
    ).write.parquet(f"{tmp_path}/shard_records.parquet")
    lines = [("f", i + 1, t, at) for i, t in enumerate(kept)]
    spark.createDataFrame(lines, "file_path string, line_number bigint, line string, modified_ts timestamp").write.parquet(f"{tmp_path}/archive_lines.parquet")
    found = {tuple(r) for r in warehouse.cross_source_check(spark, str(tmp_path)).collect()}
    assert found == {("stream_only", "a", "X", "1"), ("stream_only", "a", "Y", "2"), ("archive_only", "a", "X", "3")}


@pytest.mark.parametrize("job", [
    events.join_on_message_id, events.cast_all_to_string, events.column_fill_rates, events.dedupe_by_message_id,
    warehouse.final_table_schema, warehouse.batch_metrics, warehouse.cross_source_check,
])
def test_records_are_read_for_one_parse_only(spark, data_dir, job):
    plan = job(spark, f"{data_dir}/odd")._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[[^\]]*payload#", plan)) <= 1
