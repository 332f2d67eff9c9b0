"""Event tables, profiles, child tables, campaign credit and consent against brute-force versions over the odd tables."""

import datetime as dt
import re
from collections import Counter, defaultdict

import brute
import pytest
from driftload.sources.tables import shard_records
from driftload.streaming.loader import BatchLoader, LoadSettings
from driftload.streaming.split import EventTables, SplitLoader, filled_columns

DAY = dt.datetime(2026, 3, 1)
ROOTS = ["context", "properties"]


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def delivered(spark, folder):
    """``(reference, text, row)`` of every distinct record."""
    rows = {(r.shard_id, r.sequence_number, r.sub_sequence_number): r for r in spark.read.parquet(f"{folder}/shard_records.parquet").collect()}
    return [("/".join(map(str, key)), brute.decode(bytes(r.payload)), r) for key, r in rows.items()]


def loaded_events(delivered, roots):
    """``(event_ref, {column: value}, event, record)`` of every loadable event."""
    for ref, text, row in delivered:
        reason, cells = brute.record_cells(text, roots, ref)
        by_event = defaultdict(dict)
        for event_ref, _, name, value in cells:
            by_event[event_ref][name.upper()] = value
        if reason is None:
            for i, event in enumerate(brute.parse(text)[1]):
                yield f"{ref}/{i}", by_event[f"{ref}/{i}"], event, row


def event_time(event):
    value = event.get("timestamp")
    if isinstance(value, int) and not isinstance(value, bool):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=value)
    if isinstance(value, str) and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d|\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)", value):
        at = dt.datetime.fromisoformat(value)
        return at.astimezone(dt.timezone.utc).replace(tzinfo=None) if at.tzinfo else at
    return None


def table_name(cells):
    names = [brute.text_of(cells.get(c)) or "" for c in ("EVENT", "TYPE")]
    return re.sub(" +", "_", next((n for n in names if n.strip(" ")), "OTHER").strip(" ")).upper()


def test_a_table_for_each_kind_survives_a_stop_half_way(spark, folder, delivered, tmp_path):
    tables = EventTables(spark, "kinds", str(tmp_path / "kinds"))
    loader = SplitLoader(tables, LoadSettings(ROOTS), "kinds")
    records = shard_records(spark, folder)
    first, second = records.where("shard_id < 'shardId-000000000003'"), records.where("shard_id >= 'shardId-000000000003'")

    def stop(_):
        raise RuntimeError("stopped before the position was saved")

    with pytest.raises(RuntimeError):
        loader.load(first, "kinds-00000000", stop)
    loader(first, 0)
    loader(second, 1)
    loader(first, 2)  # delivered once more
    expected = defaultdict(Counter)
    for _, cells, _, _ in loaded_events(delivered, ROOTS):
        if cells:
            expected[table_name(cells)].update(["", *cells])
    got = {(r.table_name, r.column_name): (r.events, r.filled) for r in filled_columns(tables).collect()}
    assert got == {(t, c): (n[""], n[c]) for t, n in expected.items() for c in n if c}
