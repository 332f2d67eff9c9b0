"""Screening, value texts and flattening on small rows built here, odd ones included."""

import json

from pyspark.sql import functions as F

import brute
from driftload.functions.payload import decode_utf8
from driftload.operators.flatten import parse_roots
from driftload.operators.names import collisions
from driftload.operators.parsing import attribute_texts, explode_events, screen
from driftload.operators.transform import rejects, transform

# Payloads made up for the test, each exercising one screening rule.
PAYLOADS = [
    '{"messageId":"m1","type":"page","context":{"ip":"10.0.0.1","page":{"path":"/a"}},"properties":{"k":1},"_metadata":{"bundled":true}}',
    '{"messageId":"m2","type":"track","context":{"ip":"10.0.0.2","tags":["x","y"]},"properties":{"k":2}}',
    "{bad",
    "42",
    '{"a":1,"b":{"q":',
    "{'a':5}",
    '{"a":1,"a":2}',
    "",
    "   ",
    "﻿{\"a\":1}",
    '{"a":1} x',
    '{"a":1}{"b":2}',
    '{"a":1,}',
    '[{"messageId":"e1"},{"messageId":"e2"}]',
    "[]",
    "[1,2]",
    '{"c":null,"d":{},"n":{"x":null,"y":[1.0,null,{"z":null,"w":2}]}}',
    '{"context":{"ip":"1"},"context_ip":"2"}',
    '{"userId":"a","userID":"b"}',
    '{"c":{"a.b":1},"big":123456789012345678901234,"f":1e2,"g":-0.5}',
    '{\r\n  "pretty": true\r\n}',
]


def _records(spark, payloads):
    rows = [(f"r{i}", p) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "record_ref string, text string")


def test_screen_matches_strict_json_rules(spark):
    got = {r.record_ref: r.reason for r in screen(_records(spark, PAYLOADS)).collect()}
    for i, p in enumerate(PAYLOADS):
        assert got[f"r{i}"] == brute.parse(p)[0], p


def test_value_texts_and_events(spark):
    recs = _records(spark, PAYLOADS)
    events = explode_events(screen(recs))
    got = {(r.event_ref, r.attribute): r.value for r in attribute_texts(events).collect()}
    expected = {}
    for i, p in enumerate(PAYLOADS):
        reason, evs = brute.parse(p)
        for j, ev in enumerate(evs):
            for k, v in ev.items():
                if v is None or v == {}:
                    continue
                expected[(f"r{i}/{j}", k)] = brute.text_of(v)
    assert got == expected


def test_flatten_matches_brute_force(spark):
    recs = _records(spark, PAYLOADS)
    t = transform(recs, ["context", "properties", "n", "c"], ["_metadata"])
    got = {(r.event_ref, r.column_name): r.text for r in t.cells.collect()}
    expected = {}
    for i, p in enumerate(PAYLOADS):
        reason, cells = brute.record_cells(p, ["context", "properties", "n", "c"], f"r{i}")
        for ev, path, col, v in cells:
            expected[(ev, col)] = brute.text_of(v)
    assert got == expected
    reasons = {r.record_ref: r.reason for r in rejects(t).collect()}
    assert reasons["r17"] == "name_collision" and reasons["r18"] == "name_collision"


def test_collision_paths(spark):
    recs = _records(spark, PAYLOADS)
    t = transform(recs, ["context"], ["_metadata"])
    rows = {(r.event_ref, r.column_name): r.paths for r in collisions(t.colliding_cells).collect()}
    assert rows[("r17/0", "CONTEXT_IP")] == "context.ip | context_ip"
    assert rows[("r18/0", "USERID")] == "userID | userId"


def test_roots_setting():
    assert parse_roots(" Context ,properties") == ["Context", "properties"]
    assert parse_roots("") == []
    assert parse_roots("context.page, ,x") == ["x"]


def test_decode_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"a\xff"),), (bytearray(b"\xef\xbb\xbf{}\r\n"),), (bytearray(b""),)], "p binary")
    got = [r.t for r in df.select(decode_utf8(F.col("p")).alias("t")).collect()]
    assert got == ["a�", "﻿{}\r\n", ""]


def test_root_case_and_scalar_root(spark):
    # Made-up events: a root spelled in another case, and a root holding a scalar.
    recs = _records(spark, ['{"Context":{"a":1},"properties":"flat","m":{"x":1}}'])
    t = transform(recs, parse_roots(" context ,properties"), [])
    got = {r.column_name: r.text for r in t.cells.collect()}
    assert got == {"Context_a": "1", "properties": "flat", "m": '{"x":1}'}


def test_odd_tables_match_brute_force(spark, data_dir):
    recs = spark.read.parquet(f"{data_dir}/odd/shard_records.parquet").dropDuplicates(
        ["shard_id", "sequence_number", "sub_sequence_number"]
    )
    from driftload.operators.transform import SHARD_RECORD_KEY, with_text

    t = transform(with_text(recs, SHARD_RECORD_KEY), ["context", "properties"], ["_metadata"])
    got = {(r.event_ref, r.column_name): r.text for r in t.cells.select("event_ref", "column_name", "text").collect()}
    expected = {}
    for r in recs.collect():
        ref = f"{r.shard_id}/{r.sequence_number}/{r.sub_sequence_number}"
        reason, cells = brute.record_cells(brute.decode(bytes(r.payload)), ["context", "properties"], ref)
        for ev, path, col, v in cells:
            expected[(ev, col)] = brute.text_of(v)
    assert got == expected


def test_rejoin_repeats_pairs(spark):
    from driftload.plans.events import rejoin_on_message_id

    # Made-up events: one id sent twice, one event without an id.
    recs = _records(spark, [
        '{"messageId":"m","type":"a","context":{"ip":"1"}}',
        '{"messageId":"m","type":"b","context":{"ip":"2"}}',
        '{"type":"c","context":{"ip":"3"}}',
    ])
    t = transform(recs, ["context", "properties"], ["_metadata"])
    rows = rejoin_on_message_id(t.cells).collect()
    pairs = {(r.left_event, r.right_event) for r in rows}
    assert pairs == {("r0/0", "r0/0"), ("r0/0", "r1/0"), ("r1/0", "r0/0"), ("r1/0", "r1/0")}
    combined = {(r.left_event, r.right_event, r.column_name): r.value for r in rows}
    assert combined[("r0/0", "r1/0", "type")] == "a"
    assert combined[("r0/0", "r1/0", "context_ip")] == "2"
    assert len(rows) == 4 * 3


def test_value_json_of_strings(spark):
    from driftload.functions.json_text import json_of_json

    # Made-up strings with characters JSON must escape, and some it must keep.
    values = ['plain', 'q"uote', "back\\slash", "line\nbreak\ttab", "naïve ☕", "<&'/>"]
    recs = _records(spark, [json.dumps({"s": v}) for v in values])
    t = transform(recs, None, [])
    got = {r.event_ref: r.j for r in t.cells.select("event_ref", json_of_json(F.col("json"), F.col("kind")).alias("j")).collect()}
    assert got == {f"r{i}/0": json.dumps(v, ensure_ascii=False) for i, v in enumerate(values)}


def test_numbers_have_no_exponent(spark):
    # Made-up amounts, alone and nested, beside strings that look like such numbers.
    texts = ['{"n":12345678.5,"s":"1.5E7"}', '{"n":0.0001}', '{"n":-1.5e-7}', '{"n":1e22}', '{"n":[2.5E10,"2.5E10",{"k 1.0E9":-3.25e-5}]}', '{"n":10000000.0}']
    events = explode_events(screen(_records(spark, texts)))
    got = {(r.event_ref, r.attribute): r.value for r in attribute_texts(events).collect()}
    assert got == {(f"r{i}/0", k): brute.text_of(v) for i, t in enumerate(texts) for k, v in json.loads(t).items()}
    assert got["r0/0", "n"] == "12345678.5" and got["r1/0", "n"] == "0.0001" and got["r0/0", "s"] == "1.5E7"


def test_objects_flatten_at_any_depth(spark):
    # Made-up events: nested 4, 7 and 500 objects deep, with side branches, nulls and empty objects on the way.
    deep = {"end": 1}
    for i in range(500):
        deep = {"k": deep} if i % 50 else {"k": deep, "side": {"x": i, "{": "}{"}, "none": None, "empty": {}}
    events = [{"context": deep}, {"context": {"a": {"b": {"c": {"d": [{"e": {}}]}}}}}, {"context": {"a": {"b": {"c": {"d": {"e": {"f": "x"}}, "g": {}}}}}}]
    recs = _records(spark, [json.dumps(e) for e in events])
    got = {(r.event_ref, tuple(r.path)): r.text for r in transform(recs, ["context"], []).cells.select("event_ref", "path", "text").collect()}
    assert got == {(f"r{i}/0", tuple(p)): brute.text_of(v) for i, e in enumerate(events) for p, v in brute.flatten_event(e, ["context"])}


def test_only_a_single_whole_value_is_accepted(spark):
    """Texts made up for the test: what follows a value, brackets that close more than was opened, and nesting as deep as is parsed."""
    deep = '{"a":' * 999 + "{}" + "}" * 999
    texts = ['{"a":1.50} ', '{"a":1}]', '{"a":1},{"b":2}', '{"a":1},"x"]', '{"a":1},"x"] []', '{"a":"}]"}', '{"a":"\\u007d"}', '{"a":1}\x00', deep, '[{"a":1}],[]']
    got = [r.reason for r in screen(_records(spark, texts)).orderBy(F.substring("record_ref", 2, 9).cast("int")).collect()]
    assert got == [None, *["invalid_json"] * 4, None, None, "invalid_json", None, "invalid_json"]


def test_fractions_are_found_outside_strings_only(spark):
    text = '{"v":"4.10 \\" 1.0","n":[1.0,-2.50,3e2,10.25e1,7],"1.0":0.5}'
    cells = transform(_records(spark, [text]), []).cells
    assert {r.column_name: r.text for r in cells.collect()} == {"v": '4.10 " 1.0', "n": "[1.0,-2.5,300.0,102.5,7]", "1_0": "0.5"}
