"""Compaction of small files, and records recovered from quarantine. All rows and texts are made up."""

import datetime

import pytest

from driftload.operators.transform import rejects, transform


# Deliberately broken texts, and what they hold if their defects are harmless.
TEXTS = {
    "﻿{\"a\": 1}": {"A": "1"},
    "{'a': 'it\\'s \"so\"', 'b': [1, 2,],}": {"A": 'it\'s "so"', "B": "[1,2]"},
    '{"a": 1, "a": {"b": 2.50, "b": 3.0}}': {"A": '{"b":3.0}'},
    '﻿[{"a": 1,}, {\'a\': "x,}"},]': {"A": "1"},
    '{"a": "cut': None,
    '{"a": 1': None,
    '{"a": 1,,}': None,
    '{,}': None,
    '[,]': None,
    '{"a": 1} x': None,
    '{"a": 1}{"b": 2}': None,
    '{"a": 1}]': None,
    '{"a": 1}][': None,
    "{'a': 'b\"}": None,
    "{a: 1}": None,
    '{"a": 1 2}': None,
    '{"a": tru e}': None,
    '{"a": 01}': None,
    "﻿﻿{}": None,
    "[1, 2,]": None,
    "'text'": None,
    "[]": None,
    '{"x_y": 1, "X": {}, "x.y": 2,}': None,  # two paths reach one column name
    "": None,
}


def test_only_harmless_defects_are_mended(spark):
    records = spark.createDataFrame([(str(i), text) for i, text in enumerate(TEXTS)], "record_ref string, text string")
    t = transform(records, [], [], mend=True)
    found = {}
    for r in t.cells.where("event_ref LIKE '%/0'").collect():
        found.setdefault(int(r.record_ref), {})[r.upper_name] = r.text
    assert found == {i: cells for i, cells in enumerate(TEXTS.values()) if cells}
    assert {int(r.record_ref) for r in rejects(t).collect()} == {i for i, cells in enumerate(TEXTS.values()) if cells is None}
    strict = transform(records, [], [])
    assert {r.record_ref for r in rejects(strict).collect()} >= {str(i) for i, cells in enumerate(TEXTS.values()) if cells}
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
