"""Destination-table pieces: typed conversion, CSV round trip, table evolution."""

import uuid

from pyspark.sql import functions as F

from driftload.operators.evolution import CatalogTable, ColumnSpec, columns_frame, diff_names, long_form, stored_text, stored_value
from driftload.operators.transform import transform


def test_typed_conversions(spark):
    # Made-up events: values bound for typed columns, convertible or not.
    rows = [
        ("r0", '{"p":18.5,"n":"42","v":"x"}'),
        ("r1", '{"p":"19.25","n":7,"v":3}'),
        ("r2", '{"p":"cheap","n":"4.5","v":true}'),
        ("r3", '{"p":3,"n":-12}'),
    ]
    t = transform(spark.createDataFrame(rows, "record_ref string, text string"), None, [])
    got = {}
    for dtype, col in (("FLOAT", "P"), ("NUMBER(38,0)", "N"), ("VARCHAR", "V")):
        c = t.cells.filter(F.col("upper_name") == col).select(
            "event_ref", stored_text(stored_value(F.col("value"), F.col("text"), F.col("kind"), dtype), dtype).alias("s")
        )
        for r in c.collect():
            got[(r.event_ref, col)] = r.s
    assert got == {
        ("r0/0", "P"): "18.5", ("r1/0", "P"): "19.25", ("r2/0", "P"): None, ("r3/0", "P"): "3.0",
        ("r0/0", "N"): "42", ("r1/0", "N"): "7", ("r2/0", "N"): None, ("r3/0", "N"): "-12",
        ("r0/0", "V"): "x", ("r1/0", "V"): "3", ("r2/0", "V"): "true",
    }


def test_table_grows_and_replays(spark, tmp_path):
    db = f"t_{uuid.uuid4().hex[:8]}"
    table = CatalogTable(spark, db, "EVENTS", str(tmp_path / "db"))
    table.create([ColumnSpec("messageid", "VARCHAR", False), ColumnSpec("LEGACY", "VARCHAR")])
    rows = [("r0", '{"messageId":"m0","a b;c":1,"it\'s":"q"}'), ("r1", '{"messageId":"m1","x`y":[1]}')]
    t = transform(spark.createDataFrame(rows, "record_ref string, text string"), None, [])
    from driftload.operators.evolution import batch_columns, to_rows

    new = diff_names(batch_columns(t.cells), table.columns())
    assert "MESSAGEID" not in new
    table.add_variant_columns(new)
    table.add_variant_columns(diff_names(batch_columns(t.cells), table.columns()))
    cols = table.columns()
    assert [c.name for c in cols][:2] == ["messageid", "LEGACY"] and not cols[0].nullable
    for _ in range(2):
        table.write_batch(to_rows(t.events, cols, "b0"), "b0")
    got = sorted(tuple(r) for r in long_form(table.read(), cols).collect())
    assert got == [("r0/0", "A B;C", "1"), ("r0/0", "IT'S", "q"), ("r0/0", "messageid", "m0"), ("r1/0", "X`Y", "[1]"), ("r1/0", "messageid", "m1")]
    assert columns_frame(spark, cols).count() == len(cols)


def _plan(df, kind="optimizedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_a_wide_table_costs_no_search_per_column(spark):
    from driftload.operators.evolution import to_rows

    # Made-up events; the second has a value of every kind.
    rows = [("r0", '{"messageId":"m0"}'), ("r1", '{"messageId":"m1","a":{"b":1.50,"C":null},"d.e":[{"x":1}],"f":true}')]
    events = transform(spark.createDataFrame(rows, "record_ref string, text string"), ["a"], []).events
    columns = [ColumnSpec(n) for n in ("MESSAGEID", "A_B", "A_C", "D_E", "f", *(f"UNUSED {i}" for i in range(60)))]
    stored = to_rows(events, columns, "b0")
    assert _plan(stored).count("element_at(") == 0
    got = {tuple(r) for r in long_form(stored, columns).collect()}
    assert got == {("r0/0", "MESSAGEID", "m0"), ("r1/0", "MESSAGEID", "m1"), ("r1/0", "A_B", "1.5"), ("r1/0", "D_E", '[{"x":1}]'), ("r1/0", "f", "true")}


def test_column_names_are_gathered_without_sorting_cells(spark):
    from driftload.operators.names import column_order

    # Made-up events: one column reached by two spellings.
    rows = [("r0", '{"z":1,"messageId":"m0","a":{"b":1}}'), ("r1", '{"a":{"B":1},"Z":2}')]
    cells = transform(spark.createDataFrame(rows, "record_ref string, text string"), ["a"], []).plain_cells()
    order = column_order(cells.drop("column_name").withColumnRenamed("upper_name", "column_name"))
    assert [r.column_name for r in order.orderBy("position").collect()] == ["MESSAGEID", "Z", "A_B"]
    aggregates = [line for line in _plan(order, "executedPlan").splitlines() if "Aggregate" in line]
    assert "HashAggregate" in aggregates[-1], aggregates  # the first step after the cells, as plans are printed from their end
