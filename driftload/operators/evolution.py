"""Destination tables in the Spark catalog and their evolution.

A destination table only grows: new batch columns are added as VARIANT in one schema change
per batch, then the batch is appended by column name, so it may carry fewer columns than the
table, in any order. Names are compared with both sides upper-cased; types are ignored, so a
column present with another type counts as present.

Each table also carries lineage columns of its own (``_DL_EVENT_REF``, ``_DL_BATCH``); they are
hidden from the column list. Rows are written per batch partition, so re-running a batch
replaces its earlier rows instead of adding to them.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.functions.json_text import kind_of_json, text_of_json, without_exponents
from driftload.operators.flatten import column_name_of, once
from driftload.operators.loaded import LoadedRanges
from driftload.operators.names import order_key, quote_identifier, upper_name
from driftload.operators.parsing import keep_where

# Warehouse column types and the Spark types that hold them.
WAREHOUSE_TYPES = {
    "VARIANT": "variant",
    "VARCHAR": "string",
    "FLOAT": "double",
    "NUMBER(38,0)": "decimal(38,0)",
    "TIMESTAMP_NTZ": "timestamp_ntz",
    "BOOLEAN": "boolean",
}
SPARK_TYPES = {v: k for k, v in WAREHOUSE_TYPES.items()}

EVENT_REF_COLUMN = "_DL_EVENT_REF"
BATCH_COLUMN = "_DL_BATCH"
LINEAGE_COLUMNS = [EVENT_REF_COLUMN, BATCH_COLUMN]
_REQUIRED_PROPERTY = "driftload.required_columns"


@dataclass(frozen=True)
class ColumnSpec:
    """A destination column: name as stored, warehouse type name and nullability."""

    name: str
    data_type: str = "VARIANT"
    nullable: bool = True


class NewColumnLimitExceeded(RuntimeError):
    """A batch would add more columns than its job allows; nothing was changed."""


class CatalogTable:
    """A destination table in the session catalog, addressed as ``db.table``."""

    def __init__(self, spark: SparkSession, database: str, table: str, database_location: str | None = None):
        self.spark = spark
        self.database = database
        self.table = table
        self.database_location = database_location
        self.ident = f"{quote_identifier(database)}.{quote_identifier(table)}"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.ident)

    def columns(self) -> list[ColumnSpec]:
        """Stored columns in order (lineage columns hidden); no rows are read."""
        if not self.exists():
            return []
        required = set(json.loads(self.table_property(_REQUIRED_PROPERTY) or "[]"))
        out = []
        for c in self.spark.catalog.listColumns(self.ident):
            if c.name in LINEAGE_COLUMNS:
                continue
            out.append(ColumnSpec(c.name, SPARK_TYPES.get(c.dataType, c.dataType.upper()), c.name not in required))
        return out

    def table_property(self, key: str) -> str | None:
        """One of the table's properties, None if it lacks it."""
        rows = self.spark.sql(f"SHOW TBLPROPERTIES {self.ident}").collect()
        for r in rows:
            if r.key == key:
                return r.value
        return None

    def create(self, columns: list[ColumnSpec], location: str | None = None, properties: dict[str, str] | None = None) -> None:
        """Create the table with these columns plus lineage, partitioned by batch.

        Nullability is kept as a table property, since Parquet tables store every column as
        nullable; the loader enforces it before writing.
        """
        db_loc = f" LOCATION '{self.database_location}'" if self.database_location else ""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)}{db_loc}")
        cols = [f"{quote_identifier(c.name)} {WAREHOUSE_TYPES.get(c.data_type, c.data_type)}" for c in columns]
        cols += [f"{quote_identifier(EVENT_REF_COLUMN)} string", f"{quote_identifier(BATCH_COLUMN)} string"]
        properties = {_REQUIRED_PROPERTY: json.dumps([c.name for c in columns if not c.nullable]), **(properties or {})}
        listed = ", ".join("'{}' = '{}'".format(*(x.replace("'", "''") for x in p)) for p in properties.items())
        loc = f" LOCATION '{location}'" if location else ""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.ident} ({', '.join(cols)}) USING parquet "
            f"PARTITIONED BY ({quote_identifier(BATCH_COLUMN)}){loc} "
            f"TBLPROPERTIES ({listed})"
        )

    def add_variant_columns(self, names: list[str]) -> None:
        """Add the named columns as VARIANT in one schema change; identifiers are quoted."""
        if not names:
            return
        cols = ", ".join(f"{quote_identifier(n)} variant" for n in names)
        self.spark.sql(f"ALTER TABLE {self.ident} ADD COLUMNS ({cols})")
        self._refresh(self.spark)

    def append_by_name(self, df: DataFrame) -> None:
        """Append rows matched to columns by name; table columns the rows lack get NULL."""
        session = df.sparkSession
        view = f"_dl_append_{abs(hash((self.database, self.table, id(df))))}"
        df.createOrReplaceTempView(view)
        session.sql(f"INSERT INTO {self.ident} BY NAME SELECT * FROM {view}")
        session.catalog.dropTempView(view)
        self._refresh(session)

    def write_batch(self, df: DataFrame, batch: str) -> None:
        """Write one batch's rows, replacing whatever an earlier run of the same batch wrote."""
        session = df.sparkSession
        view = f"_dl_batch_{abs(hash((self.database, self.table, batch)))}"
        df.drop(BATCH_COLUMN).createOrReplaceTempView(view)
        part = f"{quote_identifier(BATCH_COLUMN)} = '{batch.replace(chr(39), chr(39) * 2)}'"
        session.sql(f"INSERT OVERWRITE {self.ident} PARTITION ({part}) BY NAME SELECT * FROM {view}")
        session.catalog.dropTempView(view)
        self._refresh(session)

    @property
    def loaded(self) -> LoadedRanges:
        """What the table has received of the shards of a stream."""
        return LoadedRanges(self.database, self.table)

    def _refresh(self, session: SparkSession) -> None:
        """Drop cached metadata of the table in both the writing and the owning session (a
        streaming batch runs in a session of its own)."""
        name = f"{quote_identifier(self.database)}.{quote_identifier(self.table)}"
        for s in {id(session): session, id(self.spark): self.spark}.values():
            s.catalog.refreshTable(name)

    def read(self) -> DataFrame:
        return self.spark.table(self.ident)


def columns_frame(spark: SparkSession, columns: list[ColumnSpec]) -> DataFrame:
    """A table's column list as rows: ordinal_position, column_name, data_type, is_nullable."""
    rows = [(i + 1, c.name, c.data_type, "YES" if c.nullable else "NO") for i, c in enumerate(columns)]
    return spark.createDataFrame(
        rows, "ordinal_position int, column_name string, data_type string, is_nullable string"
    )


def diff_names(batch_names: list[str], table_columns: list[ColumnSpec]) -> list[str]:
    """Batch column names (in batch order) that the table lacks, comparing upper-cased names."""
    present = {c.name.upper() for c in table_columns}
    out, seen = [], set()
    for n in batch_names:
        u = n.upper()
        if u not in present and u not in seen:
            out.append(n)
            seen.add(u)
    return out


def batch_columns(
    cells: DataFrame, interval_s: int | None = None, key_field: str = "messageId", known: list[ColumnSpec] | None = None, most: int | None = None
) -> list[str]:
    """The batch's destination column names (upper case) in the batch's column order, without those of ``known`` columns.

    With ``interval_s`` (and an ``arrival_ts`` on the cells) names are ordered by the first
    arrival interval holding them, then by the column order within that interval, so columns
    are added in the same order whether the stream is cut into fine or coarse batches. The names are gathered
    to plan the schema change; with ``most``, one more than that at most.
    """
    slot = F.lit(0).cast("bigint")
    if interval_s and "arrival_ts" in cells.columns:
        slot = F.floor(F.unix_micros("arrival_ts") / F.lit(interval_s * 1_000_000))
    found = cells.groupBy("upper_name").agg(F.min(F.struct(slot.alias("slot"), order_key(key_field).alias("key"))).alias("place"))
    if known:
        found = found.where(~F.col("upper_name").isin([c.name.upper() for c in known]))
    rows = (found if most is None else found.limit(most + 1)).collect()
    return [r.upper_name for r in sorted(rows, key=lambda r: (r.place["slot"], _key_tuple(r.place["key"]), r.upper_name.encode()))]


def _key_tuple(k) -> tuple:
    return (k["g"], [p.encode("utf-8") for p in k["p"]])


# Strings a FLOAT or NUMBER(38,0) column accepts.
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
INTEGER_TEXT = r"^-?[0-9]+\z"


def stored_value(value: Column, text: Column, kind: Column, data_type: str) -> Column:
    """A cell converted for a column of ``data_type``; NULL when it cannot be converted."""
    if data_type == "VARIANT":
        return value
    if data_type == "VARCHAR":
        return text
    if data_type == "FLOAT":
        ok = kind.isin("integer", "fraction") | ((kind == "string") & text.rlike(DECIMAL_TEXT))
        return F.when(ok, text.try_cast("double"))
    if data_type == "NUMBER(38,0)":
        ok = (kind == "integer") | ((kind == "string") & text.rlike(INTEGER_TEXT))
        return F.when(ok, text.try_cast("decimal(38,0)"))
    return text.try_cast(WAREHOUSE_TYPES.get(data_type, "string"))


def stored_text(c: Column, data_type: str) -> Column:
    """Canonical text of a stored value: VARIANT as cell text, numbers as digits or shortest
    decimal, others as Spark renders them."""
    if data_type == "VARIANT":
        j = without_exponents(F.to_json(c))
        return text_of_json(c, j, kind_of_json(j))
    if data_type == "VARCHAR":
        return c
    return c.cast("string")


# Why an event with readable content can't be stored in its table.
REJECT_NULL_KEY = "null_key"
REJECT_BAD_VALUE = "bad_value"


def _values_of(cells: Column, names: list[str]) -> Column:
    """An event's values under the destination names ``names``, as a struct of VARIANT fields ``v0``, ``v1`` and so on.

    The cells are read once, as an object whose members fall into their fields, rather than searched for every column of a wide table.
    """
    named = F.map_from_entries(F.transform(cells, lambda c: F.struct(upper_name(column_name_of(c["path"])), c["value"])))
    fields = ", ".join(f"{quote_identifier(n)}: variant" for n in names)
    places = ", ".join(f"v{i}: variant" for i in range(len(names)))
    return F.variant_get(F.to_variant_object(named), "$", f"struct<{fields}>").cast(f"struct<{places}>")


def _stored_events(events: DataFrame, columns: list[ColumnSpec]) -> DataFrame:
    """Events as rows: ``record_ref``, ``event_ref``, ``reason`` and a column ``c<i>`` per table column. All within an event's own row.

    The reason is NULL for an event that the table can hold. Of one with both defects the missing key counts.
    """
    places = {n: i for i, n in enumerate(dict.fromkeys(c.name.upper() for c in columns))}
    rows = events.select("record_ref", "event_ref", _values_of(F.col("cells"), list(places)).alias("_row"))
    values = {f"c{i}": F.col("_row")[f"v{places[c.name.upper()]}"] for i, c in enumerate(columns)}

    def converted(value: Column, data_type: str) -> Column:
        def read(json: Column) -> Column:
            return once(kind_of_json(json), lambda kind: stored_value(value, text_of_json(value, json, kind), kind, data_type))

        return once(without_exponents(F.to_json(value)), read)

    typed = {f"c{i}": c for i, c in enumerate(columns) if c.data_type != "VARIANT"}
    rows = rows.select("record_ref", "event_ref", *(v.alias(n) for n, v in values.items()))
    rows = rows.select(
        "record_ref", "event_ref", *(converted(F.col(n), typed[n].data_type).alias(n) if n in typed else n for n in values), *(F.col(n).isNotNull().alias(f"has_{n}") for n in typed)
    )
    missing = [F.col(f"c{i}").isNull() if c.data_type == "VARIANT" else ~F.col(f"has_c{i}") for i, c in enumerate(columns) if not c.nullable]
    wrong = [F.col(f"has_{n}") & F.col(n).isNull() for n in typed]
    reason = F.when(reduce(or_, missing, F.lit(False)), F.lit(REJECT_NULL_KEY)).when(reduce(or_, wrong, F.lit(False)), F.lit(REJECT_BAD_VALUE))
    return rows.select("record_ref", "event_ref", reason.alias("reason"), *values)


def may_reject(columns: list[ColumnSpec]) -> bool:
    """True if the table has columns that can't hold every event."""
    return any(c.data_type != "VARIANT" or not c.nullable for c in columns)


def to_rows(events: DataFrame, columns: list[ColumnSpec], batch: str) -> DataFrame:
    """One row per event with the table's columns, ready to append by name. Events that the table can't hold are left out.

    ``events`` has ``record_ref``, ``event_ref`` and the array ``cells``; an event without cells still gets its row.
    """
    rows = _stored_events(events, columns)
    if may_reject(columns):
        rows = keep_where(rows, F.col("reason").isNull())
    return rows.select(F.col("event_ref").alias(EVENT_REF_COLUMN), F.lit(batch).alias(BATCH_COLUMN), *(F.col(f"c{i}").alias(c.name) for i, c in enumerate(columns)))


def unstorable(events: DataFrame, columns: list[ColumnSpec]) -> DataFrame:
    """Events that the table can't hold: ``record_ref``, ``event_ref``, ``reason``."""
    return keep_where(_stored_events(events, columns), F.col("reason").isNotNull()).select("record_ref", "event_ref", "reason")


def conversion_failures(cells: DataFrame, columns: list[ColumnSpec]) -> DataFrame:
    """Cells bound for typed columns that cannot be converted: event_ref, column_name, ok."""
    typed = [c for c in columns if c.data_type != "VARIANT"]
    if not typed:
        return cells.limit(0).select("event_ref", F.lit(None).cast("string").alias("column_name"))
    mapping = F.create_map(*[x for c in typed for x in (F.lit(c.name.upper()), F.lit(c.name))])
    types = F.create_map(*[x for c in typed for x in (F.lit(c.name.upper()), F.lit(c.data_type))])
    t = cells.withColumn("column_name", F.element_at(mapping, F.col("upper_name"))).filter(
        F.col("column_name").isNotNull()
    )
    stored = F.lit(None)
    for c in typed:
        stored = F.when(
            F.col("upper_name") == c.name.upper(),
            stored_text(stored_value(F.col("value"), F.col("text"), F.col("kind"), c.data_type), c.data_type),
        ).otherwise(stored)
    return t.withColumn("stored", stored).withColumn("ok", F.col("stored").isNotNull()).withColumn(
        "data_type", F.element_at(types, F.col("upper_name"))
    )


def long_form(table: DataFrame, columns: list[ColumnSpec]) -> DataFrame:
    """A destination table's rows as cells: event_ref, column_name as stored, value text.

    NULL cells give no rows; lineage columns are not returned. VARIANT columns are unpivoted
    first and rendered by one expression, so the plan stays small however wide the table is.
    Empty cells are left out before that, as a filter on the texts would render every value twice.
    """
    from driftload.functions.json_text import render

    ref = F.col(EVENT_REF_COLUMN).alias("event_ref")
    variant_cols = [c for c in columns if c.data_type == "VARIANT"]
    typed_cols = [c for c in columns if c.data_type != "VARIANT"]
    parts = []
    if variant_cols:
        cells = F.array(*[F.struct(F.lit(c.name).alias("column_name"), F.col(quote_identifier(c.name)).alias("value")) for c in variant_cols])
        v = table.select(ref, F.explode(cells).alias("c")).select("event_ref", "c.column_name", "c.value")
        v = render(v.where(F.col("value").isNotNull() & ~F.is_variant_null("value")), "value")
        parts.append(v.select("event_ref", "column_name", F.col("text").alias("value")))
    if typed_cols:
        cells = F.array(
            *[F.struct(F.lit(c.name).alias("column_name"), stored_text(F.col(quote_identifier(c.name)), c.data_type).alias("value")) for c in typed_cols]
        )
        parts.append(table.select(ref, F.explode(cells).alias("c")).select("event_ref", "c.column_name", "c.value").where(F.col("value").isNotNull()))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
