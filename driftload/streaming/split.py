"""Loading each kind of event into a table of its own, with only the columns that kind uses."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from urllib.parse import quote, unquote

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators.cells import text_and_kind, values_by_column
from driftload.operators.evolution import CatalogTable, ColumnSpec, NewColumnLimitExceeded, diff_names, to_rows
from driftload.operators.flatten import column_name_of, root_match
from driftload.operators.loaded import LoadedRanges
from driftload.operators.names import column_order, event_table_name, upper_name
from driftload.operators.transform import rejects, transform, with_text
from driftload.streaming.loader import BatchLoader, BatchResult, LoadSettings

# Table property with the name that a table's events give it, percent-encoded.
NAME_PROPERTY = "driftload.event_table"

# Tables written side by side; most are too small to keep a cluster busy.
TABLES_AT_ONCE = 8


def catalog_name(name: Column) -> Column:
    """The catalog's name for an event table: the same, or for names that a catalog doesn't allow what does of them and a digest."""
    plain = name.rlike("^[A-Z0-9_]{1,100}$") & ~name.endswith("__LOADED")
    return F.when(plain, name).otherwise(F.concat(F.substring(F.regexp_replace(name, "[^A-Z0-9_]+", "_"), 1, 80), F.lit("_"), F.substring(F.sha2(name, 256), 1, 12)))


class EventTables:
    """The event tables of one database, and what all of them together have received of a stream."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        self.spark, self.database, self.location = spark, database, location
        self.loaded = LoadedRanges(database, "")

    def table(self, name_in_catalog: str) -> CatalogTable:
        return CatalogTable(self.spark, self.database, name_in_catalog, self.location)

    def all(self) -> dict[str, CatalogTable]:
        """Every event table by its own name."""
        if not self.spark.catalog.databaseExists(self.database):
            return {}
        found = [self.table(t.name) for t in self.spark.catalog.listTables(self.database) if not t.isTemporary]
        named = {t.table_property(NAME_PROPERTY): t for t in found}
        return {unquote(name): t for name, t in sorted(named.items(), key=lambda x: x[0] or "") if name is not None}


class SplitLoader(BatchLoader):
    """A ``BatchLoader`` that sends every event to the table of its kind (see ``event_table_name``).

    Tables are made when their first event comes and get new columns before each append. What was read of the stream is saved once
    all tables are written. A batch that stopped half-way is written again into the same partitions of each table, so none loses or repeats a row.
    Events without any value are left out. With ``max_new_columns`` a batch may add so many to each table.
    """

    def __init__(self, tables: EventTables, settings: LoadSettings, run_tag: str):
        super().__init__(tables, settings, run_tag)

    def load(self, batch: DataFrame, tag: str, written=None) -> BatchResult | None:
        s = self.settings
        if batch.isEmpty():
            return None
        t = transform(with_text(batch.dropDuplicates(s.record_key), s.record_key), s.roots, [s.drop_field] if s.drop_field else [])
        t = replace(t, records=t.records.drop("payload").persist(StorageLevel.MEMORY_AND_DISK))
        # Sorted by table, so that Spark skips the cached rows of other tables when it writes one.
        events = self._by_table(t.events).sortWithinPartitions("table").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            added = self._grow(events, tag)

            def write(name: str) -> None:
                table = self.target.table(name)
                table.write_batch(to_rows(events.where(F.col("table") == name), table.columns(), tag), tag)

            with ThreadPoolExecutor(TABLES_AT_ONCE) as pool:
                list(pool.map(inheritable_thread_target(batch.sparkSession)(write), added))
            if written:
                written(t.records)
            counts = t.records.agg(F.count(F.lit(1)), F.count("reason")).first()
            result = BatchResult(tag, counts[0], events.count(), counts[1], [f"{name}.{c}" for name, columns in added.items() for c in columns])
            self._report(rejects(t).select("record_ref", F.lit(None).cast("string").alias("event_ref"), "text", "reason"), result, None)
            self.results.append(result)
            return result
        finally:
            events.unpersist()
            t.records.unpersist()

    def _by_table(self, events: DataFrame) -> DataFrame:
        values = events.where(F.size("cells") > 0).withColumn("values", values_by_column(F.col("cells")))
        named = values.withColumn("name", event_table_name(*[text_and_kind(F.element_at("values", F.lit(c)))["text"] for c in ("EVENT", "TYPE")]))
        return named.select("record_ref", "event_ref", "cells", "name", catalog_name(F.col("name")).alias("table"))

    def _grow(self, events: DataFrame, tag: str) -> dict[str, list[str]]:
        """Make the batch's tables and columns. Returns the columns added to each of its tables, which may be none."""
        s = self.settings
        cells = events.select("table", "name", F.explode("cells.path").alias("path"))
        cells = cells.select("table", "name", "path", upper_name(column_name_of(F.col("path"))).alias("column_name"), root_match(F.col("path")[0], s.roots).alias("from_root"))
        names: dict[tuple[str, str], list[str]] = {}
        for r in column_order(cells, s.key_field, ["table", "name"]).orderBy("table", "position").collect():  # a row per column
            names.setdefault((r.table, r.name), []).append(r.column_name)
        added = {key: diff_names(columns, self.target.table(key[0]).columns()) for key, columns in names.items()}
        if s.max_new_columns is not None and any(len(columns) > s.max_new_columns for columns in added.values()):
            raise NewColumnLimitExceeded(f"batch {tag} would add more than {s.max_new_columns} columns to a table, which its job doesn't allow")
        for (name, full_name), columns in added.items():
            table = self.target.table(name)
            if table.exists():
                table.add_variant_columns(columns)
            else:
                table.create([ColumnSpec(c) for c in columns], properties={NAME_PROPERTY: quote(full_name, safe="")})
        return {name: columns for (name, _), columns in added.items()}


def filled_columns(tables: EventTables) -> DataFrame:
    """For every event table and column with a value: the table's rows and those that have one."""
    rows = []
    for name, table in tables.all().items():
        columns = [c.name for c in table.columns()]
        data = table.read()
        total, *filled = data.agg(F.count(F.lit(1)), *[F.count(data[f"`{c.replace('`', '``')}`"]) for c in columns]).first()
        rows += [(name, c, total, n) for c, n in zip(columns, filled) if n]
    return tables.spark.createDataFrame(rows, "table_name string, column_name string, events bigint, filled bigint")
