"""Destination column names: upper-casing, collisions and order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def upper_name(c):
    """Upper-case form of a column name (Unicode full case mapping; nothing trimmed)."""
    return F.upper(c)


def event_table_name(event: Column, event_type: Column) -> Column:
    """Name of the table for an event's kind, such as PRODUCT_VIEWED for ``' product  viewed'``.

    The kind is the event's name, else its type, else OTHER; text of spaces alone is no name. Only the space character counts as one.
    """
    kind = F.coalesce(*[F.when(F.trim(text) != "", text) for text in (event, event_type)], F.lit("OTHER"))
    return upper_name(F.regexp_replace(F.trim(kind), " +", "_"))


def collisions(cells: DataFrame) -> DataFrame:
    """One row per event and upper-case column name reached by two or more distinct paths:
    ``event_ref``, ``column_name`` (upper case) and ``paths`` (each path's keys joined by '.',
    sorted by code point, joined by ' | ')."""
    grouped = cells.groupBy("event_ref", upper_name(F.col("column_name")).alias("column_name")).agg(
        F.collect_set("path").alias("paths")
    )
    rendered = F.array_sort(F.transform("paths", lambda p: F.array_join(p, ".")))
    return grouped.filter(F.size("paths") > 1).select(
        "event_ref", "column_name", F.array_join(rendered, " | ").alias("paths")
    )


def quote_identifier(name: str) -> str:
    """A Spark SQL identifier for any column name: backticks, with inner backticks doubled."""
    return "`" + name.replace("`", "``") + "`"


def column_order(cells: DataFrame, key_field: str = "messageId", by: list[str] | None = None) -> DataFrame:
    """The batch's column order: the key first, then attributes that are not roots, then the
    leaves of each root depth-first, keys by code point at every level.

    ``cells`` needs ``column_name``, ``path`` and ``from_root`` (whether the cell came from a root).
    Returns one row per ``by`` group and column with its 1-based ``position``. The column list
    is the batch's schema, so the ranking runs over at most one row per column.
    """
    by = by or []
    # Hashing leaves each place once, so few rows are sorted for a column's first one. A minimum over all cells would sort them all.
    places = cells.select(*by, "column_name", order_key(key_field).alias("k")).distinct()
    first = F.row_number().over(Window.partitionBy(*by, "column_name").orderBy("k"))
    cols = places.withColumn("_place", first).where("_place = 1").drop("_place")
    w = Window.partitionBy(*by).orderBy("k", "column_name")
    return cols.withColumn("position", F.row_number().over(w).cast("int")).drop("k")


def order_key(key_field: str = "messageId"):
    """Sort key of a cell's column in the batch order: (0 for the key, 1 for attributes that
    are not roots, 2 for root leaves; then the path, keys compared by code point)."""
    group = (
        F.when((F.size("path") == 1) & (F.col("path")[0] == key_field) & ~F.col("from_root"), F.lit(0))
        .when(~F.col("from_root"), F.lit(1))
        .otherwise(F.lit(2))
    )
    return F.struct(group.alias("g"), F.col("path").alias("p"))
