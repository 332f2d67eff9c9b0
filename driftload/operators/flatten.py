"""Flattening nested attributes into one cell per leaf.

Flattening is per event: a path is a leaf in an event when its value there is not an object,
so an attribute that is an object in one event and a string in the next gives leaves in the
first and a whole value in the second. Any depth is reached.

All cells of an event stay together in one array, so whatever concerns a whole event, such as two paths that
reach one column name, is decided within its row, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.functions.json_text import STRING_TOKEN
from driftload.operators.parsing import is_empty_object, is_object


def parse_roots(setting: str | None) -> list[str]:
    """Root names from a comma-separated setting: entries trimmed, empty and dotted ones dropped."""
    if not setting:
        return []
    roots = [r.strip() for r in setting.split(",")]
    return [r for r in roots if r and "." not in r]


def root_match(attribute: Column, roots: list[str] | None) -> Column:
    """True for top-level attributes to descend into: all when ``roots`` is None, else the
    attributes whose key equals a root ignoring case."""
    if roots is None:
        return F.lit(True)
    if not roots:
        return F.lit(False)
    return F.lower(attribute).isin(*[r.lower() for r in roots])


def column_name_of(path: Column) -> Column:
    """Column name of a leaf: its keys joined by '_', each '.' inside a key also '_'."""
    return F.replace(F.array_join(path, "_"), F.lit("."), F.lit("_"))


def _members(path: Column, value: Column) -> Column:
    """An object's members as ``(path, value)``; NULL for any other value."""
    return F.transform(
        F.map_entries(F.try_variant_get(value, "$", "map<string,variant>")),
        lambda e: F.struct(F.concat(path, F.array(e["key"])).alias("path"), e["value"].alias("value")),
    )


def _all_leaves(path: Column, value: Column) -> Column:
    """Every leaf below an object, however deep: its members are expanded as often as braces nest in its text."""
    braces = F.regexp_replace(F.regexp_replace(F.to_json(value), F.lit(STRING_TOKEN), F.lit("")), F.lit("[^{}]"), F.lit(""))
    levels = F.aggregate(
        F.split(braces, ""),
        F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
        lambda depth, brace: F.struct(
            (depth["now"] + F.when(brace == "{", 1).when(brace == "}", -1).otherwise(0)).alias("now"),
            F.greatest(depth["most"], depth["now"] + F.when(brace == "{", 1).otherwise(0)).alias("most"),
        ),
    )["most"]
    return F.aggregate(
        F.sequence(F.lit(1), levels),
        F.array(F.struct(path.alias("path"), value.alias("value"))),
        lambda found, _: F.flatten(F.transform(found, lambda r: F.coalesce(_members(r["path"], r["value"]), F.array(r)))),
    )


# Object levels expanded for every event; only what lies deeper pays for a walk of any depth.
PLAIN_LEVELS = 3


def _leaves(path: Column, value: Column, levels: int = PLAIN_LEVELS) -> Column:
    """Every leaf of a value as ``(path, value)``: the value itself unless it is an object."""
    itself = F.array(F.struct(path.alias("path"), value.alias("value")))
    if not levels:
        return F.when(is_object(value), _all_leaves(path, value)).otherwise(itself)
    members = F.map_entries(F.try_variant_get(value, "$", "map<string,variant>"))
    return F.coalesce(F.flatten(F.transform(members, lambda e: _leaves(F.concat(path, F.array(e["key"])), e["value"], levels - 1))), itself)


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed a single time however often it is used."""
    return F.transform(F.array(value), use)[0]


def event_cells(event: Column, roots: list[str] | None, drop: list[str] | None = None) -> Column:
    """An event's cells as an array of ``(path, value)``: every leaf of the chosen roots and every other attribute whole.

    ``roots=None`` descends into every attribute. Top-level attributes named in ``drop`` are left out; names match exactly, with
    case. Null leaves, empty top-level objects and leaves under empty objects give no cells.
    """
    members = F.map_entries(F.try_variant_get(event, "$", "map<string,variant>"))
    if drop:
        members = F.filter(members, lambda m: ~m["key"].isin(*drop))

    def cells(m: Column) -> Column:
        path = F.array(m["key"])
        whole = F.when(~is_empty_object(m["value"]), F.array(F.struct(path.alias("path"), m["value"].alias("value"))))
        return F.when(root_match(m["key"], roots), _leaves(path, m["value"])).otherwise(F.coalesce(whole, F.array()))

    return F.filter(F.flatten(F.transform(members, cells)), lambda c: ~F.is_variant_null(c["value"]))


def names_clash(cells: Column, name: Callable[[Column], Column]) -> Column:
    """True if two of an event's cells have one ``name``, a function of the column name."""
    return once(F.transform(cells, lambda c: name(column_name_of(c["path"]))), lambda names: F.size(F.array_distinct(names)) < F.size(names))
