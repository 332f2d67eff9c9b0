"""The per-batch transform: decode, screen, parse, drop, flatten, name check.

Shared by the batch jobs and the streaming handler, so a record flattens to the same cells
whichever way it arrives and however the stream is cut into batches: no step looks at other
records, and none needs a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftload.functions.json_text import render
from driftload.functions.payload import decode_utf8
from driftload.operators.flatten import column_name_of, event_cells, names_clash, root_match
from driftload.operators.names import upper_name
from driftload.operators.parsing import REJECT_NAME_COLLISION, keep_where, record_ref, screen, screen_mended

# How a shard stream record is identified.
SHARD_RECORD_KEY = ["shard_id", "sequence_number", "sub_sequence_number"]
# How a line of an archived JSON-lines file is identified.
ARCHIVE_LINE_KEY = ["file_path", "line_number"]


@dataclass
class Transformed:
    """Result of transforming one batch of records."""

    records: DataFrame
    """Every record with its own columns, ``record_ref``, ``text``, ``reason`` (NULL when it is loaded) and ``events``: for each of
    its events the array of its cells (NULL when it can't be parsed)."""
    roots: list[str] | None
    carry: list[str]

    @property
    def events(self) -> DataFrame:
        """Loadable events: ``record_ref``, ``event_ref``, carried columns and the array ``cells``, which is empty for an event without any value."""
        return self._events(F.col("reason").isNull())

    @property
    def cells(self) -> DataFrame:
        """Cells of loadable events: ``record_ref``, ``event_ref``, ``path``, ``column_name``, ``upper_name``, ``from_root``,
        ``value`` (VARIANT), ``json``, ``kind``, ``text``, plus carried columns."""
        return render(self.plain_cells(), "value")

    def plain_cells(self) -> DataFrame:
        """``cells`` without the texts of their values."""
        return self._cells(self.events)

    @property
    def colliding_cells(self) -> DataFrame:
        """Cells of the events of records that are rejected because two paths reach one column name."""
        return self._cells(self._events(F.col("reason") == REJECT_NAME_COLLISION))

    def _events(self, chosen: Column) -> DataFrame:
        # Other records explode a NULL array into no rows. A filter would be copied below the parse, with the parse in it.
        events = self.records.select("record_ref", *self.carry, F.posexplode(F.when(chosen, F.col("events"))).alias("element", "cells"))
        return events.select("record_ref", F.concat_ws("/", "record_ref", F.col("element").cast("string")).alias("event_ref"), *self.carry, "cells")

    def _cells(self, events: DataFrame) -> DataFrame:
        keep = ["record_ref", "event_ref", *self.carry]
        cells = events.select(*keep, F.explode("cells").alias("cell")).select(*keep, "cell.path", "cell.value")
        name = column_name_of(F.col("path"))
        return cells.select("*", name.alias("column_name"), upper_name(name).alias("upper_name"), root_match(F.col("path")[0], self.roots).alias("from_root"))


def with_text(records: DataFrame, key: list[str], payload_col: str = "payload") -> DataFrame:
    """Add ``record_ref`` and the decoded ``text`` of each record."""
    return records.withColumn("record_ref", record_ref(*key)).withColumn(
        "text", decode_utf8(F.col(payload_col))
    )


def transform(
    records: DataFrame,
    roots: list[str] | None,
    drop: list[str] | None = None,
    carry: list[str] | None = None,
    aside: Column | None = None,
    mend: bool = False,
) -> Transformed:
    """Transform records (with ``record_ref`` and ``text``) into cells of loadable events.

    ``roots`` are the attributes to flatten (None: every object), ``drop`` the top-level
    attributes to discard, ``carry`` record columns to keep on every cell. ``aside`` gives a reason of the caller's own
    to reject a record that could be parsed. With ``mend`` a few harmless defects of the text are allowed (see ``screen_mended``).
    """
    screened = screen_mended(records) if mend else screen(records)
    reason = F.col("reason") if aside is None else F.coalesce("reason", aside)
    events = F.when(reason.isNull(), F.coalesce(F.try_variant_get(F.col("doc"), "$", "array<variant>"), F.array("doc")))
    own = [c for c in screened.columns if c not in ("doc", "reason")]
    staged = screened.select(*own, reason.alias("_reason"), F.transform(events, lambda event: event_cells(event, roots, drop)).alias("_events"))
    collides = F.when(F.exists("_events", lambda cells: names_clash(cells, upper_name)), F.lit(REJECT_NAME_COLLISION))
    return Transformed(staged.select(*own, F.coalesce("_reason", collides).alias("reason"), F.col("_events").alias("events")), roots, list(carry or []))


def rejects(t: Transformed, keep: list[str] | None = None) -> DataFrame:
    """Records that are not loaded, with ``reason``."""
    return keep_where(t.records, F.col("reason").isNotNull()).select("record_ref", *(keep or []), "text", "reason")
