"""The per-batch load: transform, evolve the destination, write, quarantine, measure.

``BatchLoader`` is a ``foreachBatch`` handler; it also loads a plain batch DataFrame. A batch's
rows are written into the table partition of that batch, so a batch that is run again after a
failure (Structured Streaming delivers at least once) replaces its own rows and adds nothing.
A stream's batches carry the id of its checkpoint, so a stream started with a new checkpoint never replaces
rows of an earlier one. Once a stream batch is written, what it read of every shard is saved beside the table (see ``LoadedRanges``);
records that come again, from this run or another, aren't loaded a second time.
Schema changes are recomputed from the table each time, so repeating them adds nothing either.

A batch is parsed once. Its column names are gathered in one pass, which also counts its records, events and rejects.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from driftload.operators.envelope import broken_rules
from driftload.operators.evolution import CatalogTable, ColumnSpec, NewColumnLimitExceeded, batch_columns, may_reject, to_rows, unstorable
from driftload.operators.transform import SHARD_RECORD_KEY, rejects, transform, with_text

# Set by Structured Streaming while a batch runs; the id stays the same for one checkpoint.
QUERY_ID_PROPERTY = "sql.streaming.queryId"
REJECT_ENVELOPE = "invalid_envelope"
METRICS = "batch string, batch_start timestamp, records bigint, events bigint, rejects bigint, new_columns bigint"


@dataclass
class LoadSettings:
    """How one job loads: roots to flatten, attribute to drop, event key, limits, folders."""

    roots: list[str]
    drop_field: str = "_metadata"
    key_field: str = "messageId"
    """The event's key; its column comes first among new ones."""
    max_new_columns: int | None = None
    quarantine_path: str | None = None
    metrics_path: str | None = None
    record_key: list[str] = field(default_factory=lambda: list(SHARD_RECORD_KEY))
    order_interval_s: int | None = None
    """Arrival interval (seconds) by which new columns are ordered and batches are dated; see ``batch_columns``."""
    check_envelope: bool = False
    """Set aside records whose own fields break the stream's limits."""
    mend: bool = False
    """Read text with a few harmless defects too; for records that an earlier load set aside."""
    preview_rows: int = 0
    """Payloads of every batch to keep in its result for inspection; what is loaded doesn't change."""


@dataclass
class BatchResult:
    """What one loaded batch did. ``rejects`` counts the records that weren't loaded, or not with all their events."""

    batch: str
    records: int
    events: int
    rejects: int
    new_columns: list[str]
    preview: list[str] = field(default_factory=list)


class BatchLoader:
    """Load micro-batches of records into one destination table."""

    def __init__(self, target: CatalogTable, settings: LoadSettings, run_tag: str):
        self.target = target
        self.settings = settings
        self.run_tag = run_tag
        self.results: list[BatchResult] = []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        """Load one micro-batch of a stream, leaving out what the table has received already if its shards deliver their records in order."""
        run = "-".join(filter(None, [self.run_tag, batch.sparkSession.sparkContext.getLocalProperty(QUERY_ID_PROPERTY)]))
        tag = f"{run}-{batch_id:08d}"
        if self.settings.record_key != SHARD_RECORD_KEY:
            self.load(batch, tag)
            return
        self.load(self.target.loaded.not_yet(batch, run, batch_id), tag, lambda records: self.target.loaded.save(records, run, batch_id))

    def load(self, batch: DataFrame, tag: str, written=None) -> BatchResult | None:
        """Load a batch under a tag; the same tag again replaces the batch's rows.

        ``written`` is called with the batch's records once its rows are in the table.
        """
        s = self.settings
        if batch.isEmpty():
            return None
        records = with_text(batch.dropDuplicates(s.record_key), s.record_key)
        carry = ["arrival_ts"] if "arrival_ts" in records.columns else []
        aside = F.when(F.size(broken_rules()) > 0, F.lit(REJECT_ENVELOPE)) if s.check_envelope else None
        t = transform(records, s.roots, [s.drop_field] if s.drop_field else [], carry, aside, s.mend)
        t = replace(t, records=t.records.drop("payload").persist(StorageLevel.MEMORY_AND_DISK))
        try:
            counts = Observation()
            counted = t.records.observe(
                counts, F.count(F.lit(1)).alias("records"), F.count("reason").alias("rejects"),
                F.sum(F.when(F.col("reason").isNull(), F.size("events"))).alias("events"), *(F.min(c).alias(c) for c in carry),
            )
            existing = self.target.columns()
            new = batch_columns(replace(t, records=counted).plain_cells(), s.order_interval_s, s.key_field, existing, s.max_new_columns)
            if s.max_new_columns is not None and len(new) > s.max_new_columns:
                raise NewColumnLimitExceeded(f"batch {tag} would add more than {s.max_new_columns} columns to {self.target.ident}, which its job doesn't allow")
            if existing or self.target.exists():
                self.target.add_variant_columns(new)
            else:
                self.target.create([ColumnSpec(n) for n in new])
            columns = self.target.columns()
            self.target.write_batch(to_rows(t.events, columns, tag), tag)
            if written:
                written(t.records)
            found = counts.get
            result = BatchResult(tag, found["records"], found["events"] or 0, found["rejects"], new)
            aside = rejects(t).select("record_ref", F.lit(None).cast("string").alias("event_ref"), "text", "reason")
            if may_reject(columns):
                bad = unstorable(t.events, columns)
                events, partly = bad.agg(F.count(F.lit(1)), F.count_distinct("record_ref")).first()
                result.events, result.rejects = result.events - events, result.rejects + partly
                if events:
                    aside = aside.unionByName(bad.join(t.records.select("record_ref", "text"), "record_ref").select("record_ref", "event_ref", "text", "reason"))
            if s.preview_rows:
                result.preview = [r.text for r in t.records.select("text").limit(s.preview_rows).collect()]
            self._report(aside, result, found.get("arrival_ts"))
            self.results.append(result)
            return result
        finally:
            t.records.unpersist()

    def _report(self, aside: DataFrame, result: BatchResult, begun) -> None:
        """Write the batch's rejects, if any, and its metrics.

        Each attempt of a batch writes a folder of its own; nothing is ever removed, and readers take the distinct rows of a batch.
        """
        s, part = self.settings, f"batch={result.batch}/attempt={uuid.uuid4().hex[:12]}"
        if s.quarantine_path and result.rejects:
            aside.withColumn("batch", F.lit(result.batch)).write.mode("errorifexists").parquet(f"{s.quarantine_path}/{part}")
        if s.metrics_path:
            row = (result.batch, begun, result.records, result.events, result.rejects, len(result.new_columns))
            metrics = aside.sparkSession.createDataFrame([row], METRICS).coalesce(1)
            seconds = F.lit(s.order_interval_s or 1)
            start = F.timestamp_seconds(F.floor(F.unix_seconds("batch_start") / seconds) * seconds)
            metrics.withColumn("batch_start", start).write.mode("errorifexists").parquet(f"{s.metrics_path}/{part}")
