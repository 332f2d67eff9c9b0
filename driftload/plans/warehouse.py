"""Jobs about destination tables that are computed from the input tables alone: schema diffs,
the table's growth over the stream, typed conversions, and reconciliation with the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.functions.json_text import render
from driftload.operators.cells import text_and_kind
from driftload.operators.evolution import ColumnSpec, conversion_failures
from driftload.operators.flatten import column_name_of
from driftload.operators.names import column_order, upper_name
from driftload.operators.transform import SHARD_RECORD_KEY, Transformed, transform
from driftload.plans.checkpoints import checkpoints_of, records_after, records_up_to
from driftload.plans.common import KEY_FIELD, interval_start, job_config, job_configs, names_only, shard_batch
from driftload.plans.events import event_attribute_values, keep_first_per_message
from driftload.session import written
from driftload.sources.files import archive_payloads
from driftload.sources.tables import distinct_records, read_named, shard_records
from driftload.operators.parsing import explode_events, screen
from driftload.operators.transform import with_text


def table_columns(spark: SparkSession, folder: str, table_name: str) -> list[ColumnSpec]:
    """A warehouse table's current columns as listed in ``target_columns`` (a small, fixed table)."""
    rows = (
        read_named(spark, folder, "target_columns")
        .filter(F.col("table_name") == table_name)
        .orderBy("ordinal_position")
        .collect()
    )
    return [ColumnSpec(r.column_name, r.data_type, r.is_nullable == "YES") for r in rows]


def _table_names_frame(spark: SparkSession, columns: list[ColumnSpec]) -> DataFrame:
    return spark.createDataFrame([(c.name.upper(),) for c in columns], "upper_name string")


def diff_against(cells: DataFrame, columns: list[ColumnSpec], by: list[str] | None = None) -> DataFrame:
    """Batch columns (upper case) the table lacks, with their place in the batch's order.

    Both sides are compared upper-cased; the table side is the table's column list, a few
    hundred names at most, joined by name.
    """
    by = by or []
    spark = cells.sparkSession
    order = column_order(
        cells.withColumnRenamed("column_name", "_case").withColumnRenamed("upper_name", "column_name"), by=by
    )
    present = _table_names_frame(spark, columns).withColumnRenamed("upper_name", "column_name")
    missing = order.join(present, "column_name", "left_anti")
    w = Window.partitionBy(*by).orderBy("position")
    return missing.withColumn("position", F.row_number().over(w).cast("int"))


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Upper-case batch columns of the web stream that the web table lacks, in batch order."""
    job = job_config(spark, folder, 1)
    cells = shard_batch(spark, folder, job.source_name, job.roots, [job.drop_field]).cells
    return diff_against(cells, table_columns(spark, folder, job.target_table)).select("position", "column_name")


def schema_evolution_history(spark: SparkSession, folder: str, job_id: int = 1) -> DataFrame:
    """Which columns each batch of the stream adds to the table, and when.

    Batches are the job's fixed arrival intervals. A name is added by the first batch that has
    it, unless the table already had it; within a batch, additions follow the batch's column
    order. Computed for all batches at once: the first batch per name is a min, not a loop.
    """
    job = job_config(spark, folder, job_id)
    cells = shard_batch(spark, folder, job.source_name, job.roots, [job.drop_field]).cells
    cells = cells.withColumn("batch_start", interval_start(F.col("arrival_ts"), job.batch_interval_s))
    return _additions(spark, cells, table_columns(spark, folder, job.target_table))


def _additions(spark: SparkSession, cells: DataFrame, start: list[ColumnSpec]) -> DataFrame:
    """Columns each batch adds: a name is added by the first batch holding it, unless the
    table started with it; within a batch, additions follow the batch's column order.

    One aggregation over the cells gives each (batch, name) its order key. It is written, and everything after
    works on that table, which has at most one row per batch and column.
    """
    from driftload.operators.names import order_key

    per = written(cells.groupBy("batch_start", "upper_name").agg(F.min(order_key()).alias("k")), "batch-columns")
    first = per.groupBy("upper_name").agg(F.min("batch_start").alias("batch_start"))
    present = _table_names_frame(spark, start)
    added = per.join(first, ["upper_name", "batch_start"]).join(present, "upper_name", "left_anti")
    w = Window.partitionBy("batch_start").orderBy("k", "upper_name")
    return added.select(
        "batch_start",
        F.col("upper_name").alias("column_name"),
        F.row_number().over(w).cast("int").alias("position"),
    )


def final_table_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The web table's columns after the whole stream has been loaded batch by batch."""
    job = job_config(spark, folder, 1)
    start = table_columns(spark, folder, job.target_table)
    history = schema_evolution_history(spark, folder)
    existing = spark.createDataFrame(
        [(i + 1, c.name, c.data_type) for i, c in enumerate(start)],
        "ordinal_position int, column_name string, data_type string",
    )
    w = Window.orderBy("batch_start", "position")
    added = history.select(
        (F.row_number().over(w) + len(start)).cast("int").alias("ordinal_position"),
        "column_name",
        F.lit("VARIANT").alias("data_type"),
    )
    return existing.unionByName(added)


def batch_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The web loader's run log per batch: records, loaded events, rejects, columns added."""
    job = job_config(spark, folder, 1)
    t = names_only(shard_batch(spark, folder, job.source_name, job.roots, [job.drop_field]))
    batch = interval_start(F.col("arrival_ts"), job.batch_interval_s).alias("batch_start")
    loaded = F.when(F.col("reason").isNull(), F.size("events"))
    counts = t.records.groupBy(batch).agg(
        F.count(F.lit(1)).alias("records"), F.coalesce(F.sum(loaded), F.lit(0)).alias("events"), F.count("reason").alias("rejects")
    )
    start = table_columns(spark, folder, job.target_table)
    added = _additions(spark, t.plain_cells().withColumn("batch_start", batch), start).groupBy("batch_start").agg(F.count(F.lit(1)).alias("new_columns"))
    return counts.join(added, "batch_start", "left").select(
        "batch_start", "records", "events", "rejects", F.coalesce("new_columns", F.lit(0)).cast("bigint").alias("new_columns")
    )


def new_column_guard(spark: SparkSession, folder: str) -> DataFrame:
    """For jobs with a column limit: how many columns one batch of their whole input would add,
    and whether that is allowed."""
    rows = []
    for job in job_configs(spark, folder):
        if job.max_new_columns is None:
            continue
        if job.source_name.startswith("archive"):
            cells = transform(archive_payloads(spark, folder), job.roots, [job.drop_field]).cells
        else:
            cells = shard_batch(spark, folder, job.source_name, job.roots, [job.drop_field]).cells
        start = table_columns(spark, folder, job.target_table)
        n = diff_against(cells, start).count()
        rows.append((job.job_id, n, job.max_new_columns, n <= job.max_new_columns))
    return spark.createDataFrame(rows, "job_id bigint, new_columns bigint, max_new_columns int, ok boolean")


def typed_column_values(spark: SparkSession, folder: str) -> DataFrame:
    """Backend cells bound for typed columns, converted, with failures flagged."""
    job = job_config(spark, folder, 2)
    cells = shard_batch(spark, folder, job.source_name, job.roots, [job.drop_field]).cells
    failed = conversion_failures(cells, table_columns(spark, folder, job.target_table))
    return failed.select("event_ref", "column_name", "stored", "ok")


STREAM_SIDE, ARCHIVE_SIDE = 1, 2


def _told(t: Transformed, side: int) -> DataFrame:
    """Every cell of the events that have a messageId: ``message_id``, ``column_name``, ``value`` and ``side``.

    The id is looked up within the event's own row.
    """
    is_key = lambda c: upper_name(column_name_of(c["path"])) == KEY_FIELD.upper()
    message_id = text_and_kind(F.get(F.filter("cells", is_key), F.lit(0))["value"])["text"]
    events = t.events.select(message_id.alias("message_id"), "cells")
    cells = events.select("message_id", F.explode(F.when(F.col("message_id").isNotNull(), F.col("cells"))).alias("cell"))
    named = render(cells.select("message_id", upper_name(column_name_of(F.col("cell.path"))).alias("column_name"), "cell.value"))
    return named.select("message_id", "column_name", F.col("text").alias("value"), F.lit(side).alias("side"))


def cross_source_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cells of events that arrived both on the web stream and in the archive, where the two
    sources disagree, in both directions.

    Each source is parsed once. Equal cells of both are brought together with the sides that have them.
    """
    stream = shard_batch(spark, folder, "web-events", ["context", "properties"])
    archive = transform(archive_payloads(spark, folder), ["context", "properties"], ["_metadata"])
    told = _told(stream, STREAM_SIDE).unionByName(_told(archive, ARCHIVE_SIDE))
    cells = written(told.groupBy("message_id", "column_name", "value").agg(F.bit_or("side").alias("sides")), "told-cells")
    shared = cells.groupBy("message_id").agg(F.bit_or("sides").alias("_all")).where(F.col("_all") == (STREAM_SIDE | ARCHIVE_SIDE))
    side = F.when(F.col("sides") == STREAM_SIDE, "stream_only").otherwise("archive_only")
    apart = cells.where(F.col("sides") != (STREAM_SIDE | ARCHIVE_SIDE))
    return apart.join(shared, "message_id", "left_semi").select(side.alias("side"), "message_id", "column_name", "value")


def _expected_events(spark: SparkSession, folder: str) -> DataFrame:
    """Events of accepted records at or before each loader's checkpoint, with the table the
    loader writes and the key attributes' texts."""
    recs = distinct_records(shard_records(spark, folder))
    apps = spark.createDataFrame(
        [(j.app_name, j.target_table) for j in job_configs(spark, folder) if j.job_id in (1, 2)],
        "app_name string, table_name string",
    )
    cps = checkpoints_of(spark, folder).join(apps, "app_name")
    upto = records_up_to(recs, cps)
    evs = explode_events(screen(with_text(upto, SHARD_RECORD_KEY)))
    return event_attribute_values(evs, [KEY_FIELD, "type", "userId", "timestamp"])


def reconcile_loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per table and message: events the stream delivered up to the checkpoints versus rows the
    warehouse holds, where they differ."""
    expected = (
        _expected_events(spark, folder)
        .filter(F.col(KEY_FIELD).isNotNull())
        .groupBy("table_name", F.col(KEY_FIELD).alias("message_id"))
        .agg(F.count(F.lit(1)).alias("expected"))
    )
    loaded = read_named(spark, folder, "loaded_rows").groupBy("table_name", "message_id").agg(
        F.count(F.lit(1)).alias("loaded")
    )
    j = expected.join(loaded, ["table_name", "message_id"], "full").select(
        "table_name",
        "message_id",
        F.coalesce("expected", F.lit(0)).cast("bigint").alias("expected"),
        F.coalesce("loaded", F.lit(0)).cast("bigint").alias("loaded"),
    )
    status = (
        F.when(F.col("loaded") == 0, F.lit("missing"))
        .when(F.col("expected") == 0, F.lit("unexpected"))
        .when(F.col("loaded") < F.col("expected"), F.lit("short"))
        .otherwise(F.lit("extra"))
    )
    return j.filter(F.col("expected") != F.col("loaded")).withColumn("status", status)


def except_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct rows in the warehouse but not expected from the stream, and the reverse."""
    cols = ["table_name", "message_id", "event_type", "user_id", "event_ts_text"]
    a = read_named(spark, folder, "loaded_rows").select(*cols).distinct()
    b = (
        _expected_events(spark, folder)
        .filter(F.col(KEY_FIELD).isNotNull())
        .select(
            "table_name",
            F.col(KEY_FIELD).alias("message_id"),
            F.col("type").alias("event_type"),
            F.col("userId").alias("user_id"),
            F.col("timestamp").alias("event_ts_text"),
        )
        .distinct()
    )
    return a.subtract(b).withColumn("side", F.lit("loaded_only")).unionByName(
        b.subtract(a).withColumn("side", F.lit("source_only"))
    ).select("side", *cols)


def new_messages(spark: SparkSession, folder: str, destination: DataFrame) -> DataFrame:
    """Rows to insert: one per message after the web loader's checkpoints that the destination
    lacks, from the message's first event (dedupe_by_message_id's rule)."""
    job = job_config(spark, folder, 1)
    recs = distinct_records(shard_records(spark, folder, job.source_name))
    after = records_after(recs, checkpoints_of(spark, folder, job.app_name))
    evs = event_attribute_values(
        explode_events(screen(with_text(after, SHARD_RECORD_KEY))), [KEY_FIELD, "type", "userId", "timestamp"]
    ).withColumnRenamed(KEY_FIELD, "message_id")
    kept = keep_first_per_message(evs.filter(F.col("message_id").isNotNull()), ["type", "userId", "timestamp"])
    known = destination.select("message_id").distinct()
    return kept.join(known, "message_id", "left_anti").select(
        "message_id",
        F.col("type").alias("event_type"),
        F.col("userId").alias("user_id"),
        F.col("timestamp").alias("event_ts_text"),
    )
