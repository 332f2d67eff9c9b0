"""Event-level jobs: parsing, flattening, naming and profiling the events of the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from driftload.functions.json_text import json_of_json, kind_of_json, render, text_of_json, without_exponents
from driftload.operators.flatten import column_name_of, event_cells, names_clash, once
from driftload.operators.names import collisions, column_order
from driftload.operators.parsing import attribute_texts, drop_attributes, explode_events, keep_where, screen
from driftload.operators.transform import SHARD_RECORD_KEY, rejects, with_text
from driftload.plans.common import DROP_FIELD, KEY_FIELD, cells_long, job_config, names_only, shard_batch
from driftload.session import written
from driftload.sources.tables import distinct_records, sequence_key, shard_records

def shard_events(spark: SparkSession, folder: str, stream: str | None = None) -> DataFrame:
    """Every event of every accepted distinct record, with the record's columns and ``element``."""
    recs = with_text(distinct_records(shard_records(spark, folder, stream)), SHARD_RECORD_KEY)
    return explode_events(screen(recs))


def event_attribute_values(events: DataFrame, names: list[str], kinds: bool = False) -> DataFrame:
    """For each event, the canonical texts of the named top-level attributes as columns
    (NULL when absent, null or an empty object), with ``kinds`` also their JSON types as
    ``<name>_kind``. One pass over the event, no join."""
    members = F.try_variant_get(F.col("event"), "$", "map<string,variant>")
    out = events
    for n in names:
        v = F.element_at(members, F.lit(n))
        out = out.withColumn(f"_v_{n}", v)
    for n in names:
        out = out.withColumn(f"_j_{n}", F.to_json(F.col(f"_v_{n}"))).withColumn(f"_j_{n}", without_exponents(F.col(f"_j_{n}")))
        out = out.withColumn(f"_k_{n}", kind_of_json(F.col(f"_j_{n}")))
        text = text_of_json(F.col(f"_v_{n}"), F.col(f"_j_{n}"), F.col(f"_k_{n}"))
        out = out.withColumn(n, F.when(F.col(f"_j_{n}") != "{}", text))
        out = out.withColumnRenamed(f"_k_{n}", f"{n}_kind") if kinds else out.drop(f"_k_{n}")
        out = out.drop(f"_v_{n}", f"_j_{n}")
    return out


def parse_json(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level attributes of every event with their canonical value text."""
    return attribute_texts(shard_events(spark, folder)).select("event_ref", "attribute", "value")


def drop_attributes_job(spark: SparkSession, folder: str) -> DataFrame:
    """parse_json's rows without the discarded top-level ``_metadata`` attribute."""
    rows = attribute_texts(shard_events(spark, folder))
    return drop_attributes(rows, [DROP_FIELD]).select("event_ref", "attribute", "value")


def _flattened(spark: SparkSession, folder: str, roots: list[str] | None) -> DataFrame:
    """Cells of every event in which no two leaves share a column name (case kept)."""
    apart = once(event_cells(F.col("event"), roots, [DROP_FIELD]), lambda cells: F.when(~names_clash(cells, lambda name: name), cells))
    cells = shard_events(spark, folder).select("event_ref", F.explode(apart).alias("cell")).select("event_ref", column_name_of(F.col("cell.path")).alias("column_name"), "cell.value")
    return cells_long(render(cells))


def flatten_structs(spark: SparkSession, folder: str) -> DataFrame:
    """Every nested object of every event flattened into one cell per leaf."""
    return _flattened(spark, folder, None)


def flatten_selected(spark: SparkSession, folder: str) -> DataFrame:
    """Only the web job's root attributes flattened; other attributes keep their whole value."""
    return _flattened(spark, folder, job_config(spark, folder, 1).roots)


def transform_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The whole stream as one batch: decode, screen, parse, drop _metadata, flatten context
    and properties; rejected records give no rows."""
    return cells_long(shard_batch(spark, folder).cells)


def normalize_names(spark: SparkSession, folder: str) -> DataFrame:
    """transform_batch's cells with destination (upper-case) column names."""
    return cells_long(shard_batch(spark, folder).cells, "upper_name")


def name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Events in which two attribute paths reach one upper-case destination column name."""
    t = shard_batch(spark, folder)
    return collisions(t.colliding_cells)


def cast_all_to_string(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-null cell of the batch as text, with its column's place in the batch order."""
    cells = written(shard_batch(spark, folder).cells.select("event_ref", "column_name", "path", "from_root", "text"), "cell-texts")
    order = column_order(cells)
    return cells.join(order, "column_name").select(
        "event_ref", "position", "column_name", F.col("text").alias("value")
    )


def to_variant_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each destination cell in semi-structured form: its JSON type as sent and compact JSON."""
    cells = shard_batch(spark, folder).cells
    return cells.select(
        "event_ref",
        F.col("upper_name").alias("column_name"),
        F.col("kind").alias("json_type"),
        json_of_json(F.col("json"), F.col("kind")).alias("value_json"),
    )


def type_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Destination columns whose values arrive with more than one JSON type, per stream.

    Loadable events reach each upper-case name by one path only (collisions are rejected), so
    counting cells per column counts events.
    """
    cells = shard_batch(spark, folder).cells
    per = cells.groupBy("stream_name", F.col("upper_name").alias("column_name")).agg(
        F.array_sort(F.collect_set("kind")).alias("kinds"), F.count(F.lit(1)).alias("events")
    )
    return per.filter(F.size("kinds") > 1).select(
        "stream_name", "column_name", F.array_join("kinds", ",").alias("json_types"), "events"
    )


def column_fill_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and destination column: events filling it, loadable events, and the rate."""
    t = names_only(shard_batch(spark, folder))
    filled = t.plain_cells().groupBy("stream_name", F.col("upper_name").alias("column_name")).agg(
        F.count(F.lit(1)).alias("events_with_value")
    )
    totals = t.events.groupBy("stream_name").agg(F.count(F.lit(1)).alias("events_total"))
    return filled.join(totals, "stream_name").select(
        "stream_name",
        "column_name",
        "events_with_value",
        "events_total",
        (F.col("events_with_value") / F.col("events_total")).alias("fill_rate"),
    )


def schema_drift_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and destination column: first and last arrival of a value, and events."""
    cells = shard_batch(spark, folder).cells
    return cells.groupBy("stream_name", F.col("upper_name").alias("column_name")).agg(
        F.min("arrival_ts").alias("first_arrival"),
        F.max("arrival_ts").alias("last_arrival"),
        F.count(F.lit(1)).alias("events"),
    )


def quarantine_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record that is not loaded, with its decoded text and the first reason."""
    t = shard_batch(spark, folder)
    return rejects(t, SHARD_RECORD_KEY).select(*SHARD_RECORD_KEY, "text", "reason")


def dedupe_by_message_id(spark: SparkSession, folder: str) -> DataFrame:
    """One event per messageId: the earliest arrival (then shard, sequence, sub-sequence and
    element). Events without a messageId are all kept.

    The choice is a min over a struct of ordering keys, which aggregates partially before the
    shuffle, so a message re-sent many times does not gather its copies in one task.
    """
    events = event_attribute_values(shard_events(spark, folder), [KEY_FIELD])
    return keep_first_per_message(events.withColumnRenamed(KEY_FIELD, "message_id")).select(
        "event_ref", "message_id", "arrival_ts", "copies"
    )


def keep_first_per_message(events: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Events with ``message_id``: one per non-null id (with ``copies``), all without an id.

    The kept event is the min of a struct that leads with the ordering keys and carries the
    output columns, so one partially-aggregated pass decides it, with no join back. An event
    without an id is a group of its own, so the events are computed once.
    """
    carry = [c for c in (carry or []) if c not in ("event_ref", "arrival_ts", "message_id")]
    order = F.struct(
        F.col("arrival_ts").alias("a"),
        F.col("shard_id").alias("s"),
        sequence_key(F.col("sequence_number")).alias("q"),
        F.col("sub_sequence_number").alias("u"),
        F.col("element").alias("e"),
        F.col("event_ref").alias("r"),
        *[F.col(c).alias(f"c_{c}") for c in carry],
    )
    own = F.when(F.col("message_id").isNull(), F.col("event_ref")).alias("_own")
    kept = events.groupBy("message_id", own).agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("copies"))
    return kept.select(
        F.col("first.r").alias("event_ref"),
        "message_id",
        F.col("first.a").alias("arrival_ts"),
        "copies",
        *[F.col(f"first.c_{c}").alias(c) for c in carry],
    )


def utc_day(ts):
    """The UTC date of a timestamp, whatever the session's time zone."""
    day = 86_400_000_000
    micros = F.unix_micros(ts)
    return F.date_from_unix_date(((micros - F.pmod(micros, F.lit(day))) / day).cast("int"))


def duplicate_messages_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Per stream and arrival day: events, events with an id, distinct ids and repeated sends."""
    events = event_attribute_values(shard_events(spark, folder), [KEY_FIELD])
    day = utc_day(F.col("arrival_ts"))
    g = events.groupBy("stream_name", day.alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(KEY_FIELD).alias("with_id"),
        F.count_distinct(KEY_FIELD).alias("distinct_ids"),
    )
    return g.withColumn("repeats", F.col("with_id") - F.col("distinct_ids"))


def approx_distinct_users(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct users (userId, else anonymousId) per stream and arrival day."""
    events = event_attribute_values(shard_events(spark, folder), ["userId", "anonymousId"])
    user = F.coalesce(F.col("userId"), F.col("anonymousId"))
    return (
        events.withColumn("user", user)
        .filter(F.col("user").isNotNull())
        .groupBy("stream_name", utc_day(F.col("arrival_ts")).alias("day"))
        .agg(F.approx_count_distinct("user", rsd).cast("double").alias("users_estimate"))
    )


# Accepted event-time forms: ISO 8601 with an offset or Z, a UTC 'yyyy-MM-dd HH:mm:ss' text,
# or epoch milliseconds as a JSON integer.
ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
MOST_MILLIS = (1 << 63) // 1000 - 1
PLAIN_UTC = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def event_time(text, kind):
    """The event time an event claims, or NULL for forms the loader does not read.

    Fractions of a second are cut to microseconds. Milliseconds beyond the range of timestamps give NULL.
    """
    iso = F.try_to_timestamp(F.regexp_replace(text, r"(\.\d{6})\d+", "$1"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    utc = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    whole = text.try_cast("bigint")
    millis = F.timestamp_millis(F.when(whole.between(-MOST_MILLIS, MOST_MILLIS), whole))
    return (
        F.when((kind == "string") & text.rlike(ISO_WITH_OFFSET), iso)
        .when((kind == "string") & text.rlike(PLAIN_UTC), utc)
        .when(kind == "integer", millis)
    )


def late_events(spark: SparkSession, folder: str) -> DataFrame:
    """How long after its own timestamp each event reached the stream (negative when the
    event claims a time after its arrival)."""
    attrs = attribute_texts(shard_events(spark, folder), ["arrival_ts"])
    ts = attrs.filter(F.col("attribute") == "timestamp").withColumn(
        "event_ts", event_time(F.col("value"), F.col("kind"))
    )
    return ts.filter(F.col("event_ts").isNotNull()).select(
        "event_ref",
        "event_ts",
        "arrival_ts",
        ((F.unix_micros("arrival_ts") - F.unix_micros("event_ts")) / 1e6).alias("lateness_seconds"),
    )


def rejoin_on_message_id(cells: DataFrame, key_field: str = KEY_FIELD) -> DataFrame:
    """The rejoin of flattened leaves to the other attributes by an inner join on the key.

    Left part of an event: its cells not from a root, the key included; right part: its key
    cell and its root cells. Every pair of events (a, b) with the same key text gives one
    combined row of a's left cells and b's right cells, so an id held by n events gives n^2
    combined rows, and events without the key drop out. Rows are returned long: message_id,
    left_event, right_event, column_name, value. An event's cells are gathered and written once, so they are computed a single time; one
    equi-join on the key then gives every pair. A key held by many events yields a quadratic result by design.
    """
    is_key = (F.size("path") == 1) & (F.col("path")[0] == key_field) & ~F.col("from_root")
    cell = F.struct("from_root", "column_name", F.col("text").alias("value"))
    told = cells.groupBy("event_ref").agg(F.max(F.when(is_key, F.col("text"))).alias("message_id"), F.collect_list(cell).alias("cells"))
    told = written(keep_where(told, F.col("message_id").isNotNull()), "told-events")
    pairs = told.join(told.select("message_id", F.col("event_ref").alias("other")), "message_id")
    rows = pairs.select("message_id", "event_ref", "other", F.explode("cells").alias("cell"))
    from_root = F.col("cell.from_root")
    return rows.select(
        "message_id", F.when(from_root, F.col("other")).otherwise(F.col("event_ref")).alias("left_event"),
        F.when(from_root, F.col("event_ref")).otherwise(F.col("other")).alias("right_event"), "cell.column_name", "cell.value",
    )


def join_on_message_id(spark: SparkSession, folder: str) -> DataFrame:
    """transform_batch's events rejoined on messageId, with the rejoin's losses and repeats."""
    return rejoin_on_message_id(shard_batch(spark, folder).cells)


def infer_schema(spark: SparkSession, folder: str) -> DataFrame:
    """The merged schema of every accepted event (``_metadata`` kept), one row per path."""
    from driftload.operators.schema import infer_event_schema, schema_paths
    from driftload.session import scratch_folder

    recs = with_text(distinct_records(shard_records(spark, folder)), SHARD_RECORD_KEY)
    accepted = keep_where(screen(recs), F.col("reason").isNull()).select("text")
    schema = infer_event_schema(accepted, scratch_folder(spark, "infer_schema"))
    return spark.createDataFrame(schema_paths(schema), "path string, data_type string")
