"""Building blocks shared by the named jobs."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators.flatten import parse_roots
from driftload.operators.transform import SHARD_RECORD_KEY, Transformed, transform, with_text
from driftload.session import written
from driftload.sources.tables import distinct_records, read_named, shard_records

# Roots the per-batch transform flattens when a job gives none of its own.
DEFAULT_ROOTS = ["context", "properties"]
# The event key and the attribute every loader discards.
KEY_FIELD = "messageId"
DROP_FIELD = "_metadata"
# The jobs that load the two live streams.
STREAM_LOADER_JOBS = (1, 2)


@dataclass
class JobConfig:
    """One loader job's settings, from its configuration row."""

    job_id: int
    app_name: str
    source_name: str
    target_table: str
    roots: list[str]
    batch_interval_s: int
    initial_position: str
    max_new_columns: int | None
    enabled: bool
    key_field: str
    drop_field: str


_CONFIG_CACHE: dict[tuple[int, str], list] = {}


def job_configs(spark: SparkSession, folder: str) -> list[JobConfig]:
    """All configured jobs. The configuration table holds one small row per job; it is read
    once per session and folder."""
    key = (id(spark), folder)
    if key not in _CONFIG_CACHE:
        _CONFIG_CACHE[key] = read_named(spark, folder, "job_configs").orderBy("job_id").collect()
    rows = _CONFIG_CACHE[key]
    return [
        JobConfig(
            job_id=r.job_id,
            app_name=r.app_name,
            source_name=r.source_name,
            target_table=r.target_table,
            roots=parse_roots(r.flatten_cols),
            batch_interval_s=r.batch_interval_s,
            initial_position=r.initial_position,
            max_new_columns=r.max_new_columns,
            enabled=bool(r.enabled),
            key_field=r.key_field,
            drop_field=r.drop_field,
        )
        for r in rows
    ]


def job_config(spark: SparkSession, folder: str, job_id: int) -> JobConfig:
    """The settings of one job, by id."""
    for j in job_configs(spark, folder):
        if j.job_id == job_id:
            return j
    raise KeyError(f"no job {job_id}")


def shard_batch(
    spark: SparkSession,
    folder: str,
    stream: str | None = None,
    roots: list[str] | None = DEFAULT_ROOTS,
    drop: list[str] | None = None,
) -> Transformed:
    """All distinct records of the stream (or of one stream) transformed as one batch.

    Every cell carries its record's ``stream_name``, ``shard_id``, ``sequence_number``,
    ``sub_sequence_number`` and ``arrival_ts``.
    """
    drop = [DROP_FIELD] if drop is None else drop
    recs = with_text(distinct_records(shard_records(spark, folder, stream)), SHARD_RECORD_KEY)
    return transform(recs, roots, drop, carry=["stream_name", "arrival_ts"])


def names_only(t: Transformed) -> Transformed:
    """A batch with the paths of its cells but not their values, written, so that several questions about names need one parse."""
    paths = F.transform("events", lambda cells: F.transform(cells, lambda c: F.struct(c["path"].alias("path"), F.lit(None).cast("string").alias("value"))))
    return replace(t, records=written(t.records.select("record_ref", *t.carry, "reason", paths.alias("events")), "cell-names"))


def interval_start(ts, seconds: int | Column):
    """Start of the fixed interval of ``seconds`` (aligned to the Unix epoch) holding ``ts``."""
    micros = F.unix_micros(ts)
    step = F.lit(seconds).cast("bigint") * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, step))


def cells_long(cells: DataFrame, name_col: str = "column_name") -> DataFrame:
    """Cells as the long form the jobs report: ``event_ref``, ``column_name``, ``value``."""
    return cells.select("event_ref", F.col(name_col).alias("column_name"), F.col("text").alias("value"))
