"""Which parts of every shard a destination table has received.

A run of a stream reads each shard in order, so all it has read of a shard lies between the first and the last position
it came across. That range is kept per run and shard, beside the table. Records inside any range aren't loaded again, whichever run
delivers them; records outside are loaded even if later ones were there first, as after a start at the stream's end.

The table of ranges doesn't grow with the number of batches: a run overwrites its ranges, in two slots in turn. While a batch is
repeated after a failure, the slot of the batch before it tells what the run had read by then.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftload.operators.names import quote_identifier
from driftload.sources.tables import sequence_key

RANGES = "shard_id string, first_position string, last_position string, batch bigint"


def record_position() -> Column:
    """A stream record's place within its shard, as text in stream order."""
    return F.concat(sequence_key(F.col("sequence_number")), F.lit(":"), F.lpad(F.col("sub_sequence_number").cast("string"), 20, "0"))


def merged(ranges: list[tuple[str, str]]) -> list[tuple[str, str]]:
    """The same positions in as few ranges as possible, in order."""
    out: list[tuple[str, str]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


class LoadedRanges:
    """The ranges of one destination table."""

    def __init__(self, database: str, table: str):
        self.ident = f"{quote_identifier(database)}.{quote_identifier(table + '__LOADED')}"

    def _saved(self, spark: SparkSession, run: str, batch: int) -> list:
        """Every saved range but those of this batch of the run and later ones: two rows per run and shard at most."""
        if not spark.catalog.tableExists(self.ident):
            return []
        spark.catalog.refreshTable(self.ident)
        return spark.table(self.ident).where((F.col("run") != run) | (F.col("batch") < batch)).collect()

    def not_yet(self, records: DataFrame, run: str, batch: int) -> DataFrame:
        """The records that no other batch has loaded."""
        spark = records.sparkSession
        by_shard: dict[str, list[tuple[str, str]]] = {}
        for r in self._saved(spark, run, batch):
            by_shard.setdefault(r.shard_id, []).append((r.first_position, r.last_position))
        if not by_shard:
            return records
        ranges = spark.createDataFrame([(s, merged(r)) for s, r in by_shard.items()], "shard_id string, _loaded array<struct<first:string,last:string>>")
        is_loaded = F.exists("_loaded", lambda r: record_position().between(r["first"], r["last"]))
        return records.join(ranges, "shard_id", "left").where(~F.coalesce(is_loaded, F.lit(False))).select(*records.columns)

    def save(self, records: DataFrame, run: str, batch: int) -> None:
        """Add a batch's records to what its run has read; a batch that is run again saves the same ranges."""
        spark = records.sparkSession
        read = records.groupBy("shard_id").agg(F.min(record_position()).alias("first_position"), F.max(record_position()).alias("last_position")).collect()
        own = {r.shard_id: (r.first_position, r.last_position) for r in read}
        for r in self._saved(spark, run, batch):
            if r.run == run:
                first, last = own.get(r.shard_id, (r.first_position, r.last_position))
                own[r.shard_id] = min(first, r.first_position), max(last, r.last_position)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.ident} ({RANGES}, run string, slot int) USING parquet PARTITIONED BY (run, slot)")
        rows = spark.createDataFrame([(shard, *ends, batch) for shard, ends in sorted(own.items())], RANGES).coalesce(1)
        view = f"_dl_ranges_{abs(hash((self.ident, run)))}"
        rows.createOrReplaceTempView(view)
        spark.sql(f"INSERT OVERWRITE {self.ident} PARTITION (run = '{run.replace(chr(39), chr(39) * 2)}', slot = {batch % 2}) BY NAME SELECT * FROM {view}")
        spark.catalog.dropTempView(view)
