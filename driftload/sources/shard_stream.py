"""A Structured Streaming source over a recorded sharded stream.

The recorded stream is a folder with one sub-folder per shard (``shard_id=<id>``) of Parquet
files holding the record envelope plus ``_pos``, the record's position: its sequence number
zero-padded to 128 digits, ':' and its sub-sequence number padded to 20 digits, so that text
order is stream order. Files may keep arriving; each holds records of one shard.

Offsets are per shard: the position of the last record delivered. Each micro-batch reads one
partition per shard, holding that shard's records after the previous offset up to the new one,
in stream order. A query restarted from its checkpoint continues after the last committed
offsets; ``start_after`` starts each shard just after a saved consumer checkpoint.

With ``records_per_batch`` a long backlog is read in several micro-batches. Spark asks a Python source how far it can read without telling
it where the query stands, so the source keeps its own log of what it has offered, in the folder ``progress``. The log only decides where
the next micro-batch ends. Where it begins is up to Spark's checkpoint, so a lost or outdated log loses no record.
"""

from __future__ import annotations

import json
import os
from dataclasses import dataclass

from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.types import StructType

SOURCE_NAME = "driftload_shards"
ENVELOPE_SCHEMA = (
    "stream_name string, shard_id string, sequence_number string, sub_sequence_number bigint, "
    "partition_key string, arrival_ts timestamp, payload binary"
)
# Offset of a shard before its first record.
BEFORE_FIRST = ""


def position(sequence_number: str, sub_sequence_number: int) -> str:
    """The ordering key of a record position (see the module doc)."""
    return sequence_number.zfill(128) + ":" + str(sub_sequence_number).zfill(20)


@dataclass
class ShardSlice(InputPartition):
    """One shard's records of one micro-batch: positions in (after, upto] of these files."""

    shard_id: str
    files: list
    after: str
    upto: str


def _filesystem(path: str):
    """The pyarrow filesystem and in-filesystem path of a folder given as a path or URI, so the
    source reads local folders, HDFS and object stores alike."""
    from pyarrow import fs

    if "://" not in path:
        path = "file://" + os.path.abspath(path[len("file:"):] if path.startswith("file:") else path)
    return fs.FileSystem.from_uri(path)


def _shard_dirs(path: str) -> dict[str, str]:
    from pyarrow import fs

    filesystem, root = _filesystem(path)
    info = filesystem.get_file_info(root)
    if info.type != fs.FileType.Directory:
        return {}
    out = {}
    for entry in sorted(filesystem.get_file_info(fs.FileSelector(root)), key=lambda e: e.path):
        name = entry.base_name
        if entry.type == fs.FileType.Directory and name.startswith("shard_id="):
            out[name[len("shard_id="):]] = entry.path
    return out


def _files(path: str, folder: str) -> list[str]:
    from pyarrow import fs

    filesystem, _ = _filesystem(path)
    entries = filesystem.get_file_info(fs.FileSelector(folder))
    return sorted(
        e.path for e in entries if e.type == fs.FileType.File and e.base_name.endswith(".parquet") and not e.base_name.startswith(".")
    )


def _last_position(path: str, files: list[str]) -> str:
    """Greatest record position in the files, from Parquet column statistics only."""
    import pyarrow.parquet as pq

    filesystem, _ = _filesystem(path)
    best = BEFORE_FIRST
    for f in files:
        with filesystem.open_input_file(f) as fh:
            meta = pq.ParquetFile(fh).metadata
        idx = meta.schema.to_arrow_schema().get_field_index("_pos")
        for rg in range(meta.num_row_groups):
            st = meta.row_group(rg).column(idx).statistics
            if st is not None and st.has_min_max and st.max > best:
                best = st.max
    return best


def _in_order(dataset, flt):
    """The dataset's row groups with matching records, in lists to be read one after another.

    Row groups whose positions overlap share a list, so sorting each list's records puts all in stream order.
    """
    groups = []
    for fragment in dataset.get_fragments(filter=flt):
        column = fragment.metadata.schema.to_arrow_schema().get_field_index("_pos")
        for group in fragment.split_by_row_group(filter=flt):
            # Other columns' statistics may be of types that can't be read, so only this column's are.
            known = fragment.metadata.row_group(group.row_groups[0].id).column(column).statistics
            # Without statistics a group may hold any position; ";" sorts after every position.
            groups.append((known.min, known.max, group) if known is not None and known.has_min_max else (BEFORE_FIRST, ";", group))
    together, last = [], BEFORE_FIRST
    for least, most, group in sorted(groups, key=lambda g: g[:2]):
        if together and least > last:
            yield together
            together = []
        together.append(group)
        last = max(last, most)
    if together:
        yield together


class OfferedPositions:
    """The last position offered of each shard, in two files written in turn, so that one is always whole."""

    def __init__(self, folder: str):
        self.filesystem, self.folder = _filesystem(folder)
        self.number, self.positions = 0, None
        for name in ("0.json", "1.json"):
            try:
                with self.filesystem.open_input_stream(f"{self.folder}/{name}") as f:
                    saved = json.loads(f.read())
            except (FileNotFoundError, ValueError):
                continue
            if saved["number"] > self.number:
                self.number, self.positions = saved["number"], saved["positions"]

    def save(self, positions: dict) -> None:
        self.number, self.positions = self.number + 1, positions
        self.filesystem.create_dir(self.folder, recursive=True)
        with self.filesystem.open_output_stream(f"{self.folder}/{self.number % 2}.json") as f:
            f.write(json.dumps({"number": self.number, "positions": positions}).encode())


class ShardStreamReader(DataSourceStreamReader):
    """Per-shard offsets over the recorded stream; one read partition per shard and batch."""

    def __init__(self, options: dict):
        self.path = options["path"]
        self.stream = options.get("stream")
        self.start = options.get("start", "TRIM_HORIZON")
        self.start_after = {shard: self._saved(saved) for shard, saved in json.loads(options.get("start_after", "{}")).items()}
        self.most = int(options.get("records_per_batch", 0))
        self.offered = OfferedPositions(options["progress"]) if self.most else None

    @staticmethod
    def _saved(saved: list | None) -> str:
        return position(saved[0], int(saved[1])) if saved else BEFORE_FIRST

    def _shards(self) -> dict[str, str]:
        return _shard_dirs(self.path)

    def _first(self, shard: str, folder: str) -> str:
        """The position after which a shard is read that no query has read yet."""
        if shard in self.start_after:
            return self.start_after[shard]
        return _last_position(self.path, _files(self.path, folder)) if self.start == "LATEST" else BEFORE_FIRST

    def initialOffset(self) -> dict:
        return {shard: self._first(shard, folder) for shard, folder in self._shards().items()}

    def latestOffset(self) -> dict:
        if not self.offered:
            return {shard: _last_position(self.path, _files(self.path, folder)) for shard, folder in self._shards().items()}
        before = self.offered.positions or {}
        after = {shard: self._next(folder, before[shard] if shard in before else self._first(shard, folder)) for shard, folder in self._shards().items()}
        if after != before:
            self.offered.save(after)
        return after

    def _next(self, folder: str, after: str) -> str:
        """The position up to which a shard has ``most`` records after another, from the positions of as few row groups as it takes."""
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        filesystem, _ = _filesystem(self.path)
        later = pc.field("_pos") > after
        found: list[str] = []
        for groups in _in_order(ds.dataset(_files(self.path, folder), format="parquet", filesystem=filesystem), later):
            for group in groups:
                found += group.to_table(columns=["_pos"], filter=later)["_pos"].to_pylist()
            if len(found) >= self.most:
                return sorted(found)[self.most - 1]
        return max(found, default=after)

    def partitions(self, start: dict, end: dict):
        shards = self._shards()
        parts = []
        for shard, upto in sorted(end.items()):
            after = start.get(shard, self.start_after.get(shard, BEFORE_FIRST))
            if upto > after and shard in shards:
                parts.append(ShardSlice(shard, _files(self.path, shards[shard]), after, upto))
        return parts

    def read(self, partition: ShardSlice):
        """The shard's records in (after, upto], in stream order, as Arrow batches.

        Only row groups whose positions overlap are in memory at once.
        """
        import pyarrow.compute as pc
        import pyarrow.dataset as ds

        filesystem, _ = _filesystem(self.path)
        dataset = ds.dataset(partition.files, format="parquet", filesystem=filesystem)
        flt = (pc.field("_pos") > partition.after) & (pc.field("_pos") <= partition.upto)
        if self.stream:
            flt = flt & (pc.field("stream_name") == self.stream)
        cols = ["stream_name", "sequence_number", "sub_sequence_number", "partition_key", "arrival_ts", "payload", "_pos"]
        for groups in _in_order(dataset, flt):
            some = ds.FileSystemDataset(groups, dataset.schema, dataset.format, filesystem)
            yield from self._records(some.to_table(columns=cols, filter=flt).sort_by("_pos"), partition.shard_id)

    def _records(self, table, shard_id: str):
        """Arrow batches of the table's rows with the envelope schema."""
        import pyarrow as pa

        shard = pa.array([shard_id] * table.num_rows, pa.string())
        out = pa.table(
            {
                "stream_name": table["stream_name"].cast(pa.string()),
                "shard_id": shard,
                "sequence_number": table["sequence_number"].cast(pa.string()),
                "sub_sequence_number": table["sub_sequence_number"].cast(pa.int64()),
                "partition_key": table["partition_key"].cast(pa.string()),
                "arrival_ts": table["arrival_ts"].cast(pa.timestamp("us", tz="UTC")),
                "payload": table["payload"].cast(pa.binary()),
            }
        )
        return out.to_batches()

    def commit(self, end: dict) -> None:
        pass


class ShardStreamSource(DataSource):
    """``spark.readStream.format("driftload_shards").option("path", folder)``.

    Options: ``path``; ``stream`` (only records of this stream); ``start`` (``TRIM_HORIZON``,
    the default, or ``LATEST``) for shards without a saved position; ``start_after``, JSON
    ``{shard_id: [sequence_number, sub_sequence_number]}`` of saved consumer checkpoints, null for a shard to be read from its first record;
    ``records_per_batch``, the most records a micro-batch takes of a shard, and with it ``progress``, a folder of the query's own.
    """

    @classmethod
    def name(cls) -> str:
        return SOURCE_NAME

    def schema(self):
        return ENVELOPE_SCHEMA

    def streamReader(self, schema: StructType) -> DataSourceStreamReader:
        return ShardStreamReader(self.options)


def register(spark) -> None:
    """Make the source available to ``spark.readStream.format(SOURCE_NAME)``."""
    import sys

    from pyspark import cloudpickle

    # The source runs in Python processes Spark starts for planning and reading; shipping
    # the class by value spares them from needing this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(ShardStreamSource)


def read_shard_stream(
    spark, path: str, stream: str | None = None, start: str = "TRIM_HORIZON", start_after: dict | None = None, records_per_batch: int | None = None, progress: str | None = None
):
    """A streaming DataFrame of the recorded stream's records, with the envelope schema.

    ``records_per_batch`` limits what a micro-batch takes of each shard; ``progress`` is then a folder that stays with the query's checkpoint.
    An ``availableNow`` trigger asks for one end only, so it reads one such batch per start.
    """
    if records_per_batch and not progress:
        raise ValueError("a limit of records per batch needs a progress folder")
    register(spark)
    options = {"path": path, "start": start, "stream": stream, "start_after": json.dumps(start_after or {}), "records_per_batch": records_per_batch, "progress": progress}
    return spark.readStream.format(SOURCE_NAME).options(**{k: v for k, v in options.items() if v is not None}).load()
