"""Jobs compared with their expected-result SQL run by DuckDB over the same tables."""

import duckdb
import pytest

from driftload.plans import records

TABLES = ["shard_records", "consumer_checkpoints", "loaded_rows", "job_configs"]


def _duck(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 9)
            elif isinstance(v, (bytes, bytearray)):
                v = bytes(v)
            elif hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
                v = v.replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


@pytest.mark.parametrize(
    "job,sql",
    [
        (records.shard_skew, records.SHARD_SKEW_SQL),
        (records.stream_throughput, records.STREAM_THROUGHPUT_SQL),
        (records.hot_partition_keys, records.HOT_PARTITION_KEYS_SQL),
        (records.redelivered_records, records.REDELIVERED_RECORDS_SQL),
        (records.validate_envelope, records.VALIDATE_ENVELOPE_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_sql(spark, data_dir, job, sql, scale):
    folder = f"{data_dir}/{scale}"
    got = [tuple(r) for r in job(spark, folder).collect()]
    assert _norm(got) == _norm(_duck(folder, sql))
