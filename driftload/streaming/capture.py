"""Writing a stream's rows unchanged to Parquet, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame

from driftload.streaming.runner import finish


def capture(stream: DataFrame, path: str, checkpoint: str) -> None:
    """Append everything that has arrived on ``stream`` to Parquet files under ``path``.

    The file sink commits each batch with the checkpoint, so a restart neither loses nor
    repeats rows.
    """
    finish(stream.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).start())
