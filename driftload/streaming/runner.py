"""Running a load as a Structured Streaming query."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

# Handles a micro-batch, given with its id.
BatchHandler = Callable[[DataFrame, int], None]


def start_load(
    stream: DataFrame,
    loader: BatchHandler,
    checkpoint: str,
    interval_seconds: int | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start loading ``stream`` with ``loader`` in micro-batches.

    With ``interval_seconds`` the stream is cut by processing time; without, each trigger takes
    whatever has arrived. Offsets are committed to ``checkpoint`` only after a batch's write
    succeeded, so a restart from it loses and repeats nothing.
    """
    w = stream.writeStream.foreachBatch(loader).option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(processingTime=f"{interval_seconds} seconds") if interval_seconds else w.trigger(processingTime="0 seconds")
    return w.start()


def finish(query: StreamingQuery) -> None:
    """Let a query process everything that has arrived so far, in as many batches as it takes, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def load_available(stream: DataFrame, loader: BatchHandler, checkpoint: str) -> None:
    """Load everything that has arrived so far, then stop (a bounded run of the stream)."""
    finish(start_load(stream, loader, checkpoint))
