"""Start streaming queries: output mode, trigger, checkpoint and bounded catch-up runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

BatchSink = Callable[[DataFrame, int], None]


def start(stream: DataFrame, sink: BatchSink, checkpoint: str, mode: str = "append",
          every: str | None = "1 second", available_now: bool = False,
          query_name: str | None = None) -> StreamingQuery:
    """Start ``stream`` into a ``foreachBatch`` sink.

    ``mode`` is ``append`` (each row once), ``update`` (changed rows) or
    ``complete`` (the whole result every batch).  ``every`` sets the
    micro-batch cadence; ``available_now`` instead processes what is there
    and stops.  The checkpoint makes a restart read only unread messages
    and resume aggregation state.
    """
    writer = (stream.writeStream.outputMode(mode).foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif every:
        writer = writer.trigger(processingTime=every)
    return writer.start()


def drain(stream: DataFrame, sink: BatchSink, checkpoint: str, mode: str = "append",
          timeout: float | None = None, query_name: str | None = None,
          every: str | None = None) -> StreamingQuery:
    """Process every available message, then stop; or go on at the pace of ``every``.

    Raises the query's error if it failed.  With ``timeout`` (seconds) the
    query is stopped after that time even if not caught up.
    """
    query = start(stream, sink, checkpoint, mode, every=every, available_now=every is None, query_name=query_name)
    finished = query.awaitTermination(timeout) if timeout else query.awaitTermination()
    if timeout and not finished:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query


def drain_to_files(stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                   partition_by: Sequence[str] = (), query_name: str | None = None) -> StreamingQuery:
    """Bounded append run into a file folder (exactly-once through the file sink's log)."""
    writer = (stream.writeStream.format(fmt).outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
