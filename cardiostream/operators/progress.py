"""Reader progress: committed offsets, lag, resuming and peeking at unread messages.

Progress tables hold one row per (reader, batch, topic partition); the
committed position of a partition is the end offset of its newest batch.
Everything here is keyed by topic partition, so the per-partition tables
are as small as the number of partitions.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import decode_utf8

PART = ["topic", "partition"]


def committed(progress: DataFrame, reader: str | None = None) -> DataFrame:
    """Newest committed end offset (and commit time) per (reader, topic, partition)."""
    rows = progress.where(F.col("query_name") == reader) if reader else progress
    newest = F.max_by(F.struct("end_offset", "committed_at"), "batch_id")
    return (rows.groupBy("query_name", *PART).agg(newest.alias("_c"))
            .select("query_name", *PART, F.col("_c.end_offset").alias("committed"),
                    F.col("_c.committed_at").alias("committed_at")))


def unread(envelope: DataFrame, progress: DataFrame, reader: str) -> DataFrame:
    """Messages at or after ``reader``'s committed end; partitions never committed count from 0.

    The lowest of these ends becomes a filter that reaches the scan, so files of messages
    read long ago are skipped.  The others are compared in a join with one row per topic
    partition.
    """
    ends = committed(progress, reader).select(*PART, "committed")
    starts = envelope.select(*PART).distinct().join(ends, PART, "left").select(F.coalesce("committed", F.lit(0)).alias("start"))
    lowest = starts.agg(F.min("start")).first()[0]
    rest = envelope.where(F.col("offset") >= (lowest or 0)).join(F.broadcast(ends), PART, "left")
    return rest.where(F.col("committed").isNull() | (F.col("offset") >= F.col("committed"))).select(*envelope.columns)


def starting_offsets(progress: DataFrame, reader: str, partitions: DataFrame | None = None) -> str:
    """``startingOffsets`` JSON for the Kafka source, resuming ``reader``'s progress.

    Spark's Kafka source needs every partition of the topic in a specific
    offset map, so ``partitions`` (any frame with ``topic, partition``, for
    example a bounded read of the topic) adds the partitions never committed,
    at -2 (earliest).  Collects one row per topic partition to the driver;
    that table is as small as the partition count.
    """
    ends = committed(progress, reader).select(*PART, "committed")
    if partitions is not None:
        ends = (partitions.select(*PART).distinct().join(ends, PART, "full")
                .select(*PART, F.coalesce("committed", F.lit(-2)).alias("committed")))
    offsets: dict[str, dict[str, int]] = {}
    for row in ends.collect():
        offsets.setdefault(row["topic"], {})[str(row["partition"])] = int(row["committed"])
    return json.dumps(offsets)


def log_end(envelope: DataFrame) -> DataFrame:
    """1 + the largest offset per topic partition."""
    return envelope.groupBy(*PART).agg((F.max("offset") + 1).alias("log_end"))


def consumer_lag(progress: DataFrame, envelope: DataFrame) -> DataFrame:
    """Committed position, log end and lag per (reader, topic, partition)."""
    return (committed(progress).join(log_end(envelope), PART, "left")
            .select("query_name", *PART, "committed",
                    F.coalesce("log_end", F.lit(0)).cast("long").alias("log_end"),
                    (F.coalesce("log_end", F.lit(0)) - F.col("committed")).cast("long").alias("lag"),
                    "committed_at"))


def peek(envelope: DataFrame, progress: DataFrame, reader: str = "exam_ingest", n: int = 10) -> DataFrame:
    """First ``n`` unread messages by (timestamp, partition, offset), copies once, as text.

    Reads only; no progress is committed.  The time of the n-th message is found
    without reading payloads; only messages up to that time are then read whole.
    """
    order = ["timestamp", "partition", "offset", "topic"]
    rows = unread(envelope, progress, reader)
    last = rows.select(*order).distinct().orderBy(*order).limit(n).agg(F.max("timestamp")).scalar()
    first = rows.where(F.col("timestamp") <= last).dropDuplicates([*PART, "offset"])
    return (first.orderBy(*order).limit(n)
            .select("partition", "offset", "timestamp", decode_utf8("value").alias("value")))
