"""Streaming jobs from the topic envelope to tables.

Each job takes a streaming frame in the envelope schema (Kafka or landed
Parquet), a sink and a checkpoint folder.  The same operators run in batch.
A job catches up and stops; ``every="1 second"`` keeps it running at that pace,
and ``timeout`` (seconds) ends it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.labels import gender_label
from ..functions.parsing import decode_utf8, field, split_fields, to_int
from ..operators.latest import WINDOW, latest_table_rows, window_counts, with_lateness
from ..operators.quality import split_quarantine
from ..operators.records import parse_keyed, parse_log
from ..schema import EXAM_LOG_COLUMNS
from ..sinks.writers import record_progress
from .runner import BatchSink, drain, drain_to_files

MESSAGE_ID = ["topic", "partition", "offset"]


def ingest(envelope: DataFrame, sink: BatchSink, checkpoint: str, query_name: str = "exam_ingest", **run):
    """Topic to exam log: stateless parse, each message appended once per batch."""
    return drain(parse_log(envelope), sink, checkpoint, "append", query_name=query_name, **run)


def ingest_with_ids(envelope: DataFrame, sink: BatchSink, checkpoint: str,
                    query_name: str = "exam_ingest", **run):
    """Topic to exam log with the message identity (topic, partition, offset) kept."""
    return drain(parse_log(envelope, keep=MESSAGE_ID), sink, checkpoint, "append",
                 query_name=query_name, **run)


def ingest_with_quarantine(envelope: DataFrame, log_sink: BatchSink, quarantine_sink: BatchSink,
                           checkpoint: str, query_name: str = "exam_ingest",
                           progress_path: str | None = None, **run):
    """Topic to exam log, with malformed messages diverted to a quarantine table.

    Each micro-batch is validated once: messages failing the 14-field layout
    go to ``quarantine_sink`` with the first failing check as ``reason``; the
    others are parsed and go to ``log_sink``.  Validation never raises.  With
    ``progress_path``, the read progress of every written batch is appended
    there (see :func:`cardiostream.sinks.writers.record_progress`).
    """
    def route(batch: DataFrame, batch_id: int) -> None:
        # Two writes read the batch: keep it for their duration.
        batch.persist()
        try:
            passing, failing = split_quarantine(batch)
            log_sink(parse_log(passing), batch_id)
            quarantine_sink(failing, batch_id)
            if progress_path:
                record_progress(batch, batch_id, progress_path, query_name)
        finally:
            batch.unpersist()

    return drain(envelope, route, checkpoint, "append", query_name=query_name, **run)


def dated_rows(envelope: DataFrame) -> DataFrame:
    """Exam-log rows behind their UTC arrival date."""
    return parse_log(envelope).select(F.to_date("etl_time").alias("etl_date"), *EXAM_LOG_COLUMNS)


def ingest_to_files(envelope: DataFrame, path: str, checkpoint: str,
                    query_name: str = "exam_ingest_files", parts_per_day: int = 4):
    """Topic to a Parquet folder partitioned by UTC arrival date.

    Rows of a day meet in at most ``parts_per_day`` tasks, so a batch writes few
    files for each day however many tasks read it.
    """
    part = F.pmod(F.xxhash64("etl_time", "age", "height", "weight"), F.lit(parts_per_day))
    rows = dated_rows(envelope).repartition("etl_date", part)
    return drain_to_files(rows, path, checkpoint, partition_by=["etl_date"], query_name=query_name)


def latest_rows(envelope: DataFrame, delay: str = "0 minutes", size: str = WINDOW,
                drop_late: bool = True) -> DataFrame:
    """Streaming newest record per (window, id) with an event-time watermark."""
    keyed = parse_keyed(envelope, keep=["partition", "offset"])
    return latest_table_rows(with_lateness(keyed, "etl_time", delay), size, drop_late)


def latest(envelope: DataFrame, sink: BatchSink, checkpoint: str, mode: str = "complete",
           delay: str = "0 minutes", query_name: str = "exam_latest", drop_late: bool = True, **run):
    """Topic to latest table.

    ``complete`` keeps every window in state, drops nothing as late and emits
    the whole result every batch; ``update`` emits changed groups and drops
    messages for windows the watermark has closed, or none with
    ``drop_late=False``, which keeps every window in state; ``append``
    emits each group once, when its window closes.  Pair ``complete`` and
    ``update`` with an upserting sink on (window_start, id).
    """
    return drain(latest_rows(envelope, delay, drop_late=drop_late), sink, checkpoint, mode,
                 query_name=query_name, **run)


def window_counts_stream(envelope: DataFrame, sink: BatchSink, checkpoint: str,
                         query_name: str = "exam_window_counts", **run):
    """Running messages per (48-hour window, id); each batch emits the whole result by id."""
    keyed = envelope.select(F.col("timestamp").alias("etl_time"),
                            to_int(field(split_fields(decode_utf8("value")), 0)).alias("id"))
    counts = window_counts(keyed).orderBy(F.col("id").asc_nulls_first())
    return drain(counts, sink, checkpoint, "complete", query_name=query_name, **run)


def gender_counts_stream(envelope: DataFrame, sink: BatchSink, checkpoint: str,
                         query_name: str = "exam_gender_counts", **run):
    """Running exams per gender label; update mode into an upserting sink."""
    code = to_int(field(split_fields(decode_utf8("value")), 2))
    counts = (envelope.select(gender_label(code).alias("gender"))
              .groupBy("gender").agg(F.count(F.lit(1)).alias("count")))
    return drain(counts, sink, checkpoint, "update", query_name=query_name, **run)


def daily_cases_stream(envelope: DataFrame, sink: BatchSink, checkpoint: str,
                       query_name: str = "exam_daily_cases", **run):
    """Running exams and cases per UTC arrival day; update mode into an upserting sink."""
    cardio = to_int(field(split_fields(decode_utf8("value")), 12))
    daily = (envelope.select(F.to_date("timestamp").alias("day"), cardio.alias("cardio"))
             .groupBy("day").agg(F.count(F.lit(1)).alias("exams"),
                                 F.count_if(F.col("cardio") == 1).alias("cases")))
    return drain(daily, sink, checkpoint, "update", query_name=query_name, **run)
