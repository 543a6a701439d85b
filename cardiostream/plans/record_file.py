"""Named queries over the record file and the publisher's cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import incremental, publisher, quality
from ..operators.records import parse_log, subject_id
from ..schema import ENVELOPE_SCHEMA, EXAM_LOG_COLUMNS
from ..session import empty_frame, job_folder
from ..sinks.message_log import MessageLog
from ..sinks.writers import append_landed_topic, landed_topic_end
from ..sources.topic import landed_topic_stream
from ..streaming import jobs
from .common import load

TOPIC = "exam_records"


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return incremental.with_line_id(load(spark, tables_dir, "exam_file_lines"))


def read_record_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line unchanged with the subject id of its first field."""
    return _lines(spark, tables_dir).select("line_no", "value", "id")


def file_id_range(spark: SparkSession, tables_dir: str, lower: int = 100, upper: int = 1000) -> DataFrame:
    """Lines whose id lies strictly between ``lower`` and ``upper``."""
    return incremental.id_range(_lines(spark, tables_dir), lower, upper).select("line_no", "id", "value")


def repeated_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids on more than one line, with the number of distinct line texts."""
    return quality.repeated_ids(_lines(spark, tables_dir))


def _publisher(spark: SparkSession, tables_dir: str, job: str):
    """Cursor table of a new job folder, starting as the saved one, and a function that lands lines there."""
    folder = job_folder(spark, job)
    load(spark, tables_dir, "publish_cursor").write.parquet(f"{folder}/publish_cursor")
    return f"{folder}/publish_cursor", lambda lines: append_landed_topic(lines, f"{folder}/exam_topic", TOPIC)


def publish_next_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the next gap-free slice, cursor <= id < cursor + 50, and return its lines."""
    lines, (cursors, send) = _lines(spark, tables_dir), _publisher(spark, tables_dir, "publish_next_slice")
    after = publisher.publish_next(spark, lines, cursors, send)
    return incremental.next_slice(lines, F.lit(after - incremental.STEP)).select("line_no", "id", "value")


def publish_literal_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish as the minute-by-minute producer does, a 20-wide range below cursor + 50, and return its lines."""
    lines, (cursors, send) = _lines(spark, tables_dir), _publisher(spark, tables_dir, "publish_literal_slice")
    after = publisher.publish_literal(spark, lines, cursors, send)
    return incremental.literal_slice(lines, F.lit(after - incremental.STEP)).select("line_no", "id", "value")


def publish_all_slices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish every line at or above the cursor and return the run that sent it."""
    lines, (cursors, send) = _lines(spark, tables_dir), _publisher(spark, tables_dir, "publish_all_slices")
    _, cursor = publisher.current_position(spark, cursors)
    publisher.publish_all(spark, lines, cursors, send)
    return incremental.all_slices(lines, F.lit(cursor)).select("line_no", "id", "run")


def publish_and_ingest(spark: SparkSession, lines: DataFrame, folder: str, start: int = 0) -> DataFrame:
    """Publish the unsent of ``lines`` (``line_no, value, id``), ingest the topic, and return the exam log.

    Lines with an id of ``start`` or more are sent.  The record of sent lines, topic, log
    and checkpoint stay in ``folder``.  A later call publishes only lines added since,
    wherever their ids lie, and ingests only unread messages.
    """
    topic, log = f"{folder}/exam_topic", MessageLog(spark, f"{folder}/exam_log")
    empty_frame(spark, ENVELOPE_SCHEMA).write.mode("ignore").parquet(topic)  # there before the first message
    publisher.publish_unsent(spark, lines, f"{folder}/sent", lambda unsent: append_landed_topic(unsent, topic, TOPIC),
                             lambda: landed_topic_end(spark, topic), start)
    stream = landed_topic_stream(spark, topic)
    jobs.ingest_with_ids(stream, log.batch_sink(), f"{folder}/checkpoint")
    rows = log.read()
    return (empty_frame(spark, parse_log(stream).schema) if rows is None else rows).select(*EXAM_LOG_COLUMNS)


def record_file_to_exam_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exam log after every unsent line of the record file went through the topic."""
    cursor = load(spark, tables_dir, "publish_cursor").agg(F.max_by("cursor", "run_id")).first()[0]
    folder = job_folder(spark, "record_file_to_exam_log")
    return publish_and_ingest(spark, _lines(spark, tables_dir), folder, cursor or 0)


def unsent_file_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines below the highest cursor that no literal run sent."""
    return (incremental.unsent_lines(_lines(spark, tables_dir), load(spark, tables_dir, "publish_cursor"))
            .select("line_no", "id"))


def file_topic_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and delivered messages per subject id, either side possibly zero."""
    file_counts = (_lines(spark, tables_dir).where(F.col("id").isNotNull())
                   .groupBy("id").agg(F.count(F.lit(1)).alias("file_lines")))
    msgs = (load(spark, tables_dir, "exam_topic")
            .select("topic", "partition", "offset", subject_id("value").alias("id"))
            .dropDuplicates(["topic", "partition", "offset"]))
    topic_counts = (msgs.where(F.col("id").isNotNull())
                    .groupBy("id").agg(F.count(F.lit(1)).alias("topic_messages")))
    return (file_counts.join(topic_counts, "id", "full")
            .select("id", F.coalesce("file_lines", F.lit(0)).alias("file_lines"),
                    F.coalesce("topic_messages", F.lit(0)).alias("topic_messages")))
