"""Named queries over reader progress: lag, resuming and peeking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import progress
from ..operators.records import parse_log
from ..session import job_folder
from ..sinks.writers import record_progress
from .common import load

INGEST_READER = "exam_ingest"


def peek_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 10 unread messages of the ingest reader, as text; commits nothing."""
    return progress.peek(load(spark, tables_dir, "exam_topic"),
                         load(spark, tables_dir, "reader_progress"), INGEST_READER, 10)


def consumer_lag_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Committed position, log end and lag of each reader per topic partition."""
    return progress.consumer_lag(load(spark, tables_dir, "reader_progress"),
                                 load(spark, tables_dir, "exam_topic"))


def resume_ingest_from_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam-log rows of the messages the ingest reader has not committed yet.

    They are written to the exam log of a new job folder and read back; then the
    progress that they make is recorded beside it, as the reader's next batch.
    """
    folder = job_folder(spark, "resume_ingest_from_progress")
    done = load(spark, tables_dir, "reader_progress")
    rest = progress.unread(load(spark, tables_dir, "exam_topic"), done, INGEST_READER)
    parse_log(rest, keep=["topic", "partition", "offset"]).write.parquet(f"{folder}/exam_log")
    rows = spark.read.parquet(f"{folder}/exam_log")
    last = done.where(F.col("query_name") == INGEST_READER).agg(F.max("batch_id")).first()[0]
    record_progress(rows, 0 if last is None else last + 1, f"{folder}/reader_progress", INGEST_READER)
    return rows
