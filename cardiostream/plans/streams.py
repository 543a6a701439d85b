"""Named streaming queries: each runs its job over the landed topic and reads back its table.

The landed topic (``exam_topic.parquet`` of ``tables_dir``) is read as a file stream; with a Kafka source the jobs are the same.  Each call runs
in a new folder under the session's checkpoint root, catches up on every
available message and stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.records import parse_log
from ..schema import EXAM_LOG_COLUMNS, LATEST_COLUMNS
from ..session import empty_frame, job_folder, use_utc
from ..sinks.message_log import MESSAGE, MessageLog
from ..sinks.writers import UpsertTable, append_parquet, latest_windows
from ..sources.topic import landed_topic_stream
from ..streaming import jobs
from .common import spread


def topic_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed topic of ``tables_dir``, one file or a folder of files, as a stream."""
    use_utc(spark)
    return spread(landed_topic_stream(spark, f"{tables_dir.rstrip('/')}/exam_topic.parquet*"), MESSAGE)


def ingest_exam_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam log appended by the ingest stream, read back after a catch-up run."""
    folder = job_folder(spark, "ingest_exam_log")
    stream = topic_stream(spark, tables_dir)
    empty_frame(spark, parse_log(stream).schema).write.parquet(f"{folder}/exam_log")  # there before the first batch
    jobs.ingest(stream, append_parquet(f"{folder}/exam_log"), f"{folder}/checkpoint")
    return spark.read.parquet(f"{folder}/exam_log").select(*EXAM_LOG_COLUMNS)


def ingest_exactly_once(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam log written replay-safely: one row per message (topic, partition, offset)."""
    folder = job_folder(spark, "ingest_exactly_once")
    log = MessageLog(spark, f"{folder}/exam_log")
    jobs.ingest_with_ids(topic_stream(spark, tables_dir), log.batch_sink(), f"{folder}/checkpoint")
    rows = log.read()
    if rows is None:
        rows = empty_frame(spark, parse_log(topic_stream(spark, tables_dir), keep=MESSAGE).schema)
    return rows.select(*MESSAGE, *EXAM_LOG_COLUMNS)


def ingest_to_parquet_folder(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exam log streamed into a Parquet folder partitioned by UTC arrival date."""
    folder = job_folder(spark, "ingest_to_parquet_folder")
    jobs.ingest_to_files(topic_stream(spark, tables_dir), f"{folder}/exam_log", f"{folder}/checkpoint")
    schema = jobs.dated_rows(topic_stream(spark, tables_dir)).schema
    return spark.read.schema(schema).parquet(f"{folder}/exam_log").select("etl_date", *EXAM_LOG_COLUMNS)


def _table_or_empty(spark: SparkSession, table: UpsertTable, like: DataFrame) -> DataFrame:
    """Rows of ``table``; none, with the columns of ``like``, before its first write."""
    rows = table.read()
    return empty_frame(spark, like.schema) if rows is None else rows


def _latest_job(spark: SparkSession, tables_dir: str, name: str, drop_late: bool) -> DataFrame:
    folder = job_folder(spark, name)
    table = latest_windows(spark, f"{folder}/latest")
    jobs.latest(topic_stream(spark, tables_dir), table.batch_sink("upsert"), f"{folder}/checkpoint",
                mode="update", drop_late=drop_late)
    return _table_or_empty(spark, table, jobs.latest_rows(topic_stream(spark, tables_dir))).select(*LATEST_COLUMNS)


def latest_exam_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest table kept by the streaming job: changed groups are upserted on (window_start, id)."""
    return _latest_job(spark, tables_dir, "latest_exam_per_window", drop_late=False)


def latest_exam_update_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest table kept in update mode: messages for already closed windows are dropped."""
    return _latest_job(spark, tables_dir, "latest_exam_update_stream", drop_late=True)


def latest_closed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append-mode latest job: each group once, after the watermark closes its window."""
    folder = job_folder(spark, "latest_closed_windows")
    stream = topic_stream(spark, tables_dir)
    # The table exists (empty) before the first window closes.
    empty_frame(spark, jobs.latest_rows(stream).schema).write.parquet(f"{folder}/latest")
    jobs.latest(stream, append_parquet(f"{folder}/latest"), f"{folder}/checkpoint", mode="append")
    return spark.read.parquet(f"{folder}/latest").select(*LATEST_COLUMNS)


def streaming_window_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final complete result of the running per-(window, id) message counts."""
    folder = job_folder(spark, "streaming_window_counts")
    table = UpsertTable(spark, f"{folder}/counts", ["window_start", "id"])
    jobs.window_counts_stream(topic_stream(spark, tables_dir), table.batch_sink("overwrite"),
                              f"{folder}/checkpoint")
    empty = "window_start timestamp, id int, records long"
    return _table_or_empty(spark, table, spark.createDataFrame([], empty)).select("window_start", "id", "records")


def streaming_gender_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running exams per gender label, upserted by label."""
    folder = job_folder(spark, "streaming_gender_counts")
    table = UpsertTable(spark, f"{folder}/counts", ["gender"])
    jobs.gender_counts_stream(topic_stream(spark, tables_dir), table.batch_sink("upsert"),
                              f"{folder}/checkpoint")
    return _table_or_empty(spark, table, spark.createDataFrame([], "gender string, count long")).select("gender", "count")


def streaming_daily_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running exams and cases per UTC arrival day, upserted by day."""
    folder = job_folder(spark, "streaming_daily_cases")
    table = UpsertTable(spark, f"{folder}/daily", ["day"])
    jobs.daily_cases_stream(topic_stream(spark, tables_dir), table.batch_sink("upsert"),
                            f"{folder}/checkpoint")
    empty = spark.createDataFrame([], "day date, exams long, cases long")
    return _table_or_empty(spark, table, empty).select("day", "exams", "cases")
