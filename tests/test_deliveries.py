"""Topics that arrive in several files, batches sent again, and publishing into a landed topic."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cardiostream.operators import incremental, publisher
from cardiostream.plans import models, progress, record_file, streams, topic
from cardiostream.plans.record_file_sql import PUBLISHED_RECORDS
from cardiostream.session import empty_frame
from cardiostream.schema import ENVELOPE_SCHEMA
from cardiostream.sinks.message_log import MessageLog
from cardiostream.sinks.writers import UpsertTable, append_landed_topic, append_parquet
from cardiostream.sources.tables import read_lines
from cardiostream.sources.topic import landed_topic_stream
from cardiostream.streaming import jobs

from .oracle_compare import compare, duckdb_connection

MESSAGE = ["topic", "partition", "offset"]
STREAM_QUERIES = [streams.ingest_exam_log, streams.ingest_exactly_once, streams.ingest_to_parquet_folder,
                  streams.latest_exam_per_window, streams.latest_exam_update_stream, streams.latest_closed_windows,
                  streams.streaming_window_counts, streams.streaming_gender_counts, streams.streaming_daily_cases]


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("query", STREAM_QUERIES, ids=lambda q: q.__name__)
def test_topic_in_many_files_gives_the_same_rows(spark, scratch_dir, sf0001, query):
    one = spark.read.parquet(f"{sf0001}/exam_topic.parquet")
    one.repartition(4).write.parquet(f"{scratch_dir}/exam_topic.parquet")
    assert rows(query(spark, scratch_dir)) == rows(query(spark, sf0001))


@pytest.mark.parametrize("query", STREAM_QUERIES, ids=lambda q: q.__name__)
def test_empty_topic_gives_no_rows(spark, scratch_dir, query):
    empty_frame(spark, ENVELOPE_SCHEMA).write.parquet(f"{scratch_dir}/exam_topic.parquet")
    assert query(spark, scratch_dir).count() == 0


def test_message_delivered_in_two_batches_lands_once(spark, scratch_dir, sf0001):
    source = f"{scratch_dir}/topic"
    messages = spark.read.parquet(f"{sf0001}/exam_topic.parquet").limit(600)
    for _ in range(2):
        messages.coalesce(1).write.mode("append").parquet(source)
    log = MessageLog(spark, f"{scratch_dir}/log")
    stream = landed_topic_stream(spark, source, max_files_per_trigger=1)
    jobs.ingest_with_ids(stream, log.batch_sink(), f"{scratch_dir}/cp")
    landed = log.read()
    assert landed.count() == messages.select(MESSAGE).distinct().count()


def test_upserts_of_a_stream_with_a_new_checkpoint_are_kept(spark, scratch_dir):
    table = UpsertTable(spark, f"{scratch_dir}/table", ["key"])
    for run, value in enumerate(["old", "new"]):
        source = f"{scratch_dir}/source-{run}"
        for key in (1, 2):
            spark.createDataFrame([(key, value)], "key int, value string").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("key int, value string").option("maxFilesPerTrigger", 1).parquet(source)
        jobs.drain(stream, table.batch_sink(), f"{scratch_dir}/cp-{run}")
        assert rows(table.read()) == [f"Row(key={key}, value='{value}')" for key in (1, 2)]


def test_failed_write_leaves_the_table(spark, scratch_dir):
    table = UpsertTable(spark, f"{scratch_dir}/table", ["key"])
    table.overwrite(spark.range(3).select(F.col("id").alias("key")))
    with pytest.raises(Exception, match="broken"):
        table.upsert(spark.range(3).select((F.col("id") + F.raise_error(F.lit("broken")).cast("long")).alias("key")))
    assert table.read().count() == 3


def test_published_lines_pass_through_ingest(spark, scratch_dir):
    # made-up record file
    with open(f"{scratch_dir}/lines.txt", "w") as file:
        file.writelines(f"{n},20000,1,170,70.0,120,80,1,1,0,0,1,0,2020-01-01\n" for n in range(120))
    lines = incremental.with_line_id(read_lines(spark, f"{scratch_dir}/lines.txt"))
    send = lambda df: append_landed_topic(df, f"{scratch_dir}/topic", "exams")
    for _ in range(2):
        publisher.publish_next(spark, lines, f"{scratch_dir}/cursor", send)
    log = MessageLog(spark, f"{scratch_dir}/log")
    jobs.ingest_with_ids(landed_topic_stream(spark, f"{scratch_dir}/topic"), log.batch_sink(), f"{scratch_dir}/cp")
    assert log.read().count() == 100


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_record_file_reaches_the_exam_log(spark, request, tables):
    folder = request.getfixturevalue(tables)
    log = record_file.record_file_to_exam_log(spark, folder)
    assert log.where("etl_time IS NULL").isEmpty()
    assert compare(log.drop("etl_time"), duckdb_connection(folder), PUBLISHED_RECORDS) == []


def test_record_file_sent_again_adds_only_new_lines(spark, scratch_dir):
    # made-up record file
    for count in (0, 10, 20, 20, 37, 150):
        with open(f"{scratch_dir}/lines.txt", "w") as file:
            file.write("id,age\n\n12a,1\n")
            file.writelines(f"{n},20000,1,170,70.0,120,80,1,1,0,0,1,0,2020-01-01\n" for n in range(count))
        lines = incremental.with_line_id(read_lines(spark, f"{scratch_dir}/lines.txt"))
        assert record_file.publish_and_ingest(spark, lines, f"{scratch_dir}/job").count() == count


def newest_job(spark, name):
    """Folder of the job that ran last under `name`."""
    root = f"{spark.conf.get('spark.checkpoint.dir')}/cardiostream"
    return max((f"{root}/{job}" for job in os.listdir(root) if job.startswith(f"{name}-")), key=os.path.getmtime)


@pytest.mark.parametrize("query", [record_file.publish_next_slice, record_file.publish_literal_slice,
                                   record_file.publish_all_slices], ids=lambda q: q.__name__)
def test_publishing_queries_write_messages_and_cursor(spark, sf0001, query):
    lines = query(spark, sf0001)
    folder = newest_job(spark, query.__name__)
    assert spark.read.parquet(f"{folder}/exam_topic").count() == lines.count()
    saved = spark.read.parquet(f"{sf0001}/publish_cursor.parquet").agg(F.max("run_id")).first()[0]
    assert publisher.current_position(spark, f"{folder}/publish_cursor")[0] > saved


def test_quarantine_and_resumed_ingest_leave_their_tables(spark, sf0001):
    failing = topic.quarantine_malformed_messages(spark, sf0001).count()
    passing = spark.read.parquet(f"{newest_job(spark, 'quarantine_malformed_messages')}/exam_log").count()
    messages = spark.read.parquet(f"{sf0001}/exam_topic.parquet")
    assert failing + passing == messages.select(MESSAGE).distinct().count()
    resumed = progress.resume_ingest_from_progress(spark, sf0001)
    made = spark.read.parquet(f"{newest_job(spark, 'resume_ingest_from_progress')}/reader_progress")
    assert made.count() == resumed.select("topic", "partition").distinct().count()


def test_running_job_stops_after_its_time(spark, scratch_dir, sf0001):
    source = landed_topic_stream(spark, f"{sf0001}/exam_topic.parquet*")
    query = jobs.ingest(source, append_parquet(f"{scratch_dir}/log"), f"{scratch_dir}/cp", every="1 second", timeout=8)
    assert not query.isActive
    assert spark.read.parquet(f"{scratch_dir}/log").count() > 0


def test_risk_follows_a_changed_log_and_segments_cover_every_exam(spark, scratch_dir, sf0001):
    log = spark.read.parquet(f"{sf0001}/exam_log.parquet")
    spark.read.parquet(f"{sf0001}/latest_exams.parquet").write.parquet(f"{scratch_dir}/latest_exams.parquet")
    means = []
    for flipped in (False, True):
        cardio = (1 - F.col("cardio")) if flipped else F.col("cardio")
        log.withColumn("cardio", cardio).write.mode("overwrite").parquet(f"{scratch_dir}/exam_log.parquet")
        means.append(models.cardio_risk_model(spark, scratch_dir).agg(F.avg("risk")).first()[0])
    assert abs(means[0] + means[1] - 1) < 0.05 and abs(means[0] - means[1]) > 1e-6
    segments = models.exam_segments_kmeans(spark, sf0001)
    assert segments.count() == log.count()
