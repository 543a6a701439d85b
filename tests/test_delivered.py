"""Deliveries in order: regrouped, stopped and repeated runs, state, the log's index and a growing record file."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql import functions as F

from cardiostream.operators import incremental, publisher
from cardiostream.operators.latest import latest_per_key
from cardiostream.operators.progress import unread
from cardiostream.plans import deliveries_sql, models
from cardiostream.schema import EXAM_LOG_SCHEMA, LATEST_COLUMNS, LATEST_SCHEMA
from cardiostream.session import empty_frame
from cardiostream.sinks.message_log import MessageLog
from cardiostream.sinks.writers import UpsertTable
from cardiostream.streaming import deliveries as jobs

from .oracle_compare import compare, duckdb_connection

DELIVERY = "delivery long, topic string, partition int, offset long, timestamp timestamp, value binary"


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize("per_batch", [6, 1000])
def test_grouping_and_order_of_rows_do_not_matter(spark, scratch_dir, odd, per_batch):
    deliveries = spark.read.parquet(f"{odd}/exam_deliveries.parquet").repartition(5, "offset").orderBy(F.rand(3))
    table, run = jobs.delayed_latest_table(spark, f"{scratch_dir}/latest"), {"per_batch": per_batch, "limit": 600}
    assert jobs.latest_deliveries(deliveries, table, f"{scratch_dir}/cp", **run)
    latest = table.read().select(*LATEST_COLUMNS)
    assert compare(latest, duckdb_connection(odd), deliveries_sql.LATEST_EXAM_DELAYED_STREAM_SQL) == []


def test_stopped_runs_resume_and_a_new_checkpoint_adds_nothing(spark, scratch_dir, odd):
    deliveries, duck = spark.read.parquet(f"{odd}/exam_deliveries.parquet"), duckdb_connection(odd)
    log, runs = MessageLog(spark, f"{scratch_dir}/log"), 1
    while not jobs.ingest_deliveries(deliveries, log, f"{scratch_dir}/cp", per_batch=7, limit=5, every="4 seconds"):
        runs += 1
    assert runs > 1
    assert compare(jobs.delivery_report(deliveries, log.read()), duck, deliveries_sql.SCHEDULED_INGEST_RUNS_SQL) == []
    assert jobs.ingest_deliveries(deliveries, log, f"{scratch_dir}/other", limit=600)
    assert compare(jobs.delivery_report(deliveries, log.read()), duck, deliveries_sql.SCHEDULED_INGEST_RUNS_SQL) == []


def made_up_delivery(spark, number, messages):
    """Messages (subject, hours since 2025-01-01) of one delivery."""
    start = dt.datetime(2025, 1, 1)
    found = [(number, "t", 0, 100 * number + n, start + dt.timedelta(hours=hours), f"{subject},20000,1,170,70,120,80".encode())
             for n, (subject, hours) in enumerate(messages)]
    return spark.createDataFrame(found, DELIVERY)


def test_late_messages_are_dropped_and_closed_windows_leave_the_state(spark, scratch_dir):
    table = jobs.delayed_latest_table(spark, f"{scratch_dir}/latest")
    first = made_up_delivery(spark, 1, [(1, 0), (2, 60), (3, 110)])
    jobs.latest_deliveries(first, table, f"{scratch_dir}/cp", limit=600)
    held = len(jobs.open_windows(table))
    # 14 hours is exactly 96 behind hour 110; the new message at hour 500 counts from the next delivery on
    second = first.unionAll(made_up_delivery(spark, 2, [(4, 14), (5, 13.99), (6, 500), (7, 111)]))
    jobs.latest_deliveries(second, table, f"{scratch_dir}/cp", limit=600)
    assert {r.id for r in table.read().collect()} == {1, 2, 3, 4, 6, 7}
    assert len(jobs.open_windows(table)) < held < len(table.parts())
    files = set(table.read().inputFiles())
    third = second.unionAll(made_up_delivery(spark, 3, [(8, 499), (6, 400), (9, 404)]))
    jobs.latest_deliveries(third, table, f"{scratch_dir}/cp", limit=600)
    assert {r.id for r in table.read().collect()} == {1, 2, 3, 4, 6, 7, 8, 9}
    assert len(files & set(table.read().inputFiles())) >= 3  # windows not touched keep their files


def test_upserts_rewrite_touched_parts_and_remove_old_files(spark, scratch_dir):
    import os

    table = UpsertTable(spark, f"{scratch_dir}/t", ["day", "id"], part=F.col("day"), keep_versions=1)
    table.upsert(spark.range(40).select((F.col("id") % 4).alias("day"), "id", F.lit("old").alias("v")))
    before = table.parts()
    for value in ("a", "b", "c"):
        table.upsert(spark.createDataFrame([(2, 2, value), (2, 100, value)], "day long, id long, v string"))
    after = table.parts()
    assert {part for part in after if after[part] != before[part]} == {2}
    assert table.read().count() == 41 and table.read().where("v = 'c'").count() == 2
    assert not os.path.exists(before[2]) and os.path.exists(before[1])
    versions = table._log().count()
    table.upsert(table.read().limit(0))
    assert table._log().count() == versions


def test_new_messages_search_no_earlier_rows(spark, scratch_dir):
    log = MessageLog(spark, f"{scratch_dir}/log")
    messages = lambda low, high: spark.range(low, high).selectExpr("'t' AS topic", "0 AS partition", "id AS offset", "'x' AS v")
    log.append(messages(0, 10))
    log.append(messages(20, 30))
    assert log.writes_to_search(messages(30, 40)) == [] and len(log.writes_to_search(messages(5, 8))) == 1
    log.append(messages(5, 40))
    assert sorted(r.offset for r in log.read().collect()) == list(range(40))


def test_index_has_the_offsets_of_each_write_and_new_messages_are_not_read_back(spark, scratch_dir, monkeypatch):
    read, opened = DataFrameReader.parquet, []
    monkeypatch.setattr(DataFrameReader, "parquet", lambda reader, *paths: opened.extend(paths) or read(reader, *paths))
    log = MessageLog(spark, f"{scratch_dir}/log")
    messages = lambda low, high: spark.range(low, high).selectExpr("'t' AS topic", "CAST(id % 2 AS int) AS partition", "id AS offset")
    log.append(messages(0, 10).unionAll(messages(4, 8)))
    log.append(messages(10, 20))
    log.append(messages(0, 0))
    assert not [path for path in opened if "/data" in path]
    log.append(messages(15, 25))
    log.append(messages(3, 7))
    held = [(r.partition, r.low, r.high) for r in log.index().collect()]
    assert sorted(held, key=str) == sorted([(0, 0, 8), (1, 1, 9), (0, 10, 18), (1, 11, 19), (0, 20, 24), (1, 21, 23),
                                            (None, None, None), (None, None, None)], key=str)
    assert sorted(r.offset for r in log.read().collect()) == list(range(25))


def test_progress_of_thousands_of_partitions(spark):
    parts = spark.range(5000).selectExpr("'exam_ingest' AS query_name", "1L AS batch_id", "'t' AS topic",
                                         "CAST(id AS int) AS partition", "5L AS end_offset", "current_timestamp() AS committed_at")
    topic = spark.range(5001).selectExpr("'t' AS topic", "CAST(id AS int) AS partition", "explode(array(4L, 5L)) AS offset")
    left = unread(topic, parts, "exam_ingest")
    assert left.count() == 5002 and left.where("offset = 4").first().partition == 5000


def test_windows_of_days(spark):
    found = spark.createDataFrame([(1, dt.datetime(2025, 1, day), 0, day) for day in (1, 2, 3, 4)],
                                  "id int, etl_time timestamp, partition int, offset long")
    for size, count in (("2 days", 3), ("48 hours", 3), ("1 day", 4)):
        assert latest_per_key(found, size=size, drop_late=False).count() == latest_per_key(found, size=size).count() == count


def test_empty_exam_log_gives_no_risks_and_no_segments(spark, scratch_dir):
    empty_frame(spark, EXAM_LOG_SCHEMA).where("false").write.parquet(f"{scratch_dir}/exam_log.parquet")
    subject = spark.range(3).selectExpr("CAST(id AS int) AS id", "current_timestamp() AS window_start")
    latest = subject.select(*[F.col(f.name) if f.name in ("id", "window_start") else F.lit(1).cast(f.dataType).alias(f.name)
                              for f in LATEST_SCHEMA.fields if f.name != "time"], F.current_timestamp().alias("time"))
    latest.write.parquet(f"{scratch_dir}/latest_exams.parquet")
    for query in (models.cardio_risk_model, models.latest_window_risk, models.exam_segments_kmeans, models.exam_anomaly_scores,
                  models.exam_segment_profiles):
        assert query(spark, scratch_dir).count() == 0


def test_saved_model_scores_the_stream(spark, scratch_dir, sf0001):
    models.cardio_risk_model(spark, sf0001, f"{scratch_dir}/model").count()
    saved = models.streaming_risk_scoring(spark, sf0001, f"{scratch_dir}/model")
    assert saved.count() > 0 and rows(saved) == rows(models.streaming_risk_scoring(spark, sf0001, f"{scratch_dir}/model"))


def test_lines_of_a_stopped_run_are_sent_once(spark, scratch_dir):
    lines = incremental.with_line_id(spark.range(9).selectExpr("id AS line_no", "concat(9 - id, ',made up') AS value"))
    topic = []

    def send(df, fail_before=False, fail_after=False):
        if fail_before:
            raise OSError("the topic is away")
        topic.extend(r.line_no for r in df.collect())
        if fail_after:
            raise OSError("stopped before the run was noted as sent")

    def publish(upto, **failure):
        return publisher.publish_unsent(spark, lines.where(F.col("line_no") < upto), f"{scratch_dir}/sent",
                                        lambda df: send(df, **failure), lambda: len(topic))

    for upto, failure in ((3, {}), (5, {"fail_before": True}), (6, {"fail_after": True}), (9, {})):
        try:
            publish(upto, **failure)
        except OSError:
            pass
    assert sorted(topic) == list(range(9))
    report = publisher.sent_report(spark, f"{scratch_dir}/sent").agg(F.sum("sent"), F.sum("behind")).first()
    assert tuple(report) == (9, 6)
