"""Streaming jobs: emissions per micro-batch in each output mode, restarts and replay-safe sinks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiostream.operators.latest import latest_per_key, with_lateness
from cardiostream.operators.records import parse_keyed
from cardiostream.schema import ENVELOPE_SCHEMA, KEYED_COLUMNS
from cardiostream.sinks import message_log
from cardiostream.sinks.message_log import MessageLog
from cardiostream.sinks.writers import UpsertTable, append_parquet
from cardiostream.sources.topic import landed_topic_stream
from cardiostream.streaming import jobs
from cardiostream.streaming.runner import drain

# Made-up messages: (batch, offset, id, arrival).  48-hour windows start on
# 2024-01-02 and 2024-01-04 UTC.
SCENARIO = [
    (0, 0, 1, dt.datetime(2024, 1, 2, 1, 0, 0)),    # superseded
    (0, 1, 1, dt.datetime(2024, 1, 3, 23, 59, 59)),  # wins the first window
    (0, 2, 2, dt.datetime(2024, 1, 2, 5, 0, 0)),    # loses a tie
    (0, 3, 2, dt.datetime(2024, 1, 2, 5, 0, 0)),    # wins the tie on offset
    (1, 4, 1, dt.datetime(2024, 1, 4, 0, 0, 0)),    # the boundary opens the next window
    (1, 5, 3, dt.datetime(2024, 1, 4, 12, 0, 0)),   # moves the watermark
    (2, 6, 3, dt.datetime(2024, 1, 4, 6, 0, 0)),    # out of order in an open window; loses
    (3, 7, 4, dt.datetime(2024, 1, 2, 9, 0, 0)),    # late for a closed window
]

EXPECTED = {
    "complete": ([[1, 3], [1, 3, 4, 5], [1, 3, 4, 5], [1, 3, 4, 5, 7]], 5),
    "update": ([[1, 3], [4, 5], [5], []], 2),
    "append": ([[], [], [1, 3], []], 2),
}


def land_batches(spark, folder):
    for batch in range(4):
        rows = [(None, f"{i},20000,1,160,60.0,120,80,1,1,0,0,1,0,2020-01-01".encode(), "t", 0, off, ts, 0)
                for b, off, i, ts in SCENARIO if b == batch]
        spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def run_scenario(spark, folder, checkpoint, mode):
    stream = landed_topic_stream(spark, folder, max_files_per_trigger=1)
    keyed = with_lateness(parse_keyed(stream, keep=["partition", "offset"]), "etl_time", "0 minutes")
    latest = latest_per_key(keyed, columns=[*KEYED_COLUMNS, "offset"])
    emitted = []

    def sink(batch, batch_id):
        emitted.append((batch_id, sorted(r["offset"] for r in batch.select("offset").collect())))

    drain(latest, sink, checkpoint, mode)
    return emitted


@pytest.mark.parametrize("mode", ["complete", "update", "append"])
def test_emissions_per_batch(spark, scratch_dir, mode):
    land_batches(spark, f"{scratch_dir}/topic")
    emitted = run_scenario(spark, f"{scratch_dir}/topic", f"{scratch_dir}/cp", mode)
    batches, final_rows = EXPECTED[mode]
    data_batches = [offsets for _, offsets in emitted][: len(batches)]
    assert data_batches == batches
    if mode == "complete":
        assert len(emitted[-1][1]) == final_rows
    # a restart with no new files emits nothing new
    again = run_scenario(spark, f"{scratch_dir}/topic", f"{scratch_dir}/cp", mode)
    assert all(offsets == [] for _, offsets in again if mode != "complete")


def test_complete_mode_equals_batch_result(spark, scratch_dir):
    land_batches(spark, f"{scratch_dir}/topic")
    emitted = run_scenario(spark, f"{scratch_dir}/topic", f"{scratch_dir}/cp", "complete")
    batch = latest_per_key(parse_keyed(spark.read.parquet(f"{scratch_dir}/topic"), keep=["partition", "offset"]),
                           columns=[*KEYED_COLUMNS, "offset"])
    assert emitted[-1][1] == sorted(r["offset"] for r in batch.collect())


def test_ingest_rerun_reads_only_new_messages(spark, scratch_dir, sf0001):
    src = f"{scratch_dir}/topic"
    spark.read.parquet(f"{sf0001}/exam_topic.parquet").write.parquet(src)
    sink = append_parquet(f"{scratch_dir}/log")
    jobs.ingest(landed_topic_stream(spark, src), sink, f"{scratch_dir}/cp")
    first = spark.read.parquet(f"{scratch_dir}/log").count()
    jobs.ingest(landed_topic_stream(spark, src), sink, f"{scratch_dir}/cp")
    assert spark.read.parquet(f"{scratch_dir}/log").count() == first
    assert first == spark.read.parquet(src).count()


def test_file_sink_rerun_adds_no_rows(spark, scratch_dir, sf0001):
    src = f"{scratch_dir}/topic"
    spark.read.parquet(f"{sf0001}/exam_topic.parquet").write.parquet(src)
    for _ in range(2):
        jobs.ingest_to_files(landed_topic_stream(spark, src), f"{scratch_dir}/out", f"{scratch_dir}/cp")
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert out.count() == spark.read.parquet(src).count()
    assert "etl_date" in out.columns


def test_messages_appended_again_change_nothing(spark, scratch_dir, sf0001):
    batch = spark.read.parquet(f"{sf0001}/exam_topic.parquet").select("topic", "partition", "offset")
    log = MessageLog(spark, f"{scratch_dir}/t")
    log.append(batch)
    before = sorted(map(tuple, log.read().collect()))
    log.append(batch)
    after = sorted(map(tuple, log.read().collect()))
    assert before == after
    assert len(after) == batch.dropDuplicates().count()


def test_large_batches_are_dealt_to_more_tasks(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(message_log, "TASK_ROWS", 100)
    log = MessageLog(spark, f"{scratch_dir}/t")
    log.append(spark.range(2000).selectExpr("'t' AS topic", "0 AS partition", "id % 1000 AS offset"))
    written = [row["count"] for row in spark.read.parquet(f"{log.path}/data").groupBy(F.input_file_name()).count().collect()]
    assert sum(written) == 1000 and max(written) <= 100


def test_upsert_replay_and_null_keys(spark, scratch_dir):
    table = UpsertTable(spark, f"{scratch_dir}/u", ["k1", "k2"])
    stored = spark.createDataFrame([(1, None, "a"), (1, None, "a2"), (1, 2, "b"), (2, 2, "c")],
                                   "k1 int, k2 int, v string")
    updates = spark.createDataFrame([(1, None, "x"), (3, 3, "y")], "k1 int, k2 int, v string")
    table.overwrite(stored)
    table.upsert(updates)
    first = sorted(map(tuple, table.read().collect()), key=str)
    table.upsert(updates)
    assert sorted(map(tuple, table.read().collect()), key=str) == first
    assert first == sorted([(1, None, "x"), (1, 2, "b"), (2, 2, "c"), (3, 3, "y")], key=str)


def test_table_of_one_part_is_written_without_gathering_its_rows(spark, scratch_dir):
    table = UpsertTable(spark, f"{scratch_dir}/u", ["id"])
    table.overwrite(spark.range(0, 40, numPartitions=4))
    assert table.read().count() == 40
    assert table.read().select(F.input_file_name()).distinct().count() == 4


def test_upsert_into_a_given_table(spark, scratch_dir):
    table = UpsertTable(spark, f"{scratch_dir}/u", ["k1", "k2"])
    frame = lambda *rows: spark.createDataFrame(list(rows), "k1 int, k2 int, v string")
    stored = frame((1, None, "a"), (1, None, "a2"), (1, 2, "b"), (2, 2, "c"), (2, 2, "c"))
    for updates, base, want in [
        (frame((1, None, "x"), (3, 3, None)), stored, [(1, None, "x"), (1, 2, "b"), (2, 2, "c"), (2, 2, "c"), (3, 3, None)]),
        (frame(), stored, list(map(tuple, stored.collect()))),
        (frame((1, 2, "y")), frame(), [(1, 2, "y")]),
        (frame(), frame(), []),
    ]:
        table.upsert(updates, base=base)
        assert sorted(map(tuple, table.read().collect()), key=str) == sorted(want, key=str)
        assert table.read().columns == ["k1", "k2", "v"]


def test_streaming_counts_match_batch(spark, scratch_dir, sf0001):
    from cardiostream.plans import streams, topic
    final = {tuple(r) for r in streams.streaming_window_counts(spark, sf0001).collect()}
    batch = {tuple(r) for r in topic.window_record_counts(spark, sf0001).collect()}
    assert final == batch
    days = streams.streaming_daily_cases(spark, sf0001)
    assert days.agg(F.sum("exams")).first()[0] == spark.read.parquet(f"{sf0001}/exam_topic.parquet").count()


def test_quarantine_route_and_progress_records(spark, scratch_dir, odd):
    from cardiostream.operators.progress import unread

    src = f"{scratch_dir}/topic"
    first = spark.read.parquet(f"{odd}/exam_topic.parquet").where(F.col("offset") < 1000)
    first.write.parquet(src)
    jobs.ingest_with_quarantine(landed_topic_stream(spark, src), append_parquet(f"{scratch_dir}/log"),
                                append_parquet(f"{scratch_dir}/quarantine"), f"{scratch_dir}/cp",
                                progress_path=f"{scratch_dir}/progress")
    logged = spark.read.parquet(f"{scratch_dir}/log").count()
    quarantined = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert logged + quarantined.count() == first.count()
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    progress = spark.read.parquet(f"{scratch_dir}/progress")
    assert unread(first, progress, "exam_ingest").count() == 0
    assert progress.select("topic", "partition").distinct().count() == first.select("topic", "partition").distinct().count()


def test_replayed_micro_batch_changes_nothing(spark, scratch_dir, sf0001):
    import os

    src = f"{scratch_dir}/topic"
    spark.read.parquet(f"{sf0001}/exam_topic.parquet").write.parquet(src)
    log = MessageLog(spark, f"{scratch_dir}/log")
    sink = log.batch_sink()
    checkpoint = f"{scratch_dir}/cp"
    jobs.ingest_with_ids(landed_topic_stream(spark, src), sink, checkpoint)
    before = sorted(map(tuple, log.read().collect()), key=str), sorted(map(tuple, log.index().collect()), key=str)
    # Forget that the last batch was committed (this test wrote that marker),
    # so the restarted query runs the same batch again.
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    if os.path.exists(f"{checkpoint}/commits/.{commits[-1]}.crc"):
        os.remove(f"{checkpoint}/commits/.{commits[-1]}.crc")
    query = jobs.ingest_with_ids(landed_topic_stream(spark, src), sink, checkpoint)
    assert commits[-1] in [p["batchId"] for p in query.recentProgress]
    after = sorted(map(tuple, log.read().collect()), key=str), sorted(map(tuple, log.index().collect()), key=str)
    assert after == before
    assert len(after[0]) == spark.read.parquet(src).dropDuplicates(["topic", "partition", "offset"]).count()


def test_recording_progress_after_each_write(spark, scratch_dir, sf0001):
    from cardiostream.sinks.writers import recording_progress

    batch = spark.read.parquet(f"{sf0001}/exam_topic.parquet")
    sink = recording_progress(append_parquet(f"{scratch_dir}/out"), f"{scratch_dir}/progress", "exam_ingest")
    sink(batch, 7)
    got = {(r["topic"], r["partition"]): (r["batch_id"], r["end_offset"])
           for r in spark.read.parquet(f"{scratch_dir}/progress").collect()}
    want = {(r[0], r[1]): (7, r[2] + 1)
            for r in batch.groupBy("topic", "partition").agg(F.max("offset")).collect()}
    assert got == want
    assert spark.read.parquet(f"{scratch_dir}/out").count() == batch.count()


def test_complete_mode_counts_are_sorted_by_subject(spark, scratch_dir, odd):
    src = f"{scratch_dir}/topic"
    spark.read.parquet(f"{odd}/exam_topic.parquet").write.parquet(src)
    seen = []

    def sink(batch, batch_id):
        seen.append([r["id"] for r in batch.collect()])

    jobs.window_counts_stream(landed_topic_stream(spark, src), sink, f"{scratch_dir}/cp")
    assert seen and all(ids for ids in seen)
    for ids in seen:
        nulls = [i for i in ids if i is None]
        assert ids[: len(nulls)] == nulls
        assert ids[len(nulls):] == sorted(ids[len(nulls):])
