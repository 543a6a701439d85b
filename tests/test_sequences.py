"""Bucketed per-key sequences equal plain window functions, whatever the bucket size."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from cardiostream.operators import sequences
from cardiostream.operators.ordering import with_position
from cardiostream.operators.records import distinct_messages, parse_keyed
from cardiostream.plans import topic
from cardiostream.schema import ENVELOPE_SCHEMA


def keyed_messages(spark, tables):
    env = distinct_messages(spark.read.parquet(f"{tables}/exam_topic.parquet"))
    return parse_keyed(env, keep=["partition", "offset"])


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_validity_intervals_match_plain_window(spark, odd):
    msgs = keyed_messages(spark, odd).where(F.col("id").isNotNull())
    w = Window.partitionBy("id").orderBy("etl_time", "partition", "offset")
    plain = msgs.select("id", "partition", "offset", F.row_number().over(w).cast("long").alias("seq"),
                        F.col("etl_time").alias("valid_from"), F.lead("etl_time").over(w).alias("valid_to"))
    for bucket in (60 * 1_000_000, sequences.BUCKET_MICROS, 10 * 24 * 3600 * 1_000_000):
        got = sequences.validity_intervals(msgs, bucket_micros=bucket)
        assert rows(got) == rows(plain)


def test_messages_without_a_time_count_but_have_no_interval(spark):
    msgs = spark.createDataFrame([(1, None, 0, 1), (1, dt.datetime(2025, 1, 1), 0, 2), (1, dt.datetime(2025, 1, 2), 0, 3),
                                  (2, None, 0, 4), (None, dt.datetime(2025, 1, 1), 0, 5)],
                                 "id int, etl_time timestamp, partition int, offset long")
    got = sequences.validity_intervals(msgs)
    assert rows(got.select("id", "offset", "seq", F.day("valid_to").isNull())) == [(1, 2, 2, False), (1, 3, 3, True)]
    assert sequences.validity_intervals(msgs.limit(0)).isEmpty()


def test_timeline_takes_copies_of_a_message_once(spark, scratch_dir):
    # made-up messages: repeated times, the same position in two topics, lines without a subject
    start = dt.datetime(2025, 1, 1)
    found = [(None, line, name, n % 2, n, start + dt.timedelta(minutes=n // 3 * 25), 0)
             for name in ("a", "b") for n in range(60)
             for line in [None if n % 11 == 0 else f"{n % 4 if n % 13 else 'x'},20000,1".encode()]]
    messages = spark.createDataFrame(found, ENVELOPE_SCHEMA)
    for part in (messages, messages.where("offset % 5 < 2"), messages.where("topic = 'b'")):
        part.write.mode("append").parquet(f"{scratch_dir}/exam_topic.parquet")
    w = Window.partitionBy("id").orderBy("etl_time", "partition", "offset")
    plain = parse_keyed(messages, keep=["partition", "offset"]).where("id IS NOT NULL").select(
        "id", "partition", "offset", F.row_number().over(w).cast("long").alias("seq"),
        F.col("etl_time").alias("valid_from"), F.lead("etl_time").over(w).alias("valid_to"))
    assert rows_of(topic.subject_exam_timeline(spark, scratch_dir)) == rows_of(plain)


def test_value_changes_match_lag(spark, odd):
    msgs = keyed_messages(spark, odd)
    w = Window.partitionBy("id").orderBy("etl_time", "partition", "offset")
    base = msgs.where(F.col("id").isNotNull() & F.col("cardio").isNotNull())
    plain = (base.withColumn("previous_cardio", F.lag("cardio").over(w))
             .where(F.col("previous_cardio") != F.col("cardio"))
             .select("id", "partition", "offset", "etl_time", "previous_cardio", "cardio"))
    for bucket in (60 * 1_000_000, sequences.BUCKET_MICROS):
        assert rows(sequences.value_changes(msgs, "cardio", bucket_micros=bucket)) == rows(plain)


def test_running_max_matches_plain_window(spark, odd):
    env = spark.read.parquet(f"{odd}/exam_topic.parquet").select("topic", "partition", "offset", "timestamp")
    w = Window.partitionBy("topic", "partition").orderBy("offset").rangeBetween(Window.unboundedPreceding, -1)
    plain = env.withColumn("ahead", F.max("timestamp").over(w))
    for size in (7, 1000, 10**9):
        got = sequences.running_max_before(env, ["topic", "partition"], "offset", "timestamp", bucket_size=size)
        assert rows(got.select(*plain.columns)) == rows(plain)


def test_positions_match_row_number(spark, odd):
    env = spark.read.parquet(f"{odd}/exam_topic.parquet").select("partition", "offset", "timestamp")
    order = [F.col("timestamp").desc(), F.col("partition").asc(), F.col("offset").asc()]
    got = with_position(env, order, [(F.date_trunc("day", "timestamp"), False)])
    plain = env.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    key = lambda r: (r["position"], r["partition"], r["offset"])
    assert sorted(map(key, got.collect())) == sorted(map(key, plain.collect()))


def test_hot_subject_holding_a_third_of_the_messages(spark):
    from cardiostream.operators.latest import latest_table_rows

    # Made-up messages: subject 7 sends every third message, with repeated
    # arrival times (ties broken by partition and offset) and flipping flags.
    start = dt.datetime(2025, 1, 1)
    rows = []
    for n in range(3000):
        subject = 7 if n % 3 == 0 else 100 + n % 97
        ts = start + dt.timedelta(minutes=(n // 2) * 7)
        line = f"{subject},20000,1,160,60.0,120,80,1,1,0,0,1,{(n // 5) % 2},2020-01-01"
        rows.append((None, line.encode(), "t", n % 4, n, ts, 0))
    env = spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(8)
    keyed = parse_keyed(env, keep=["partition", "offset"])
    w = Window.partitionBy("id").orderBy("etl_time", "partition", "offset")
    plain_intervals = keyed.select("id", "partition", "offset", F.row_number().over(w).cast("long").alias("seq"),
                                   F.col("etl_time").alias("valid_from"), F.lead("etl_time").over(w).alias("valid_to"))
    assert rows_of(sequences.validity_intervals(keyed, bucket_micros=3600 * 1_000_000)) == rows_of(plain_intervals)
    plain_changes = (keyed.withColumn("previous_cardio", F.lag("cardio").over(w))
                     .where(F.col("previous_cardio") != F.col("cardio"))
                     .select("id", "partition", "offset", "etl_time", "previous_cardio", "cardio"))
    assert rows_of(sequences.value_changes(keyed, "cardio", bucket_micros=3600 * 1_000_000)) == rows_of(plain_changes)
    win = F.window("etl_time", "48 hours").start
    ranked = keyed.withColumn("window_start", win).withColumn("_r", F.row_number().over(
        Window.partitionBy("window_start", "id").orderBy(F.col("etl_time").desc(), F.col("partition").desc(),
                                                         F.col("offset").desc())))
    plain_latest = ranked.where("_r = 1").select(*latest_table_rows(keyed).columns)
    assert rows_of(latest_table_rows(keyed)) == rows_of(plain_latest)


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)
