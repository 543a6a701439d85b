"""Named queries over the message topic: parsing, windows, per-subject views and skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.labels import gender_label
from ..operators import quality, sequences, sketches
from ..operators.latest import (latest_overall, latest_table_rows, window_counts, window_start,
                                window_start_of)
from ..operators.ordering import with_position
from ..operators.records import decode_envelope as decode, parse_keyed, parse_log
from ..operators.repair import repair_quarantined
from ..operators.reports import count_by, top_k, yearly_incidence, yearly_prevalence
from ..operators.survival import disease_free, follow_up
from ..schema import KEYED_COLUMNS
from ..session import job_folder
from ..sinks.message_log import MessageLog
from ..sinks.writers import UpsertTable
from .common import load_spread

MESSAGE = ["topic", "partition", "offset"]


def _topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_spread(spark, tables_dir, "exam_topic", MESSAGE)


def _ids(envelope: DataFrame, keep=("partition", "offset")) -> DataFrame:
    """``etl_time``, ``id`` and ``keep`` columns; only the id field is read."""
    return parse_keyed(envelope, keep=list(keep)).select(*keep, "etl_time", "id")


def _distinct_keyed(envelope: DataFrame, *cols: str | Column, by: Sequence[str] = (),
                    order: Sequence[str] = ()) -> DataFrame:
    """Parsed ``cols`` of each distinct message (topic, partition, offset).

    Parsing first leaves only fixed-width columns, so the de-duplication is a
    hash aggregation; copies of a message are identical, so any one is kept.

    With ``by``, the rows are dealt out by these columns and sorted by ``order``,
    which includes the message, so that copies follow one another.  Windows over
    the same columns then need no further shuffle or sort.
    """
    keyed = parse_keyed(envelope, keep=MESSAGE).select(*MESSAGE, *cols)
    if not by:
        return keyed.dropDuplicates(MESSAGE)
    group = Window.partitionBy(*by).orderBy(*order)
    copy = F.row_number().over(group) > 1
    for name in MESSAGE:
        copy = copy & F.lag(name).over(group).eqNullSafe(F.col(name))
    return keyed.withColumn("_copy", copy).where("NOT _copy").drop("_copy")


def decode_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages as UTF-8 text lines with arrival time, partition and offset."""
    return decode(_topic(spark, tables_dir))


def parse_keyed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as the 15-column keyed exam record."""
    return parse_keyed(_topic(spark, tables_dir))


def window_record_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per (48-hour arrival window, subject), NULL id as one group."""
    return window_counts(_ids(_topic(spark, tables_dir), ()))


def newest_first_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message's 1-based place in the latest job's order: window, then newest first.

    Positions are numbered inside (window, arrival minute) buckets, so a
    busy window is spread over many tasks.
    """
    topic = _topic(spark, tables_dir)
    rows = _ids(topic).withColumn("window_start", window_start_of("etl_time"))
    times = topic.select(F.col("timestamp").alias("etl_time"), window_start_of("timestamp").alias("window_start"))
    order = [F.col("window_start").asc(), F.col("etl_time").desc(),
             F.col("partition").desc(), F.col("offset").desc()]
    buckets = [(F.col("window_start"), True), (F.date_trunc("minute", "etl_time"), False)]
    return with_position(rows, order, buckets, counted=times).select("position", "window_start", "id", "etl_time",
                                                      "partition", "offset")


def dashboard_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gender chart from the raw topic: ingest parse, label, count, largest first, 100 rows."""
    log = parse_log(_topic(spark, tables_dir))
    counts = count_by(log.select(gender_label("gender").alias("gender")), ["gender"])
    return top_k(counts, "count", 100, ["gender"])


def yearly_prevalence_from_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease rate per exam year from the raw topic after ingest parsing."""
    return yearly_prevalence(parse_log(_topic(spark, tables_dir)))


def yearly_disease_incidence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New disease cases per exam year among subjects examined before and free of disease until then."""
    return yearly_incidence(parse_log(_topic(spark, tables_dir), with_id=True))


def quarantine_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages failing the 14-field layout, with the first failing check as reason.

    They are written to a quarantine table, read back here; the messages that pass
    are parsed and written to the exam log beside it.
    """
    folder = job_folder(spark, "quarantine_malformed_messages")
    passing, failing = quality.split_quarantine(_topic(spark, tables_dir))
    # Copies go last, so that only parsed rows and the few failures are shuffled.
    parse_log(passing, keep=MESSAGE).dropDuplicates(MESSAGE).write.parquet(f"{folder}/exam_log")
    failing.dropDuplicates(MESSAGE).write.parquet(f"{folder}/quarantine")
    return spark.read.parquet(f"{folder}/quarantine")


def repair_quarantined_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined messages that only were oddly written, repaired and appended to the exam log.

    The log is read back here; the messages beyond repair stay in the quarantine table
    beside it.  The log takes every message once, so a second repair adds nothing.
    """
    folder = job_folder(spark, "repair_quarantined_messages")
    _, failing = quality.split_quarantine(_topic(spark, tables_dir))
    # The repair reads the failures several times; from files, the topic is checked once.
    failing.dropDuplicates(MESSAGE).write.parquet(f"{folder}/found")
    repaired, left = repair_quarantined(spark.read.schema(failing.schema).parquet(f"{folder}/found"))
    log = MessageLog(spark, f"{folder}/exam_log")
    log.append(repaired)
    left.write.parquet(f"{folder}/quarantine")
    return log.read()


def disease_free_survival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long women and men stay free of heart disease after a first exam without it."""
    return disease_free(follow_up(parse_log(_topic(spark, tables_dir), with_id=True)))


def field_count_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per number of comma-separated fields."""
    return quality.field_count_profile(_topic(spark, tables_dir))


def resent_message_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages repeating an earlier payload of their partition, with its first offset."""
    return quality.resent_messages(_topic(spark, tables_dir))


def hot_subject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 subjects with most messages and their share of all messages.

    The NULL-id group is ranked last and removed after the top-k, so the
    per-id counts are computed once for both the ranking and the total.
    """
    per_id = (_distinct_keyed(_topic(spark, tables_dir), "id")
              .groupBy("id").agg(F.count(F.lit(1)).alias("messages")))
    total = per_id.agg(F.sum("messages")).scalar()
    top = per_id.orderBy(F.col("id").isNull(), F.col("messages").desc(), F.col("id")).limit(20)
    return (top.where(F.col("id").isNotNull())
            .select("id", "messages", (F.col("messages") / total).cast("double").alias("share")))


def late_arrivals_per_partition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages behind their partition's time so far by at least one 48-hour window."""
    rows = _topic(spark, tables_dir).select(*MESSAGE, "timestamp")
    ahead = sequences.running_max_before(rows, ["topic", "partition"], "offset", "timestamp")
    late = ahead.where(window_start_of("ahead") > window_start_of("timestamp"))
    hours = (F.unix_micros("ahead") - F.unix_micros("timestamp")) / F.lit(3_600_000_000.0)
    return (late.dropDuplicates(MESSAGE)
            .select("partition", "offset", "timestamp", "ahead", hours.alias("hours_behind")))


def ingest_throughput_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, payload bytes and tombstones per (partition, UTC hour)."""
    msgs = (_topic(spark, tables_dir)
            .select(*MESSAGE, F.date_trunc("hour", "timestamp").alias("hour_start"),
                    F.octet_length("value").alias("_bytes"))
            .dropDuplicates(MESSAGE))
    return (msgs.groupBy("partition", "hour_start")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("value_bytes"),
                 F.count_if(F.col("_bytes").isNull()).alias("tombstones")))


def window_subject_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, distinct subjects and the top subject's share per 48-hour window."""
    msgs = _distinct_keyed(_topic(spark, tables_dir), "etl_time", "id")
    per_subject = window_counts(msgs, name="n")
    return (per_subject.groupBy("window_start")
            .agg(F.sum("n").alias("messages"), F.count("id").alias("subjects"),
                 F.max(F.when(F.col("id").isNotNull(), F.col("n"))).alias("_top"))
            .select("window_start", F.col("messages").cast("long").alias("messages"), "subjects",
                    (F.col("_top") / F.col("messages")).cast("double").alias("top_share")))


def approx_distinct_subjects_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct subjects per 48-hour window (HyperLogLog++)."""
    ids = _ids(_topic(spark, tables_dir), ())
    return sketches.approx_distinct(ids, [window_start("etl_time").alias("window_start")], "id",
                                    "subjects_estimate")


def approx_heavy_subjects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subjects with at least 1% of all messages, found in one pass."""
    ids = _ids(_topic(spark, tables_dir), ())
    return (sketches.heavy_hitters(ids, "id", share=0.01, counters=1000)
            .select(F.col("id").cast("int").alias("id"), F.col("estimate").alias("messages_estimate")))


def latest_record_per_subject(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current state table: each subject's newest parsed record, with its partition and offset.

    The rows are upserted by id into a current-state table, read back here.
    """
    keyed = parse_keyed(_topic(spark, tables_dir), keep=["partition", "offset"])
    rows = latest_overall(keyed).select("id", "etl_time", "partition", "offset",
                                        *[c for c in KEYED_COLUMNS if c not in ("etl_time", "id")])
    table = UpsertTable(spark, job_folder(spark, "latest_record_per_subject"), ["id"])
    table.upsert(rows)
    return table.read()


def subject_exam_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity interval of each message: from its arrival to the subject's next message."""
    msgs = _distinct_keyed(_topic(spark, tables_dir), "etl_time", "id", sequences.order_bucket("etl_time").alias("bucket"),
                           by=["id", "bucket"], order=["etl_time", "partition", "offset", "topic"])
    return sequences.validity_intervals(msgs.where(F.col("id").isNotNull()), bucket="bucket")


def subject_exam_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per subject: messages, first and last arrival, cases and distinct exam dates."""
    keyed = _distinct_keyed(_topic(spark, tables_dir), "etl_time", "id", "cardio", "time")
    return (keyed.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("etl_time").alias("first_etl_time"),
                 F.max("etl_time").alias("last_etl_time"),
                 F.count_if(F.col("cardio") == 1).alias("cases"),
                 F.count_distinct("time").alias("exam_dates")))


def cardio_status_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages whose disease flag differs from the subject's previous known flag."""
    keyed = _distinct_keyed(_topic(spark, tables_dir), "etl_time", "id", "cardio")
    return sequences.value_changes(keyed, "cardio").select(
        "id", "partition", "offset", "etl_time", "previous_cardio", "cardio")


def latest_exam_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest record per (48-hour window, id) over the whole topic, in batch."""
    return latest_table_rows(parse_keyed(_topic(spark, tables_dir), keep=["partition", "offset"]))
