"""Named queries over the topic as it arrived, delivery by delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.latest import WINDOW, window_start_of
from ..operators.records import parse_keyed, parse_log
from ..schema import KEYED_COLUMNS, LATEST_COLUMNS, LATEST_SCHEMA
from ..session import empty_frame, job_folder
from ..sinks.message_log import MESSAGE, MessageLog
from ..streaming import deliveries as jobs
from .common import load

#: Settings of the allowed lateness that are compared, in hours.
LATENESS_CHOICES = [0, 24, 48, 96, 168, 240]


def latest_exam_delayed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest table kept delivery by delivery, without messages more than 96 hours behind."""
    folder = job_folder(spark, "latest_exam_delayed_stream")
    deliveries, table = load(spark, tables_dir, "exam_deliveries"), jobs.delayed_latest_table(spark, f"{folder}/latest")
    while not jobs.latest_deliveries(deliveries, table, f"{folder}/checkpoint"):
        pass  # the next run goes on where the time limit ended this one
    rows = table.read()
    return (empty_frame(spark, LATEST_SCHEMA) if rows is None else rows).select(*LATEST_COLUMNS)


def scheduled_ingest_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivery brought to the exam log, ingested by timed runs that resume one another."""
    folder = job_folder(spark, "scheduled_ingest_runs")
    deliveries, log = load(spark, tables_dir, "exam_deliveries"), MessageLog(spark, f"{folder}/exam_log")
    while not jobs.ingest_deliveries(deliveries, log, f"{folder}/checkpoint"):
        pass
    rows = log.read()
    empty = parse_log(deliveries, keep=["delivery", *MESSAGE])
    return jobs.delivery_report(deliveries, empty_frame(spark, empty.schema) if rows is None else rows)


def allowed_lateness_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each allowed lateness of the latest job loses to late messages, and how many keys it has to hold.

    All settings are compared in one pass: every key keeps its newest row under each.
    """
    deliveries = load(spark, tables_dir, "exam_deliveries")
    times = jobs.time_before(deliveries)
    hours = spark.createDataFrame([(n,) for n in LATENESS_CHOICES], "lateness_hours int")
    behind = F.coalesce((F.unix_micros("ahead") - F.unix_micros("timestamp")), F.lit(0))
    rows = deliveries.join(F.broadcast(times), "delivery").withColumn("behind", behind)
    in_time = {n: F.col("behind") <= n * 3_600_000_000 for n in LATENESS_CHOICES}

    def by_choice(values: dict) -> F.Column:
        """One row for each setting and its struct of values."""
        return F.explode(F.array(*[F.struct(F.lit(n).alias("lateness_hours"), *found) for n, found in values.items()]))

    messages = rows.groupBy(*MESSAGE).agg(F.min("behind").alias("behind"))
    dropped = messages.agg(*[F.count_if(~late).alias(f"n{n}") for n, late in in_time.items()])
    dropped = dropped.select(by_choice({n: [F.col(f"n{n}").alias("dropped")] for n in in_time}).alias("_c")).select("_c.*")

    order = F.struct("etl_time", *jobs.TIES)
    record = F.struct(*KEYED_COLUMNS)
    keyed = parse_keyed(rows, keep=[*jobs.TIES, "behind"])
    keys = keyed.groupBy(window_start_of("etl_time").alias("window_start"), "id").agg(
        F.max_by(record, order).alias("full"),
        *[F.max_by(record, F.when(fits, order)).alias(f"row{n}") for n, fits in in_time.items()],
        *[F.min(F.when(fits, F.col("delivery"))).alias(f"first{n}") for n, fits in in_time.items()])
    per_key = keys.select("window_start", by_choice({n: [
        F.col(f"first{n}").alias("first"),
        (F.col(f"first{n}").isNotNull() & ~F.col(f"row{n}").eqNullSafe(F.col("full"))).alias("stale")] for n in in_time}).alias("_c"))
    # Keys that share a window and their first delivery are held for the same time.
    alike = per_key.groupBy("window_start", "_c.lateness_hours", "_c.first").agg(
        F.count(F.lit(1)).alias("keys"), F.count_if("_c.stale").alias("stale")).persist()
    lost = alike.groupBy("lateness_hours").agg(
        F.sum(F.when(F.col("first").isNull(), F.col("keys")).otherwise(0)).alias("lost"), F.sum("stale").alias("stale"))

    closes = F.col("window_start") + F.expr(f"INTERVAL {WINDOW}")
    held = closes > F.col("reached") - F.make_dt_interval(hours=F.col("lateness_hours"))
    peak = (alike.join(times, F.col("first") <= F.col("delivery")).where(held)
            .groupBy("lateness_hours", "delivery").agg(F.sum("keys").alias("keys"))
            .groupBy("lateness_hours").agg(F.max("keys").alias("peak_keys")))
    joined = reduce(lambda a, b: a.join(b, "lateness_hours", "left"), [dropped, lost, peak], hours)
    return joined.select("lateness_hours", *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                                             for c in ("dropped", "lost", "stale", "peak_keys")])
