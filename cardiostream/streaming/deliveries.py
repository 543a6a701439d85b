"""Jobs over a topic that arrives in numbered deliveries, run for a limited time and resumed later.

How deliveries fall into micro-batches changes none of the results: a batch may be cut
short, sent again or grouped anew.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.latest import WINDOW, latest_per_key
from ..operators.records import parse_keyed, parse_log
from ..schema import KEYED_COLUMNS
from ..sinks.message_log import MESSAGE, MessageLog
from ..sinks.writers import UpsertTable, latest_windows
from ..sources.deliveries import PER_BATCH, delivered, delivery_numbers, delivery_stream
from .runner import start

#: Hours that a message may be behind the newest one before its delivery.
LATENESS_HOURS = 96
#: Which of two messages of the same time is the newer one.
TIES = ["partition", "offset", "topic", "delivery"]


def run_deliveries(deliveries: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
                   every: str = "1 second", limit: float = 30, per_batch: int = PER_BATCH,
                   query_name: str | None = None) -> bool:
    """Give `sink` the rows of the deliveries not processed yet, in ascending order of their number.

    Returns True when all are processed.  After `limit` seconds no further micro-batch
    begins and the result is False; the next run from the same checkpoint goes on there.
    A run always takes at least one, so that runs get ahead however slowly they start.
    """
    end, begun, stopped = time.monotonic() + limit, [], []

    def in_time(batch: DataFrame, batch_id: int) -> None:
        if begun and time.monotonic() > end:
            stopped.append(batch_id)
            raise TimeoutError("the run's time is over; the next run takes this batch")
        begun.append(batch_id)
        sink(delivered(deliveries, batch), batch_id)

    numbers = delivery_stream(deliveries.sparkSession, delivery_numbers(deliveries), per_batch)
    query = start(numbers, in_time, checkpoint, every=every, query_name=query_name)
    try:
        query.processAllAvailable()
    except StreamingQueryException:
        if not stopped:
            raise
    finally:
        query.stop()
    return not stopped


def ingest_deliveries(deliveries: DataFrame, log: MessageLog, checkpoint: str, **run) -> bool:
    """Append to the exam log every message that no earlier delivery held, once; see :func:`run_deliveries`."""
    append = log.batch_sink(earliest_by="delivery")

    def sink(rows: DataFrame, batch_id: int) -> None:
        append(parse_log(rows, keep=["delivery", *MESSAGE]), batch_id)

    return run_deliveries(deliveries, sink, checkpoint, query_name="exam_ingest", **run)


def delivery_report(deliveries: DataFrame, log: DataFrame) -> DataFrame:
    """Per delivery: rows received, messages written to the log, repeats, and the log's rows after it."""
    received = deliveries.groupBy("delivery").agg(F.count(F.lit(1)).alias("received"))
    written = log.groupBy("delivery").agg(F.count(F.lit(1)).alias("written"))
    after = F.sum("written").over(Window.orderBy("delivery"))  # one row per delivery
    return (received.join(written, "delivery", "left").withColumn("written", F.coalesce("written", F.lit(0)))
            .select("delivery", "received", "written", (F.col("received") - F.col("written")).alias("repeated"),
                    after.alias("log_rows")))


def time_before(deliveries: DataFrame, known: Column | None = None) -> DataFrame:
    """Per delivery: `ahead`, the largest timestamp of all smaller ones, and `reached`, that after it.

    `known` is the largest timestamp of deliveries that are not in the table.
    """
    known = F.lit(None).cast("timestamp") if known is None else known
    newest = deliveries.groupBy("delivery").agg(F.max("timestamp").alias("_t"))
    order = Window.orderBy("delivery")  # one row per delivery
    earlier = F.max("_t").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return newest.select("delivery", F.greatest(earlier, known).alias("ahead"),
                         F.greatest(F.max("_t").over(order), known).alias("reached"))


def latest_deliveries(deliveries: DataFrame, table: UpsertTable, checkpoint: str,
                      lateness_hours: int = LATENESS_HOURS, **run) -> bool:
    """Keep the newest record per (window, id) in `table`, leaving out messages that come too late.

    A message is too late when it is more than `lateness_hours` older than the newest one
    of all earlier deliveries.  The table is the job's only state, dealt into its windows:
    a batch reads and rewrites those that its messages fall in, all of them still open (see
    :func:`open_windows`), and emits only rows that are new or newer than the stored ones.
    """
    def sink(rows: DataFrame, batch_id: int) -> None:
        stream = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
        if table.has_batch(stream, batch_id):
            return
        reached = F.lit(newest_time(table)).cast("timestamp")
        late = F.col("timestamp") < F.col("ahead") - F.expr(f"INTERVAL {lateness_hours} HOURS")
        fresh = rows.join(F.broadcast(time_before(rows, reached)), "delivery").where(~F.coalesce(late, F.lit(False)))
        newest = latest_per_key(parse_keyed(fresh, keep=TIES), ties=TIES, columns=[*KEYED_COLUMNS, *TIES])
        table.upsert(newest, stream=stream, batch_id=batch_id)

    return run_deliveries(deliveries, sink, checkpoint, query_name="exam_latest", **run)


def delayed_latest_table(spark: SparkSession, path: str) -> UpsertTable:
    """The table at `path` for :func:`latest_deliveries`."""
    return latest_windows(spark, path, order=["etl_time", *TIES])


def newest_time(table: UpsertTable) -> dt.datetime | None:
    """The newest arrival time in a latest table, which lies in its last window; None if it is empty."""
    parts = table.parts()
    return table.spark.read.parquet(parts[max(parts)]).agg(F.max("etl_time")).first()[0] if parts else None


def open_windows(table: UpsertTable, lateness_hours: int = LATENESS_HOURS) -> list[int]:
    """Windows that messages in time can still change; the job never reads the others again."""
    reached = newest_time(table)
    size = F.unix_seconds(F.timestamp_seconds(F.lit(0)) + F.expr(f"INTERVAL {WINDOW}"))
    if reached is None:
        return []
    since = table.spark.range(1).select(F.unix_seconds(F.lit(reached)) - lateness_hours * 3600 - size).first()[0]
    return sorted(window for window in table.parts() if window > since)
