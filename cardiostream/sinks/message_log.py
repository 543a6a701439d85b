"""A table that holds every message of a topic once, however often it is delivered."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART = ["topic", "partition"]
MESSAGE = [*PART, "offset"]
#: About as many rows of a batch are searched for copies, and written, by one task.
TASK_ROWS = 200_000


class MessageLog:
    """Rows with a position (topic, partition, offset), each position once.

    Every write is a folder of its own.  It counts once its entry is in the index, which
    names the stream and the batch behind it and the range of offsets that it holds in
    each topic partition.  A batch that is sent again changes nothing, and a write that
    fails leaves no rows.  Earlier rows are searched for copies only where their ranges
    reach the batch's offsets, so a batch of new messages reads none of them.
    """

    INDEX = "write string, stream string, batch_id long, topic string, partition int, low long, high long"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def index(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.INDEX).parquet(f"{self.path}/index")
        except AnalysisException:
            return self.spark.createDataFrame([], self.INDEX)

    def read(self) -> DataFrame | None:
        """All rows, or None before the first write."""
        try:
            rows = self.spark.read.parquet(f"{self.path}/data")
        except AnalysisException:
            return None
        return rows.join(self.index().select("write").distinct(), "write", "left_semi").drop("write")

    def writes_to_search(self, rows: DataFrame) -> list[str]:
        """Earlier writes that may hold a position of `rows`."""
        index = self.index().where("topic IS NOT NULL")
        tops = index.groupBy(*PART).agg(F.max("high").alias("top"))
        # One row per topic partition: sent to every task, so that the batch itself is not shuffled.
        seen = (rows.join(F.broadcast(tops), PART).where("offset <= top")
                .groupBy(*PART).agg(F.min("offset").alias("first"), F.max("offset").alias("last")))
        hits = index.join(seen, PART).where("low <= last AND high >= first")
        return [row[0] for row in hits.select("write").distinct().collect()]

    def append(self, rows: DataFrame, stream: str | None = None, batch_id: int | None = None,
               earliest_by: str | None = None) -> None:
        """Add the rows whose positions are not in the log yet.

        Of rows with equal positions one is kept: that with the smallest `earliest_by`,
        or any of them, since copies of a message are alike.
        """
        rows.persist()
        try:
            # A task's memory grows with its rows, so a larger batch is dealt to more tasks.
            dealt = rows.repartition(rows.count() // TASK_ROWS + 1, *MESSAGE)
            if earliest_by:
                rest = F.struct(*[c for c in rows.columns if c not in MESSAGE])
                new = dealt.groupBy(*MESSAGE).agg(F.min_by(rest, earliest_by).alias("_r")).select(*MESSAGE, "_r.*")
            else:
                new = dealt.dropDuplicates(MESSAGE)
            searched = self.writes_to_search(rows)
            if searched:
                known = self.spark.read.parquet(f"{self.path}/data").where(F.col("write").isin(searched))
                new = new.join(known.select(*MESSAGE), MESSAGE, "left_anti")
            write = f"w{uuid.uuid4().hex}"
            new.select(*rows.columns).write.parquet(f"{self.path}/data/write={write}")
            # Where no earlier rows were left out, the batch still in memory has the positions that were written.
            written = self.spark.read.parquet(f"{self.path}/data/write={write}") if searched else rows
            ranges = written.groupBy(*PART).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
            # The entry of a batch that brought nothing new has no ranges.
            entry = self.spark.range(1).select(F.lit(write).alias("write"), F.lit(stream).cast("string").alias("stream"),
                                               F.lit(batch_id).cast("long").alias("batch_id"))
            entry.join(ranges, how="left").coalesce(1).write.mode("append").parquet(f"{self.path}/index")
        finally:
            rows.unpersist()

    def batch_sink(self, earliest_by: str | None = None) -> Callable[[DataFrame, int], None]:
        """``foreachBatch`` sink that appends each batch of a stream once."""
        def sink(batch: DataFrame, batch_id: int) -> None:
            stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
            if self.index().where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty():
                self.append(batch, stream, batch_id, earliest_by)
        return sink
