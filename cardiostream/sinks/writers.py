"""Sinks for micro-batches and batch frames.

A sink for ``foreachBatch`` is a callable ``(batch_df, batch_id) -> None``.

* :func:`append_parquet` / :func:`jdbc_append` append every batch
  (at-least-once: a replayed batch is written again).
* :class:`~cardiostream.sinks.message_log.MessageLog` appends every message once.
* :class:`UpsertTable` replaces rows by key; readers see the newest complete table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from ..operators.latest import changed_rows, merge_latest
from ..sources.tables import jdbc_options, read_footers

BatchSink = Callable[[DataFrame, int], None]


def append_parquet(path: str, partition_by: Sequence[str] = ()) -> BatchSink:
    """Append each micro-batch to a Parquet folder."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
    return sink


def jdbc_append(url: str, table: str, user: str | None = None, password: str | None = None,
                driver: str | None = None, batch_size: int = 1000,
                partitions: int | None = None) -> BatchSink:
    """Append each micro-batch to a database table, one connection per partition."""
    opts = jdbc_options(url, table, user, password, driver, batchsize=batch_size, numPartitions=partitions)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.format("jdbc").mode("append").options(**opts).save()
    return sink


def record_progress(batch: DataFrame, batch_id: int, progress_path: str, query_name: str) -> None:
    """Append the read progress of a written batch: one row per topic partition.

    Rows are ``query_name, batch_id, topic, partition, end_offset`` (the next
    offset to read) and ``committed_at``.  The newest batch of a partition is
    its committed position, from which a restarted reader resumes.  The batch
    must carry ``topic, partition, offset``.
    """
    (batch.groupBy("topic", "partition")
     .agg((F.max("offset") + 1).alias("end_offset"))
     .select(F.lit(query_name).alias("query_name"), F.lit(batch_id).cast("long").alias("batch_id"),
             "topic", "partition", "end_offset", F.current_timestamp().alias("committed_at"))
     .write.mode("append").parquet(progress_path))


def recording_progress(sink: BatchSink, progress_path: str, query_name: str) -> BatchSink:
    """Wrap ``sink`` so each batch's read progress is appended after it is written.

    The batch is cached while both read it.
    """
    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            sink(batch, batch_id)
            record_progress(batch, batch_id, progress_path, query_name)
        finally:
            batch.unpersist()
    return wrapped


class UpsertTable:
    """A Parquet table replaced by key, which rewrites only the parts that an upsert touches.

    `part` deals the rows into parts by a whole number that follows from their keys, such
    as the start of their window; without it the table is one part.  Every write makes a
    new folder, with a folder inside for each part it replaces, and counts once its entry
    is in the ``_versions`` log, so a write that fails leaves the table that was there.
    The log also names the stream and the batch behind a write: a batch that is sent again
    after it was logged changes nothing, and a stream with a new checkpoint, whose batch
    numbers start anew, is another stream.  Keys match null-safely.  With `order`, a stored
    row gives way only to one that is larger in these columns.

    Files that this object wrote are removed `keep_versions` writes after others took
    their place; readers have until then to finish.
    """

    LOG = ("version long, part long, folder string, whole boolean, stream string, batch_id long, "
           "committed_at timestamp")

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str], part: Column | None = None,
                 order: Sequence[str] = (), keep_versions: int = 2):
        self.spark = spark
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.one_part = part is None
        self.part = F.lit(0) if self.one_part else part
        self.order = list(order)
        self.keep_versions = keep_versions
        self._own: set[str] = set()
        self._replaced: list[list[str]] = []

    def _log(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.LOG).parquet(f"{self.path}/_versions")
        except AnalysisException:
            return self.spark.createDataFrame([], self.LOG)

    def parts(self) -> dict[int, str]:
        """Folder of every part; the parts are few enough for the driver."""
        log = self._log()
        since = log.agg(F.coalesce(F.max(F.when(F.col("whole"), F.col("version"))), F.lit(0))).scalar()
        newest = log.where(F.col("version") >= since).groupBy("part").agg(F.max_by("folder", "version"))
        return {part: f"{self.path}/{folder}/part={part}" for part, folder in newest.collect()}

    def read(self) -> DataFrame | None:
        """Rows of the table, or None before the first write."""
        folders = self.parts().values()
        return self.spark.read.parquet(*folders) if folders else None

    def _parts_of(self, rows: DataFrame) -> list[int]:
        return [row[0] for row in rows.select(self.part.cast("long")).distinct().collect()]

    def _write(self, rows: DataFrame, whole: bool, stream: str | None, batch_id: int | None, touched: list[int],
               before: dict[int, str]) -> None:
        folder, dealt = f"data-{uuid.uuid4().hex}", rows.withColumn("part", self.part.cast("long"))
        if touched:
            dealt.hint("rebalance", F.col("part")).write.partitionBy("part").parquet(f"{self.path}/{folder}")
        elif whole:  # a table of one part, which has columns even without rows
            rows.write.parquet(f"{self.path}/{folder}/part=0")
            touched = [0]
        else:
            return
        last = self._log().agg(F.max("version")).first()[0] or 0
        entry = self.spark.range(1).select(
            F.lit(last + 1).cast("long").alias("version"), F.explode(F.lit(touched).cast("array<long>")).alias("part"),
            F.lit(folder).alias("folder"), F.lit(whole).alias("whole"),
            F.lit(stream).cast("string").alias("stream"), F.lit(batch_id).cast("long").alias("batch_id"),
            F.current_timestamp().alias("committed_at"))
        entry.write.mode("append").parquet(f"{self.path}/_versions")
        self._own.update(f"{self.path}/{folder}/part={part}" for part in touched)
        self._replaced.append([old for part, old in before.items() if (whole or part in touched) and old in self._own])
        if len(self._replaced) > self.keep_versions:
            remove_folders(self.spark, self._replaced.pop(0))

    def overwrite(self, rows: DataFrame, stream: str | None = None, batch_id: int | None = None) -> None:
        """Replace the whole table by ``rows``."""
        if self.one_part:  # its rows go to one folder, so they are written from the tasks that hold them
            self._write(rows, True, stream, batch_id, [], self.parts())
            return
        rows.persist()  # read for its parts and for its rows
        try:
            self._write(rows, True, stream, batch_id, self._parts_of(rows), self.parts())
        finally:
            rows.unpersist()

    def upsert(self, updates: DataFrame, base: DataFrame | None = None, stream: str | None = None,
               batch_id: int | None = None) -> None:
        """Replace rows whose key is in ``updates`` and add the rest; without updates nothing is written.

        ``base`` is the table to merge into, by default the one here.
        """
        updates.persist()
        try:
            if base is not None:
                self.overwrite(merge_latest(base, updates.select(*base.columns), self.keys), stream, batch_id)
                return
            touched, parts = self._parts_of(updates), self.parts()
            folders = [parts[part] for part in touched if part in parts]
            if folders:
                stored = self.spark.read.parquet(*folders)
                if self.order:
                    changed = changed_rows(updates, stored, self.keys, self.order)
                    changed.persist()
                    updates.unpersist()
                    updates, touched = changed, self._parts_of(changed)
                rows = merge_latest(stored.where(self.part.cast("long").isin(touched)), updates.select(*stored.columns), self.keys)
            if touched:
                self._write(rows if folders else updates, False, stream, batch_id, touched, parts)
        finally:
            updates.unpersist()

    def batch_sink(self, mode: str = "upsert") -> BatchSink:
        """``foreachBatch`` sink that writes each batch of a stream once."""
        def sink(batch: DataFrame, batch_id: int) -> None:
            stream = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""
            if not self.has_batch(stream, batch_id):
                write = self.overwrite if mode == "overwrite" else self.upsert
                write(batch, stream=stream, batch_id=batch_id)
        return sink

    def has_batch(self, stream: str, batch_id: int) -> bool:
        """Whether this batch of a stream has been written."""
        return not self._log().where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).isEmpty()


def latest_windows(spark: SparkSession, path: str, order: Sequence[str] = ()) -> UpsertTable:
    """The latest table at `path`, one row per (window_start, id), with each window as a part of its own."""
    return UpsertTable(spark, path, ["window_start", "id"], part=F.unix_seconds("window_start"), order=order)


def remove_folders(spark: SparkSession, folders: Sequence[str]) -> None:
    """Remove folders that the caller wrote itself, on whatever storage they lie."""
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def topic_messages(lines: DataFrame, value: str = "value") -> DataFrame:
    """Lines as keyless messages: ``key`` NULL, ``value`` the line's UTF-8 bytes, unchanged."""
    return lines.select(F.lit(None).cast("binary").alias("key"), F.encode(F.col(value), "UTF-8").alias("value"))


def write_topic(lines: DataFrame, servers: str, topic: str, value: str = "value") -> None:
    """Send each line unchanged as a keyless UTF-8 message."""
    (topic_messages(lines, value).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def landed_topic_end(spark: SparkSession, path: str) -> int:
    """The next offset of a landed topic in partition 0, from the statistics in its files; 0 before any message."""
    try:
        rows = read_footers(spark, path)
    except AnalysisException:
        return 0
    last = rows.agg(F.max("offset")).first()[0]
    return 0 if last is None else last + 1


def append_landed_topic(lines: DataFrame, path: str, topic: str, value: str = "value") -> None:
    """Land lines as keyless UTF-8 messages in the envelope layout, in partition 0.

    Offsets go on from the largest one landed so far; like a broker's, they
    ascend and may have gaps.
    """
    first = landed_topic_end(lines.sparkSession, path)
    (topic_messages(lines, value)
     .select("key", "value", F.lit(topic).alias("topic"), F.lit(0).alias("partition"),
             (F.monotonically_increasing_id() + F.lit(first)).alias("offset"),
             F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
     .write.mode("append").parquet(path))
