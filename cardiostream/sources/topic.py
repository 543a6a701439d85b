"""Topic readers: Kafka, or messages already landed as Parquet in the envelope schema.

Both give the same envelope columns (``key, value, topic, partition,
offset, timestamp, timestampType``), so every operator downstream works on
either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..schema import ENVELOPE_SCHEMA


def kafka_source_options(servers: str, topic: str, start: str = "earliest",
                         max_offsets_per_trigger: int | None = None,
                         min_partitions: int | None = None, **options: str) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscribed topic.

    ``start`` may be ``earliest``, ``latest`` or a JSON offset map (see
    :func:`cardiostream.operators.progress.starting_offsets`); it applies only
    when the query has no checkpoint yet.  ``max_offsets_per_trigger`` bounds
    a micro-batch (back-pressure); ``min_partitions`` splits the offset ranges
    of a topic with few partitions over more tasks.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start}
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    if min_partitions:
        opts["minPartitions"] = str(min_partitions)
    opts.update({k: str(v) for k, v in options.items()})
    return opts


def read_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
               max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
               **options: str) -> DataFrame:
    """Subscribe to ``topic`` as a stream (see :func:`kafka_source_options`)."""
    opts = kafka_source_options(servers, topic, start, max_offsets_per_trigger, min_partitions, **options)
    return spark.readStream.format("kafka").options(**opts).load()


def read_topic_batch(spark: SparkSession, servers: str, topic: str, start: str = "earliest",
                     end: str = "latest", **options: str) -> DataFrame:
    """Read a bounded range of ``topic`` as a batch frame; commits nothing."""
    opts = kafka_source_options(servers, topic, start, endingOffsets=end, **options)
    return spark.read.format("kafka").options(**opts).load()


def landed_topic(spark: SparkSession, path: str) -> DataFrame:
    """Messages landed as Parquet in the envelope schema, as a batch frame."""
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)


def landed_topic_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages landed as Parquet files under ``folder``, as a stream.

    New files become new micro-batches.  ``file_glob`` picks the files of
    one topic when the folder holds other tables too.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)
