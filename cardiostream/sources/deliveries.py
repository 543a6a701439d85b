"""Deliveries of a topic as a stream whose position is the delivery number.

A file stream takes files in the order of their modification times, which copying or
restoring a folder changes.  Here the stream itself carries only delivery numbers, in
ascending order; a micro-batch then reads the rows of its deliveries from their table,
with a filter that reaches the scan.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

#: Deliveries that one micro-batch takes at most.
PER_BATCH = 50


class _Reader(SimpleDataSourceStreamReader):
    def __init__(self, numbers: list[int], per_batch: int):
        self.numbers = numbers
        self.per_batch = per_batch

    def initialOffset(self) -> dict:
        return {"after": min(self.numbers, default=0) - 1}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        found = [n for n in self.numbers if n > start["after"]][: self.per_batch]
        return iter([(n,) for n in found]), {"after": found[-1] if found else start["after"]}

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(n,) for n in self.numbers if start["after"] < n <= end["after"]])


class DeliveryNumbers(DataSource):
    """Source `delivery_numbers`; options: `numbers` (a JSON list) and `perbatch`."""

    @classmethod
    def name(cls) -> str:
        return "delivery_numbers"

    def schema(self) -> str:
        return "delivery long"

    def simpleStreamReader(self, schema) -> SimpleDataSourceStreamReader:
        return _Reader(sorted(json.loads(self.options["numbers"])), int(self.options["perbatch"]))


def delivery_numbers(deliveries: DataFrame) -> list[int]:
    """Numbers of the deliveries there are, ascending; one number for each comes to the driver."""
    return sorted(row[0] for row in deliveries.select("delivery").distinct().collect())


def delivery_stream(spark: SparkSession, numbers: list[int], per_batch: int = PER_BATCH) -> DataFrame:
    """The delivery numbers as a stream, at most `per_batch` in a micro-batch.

    Deliveries that arrive later are seen by the next query that starts from the same
    checkpoint, which goes on behind the last number it has processed.
    """
    spark.dataSource.register(DeliveryNumbers)
    return (spark.readStream.format("delivery_numbers")
            .option("numbers", json.dumps(numbers)).option("perbatch", per_batch).load())


def delivered(deliveries: DataFrame, batch: DataFrame) -> DataFrame:
    """Rows of the deliveries whose numbers a micro-batch brings."""
    low, high = batch.agg(F.min("delivery"), F.max("delivery")).first()
    return deliveries.where(F.col("delivery").between(low, high))
