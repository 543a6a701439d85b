"""Reading the document tables, and cutting a plan at a table written to shared storage."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import job_folder

#: Rows of two 64-bit numbers that a broadcast may hold: about 16 MB.
BROADCAST_ROWS = 1_000_000


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written once to a new folder of the shared storage and read back.

    Later steps read the files, so nothing is computed twice and the loss of an
    executor costs only the tasks it was running.
    """
    path = job_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Hint a broadcast of narrow rows when a count shows that they are few; else leave Spark to shuffle."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups, with the row where each group starts and the end.

    Input rows must be sorted by `key`, a column of integers without nulls.
    """
    rest: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        keys = table.column(key).to_numpy()
        return np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1, len(keys)]

    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        rest.append(batch)
        if len(rest) > 1 and keys[-1].as_py() == rest[0].column(key)[-1].as_py():
            continue  # the open group goes on beyond this batch
        table = pa.Table.from_batches(rest)
        starts = cut(table)
        last = int(starts[-2])
        if last:
            yield table.slice(0, last), starts[:-1]
        rest = table.slice(last).combine_chunks().to_batches()
    if rest:
        table = pa.Table.from_batches(rest)
        yield table, cut(table)
