"""Shared helpers of the named queries: table access and the UTC clock."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import use_utc
from ..sources.tables import read_table


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``tables_dir``; pins the session clock to UTC first."""
    use_utc(spark)
    return read_table(spark, tables_dir, name)


#: Session setting: into how many partitions a topic is dealt before its lines are parsed.
#: Unset, a topic is parsed in the splits in which it is read, which suits any large one.
PARSE_PARTITIONS = "spark.cardiostream.parsePartitions"


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``df`` hash-spread on ``keys`` when the session sets :data:`PARSE_PARTITIONS`."""
    count = df.sparkSession.conf.get(PARSE_PARTITIONS, None)
    return df.repartition(int(count), *keys) if count else df


def load_spread(spark: SparkSession, tables_dir: str, name: str, keys: Sequence[str]) -> DataFrame:
    """Like :func:`load`, with its rows dealt out by :func:`spread`.

    Per-row parsing of wire lines is CPU-bound; a small table stored as a single
    row group would otherwise be parsed by one task.
    """
    return spread(load(spark, tables_dir, name), keys)
