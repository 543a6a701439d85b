"""Table and file readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_footers(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet table whose smallest and largest numbers and row counts come from the file footers.

    Ask for them with an aggregation of whole columns, without a filter: Spark then reads
    no data.  The frame belongs to a session of its own, in which this is switched on.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "UTC")
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session.read.parquet(path)


def jdbc_options(url: str, table: str, user: str | None = None, password: str | None = None,
                 driver: str | None = None, **extra) -> dict[str, str]:
    """Connection options shared by the JDBC reader and writer."""
    opts = {"url": url, "dbtable": table}
    for key, value in (("user", user), ("password", password), ("driver", driver)):
        if value is not None:
            opts[key] = value
    opts.update({k: str(v) for k, v in extra.items() if v is not None})
    return opts


def jdbc_scan_options(url: str, table: str, partition_column: str | None = None,
                      lower: int | None = None, upper: int | None = None, partitions: int = 1,
                      **connection) -> dict[str, str]:
    """JDBC scan options; with ``partition_column`` the table is read in ``partitions`` ranges."""
    opts = jdbc_options(url, table, **connection)
    if partition_column:
        opts.update({"partitionColumn": partition_column, "lowerBound": str(lower),
                     "upperBound": str(upper), "numPartitions": str(partitions)})
    return opts


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None,
              **connection) -> DataFrame:
    """Scan a database table; with ``partition_column`` the scan runs in parallel ranges."""
    opts = jdbc_scan_options(url, table, partition_column, lower, upper,
                             partitions or spark.sparkContext.defaultParallelism, **connection)
    return spark.read.format("jdbc").options(**opts).load()


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Whole lines of text files: ``line_no, file_name, value``.

    Line numbers ascend within a file and are the same whenever the same files are
    read with the same split size; they have gaps between splits.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.input_file_name().alias("file_name"), "value")
