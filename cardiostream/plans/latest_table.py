"""Named queries over the stored latest table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.labels import gender_label
from ..operators import quality
from ..operators.incremental import high_water_mark
from ..operators.latest import dedupe_snapshots
from ..schema import LATEST_COLUMNS
from ..session import job_folder
from ..sinks.writers import UpsertTable
from ..sources.tables import read_footers, table_path
from .common import load
from .topic import latest_exam_rows

KEY = ["window_start", "id"]


def _latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "latest_exams")


def latest_table_high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Largest subject id stored in the latest table (NULL when there is none)."""
    return high_water_mark(read_footers(spark, table_path(tables_dir, "latest_exams")))


def latest_table_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(window, id) keys stored more than once, with their distinct arrival times."""
    return quality.duplicate_keys(_latest(spark, tables_dir), KEY)


def latest_snapshot_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest table rewritten with one row per key: its newest stored row.

    The result is written as a new version of an upsert table in the job
    folder and read back from there.
    """
    rows = dedupe_snapshots(_latest(spark, tables_dir), KEY)
    table = UpsertTable(spark, job_folder(spark, "latest_snapshot_dedup"), KEY)
    table.overwrite(rows)
    return table.read().select(*LATEST_COLUMNS)


def dashboard_on_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct subjects per (arrival window, gender label) in the latest table."""
    latest = _latest(spark, tables_dir).where(F.col("id").isNotNull())
    return (latest.groupBy("window_start", gender_label("gender").alias("gender"))
            .agg(F.count_distinct("id").alias("subjects")))


def latest_exam_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored latest table after merging the latest rows computed from the topic.

    Stored rows whose (window_start, id) is recomputed are replaced, NULL id
    matching NULL id; the merge lands as one new table version.
    """
    table = UpsertTable(spark, job_folder(spark, "latest_exam_upsert"), KEY)
    stored = _latest(spark, tables_dir).select(*LATEST_COLUMNS)
    table.upsert(latest_exam_rows(spark, tables_dir), base=stored)
    return table.read().select(*LATEST_COLUMNS)
