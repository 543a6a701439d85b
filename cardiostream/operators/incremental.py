"""Incremental extracts from the record file: id ranges, cursors and slices.

A slice is chosen by comparing line ids with the saved cursor; the cursor
is a one-row scalar subquery, so no value passes through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.parsing import first_field, to_int

STEP = 50
LITERAL_WIDTH = 20
LITERAL_CAP = 50


def with_line_id(lines: DataFrame, value: str = "value", sep: str = ",") -> DataFrame:
    """Add ``id``: the text before the first ``sep`` read by the integer rule."""
    return lines.withColumn("id", to_int(first_field(value, sep)))


def id_range(df: DataFrame, lower: Column | int, upper: Column | int, key: str = "id") -> DataFrame:
    """Rows with ``lower < key < upper`` (both bounds exclusive)."""
    return df.where((F.col(key) > lower) & (F.col(key) < upper))


def high_water_mark(df: DataFrame, key: str = "id", name: str = "max_id") -> DataFrame:
    """Largest non-NULL ``key`` as int; NULL for an empty table."""
    return df.agg(F.max(key).cast("int").alias(name))


def current_cursor(cursors: DataFrame) -> Column:
    """Cursor of the run with the largest ``run_id``, as a scalar subquery."""
    return cursors.agg(F.max_by("cursor", "run_id")).scalar()


def next_slice(lines: DataFrame, cursor: Column, step: int = STEP) -> DataFrame:
    """Gap-free slice ``cursor <= id < cursor + step``; lines without an id never match."""
    return lines.where((F.col("id") >= cursor) & (F.col("id") < cursor + F.lit(step)))


def cap_rows(df: DataFrame, n: int, order: list[str]) -> DataFrame:
    """First ``n`` rows in ``order``."""
    return df.orderBy(*order).limit(n)


def literal_slice(lines: DataFrame, cursor: Column, step: int = STEP, width: int = LITERAL_WIDTH,
                  cap: int = LITERAL_CAP) -> DataFrame:
    """Slice as the minute-by-minute producer sends it.

    The cursor first moves by ``step`` to ``c``; then lines with
    ``c - width < id < c`` in line order, at most ``cap`` of them.
    """
    c = cursor + F.lit(step)
    return cap_rows(id_range(lines, c - F.lit(width), c), cap, ["line_no"])


def all_slices(lines: DataFrame, cursor: Column, step: int = STEP) -> DataFrame:
    """Run number of every line at or above the cursor when publishing until done.

    Run r sends ``cursor + step (r - 1) <= id < cursor + step r``, so the run
    of a line follows from its id alone; no loop over runs is needed.
    """
    run = F.floor((F.col("id") - cursor) / F.lit(step)).cast("long") + F.lit(1)
    return lines.where(F.col("id") >= cursor).withColumn("run", run)


def literal_runs_sent(lines: DataFrame, cursors: DataFrame, width: int = LITERAL_WIDTH,
                      cap: int = LITERAL_CAP) -> DataFrame:
    """Lines each saved cursor ``c`` sent: the first ``cap`` with ``c - width < id < c``.

    Each cursor is expanded into the ``width - 1`` ids its open range holds,
    turning the range condition into an equi-join; the per-run cap is a
    ranking filter that Spark applies partially before the shuffle.
    """
    covered = (cursors.select("run_id", F.explode(
        F.sequence(F.col("cursor") - F.lit(width - 1), F.col("cursor") - F.lit(1))).alias("_id"))
        .select("run_id", F.col("_id").cast("int").alias("id")))
    candidates = lines.where(F.col("id").isNotNull()).join(covered, "id")
    rank = F.row_number().over(Window.partitionBy("run_id").orderBy("line_no"))
    return candidates.withColumn("_rank", rank).where(F.col("_rank") <= cap).drop("_rank")


def unsent_lines(lines: DataFrame, cursors: DataFrame, width: int = LITERAL_WIDTH,
                 cap: int = LITERAL_CAP) -> DataFrame:
    """Lines with ``0 <= id <`` the largest cursor that no literal run sent."""
    top = cursors.agg(F.max("cursor")).scalar()
    sent = literal_runs_sent(lines, cursors, width, cap).select("line_no").distinct()
    return (lines.where((F.col("id") >= 0) & (F.col("id") < top))
            .join(sent, "line_no", "left_anti"))
