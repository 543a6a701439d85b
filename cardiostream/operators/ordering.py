"""Global ordering with dense 1-based positions, computed without a single-task window."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column], buckets: Sequence[tuple[Column, bool]],
                  name: str = "position", counted: DataFrame | None = None) -> DataFrame:
    """Add ``name`` = 1-based place of each row in ``order`` over the whole frame.

    ``buckets`` are coarse keys, each with its direction (True = ascending),
    such that sorting by them is consistent with ``order`` (for example the
    window start, then the arrival minute of a time sorted newest first).
    Rows are numbered inside their bucket by a window partitioned by the
    bucket, and each bucket's starting position comes from a running sum
    over the per-bucket counts, a table with one row per bucket.  Everything
    is deterministic, so a retried task gives the same positions; rows that
    tie on every order column take adjacent positions.  ``counted`` may give the
    same rows before costly columns were added, to count the buckets from.
    """
    keys = [f"_b{i}" for i in range(len(buckets))]
    tags = [expr.alias(k) for k, (expr, _) in zip(keys, buckets)]
    tagged = df.select("*", *tags)
    bucket_order = [F.col(k).asc() if asc else F.col(k).desc() for k, (_, asc) in zip(keys, buckets)]
    sizes = (df if counted is None else counted).select(*tags).groupBy(*keys).agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select(*keys, F.coalesce(
        F.sum("_size").over(Window.orderBy(*bucket_order).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_start"))
    local = tagged.withColumn("_rn", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return (local.join(starts, keys)
            .withColumn(name, (F.col("_start") + F.col("_rn")).cast("long"))
            .drop(*keys, "_start", "_rn"))
