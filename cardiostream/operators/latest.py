"""Newest record per key and time window, and window counts.

The winner of a group is chosen by ``max_by`` over an ordering struct, so
the aggregation is partial (map-side) and a hot subject is reduced to one
row per task before the shuffle.  The same expressions run as a streaming
aggregation with a watermark.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import LATEST_COLUMNS

WINDOW = "48 hours"


def time_window(ts: Column | str = "etl_time", size: str = WINDOW, slide: str | None = None) -> Column:
    """Half-open window of ``ts`` aligned to 1970-01-01 UTC; tumbling when ``slide`` is None."""
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def window_start(ts: Column | str = "etl_time", size: str = WINDOW) -> Column:
    """Start of the tumbling window holding ``ts``."""
    return time_window(ts, size).start


def window_start_of(ts: Column | str = "etl_time", size: str = WINDOW) -> Column:
    """Start of the tumbling window holding ``ts``, by arithmetic on microseconds.

    Equal to ``window_start`` for batch frames; usable several times in one
    expression (for example to compare the windows of two timestamps).
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    width = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL '{size}'"))
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, width))


def with_lateness(stream: DataFrame, ts: str = "etl_time", delay: str = "0 minutes") -> DataFrame:
    """Declare the event-time watermark; zero delay closes a window at its end."""
    return stream.withWatermark(ts, delay)


def latest_per_key(rows: DataFrame, keys: Sequence[str] = ("id",), ts: str = "etl_time",
                   size: str = WINDOW, ties: Sequence[str] = ("partition", "offset"),
                   columns: Sequence[str] | None = None, window_col: str = "window_start",
                   drop_late: bool = True) -> DataFrame:
    """Newest row per (window of ``ts``, ``keys``), whole, NULL fields included.

    The newest ``ts`` wins; equal times go to the larger ``ties`` values in
    order.  ``columns`` are the row columns kept (default: all but ``ties``).
    NULL keys form one group.  Works on batch and streaming frames.  On a
    stream in update mode, ``drop_late=False`` groups by the window's start as a
    plain time, which the watermark does not close: late rows still count, and
    the state keeps every group.
    """
    cols = list(columns) if columns is not None else [c for c in rows.columns if c not in ties]
    order = F.struct(F.col(ts), *[F.col(t) for t in ties])
    if not drop_late:
        agg = rows.groupBy(window_start_of(ts, size).alias(window_col), *keys).agg(
            F.max_by(F.struct(*cols), order).alias("_row"))
        return agg.select(window_col, *[F.col(f"_row.{c}").alias(c) for c in cols])
    agg = (rows.groupBy(time_window(ts, size).alias("_window"), *keys)
           .agg(F.max_by(F.struct(*cols), order).alias("_row")))
    return agg.select(F.col("_window.start").alias(window_col),
                      *[F.col(f"_row.{c}").alias(c) for c in cols])


def latest_table_rows(keyed: DataFrame, size: str = WINDOW, drop_late: bool = True) -> DataFrame:
    """Latest-table layout (``window_start, id, etl_time ... time``) from keyed rows."""
    return latest_per_key(keyed, size=size, drop_late=drop_late).select(*LATEST_COLUMNS)


def latest_overall(rows: DataFrame, key: str = "id", ts: str = "etl_time",
                   ties: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """Newest row per key over all time (no window), with its tie columns."""
    cols = [c for c in rows.columns if c != key]
    order = F.struct(F.col(ts), *[F.col(t) for t in ties])
    return (rows.where(F.col(key).isNotNull()).groupBy(key)
            .agg(F.max_by(F.struct(*cols), order).alias("_row"))
            .select(key, "_row.*"))


def window_counts(rows: DataFrame, keys: Sequence[str] = ("id",), ts: str = "etl_time",
                  size: str = WINDOW, name: str = "records") -> DataFrame:
    """Number of rows per (window start, ``keys``)."""
    return (rows.groupBy(time_window(ts, size).alias("_window"), *keys)
            .agg(F.count(F.lit(1)).alias(name))
            .select(F.col("_window.start").alias("window_start"), *keys, name))


def newest_first(rows: DataFrame, ts: str = "etl_time", size: str = WINDOW,
                 ties: Sequence[str] = ("partition", "offset")) -> list[Column]:
    """Sort order of the latest job: window ascending, then newest first."""
    return [window_start(ts, size).asc(), F.col(ts).desc(), *[F.col(t).desc() for t in ties]]


def dedupe_snapshots(latest: DataFrame, keys: Sequence[str] = ("window_start", "id"),
                     ts: str = "etl_time") -> DataFrame:
    """One stored row per key: a row with the largest ``ts`` (whole, any of equals)."""
    cols = [c for c in latest.columns if c not in keys]
    return (latest.groupBy(*keys)
            .agg(F.max_by(F.struct(*cols), F.col(ts)).alias("_row"))
            .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in cols])
            .select(*latest.columns))


def merge_latest(stored: DataFrame, updates: DataFrame,
                 keys: Sequence[str] = ("window_start", "id")) -> DataFrame:
    """Stored rows whose key is not in ``updates`` (null-safe), plus every update row."""
    cond = [stored[k].eqNullSafe(updates[k]) for k in keys]
    kept = stored.join(updates.select(*keys), cond, "left_anti")
    return kept.unionByName(updates.select(*stored.columns))


def changed_rows(updates: DataFrame, stored: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Rows of ``updates`` whose key is not stored yet, or stored with a row that is smaller in ``order``.

    Keys match null-safely.
    """
    order = F.struct(*order)
    known = stored.select(*[F.col(k).alias(f"_{k}") for k in keys], order.alias("_stored"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys]
    newer = F.col("_stored").isNull() | (order > F.col("_stored"))
    return updates.join(known, same, "left").where(newer).select(*updates.columns)
