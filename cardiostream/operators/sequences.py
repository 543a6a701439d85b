"""Per-key sequences: validity intervals, status changes and late arrivals.

A window function partitioned only by subject puts a hot subject (a third
of the stream, say) into a single task.  These operators split each key's
sequence into buckets of its ordering column, run the window inside
(key, bucket), and stitch the buckets together through a per-(key, bucket)
summary that is at most one row per bucket: the carried value (previous
message, running maximum, rows before) comes from the nearest earlier
non-empty bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Default bucket width for splitting a subject's arrivals: one hour.
BUCKET_MICROS = 3600 * 1_000_000


def time_bucket(ts: Column | str, micros: int = BUCKET_MICROS) -> Column:
    """Bucket number of a timestamp: whole multiples of ``micros`` since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(c) / F.lit(micros)).cast("long")


def order_bucket(ts: Column | str, micros: int = BUCKET_MICROS) -> Column:
    """:func:`time_bucket`, with rows without a time in a bucket before all others.

    It is never NULL, so a join on it puts no filter on one of its sides, and both
    sides can read the same shuffled rows.
    """
    return F.coalesce(time_bucket(ts, micros), F.lit(-2**63))


def validity_intervals(msgs: DataFrame, key: str = "id", ts: str = "etl_time",
                       ties: Sequence[str] = ("partition", "offset"),
                       bucket_micros: int = BUCKET_MICROS, bucket: str | None = None) -> DataFrame:
    """Each message's place in its key's order and the time of the key's next message.

    Output: ``key, *ties, seq, valid_from, valid_to`` (NULL ``valid_to`` for
    the last message).  ``msgs`` holds one row per message; those without a time
    are counted but not returned.  ``bucket`` names a column of ``msgs`` that holds
    the :func:`order_bucket` of ``ts``: rows dealt out by ``key`` and this column
    are not shuffled again.
    """
    order = [F.col(ts), *[F.col(t) for t in ties]]
    rows = msgs.select(key, ts, *ties, (F.col(bucket) if bucket else order_bucket(ts, bucket_micros)).alias("_b"))
    inner = Window.partitionBy(key, "_b").orderBy(*order)
    whole = inner.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = rows.select(key, "_b", *ties, F.col(ts).alias("valid_from"),
                        F.row_number().over(inner).alias("_rn"),
                        F.lead(ts).over(inner).alias("_next"),
                        F.count(F.lit(1)).over(whole).alias("_n"))
    # The first row of a bucket stands for it, so that the summary comes from the same shuffle as the rows.
    per_bucket = local.where("_rn = 1")
    across = Window.partitionBy(key).orderBy("_b")
    carry = per_bucket.select(
        key, "_b",
        F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lead("valid_from").over(across).alias("_next_bucket_first"))
    return (local.join(carry, [key, "_b"]).where("valid_from IS NOT NULL")
            .select(key, *ties, (F.col("_before") + F.col("_rn")).cast("long").alias("seq"),
                    "valid_from", F.coalesce("_next", "_next_bucket_first").alias("valid_to")))


def value_changes(msgs: DataFrame, value: str, key: str = "id", ts: str = "etl_time",
                  ties: Sequence[str] = ("partition", "offset"),
                  bucket_micros: int = BUCKET_MICROS) -> DataFrame:
    """Messages whose ``value`` differs from the key's previous message with a value.

    Output: ``key, *ties, ts, previous_<value>, value``; first messages never appear.
    """
    order = [F.col(ts), *[F.col(t) for t in ties]]
    rows = (msgs.where(F.col(key).isNotNull() & F.col(value).isNotNull())
            .select(key, ts, *ties, value).withColumn("_b", time_bucket(ts, bucket_micros)))
    inner = Window.partitionBy(key, "_b").orderBy(*order)
    local = rows.withColumn("_prev", F.lag(value).over(inner))
    last = rows.groupBy(key, "_b").agg(F.max_by(value, F.struct(*order)).alias("_last"))
    across = Window.partitionBy(key).orderBy("_b")
    carry = last.select(key, "_b", F.lag("_last").over(across).alias("_prev_bucket_last"))
    prev = f"previous_{value}"
    return (local.join(carry, [key, "_b"])
            .withColumn(prev, F.coalesce("_prev", "_prev_bucket_last"))
            .where(F.col(prev).isNotNull() & (F.col(prev) != F.col(value)))
            .select(key, *ties, ts, prev, value))


def running_max_before(msgs: DataFrame, partition: Sequence[str], order: str, value: str,
                       bucket_size: int = 100_000, name: str = "ahead") -> DataFrame:
    """Largest ``value`` among rows of the same ``partition`` with a smaller ``order``.

    Rows with equal ``order`` (copies) do not see each other.  The order column
    is cut into buckets of ``bucket_size`` so a large partition is spread over
    many tasks; the maximum of all earlier buckets is carried in.
    """
    part = list(partition)
    rows = msgs.withColumn("_b", F.floor(F.col(order) / F.lit(bucket_size)).cast("long"))
    inner = (Window.partitionBy(*part, "_b").orderBy(F.col(order))
             .rangeBetween(Window.unboundedPreceding, -1))
    local = rows.withColumn("_local_max", F.max(value).over(inner))
    per_bucket = rows.groupBy(*part, "_b").agg(F.max(value).alias("_bmax"))
    across = Window.partitionBy(*part).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*part, "_b", F.max("_bmax").over(across).alias("_carry"))
    return (local.join(carry, [*part, "_b"])
            .withColumn(name, F.greatest("_local_max", "_carry"))
            .drop("_b", "_local_max", "_carry"))
