"""Approximate aggregates for dashboards over very large topics.

Distinct counts use HyperLogLog++ and quantiles use Spark's Greenwald-Khanna
summaries, and heavy subjects a frequent-items sketch, all with partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Relative standard deviation asked of HyperLogLog++ for subject counts.
DISTINCT_RSD = 0.02
#: Accuracy of approximate percentiles: rank error at most 1 / accuracy of the group.
PERCENTILE_ACCURACY = 10_000


def approx_distinct(df: DataFrame, dims: Sequence[Column | str], col: str, name: str,
                    rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-NULL ``col`` values per ``dims``."""
    return df.groupBy(*dims).agg(F.approx_count_distinct(col, rsd).alias(name))


def approx_quartiles(df: DataFrame, dims: Sequence[str], col: str,
                     accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Exact non-NULL count ``n`` and approximate q1, median, q3 of ``col`` per ``dims``."""
    q = F.percentile_approx(col, [0.25, 0.5, 0.75], accuracy)
    return (df.groupBy(*dims).agg(F.count(col).alias("n"), q.alias("_q"))
            .select(*dims, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("q3")))


def heavy_hitters(df: DataFrame, col: str, share: float = 0.01, counters: int = 1000) -> DataFrame:
    """Values of ``col`` holding at least ``share`` of all rows, with estimated counts.

    One aggregation over the data with a bounded summary per task.  Estimates are
    within N / ``counters`` of the exact counts, N being all rows (NULLs included).
    Four items are tracked for each counter, which keeps the summary's own error
    bound, 3.5 over its number of slots, below that.
    """
    most = int(2 / share)  # no more values than this can hold the share
    top = F.expr(f"approx_top_k(`{col}`, {most}, {max(most, 4 * counters)})")
    found = df.agg(top.alias("top"), F.count(F.lit(1)).alias("rows"))
    return (found.select("rows", F.inline("top"))
            .where(F.col("item").isNotNull() & (F.col("count") >= F.lit(share) * F.col("rows")))
            .select(F.col("item").alias(col), F.col("count").alias("estimate")))
