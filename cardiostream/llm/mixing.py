"""Mixing sources to target weights by Pfair scheduling: never a whole block away from the target.

Each source is cut into blocks of documents, and each block gets one slot.  At any time
every source has a due share of the slots so far, in proportion to its weight; when a
source runs out, the others take over its time.  A block is released in the slot in
which the share of its source begins to cover it, and is due when the share covers it
whole.  Of the released blocks, the one with the earliest deadline goes first.  This
meets all deadlines, so a source is always less than one block from its share.

The slots are cut into frames that are scheduled at the same time.  A frame has to know
which released blocks still wait at its start.  At first it takes those with the latest
deadlines; frames whose guess differs from what the frame before left are scheduled
again, until all fit together.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import accumulate
from math import fsum

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tables import broadcast_if_small, let, stored

#: Documents in a block, and rows numbered together.
BLOCK_DOCS = 4
ROWS = 1_000
#: Default weights: a source's share of the documents to this power.
EVENNESS = 0.7
#: Slots in a frame: at least so many, and so many for each source.
FRAME, FRAME_PER_SOURCE = 512, 8
#: Shares this close to a whole number are taken as whole.
CLOSE = 1e-5

SOURCES = "array<struct<first:long,blocks:long,weight:double>>"
PIECES = "array<struct<begin:double,end:double,before:double,rate:double>>"
FOUND = "array<struct<number:long,slot:long>>"


def _pieces(blocks: list[int], weights: list[float]) -> list[tuple[float, float, float, float]]:
    """How slots pass while each source takes weight * v blocks: before + rate * v for v from begin to end."""
    order = sorted(range(len(blocks)), key=lambda n: blocks[n] / weights[n])
    rates = [0.0]
    for n in reversed(order):
        rates.append(rates[-1] + weights[n])
    pieces, begin, before = [], 0.0, 0
    for n, rate in zip(order, reversed(rates), strict=False):
        pieces.append((begin, blocks[n] / weights[n], float(before), rate))
        begin, before = blocks[n] / weights[n], before + blocks[n]
    return pieces


def _slots_at(v: Column, pieces: Column) -> Column:
    return F.array_min(F.transform(pieces, lambda p: p["before"] + p["rate"] * v))


def _progress_at(slot: Column, pieces: Column) -> Column:
    """The v at which `slot` slots have passed."""
    return F.array_max(F.transform(pieces, lambda p: (slot - p["before"]) / p["rate"]))


def _begun(source: Column, v: Column) -> Column:
    """Blocks that the source's share covers at least in part."""
    return F.ceil(F.least(source["blocks"].cast("double"), source["weight"] * v) - CLOSE)


def _likely_waiting() -> Column:
    """Numbers of the sources whose newest block waits at the frame's start, if deadlines alone decided."""

    def latest(begun: Column) -> Column:
        count = F.aggregate(begun, F.lit(0).cast("long"), lambda total, more: total + more) - F.col("first")
        due = F.transform("sources", lambda s, n: F.struct((begun[n] / s["weight"]).alias("due"), n.alias("n")))
        under_way = F.filter(due, lambda d: d["due"] > F.col("begin_v") + CLOSE / F.col("sources")[d["n"]]["weight"])
        return F.array_sort(F.transform(F.slice(F.sort_array(under_way, asc=False), F.lit(1), count.cast("int")), lambda d: d["n"]))

    return let(F.transform("sources", lambda s: _begun(s, F.col("begin_v"))), latest)


def _run() -> Column:
    """(found, left): the slots of the frame's blocks, and the sources whose newest block still waits at its end.

    In order of their deadlines, the blocks take the first free slot since their release.
    """
    first = F.col("first")
    inside = F.filter("pieces", lambda p: (p["end"] >= F.col("begin_v")) & (p["begin"] <= F.col("end_v")))

    def blocks(pieces: Column) -> Column:
        def of_source(source: Column, n: Column) -> Column:
            block = lambda k: F.struct(
                ((k + 1) / source["weight"]).alias("due"),
                F.greatest(F.lit(0).cast("long"), F.floor(_slots_at(k / source["weight"], pieces) + CLOSE) - first).alias("release"),
                (source["first"] + k).alias("number"),
                n.alias("n"),
            )
            begin = _begun(source, F.col("begin_v")) - F.array_contains("waiting", n).cast("long")
            end = _begun(source, F.col("end_v"))
            return F.transform(F.when(end > begin, F.sequence(begin, end - 1)).otherwise(F.array().cast("array<long>")), block)

        return F.array_sort(F.flatten(F.transform("sources", of_source)))

    def place(state: Column, block: Column) -> Column:
        def at(spot: Column) -> Column:
            placed = F.struct(
                F.overlay(state["slots"], F.lit("#"), spot).alias("slots"),
                F.concat(state["found"], F.array(F.struct(block["number"], (first + spot - 1).alias("slot")))).alias("found"),
                state["left"].alias("left"),
            )
            waits = F.struct(state["slots"], state["found"], F.concat(state["left"], F.array(block["n"])).alias("left"))
            return F.when(spot > 0, placed).otherwise(waits)

        return let(F.call_function("locate", F.lit("."), state["slots"], (block["release"] + 1).cast("int")), at)

    start = F.struct(
        F.repeat(F.lit("."), (F.col("last") - first).cast("int")).alias("slots"),
        F.array().cast(FOUND).alias("found"), F.array().cast("array<int>").alias("left"),
    )
    return F.aggregate(
        let(inside, blocks), start, place, lambda state: F.struct(state["found"], F.array_sort(state["left"]).alias("left"))
    )


def _with_values(rows: DataFrame, **values: Column) -> DataFrame:
    """`rows` with columns that are computed once: behind an explode, no later expression repeats them."""
    return rows.select("*", F.explode(F.array(F.struct(*[value.alias(name) for name, value in values.items()]))).alias("_v")).select(
        "*", "_v.*"
    ).drop("_v")


def schedule(spark: SparkSession, blocks: list[int], weights: list[float]) -> DataFrame:
    """The slot of every block: (number, slot), where the blocks of all sources are numbered one after another."""
    total, size = sum(blocks), max(FRAME, FRAME_PER_SOURCE * len(blocks))
    scale = fsum(weights)
    weights = [weight / scale for weight in weights]
    firsts = [0, *accumulate(blocks)]
    plan = spark.createDataFrame(
        [(list(zip(firsts, blocks, weights, strict=False)), _pieces(blocks, weights))], f"sources {SOURCES}, pieces {PIECES}"
    )
    frames = spark.range(-(-total // size)).select(
        "id", (F.col("id") * size).alias("first"), F.least((F.col("id") + 1) * size, F.lit(total)).alias("last")
    )

    def with_plan(rows: DataFrame) -> DataFrame:
        progress = lambda slot: _progress_at(F.col(slot), F.col("pieces"))
        return _with_values(rows.crossJoin(F.broadcast(plan)), begin_v=progress("first"), end_v=progress("last"))  # one row

    keep = ["id", "first", "last", "waiting"]
    guessed = _with_values(with_plan(frames), waiting=_likely_waiting())
    ran = stored(guessed.select(*keep, _run().alias("ran")), "mixing")
    while True:
        before = ran.select((F.col("id") + 1).alias("id"), F.col("ran.left").alias("_left"))
        joined = ran.join(before, "id", "left").withColumn("_wrong", F.coalesce(F.col("_left") != F.col("waiting"), F.lit(False)))
        if joined.where("_wrong").isEmpty():
            return ran.select(F.explode("ran.found").alias("_found")).select("_found.*")
        spread = joined.repartition(spark.sparkContext.defaultParallelism, "id")  # few bytes, but much to compute
        mended = with_plan(spread.withColumn("waiting", F.coalesce("_left", "waiting")))
        ran = stored(mended.select(*keep, F.when(F.col("_wrong"), _run()).otherwise(F.col("ran")).alias("ran")), "mixing")


PLACES = ("block", "slot", "position")


def mix(
    docs: DataFrame, weights: Mapping[str, float] | None = None, seed: int = 11, names: tuple[str, str, str] = PLACES
) -> DataFrame:
    """`docs` with block (its number in the source), slot (of the block) and position (of the row).

    `names` are the new columns; a column of `docs` with such a name is replaced.

    Documents of a source are taken in the order of a hash.  `weights` maps sources
    to target weights above 0; a source not named counts as the lightest.  A null source
    is a source of its own.  Repeated rows take places of their own.  An empty table
    gives an empty result.  The driver holds one row for each source.
    """
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    spread = F.xxhash64(F.col("doc_id"), F.lit(seed))
    buckets = max(1, docs.count() // ROWS)
    marked = docs.withColumn("_src", source).withColumn("_hash", spread)
    marked = marked.withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))

    groups = marked.groupBy("_src", "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
    counts = {row["_src"]: row["_count"] for row in groups.groupBy("_src").agg(F.sum("_rows").alias("_count")).collect()}
    if weights:
        shares = [float(weights.get(name[1:] if name else None, min(weights.values()))) for name in counts]
    else:
        shares = [count**EVENNESS for count in counts.values()]
    blocks = [-(-count // BLOCK_DOCS) for count in counts.values()]
    slots = stored(schedule(docs.sparkSession, blocks, shares), "mixing")

    firsts = docs.sparkSession.createDataFrame(
        [(name, sum(blocks[:n])) for n, name in enumerate(counts)], "_src string, _first long"
    )
    running = Window.partitionBy("_src").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = groups.withColumn("_before", F.coalesce(F.sum("_rows").over(running), F.lit(0))).join(firsts, "_src")
    before = before.select(F.col("_src").alias("_s"), F.col("_bucket").alias("_b"), "_before", "_first")

    own = Window.partitionBy("_bucket", "_src").orderBy("_hash", "doc_id")
    numbered = (
        marked.repartition("_bucket")
        .withColumn("_own", F.row_number().over(own) - 1)
        .join(broadcast_if_small(before), (F.col("_src") == F.col("_s")) & (F.col("_bucket") == F.col("_b")))
        .withColumn("_place", F.col("_before") + F.col("_own"))
        .withColumn("_block", F.floor(F.col("_place") / BLOCK_DOCS))
    )
    slots = broadcast_if_small(slots.select(F.col("number").alias("_number"), F.col("slot").alias("_slot")))
    found = numbered.join(slots, F.col("_first") + F.col("_block") == F.col("_number"))
    return found.select(
        *[F.col(f"`{name}`") for name in docs.columns if name not in names],
        F.col("_block").alias(names[0]),
        F.col("_slot").alias(names[1]),
        (F.col("_slot") * BLOCK_DOCS + F.col("_place") % BLOCK_DOCS).alias(names[2]),
    )


def in_mixed_order(docs: DataFrame, weights: Mapping[str, float] | None = None) -> DataFrame:
    """`docs`, all columns as they were, with rows and so files in the order of the schedule."""
    return mix(docs, weights, names=("_block", "_slot", "_position")).orderBy("_position").select(*[F.col(f"`{name}`") for name in docs.columns])
