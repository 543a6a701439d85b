"""SimHash fingerprints of documents, and the search for fingerprints within a Hamming radius.

The terms of a text are its pairs of neighbouring words.  Each term is hashed to 128
bits and votes on every bit with its weight: the number of its characters, counted
each time that it occurs, so that short function words say little.  A bit of the
fingerprint is set if more than half of the weight votes for it.

The votes on 32 bits apart are counted in one number, the upper half of a long for
one and the lower half for the other, which halves the work.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .tables import broadcast_if_small, stored

BITS = 128
SPACE = r"[\x20\x09-\x0D]+"
#: Ids that agree above so many bits share a bucket, which so has at most 1024 of them.
BUCKET_BITS = 10
#: Blocks of 32 bits in a fingerprint.
BLOCKS = 4
#: Bits in which near copies may differ: a changed word in 200 moves about 6, seldom more than 11.
RADIUS = 11


def fingerprints(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """`keys` and the columns high and low: the fingerprint of each row's text as two longs.

    Rows with equal keys are taken as one text.  A text without words has the
    fingerprint 0; one of a single word has that word as its only term.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text), F.lit("")), SPACE), "")
    pairs = F.arrays_zip(F.col("_w").alias("a"), F.slice("_w", F.lit(2), F.greatest(F.size("_w") - 1, F.lit(1))).alias("b"))
    pairs = F.slice(pairs, F.lit(1), F.greatest(F.size("_w") - 1, F.lit(1)))
    terms = texts.select(*keys, words.alias("_w")).select(*keys, F.explode_outer(pairs).alias("_t"))
    a, b = F.col("_t.a"), F.coalesce(F.col("_t.b"), F.lit(""))
    hashed = terms.select(
        *keys,
        F.coalesce(F.length(a) + F.length(b), F.lit(0)).cast("long").alias("_weight"),
        F.xxhash64(a, b).alias("_h0"),
        F.xxhash64(b, a, F.lit(1)).alias("_h1"),
    )
    lanes = F.lit((1 << 32) + 1)
    votes = [
        F.sum(F.shiftrightunsigned(f"_h{half}", bit).bitwiseAND(lanes) * F.col("_weight")).alias(f"_v{half}_{bit}")
        for half in (0, 1)
        for bit in range(32)
    ]
    counted = hashed.groupBy(*keys).agg(F.sum("_weight").alias("_all"), *votes)

    def number(half: int) -> Column:
        bits = []
        for bit in range(32):
            both = F.col(f"_v{half}_{bit}")
            for ones, place in ((both.bitwiseAND(F.lit((1 << 32) - 1)), bit), (F.shiftrightunsigned(both, 32), bit + 32)):
                value = (1 << place) - (1 << 64 if place == 63 else 0)
                bits.append(F.when(ones * 2 > F.col("_all"), F.lit(value).cast("long")).otherwise(F.lit(0).cast("long")))
        return reduce(lambda x, y: x.bitwiseOR(y), bits)

    return counted.select(*keys, number(0).alias("high"), number(1).alias("low"))


def as_text(high: Column, low: Column) -> Column:
    return F.lower(F.concat(F.lpad(F.hex(high), 16, "0"), F.lpad(F.hex(low), 16, "0")))


def likeness(high: Column, low: Column, high2: Column, low2: Column) -> Column:
    """Estimated cosine of the weighted terms: 1 for equal fingerprints, 0 if half of the bits differ or more."""
    apart = F.bit_count(high.bitwiseXOR(high2)) + F.bit_count(low.bitwiseXOR(low2))
    return F.when(2 * apart < BITS, F.cos(apart * F.lit(math.pi / BITS))).otherwise(F.lit(0.0))


def within_radius(queries: DataFrame, known: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs of distinct fingerprints (high, low, high2, low2) that differ in at most `radius` bits.

    Each table holds every fingerprint once.  The known fingerprints are listed in one
    table for each block, with that block in front as the key.  Two fingerprints within
    the radius differ in some block by at most a BLOCKS-th of it, so every block of a
    query is looked up with up to that many bits flipped, and none is missed.  The number
    of keys grows fast with the radius: 529 for each block up to 11, 5,489 up to 15.
    """
    flips = [sum(1 << bit for bit in bits) for count in range(radius // BLOCKS + 1) for bits in combinations(range(32), count)]

    def listed(table: DataFrame, high: str, low: str) -> DataFrame:
        """Each row once for each block: its value, below the block's number."""
        blocks = [F.shiftrightunsigned(name, shift).bitwiseAND(F.lit((1 << 32) - 1)) for name in (high, low) for shift in (0, 32)]
        return table.select(high, low, F.explode(F.array(*[value + (n << 32) for n, value in enumerate(blocks)])).alias("_key"))

    asked = listed(queries.select("high", "low"), "high", "low")
    asked = asked.select("high", "low", "_key", F.explode(F.lit(flips).cast("array<long>")).alias("_flip"))
    tables = listed(known.selectExpr("high AS high2", "low AS low2"), "high2", "low2")
    # Spark's estimates do not count the rows that an explode adds, so it would broadcast the keys.
    found = asked.select("high", "low", F.col("_key").bitwiseXOR(F.col("_flip")).alias("_key")).join(tables.hint("merge"), "_key")
    apart = F.bit_count(F.col("high").bitwiseXOR(F.col("high2"))) + F.bit_count(F.col("low").bitwiseXOR(F.col("low2")))
    return found.where(apart <= radius).select("high", "low", "high2", "low2").distinct()


def with_next(docs: DataFrame) -> DataFrame:
    """doc_id, text, next_id and next_text: beside each document the next one in descending order of id.

    The last is followed by the first.  Ids are dealt into ranges; the highest id of
    each range is also sent to the range above, whose lowest document it follows.
    """
    plain = docs.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    bucket = F.shiftright("doc_id", BUCKET_BITS)
    tops = plain.groupBy(bucket.alias("_bucket")).agg(F.max("doc_id").alias("_top"))
    order = Window.orderBy("_bucket")  # one row per range of ids
    above = F.coalesce(
        F.lead("_bucket").over(order), F.first("_bucket").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    )
    tops = tops.select("_top", above.alias("_above"))
    dealt = plain.join(broadcast_if_small(tops), F.col("doc_id") == F.col("_top"), "left")
    own = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_above").alias("bucket"), F.lit(True).alias("guest"))
    copies = F.when(F.col("_above").isNull(), F.array(own)).otherwise(F.array(own, guest))
    dealt = dealt.select("doc_id", "text", F.explode(copies).alias("_to")).select("doc_id", "text", "_to.*")
    within = Window.partitionBy("bucket").orderBy(F.col("guest").desc(), "doc_id", "text")
    return (
        dealt.withColumn("row", F.row_number().over(within))
        .withColumn("next_id", F.lag("doc_id").over(within))
        .withColumn("next_text", F.lag("text").over(within))
        .where("NOT guest")
        .drop("guest")
    )


def fingerprint_documents(docs: DataFrame, radius: int = RADIUS, query_every: int = 50) -> DataFrame:
    """Fingerprints of every document and of its edited text, and how alike they are.

    The edited text has the last third of the document replaced by the head of the
    next document in descending order of id.  near_edited and near_next compare the
    document with that text and with the next document.  n_within_radius counts the
    other documents within `radius` bits, for each id divisible by `query_every`.

    A null text counts as empty; rows without doc_id are left out.  Rows that repeat
    a doc_id are all returned.  An empty table gives an empty result.
    """
    third = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(
        F.col("text").substr(F.lit(1), F.length("text") - third), F.col("next_text").substr(F.lit(1), third)
    )
    texts = with_next(docs).select(
        "bucket", "doc_id", "row", "next_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2(edited.cast("binary"), 256).alias("edited_sha256"),
        F.explode(F.array(F.struct(F.lit(False).alias("edited"), F.col("text").alias("body")),
                          F.struct(F.lit(True).alias("edited"), edited.alias("body")))).alias("_v"),
    ).select("bucket", "doc_id", "row", "next_id", "n_chars", "edited_sha256", "_v.*")
    keys = ["bucket", "doc_id", "row", "next_id", "n_chars", "edited_sha256", "edited"]
    both = fingerprints(texts, keys, "body")
    one = lambda name, edited: F.max(F.when(F.col("edited") == edited, F.col(name)))
    prints = stored(
        both.groupBy(*keys[:-1]).agg(
            one("high", False).alias("high"), one("low", False).alias("low"),
            one("high", True).alias("high_edited"), one("low", True).alias("low_edited"),
        ),
        "fingerprints",
    )
    following = prints.groupBy(F.col("doc_id").alias("next_id")).agg(F.min(F.struct("high", "low")).alias("_next"))

    classes = prints.groupBy("high", "low").agg(F.count(F.lit(1)).alias("_copies"))
    asked = prints.where(F.col("doc_id") % query_every == 0)
    pairs = within_radius(asked.select("high", "low").distinct(), classes, radius)
    near = pairs.join(classes.selectExpr("high AS high2", "low AS low2", "_copies"), ["high2", "low2"])
    near = near.groupBy("high", "low").agg(F.sum("_copies").alias("_near"))
    near = asked.select("bucket", "doc_id", "row", "high", "low").join(near, ["high", "low"])

    return (
        prints.join(following, "next_id")
        .join(near.select("bucket", "doc_id", "row", "_near"), ["bucket", "doc_id", "row"], "left")
        .select(
            "doc_id",
            "n_chars",
            "edited_sha256",
            as_text(F.col("high"), F.col("low")).alias("fingerprint"),
            as_text(F.col("high_edited"), F.col("low_edited")).alias("edited_fingerprint"),
            likeness(F.col("high"), F.col("low"), F.col("high_edited"), F.col("low_edited")).alias("near_edited"),
            likeness(F.col("high"), F.col("low"), F.col("_next.high"), F.col("_next.low")).alias("near_next"),
            (F.col("_near") - 1).alias("n_within_radius"),
        )
    )
