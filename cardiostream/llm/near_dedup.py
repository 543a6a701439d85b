"""Near-duplicate documents: minwise signatures joined within a Hamming radius, links confirmed on full sets.

Every document becomes its set of word shingles.  Equal sets form one class, and
only one document of each class goes on.  A class has a signature of 40 minima, 16
bits of each.  The signature is split into ten chunks of four; two signatures that
differ in at most nineteen places agree, by the pigeonhole principle, in some chunk
but for one place.  So each class is listed under every chunk with each place left
out in turn, and classes listed together are compared.  Sets that overlap by 80 of
100 differ in 8 places on average, and 2 such pairs in 100,000 are missed; of pairs
that overlap by 85 of 100, 2 in ten million are.

Classes linked by their signatures form clusters.  Within a cluster, links are
confirmed on the full sets, and only enough of them to join what belongs together
is written.  Large groups are cut into blocks and each pair of blocks is compared
on its own, so that no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .tables import broadcast_if_small, stored, whole_groups

SHINGLE_WORDS = 5
PLACES, CHUNK = 40, 4
RADIUS = 2 * (PLACES // CHUNK) - 1
#: Signatures, and shingles, that a block may hold.
BLOCK_SIGNATURES, BLOCK_SHINGLES = 2_000, 4_000_000

_RANDOM = np.random.default_rng(20)
_BYTE = np.r_[_RANDOM.integers(1, 1 << 63, 256, dtype=np.uint64)]
_FACTOR = _RANDOM.integers(1, 1 << 63, PLACES, dtype=np.uint64) | np.uint64(1)
_MASK = _RANDOM.integers(1, 1 << 63, PLACES, dtype=np.uint64)
_ODD = np.uint64(0x9E3779B97F4A7C15)
#: Bytes of words hashed at a time.
_SPAN = 1 << 20


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)


def _word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit hashes of words: a polynomial over random numbers for bytes, then mixed."""
    data = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    ends = np.flatnonzero(data == 32)
    starts = np.r_[0, ends[:-1] + 1]
    place = np.arange(len(data)) - np.repeat(starts, ends - starts + 1)
    powers = np.cumprod(np.full(int(place.max()) + 1, _ODD))
    return _mix(np.add.reduceat(_BYTE[data] * powers[place], starts))


def shingle_set(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles of a text.

    A-Z count as a-z; words are separated by ASCII white space.  A text of fewer
    words is one shingle; a null text or one without words has none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes, start, size = [], 0, 0
    for n, word in enumerate(words):
        size += len(word)
        if size > _SPAN or n == len(words) - 1:
            hashes.append(_word_hashes(words[start : n + 1]))
            start, size = n + 1, 0
    each = np.concatenate(hashes)
    width = min(width, len(each))
    total = np.full(len(each) - width + 1, width, np.uint64)
    for n in range(width):
        total = (total * _ODD) ^ each[n : n + len(total)]
        total *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(_mix(total))


def signature(hashes: np.ndarray) -> np.ndarray:
    """16 bits of the minimum under each of PLACES orders."""
    low = np.array([((hashes ^ m) * f).min() for m, f in zip(_MASK, _FACTOR, strict=True)])
    return (_mix(low) >> np.uint64(48)).astype(np.uint16).view(np.int16)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            sizes, digests, signatures = [], [], []
            for text in batch.column(1).to_pylist():
                hashes = shingle_set(text)
                sizes.append(len(hashes))
                digests.append(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest() if len(hashes) else None)
                signatures.append(signature(hashes).tolist() if len(hashes) else None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(signatures, pa.list_(pa.int16())),
                ],
                ["doc_id", "n_shingles", "digest", "signature"],
            )


def describe(docs: DataFrame) -> DataFrame:
    """doc_id, number of shingles, digest of the set and signature of every document."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _describe, "doc_id long, n_shingles long, digest binary, signature array<smallint>"
    )


def chunk_keys() -> Column:
    """For every chunk and each place left out, a hash of the places that remain."""
    return F.array(
        *[
            F.xxhash64(F.lit(start + out), *[F.col("signature")[start + n] for n in range(CHUNK) if n != out])
            for start in range(0, PLACES, CHUNK)
            for out in range(CHUNK)
        ]
    )


def in_blocks(members: DataFrame, key: str, blocks: Column) -> DataFrame:
    """Copies of the rows of each group such that any two of them meet in a group of bounded size.

    `blocks` is the number of blocks of the row's group; the new column `meeting`
    names a pair of blocks.
    """
    own = F.pmod(F.xxhash64("rep", F.lit(5)), F.col("_blocks"))
    return (
        members.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("meeting", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .drop("_blocks", "_own", "_other", key)
    )


def listed_together(classes: DataFrame) -> DataFrame:
    """rep and signature of every class under each key that it shares with others, with the `meeting` to compare it in.

    The joins merge: Spark's estimates count neither the rows that an explode adds nor
    the length of a signature, so it would broadcast tables of many times its limit.
    """
    listed = classes.select("rep", F.explode(chunk_keys()).alias("key"))
    shared = listed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = in_blocks(listed.join(shared.hint("merge"), "key"), "key", F.ceil(F.col("n") / BLOCK_SIGNATURES))
    return members.drop("n").join(classes.select("rep", "signature").hint("merge"), "rep")


def _stars(reps: np.ndarray, neighbours) -> Iterator[tuple[int, int]]:
    """(member, smallest member) of each connected part of a group sorted by id."""
    left = np.ones(len(reps), bool)
    for root in range(len(reps)):
        if not left[root]:
            continue
        left[root] = False
        queue = [root]
        while queue:
            found = neighbours(queue.pop(), left)
            left[found] = False
            for member in found.tolist():
                yield int(reps[member]), int(reps[root])
                queue.append(member)


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    data = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(data[:, 0]), pa.array(data[:, 1])], ["a", "b"])


def _compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table, starts in whole_groups(batches, "meeting"):
        reps = table.column("rep").to_numpy()
        places = table.column("signature").combine_chunks().flatten().to_numpy().reshape(-1, PLACES)
        sizes = np.diff(starts)
        first = starts[:-1][sizes == 2]
        near = first[(places[first] != places[first + 1]).sum(axis=1) <= RADIUS]
        pairs = list(zip(reps[near + 1].tolist(), reps[near].tolist(), strict=True))
        for start, size in zip(starts[:-1][sizes > 2], sizes[sizes > 2], strict=True):
            own = places[start : start + size]

            def neighbours(at: int, left: np.ndarray, own: np.ndarray = own) -> np.ndarray:
                open_rows = np.flatnonzero(left)
                return open_rows[(own[open_rows] != own[at]).sum(axis=1) <= RADIUS]

            pairs += _stars(reps[start : start + size], neighbours)
        yield _edges(pairs)


def overlapping(reps: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(member, root) stars over the sets whose intersection is at least `percent` % of their union."""
    sizes = np.array([len(s) for s in sets])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]
    owner = np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(codes, kind="stable")
    holders, begin = owner[order], np.r_[0, np.cumsum(np.bincount(codes))]
    ends = np.cumsum(sizes)

    def neighbours(at: int, left: np.ndarray) -> np.ndarray:
        if not left.any():
            return np.empty(0, np.int64)
        own = codes[ends[at] - sizes[at] : ends[at]]
        counts = begin[own + 1] - begin[own]
        spots = np.arange(counts.sum()) + np.repeat(begin[own] - np.cumsum(counts) + counts, counts)
        shared = np.bincount(holders[spots], minlength=len(sets))
        return np.flatnonzero(left & (100 * shared >= percent * (sizes + sizes[at] - shared)))

    return _stars(reps, neighbours)


def _compare_sets(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_groups(batches, "meeting"):
            reps, data = table.column("rep").to_numpy(), table.column("hashes").to_pylist()
            pairs: list[tuple[int, int]] = []
            for start, end in zip(starts[:-1], starts[1:], strict=True):
                sets = [np.frombuffer(each, np.uint64) for each in data[start:end]]
                pairs += overlapping(reps[start:end], sets, percent)
            yield _edges(pairs)

    return compare


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for start in range(0, whole.num_rows, 1000):
            batch = whole.slice(start, 1000)
            hashes = [shingle_set(text).tobytes() for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("rep"), batch.column("cluster"), batch.column("blocks"), pa.array(hashes, pa.binary())],
                ["rep", "cluster", "blocks", "hashes"],
            )


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id and kept.

    Documents are linked when their shingle sets overlap by at least `percent` of
    their union (80 or more; the signature is made for that range).  component_id is
    the smallest doc_id that can be reached over links, and kept marks that document.
    A null text or one without words links with nothing.  A row without doc_id is
    kept, with a null component.  Rows that repeat a doc_id share its fate.  Other
    columns are ignored; an empty table gives an empty result.
    """
    described = stored(describe(docs), "signatures")
    classes = stored(
        described.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("rep"),
            F.count(F.lit(1)).alias("copies"),
            F.first("n_shingles").alias("n_shingles"),
            F.first("signature").alias("signature"),
        ),
        "classes",
    )

    alike = (
        listed_together(classes)
        .repartition("meeting")
        .sortWithinPartitions("meeting", "rep")
        .mapInArrow(_compare_signatures, "a long, b long")
    )

    clusters = connected_components(alike).selectExpr("node AS rep", "component AS cluster")
    clustered = clusters.join(classes.select("rep", "n_shingles"), "rep")
    weight = clustered.groupBy("cluster").agg(F.sum("n_shingles").alias("weight"))
    wanted = stored(
        clustered.join(weight, "cluster").select(
            "rep", "cluster", F.ceil(F.col("weight") / BLOCK_SHINGLES).alias("blocks")
        ),
        "clusters",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), F.col("text").cast("string").alias("text"))
    sets = texts.join(broadcast_if_small(wanted), "rep").mapInArrow(
        _sets, "rep long, cluster long, blocks long, hashes binary"
    )
    links = (
        in_blocks(sets, "cluster", F.col("blocks"))
        .select("meeting", "rep", "hashes")
        .repartition("meeting")
        .sortWithinPartitions("meeting", "rep")
        .mapInArrow(_compare_sets(percent), "a long, b long")
    )
    linked = connected_components(links).selectExpr("node AS rep", "component")

    decided = (
        classes.select("digest", "rep", "copies")
        .join(linked, "rep", "left")
        .where("copies > 1 OR component IS NOT NULL")
        .select("digest", F.coalesce("component", "rep").alias("component"))
    )
    component = F.coalesce("component", "doc_id")
    return (
        described.select("doc_id", "n_shingles", "digest")
        .join(decided, "digest", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), component).alias("component_id"),
            F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
        )
    )


def drop_near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """The documents of which :func:`near_duplicates` keeps one per group, all columns as they were."""
    groups = near_duplicates(docs, percent)
    gone = stored(groups.where("NOT kept").select(F.col("doc_id").alias("_gone")).distinct(), "repeats")
    return docs.join(broadcast_if_small(gone), F.col("doc_id") == F.col("_gone"), "left_anti")
