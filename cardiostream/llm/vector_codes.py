"""Vectors compressed to one byte for each of their four parts, in whole numbers throughout.

Every part of a vector is replaced by the number of the nearest of 256 codebook
entries, which are learned by rounds of assigning and averaging.  To find the nearest
entry, parts and entries go through a Walsh-Hadamard transform, which only adds and
subtracts and keeps squared distances but for a known factor.  Their differences are
squared and summed from the slowest wave to the fastest.  An entry is given up once its
sum exceeds the whole distance of a good candidate, so most are never compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: A component x counts as the whole number floor(SCALE * x).
SCALE = 1024
#: Vectors compared with a codebook at a time.
CHUNK = 1024


def transform(parts: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of each row, padded with zeros to a power of two, slowest wave first."""
    size = 1 << max(0, parts.shape[1] - 1).bit_length()
    padded = np.zeros((len(parts), size), np.int64)
    padded[:, : parts.shape[1]] = parts

    def waves(rows: np.ndarray) -> np.ndarray:
        step = 1
        while step < size:
            pairs = rows.reshape(len(rows), -1, 2, step)
            rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
            rows = rows.reshape(len(rows), size)
            step *= 2
        return rows

    turns = np.count_nonzero(np.diff(waves(np.eye(size, dtype=np.int64)), axis=0), axis=0)
    return waves(padded)[:, np.argsort(turns)]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the entry nearest to each part, the lower of equals, and the squared distance to it."""
    codes, errors = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    known = transform(entries)
    size = known.shape[1]
    for begin in range(0, len(parts), CHUNK):
        asked = transform(parts[begin : begin + CHUNK])
        done = min(size, max(1, size // 4))
        sums = np.zeros((len(asked), len(known)), np.int64)
        for wave in range(done):
            sums += (asked[:, wave, None] - known[None, :, wave]) ** 2
        # The whole distance of the best so far bounds the distance of the nearest.
        bound = ((asked - known[sums.argmin(axis=1)]) ** 2).sum(axis=1)
        row, entry = np.nonzero(sums <= bound[:, None])
        left = sums[row, entry]
        while done < size:
            until = min(size, done + max(1, size // 8))
            for wave in range(done, until):
                left += (asked[row, wave] - known[entry, wave]) ** 2
            stays = left <= bound[row]
            row, entry, left, done = row[stays], entry[stays], left[stays], until
        starts = np.searchsorted(row, np.arange(len(asked)))
        least = np.minimum.reduceat(left, starts)
        ties = np.flatnonzero(left == least[row])  # in order of row and entry
        codes.append(entry[ties[np.searchsorted(row[ties], np.arange(len(asked)))]])
        errors.append(least // size)
    return np.concatenate(codes), np.concatenate(errors)


def _rows(vectors: pa.Array) -> np.ndarray:
    """Vectors of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy().astype(np.int64).reshape(len(vectors), -1)


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """vec_id, label and the vector in whole numbers, of every vector that can be coded.

    Left out are vectors that are null or hold nulls or numbers that are not finite;
    those whose length is not that of the smallest id or does not divide into equal
    parts; and those with a number so large that squared distances leave 64 bits.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))  # NaN is above infinity
    size = F.size("embedding")
    kept = embeddings.select("vec_id", "label", "embedding").where(finite & (size > 0) & (size % PARTS == 0))
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select(size).first()
    length = first[0] if first else PARTS
    padded = 1 << (length // PARTS - 1).bit_length()
    largest = int((2**62 / padded / padded) ** 0.5) // 2
    vectors = kept.where((size == length) & F.forall("embedding", lambda x: F.abs(x) < largest // SCALE))
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("int"))
    return vectors.select("vec_id", "label", numbers.alias("vector"))


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """Entries by part, number and place, from vectors in whole numbers; none from an empty table.

    They start as the parts of the smallest ids.  Each round reads all vectors and
    brings the sums of every entry to the driver, which are as few as the codebooks'
    numbers, however many vectors there are.
    """
    order = [F.col("vec_id").asc_nulls_last(), F.col("vector")]
    first = [row.vector for row in vectors.orderBy(*order).select("vector").limit(ENTRIES).collect()]
    if not first:
        return np.zeros((PARTS, 0, 0), np.int64)
    books = np.array(first, np.int64).reshape(len(first), PARTS, -1).transpose(1, 0, 2)
    for _ in range(ROUNDS):
        shape, known = (*books.shape[:2], books.shape[2] + 1), books

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(shape, np.int64)  # the last place counts the parts
            for batch in batches:
                for part, own in enumerate(np.split(_rows(batch.column(0)), PARTS, axis=1)):
                    codes, _ = nearest(own, known[part])
                    np.add.at(total[part], codes, np.column_stack([own, np.ones(len(own), np.int64)]))
            place = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

        total = np.zeros(shape, np.int64)
        found = vectors.select("vector").mapInArrow(sums, "place long, total long").groupBy("place").agg(F.sum("total"))
        places, values = np.array(found.collect(), np.int64).reshape(-1, 2).T
        total.ravel()[places] = values
        counts = total[:, :, -1:]
        books = np.where(counts > 0, total[:, :, :-1] // np.maximum(counts, 1), books)
    return books


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """vec_id, label, code (two hex digits for each part) and error, the squared distance to the entries."""

    @F.arrow_udf("code string, error long")
    def coded(numbers: pa.Array) -> pa.Array:
        found = [nearest(own, book) for own, book in zip(np.split(_rows(numbers), PARTS, axis=1), books, strict=True)]
        codes = np.column_stack([code for code, _ in found]).astype(np.uint8)
        return pa.StructArray.from_arrays(
            [pa.array([code.tobytes().hex() for code in codes], pa.string()), pa.array(sum(error for _, error in found))],
            ["code", "error"],
        )

    return vectors.select("vec_id", "label", coded("vector").alias("_c")).select("vec_id", "label", "_c.*")


def compress(embeddings: DataFrame) -> DataFrame:
    """vec_id, code, error, label_error and codebooks_sha256 of every vector that :func:`whole_vectors` keeps.

    label_error sums the error over all vectors of the same label, those without one
    taken together.  codebooks_sha256 names the codebooks that decode the codes.
    Repeated rows are coded each, other columns are left out, and an empty table gives
    an empty result.
    """
    vectors = stored(whole_vectors(embeddings), "whole-vectors")
    books = learn_codebooks(vectors)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    codes = encode(vectors, books) if books.size else vectors.selectExpr("vec_id", "label", "'' AS code", "0L AS error")
    codes = stored(codes, "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
