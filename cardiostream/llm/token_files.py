"""Token ids in compact binary files, written in the order of the documents and read back.

A file holds blocks of consecutive documents.  Within a block ids are numbered by
how often they occur, so that frequent ones are small.  A number takes one to four
bytes; how many is said apart, in control bytes of two bits for each number.  The
reader looks the lengths of four numbers up in a table by their control byte, which
lets numpy decode a block without a loop.  A block stands alone: it carries its own
table of ids, so a reader can start anywhere and a lost task is redone by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import broadcast_if_small, stored
from .tokens import encoder

END_ID = 0
#: A block is closed at so many ids; a longer document is a block by itself.
BLOCK_IDS = 2_000_000

#: For each control byte the bytes that its four numbers take.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1

BLOCK = (
    "block long, n_ids long, doc_ids binary, doc_sizes binary, ranked binary, control binary, data binary"
)


def encode_numbers(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = numbers.astype("<u4")
    extra = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    fours = np.pad(extra, (0, -len(extra) % 4)).reshape(-1, 4).astype(np.uint8)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    return control.astype(np.uint8).tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The `count` numbers that :func:`encode_numbers` wrote."""
    sizes = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    raw = np.frombuffer(data + bytes(3), np.uint8)
    starts = np.cumsum(sizes) - sizes
    numbers = raw[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        long = np.flatnonzero(sizes > byte)
        numbers[long] |= raw[starts[long] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return numbers


def rank_by_frequency(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ids, most frequent first, and the place there of each id."""
    counts = np.bincount(ids)
    present = np.flatnonzero(counts)
    ranked = present[np.argsort(-counts[present], kind="stable")]
    places = np.zeros(len(counts), np.uint32)
    places[ranked] = np.arange(len(ranked), dtype=np.uint32)
    return ranked.astype("<u4"), places[ids]


def _block(number: int, doc_ids: list[int], texts: list[np.ndarray]) -> pa.RecordBatch:
    ids = np.concatenate(texts)
    ranked, places = rank_by_frequency(ids)
    control, data = encode_numbers(places)
    sizes = np.array([len(text) for text in texts], "<i8").tobytes()
    row = [number, len(ids), np.array(doc_ids, "<i8").tobytes(), sizes, ranked.tobytes(), control, data]
    kinds = [pa.int64()] * 2 + [pa.binary()] * 5
    return pa.RecordBatch.from_arrays(
        [pa.array([value], kind) for value, kind in zip(row, kinds, strict=True)],
        [part.split()[0] for part in BLOCK.split(", ")],
    )


def encode_documents(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Blocks of the documents' ids in ascending order of doc_id, ready to be written."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number = encoder(tokenizer).encode, TaskContext.get().partitionId() << 36
        doc_ids: list[int] = []
        texts: list[np.ndarray] = []
        size = 0
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                coded = encode(batch.column(1).to_pylist())
                for doc_id, ids in zip(batch.column(0).to_pylist(), coded, strict=True):
                    doc_ids.append(doc_id)
                    texts.append(np.append(ids, np.uint32(end_id)))
                    size += len(texts[-1])
                    if size >= BLOCK_IDS:
                        yield _block(number, doc_ids, texts)
                        number, doc_ids, texts, size = number + 1, [], [], 0
        if texts:
            yield _block(number, doc_ids, texts)

    plain = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return plain.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(task, BLOCK)


def block_texts(row: dict) -> Iterator[tuple[int, np.ndarray]]:
    """(doc_id, ids) of each document of a block."""
    places = decode_numbers(row["control"], row["data"], row["n_ids"])
    ids = np.frombuffer(row["ranked"], "<u4")[places]
    ends = np.cumsum(np.frombuffer(row["doc_sizes"], "<i8"))
    return zip(np.frombuffer(row["doc_ids"], "<i8").tolist(), np.split(ids, ends[:-1]), strict=True)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for at in range(whole.num_rows):
            (row,) = whole.slice(at, 1).to_pylist()
            rows, start = [], 0
            for doc_id, ids in block_texts(row):
                rows.append((row["block"], doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                start += len(ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)],
                ["block", "doc_id", "within", "n_tokens", "ids_crc32"],
            )


def read_documents(blocks: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the written blocks.

    start counts the ids of all documents before it in the order of the files.
    """
    order = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)  # one short row per block
    starts = blocks.select(F.col("block").alias("_b"), F.coalesce(F.sum("n_ids").over(order), F.lit(0)).alias("_start"))
    read = blocks.mapInArrow(_read, "block long, doc_id long, within long, n_tokens long, ids_crc32 long")
    return read.join(broadcast_if_small(starts), F.col("block") == F.col("_b")).select(
        "doc_id", (F.col("_start") + F.col("within")).alias("start"), "n_tokens", "ids_crc32"
    )


def write_and_read(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Write the ids of all documents to files and return what :func:`read_documents` finds there.

    A null text counts as empty and has only the end id.  Rows without doc_id are
    left out; rows that repeat one are written each.  An empty table gives an empty
    result.  `tokenizer` is a path that every machine can read.
    """
    return read_documents(stored(encode_documents(docs, tokenizer), "token-files"))
