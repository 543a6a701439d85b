"""Packing token sequences of fixed length with a bounded number of open windows.

A task tokenizes its documents as they come and keeps a fixed number of windows
open.  A document's whole windows are written at once; its rest goes into the open
window that it fills best.  When none has room, the fullest one is written, topped
up with the head of the document if the gap is worth it.  At the end of the task the
open windows are merged: small ones are cut to fill large ones, and the last tokens
go into windows whose lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import encoder

LENGTH = 4096
OPEN_WINDOWS = 64
#: Largest gap left in a window that is written while documents still come.
MAX_GAP = 16
END_ID = 2

SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass
class Piece:
    """Ids of a document from `start` on."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self, at: int) -> tuple[Piece, Piece]:
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:at])
        return head, Piece(self.doc_id, self.start + at, self.doc_tokens, self.ids[at:])


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    used: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.used += len(piece.ids)


class Packer:
    """Windows being filled; finished ones gather in `done`."""

    def __init__(self, length: int = LENGTH, open_windows: int = OPEN_WINDOWS, max_gap: int = MAX_GAP):
        self.length, self.limit, self.max_gap = length, open_windows, max_gap
        self.open: list[Window] = []
        self.done: list[Window] = []

    def _write(self, *pieces: Piece) -> None:
        window = Window()
        for piece in pieces:
            window.add(piece)
        self.done.append(window)

    def add(self, piece: Piece) -> None:
        while len(piece.ids) >= self.length:
            head, piece = piece.split(self.length)
            self._write(head)
        while len(piece.ids):
            size = len(piece.ids)
            fitting = [window for window in self.open if window.used + size <= self.length]
            if fitting:
                best = max(fitting, key=lambda window: window.used)
                best.add(piece)
                if best.used == self.length:
                    self.open.remove(best)
                    self.done.append(best)
                return
            if len(self.open) < self.limit:
                self.open.append(Window([piece], size))
                return
            fullest = max(self.open, key=lambda window: window.used)
            self.open.remove(fullest)
            gap = self.length - fullest.used
            if gap > self.max_gap:
                head, piece = piece.split(gap)
                fullest.add(head)
            self.done.append(fullest)

    def finish(self) -> None:
        """Merge the open windows; what remains is written in powers of two."""
        ordered = sorted(self.open, key=lambda window: -window.used)
        self.open = []
        while ordered:
            window = ordered.pop(0)
            while window.used < self.length and ordered:
                donor = ordered[-1]
                piece, room = donor.pieces.pop(), self.length - window.used
                donor.used -= len(piece.ids)
                if len(piece.ids) > room:
                    piece, rest = piece.split(room)
                    donor.add(rest)
                window.add(piece)
                if not donor.pieces:
                    ordered.pop()
            if window.used == self.length or ordered:
                self.done.append(window)
            else:
                self._write_powers(window)

    def _write_powers(self, window: Window) -> None:
        pieces, left = list(window.pieces), window.used
        while left:
            room = size = 1 << (left.bit_length() - 1)
            taken = []
            while room:
                piece = pieces.pop(0)
                if len(piece.ids) > room:
                    piece, rest = piece.split(room)
                    pieces.insert(0, rest)
                taken.append(piece)
                room -= len(piece.ids)
            self._write(*taken)
            left -= size


def _rows(windows: list[Window], first: int) -> pa.RecordBatch:
    rows = []
    for number, window in enumerate(windows, first):
        offset = 0
        for piece in window.pieces:
            data = piece.ids.tobytes()
            size = len(piece.ids)
            rows.append((piece.doc_id, piece.start, size, zlib.crc32(data), piece.doc_tokens, number, offset, data))
            offset += size
    columns = list(zip(*rows, strict=True)) or [()] * 8
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.int64()) for column in columns[:7]] + [pa.array(columns[7], pa.binary())],
        [part.split()[0] for part in SCHEMA.split(", ")],
    )


def pack(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """Every document's tokens and `end_id`, packed into sequences of at most LENGTH.

    One row per piece: the document, where in it the piece starts, its length, its
    ids as unsigned little-endian 32-bit integers with their crc32, the document's
    tokens, the sequence and the offset there.  A null text counts as empty and has
    only the end id; repeated rows are packed once each; a null doc_id stays null.
    Sequences are numbered per task, so the numbers have gaps.  An empty table gives
    an empty result.  `tokenizer` is a path that every machine can read.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = encoder(tokenizer).encode, Packer()
        number = TaskContext.get().partitionId() << 36
        for whole in batches:
            for begin in range(0, whole.num_rows, 500):
                batch = whole.slice(begin, 500)
                texts = encode(batch.column(1).to_pylist())
                for doc_id, ids in zip(batch.column(0).to_pylist(), texts, strict=True):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    packer.add(Piece(doc_id, 0, len(ids), ids))
                yield _rows(packer.done, number)
                number += len(packer.done)
                packer.done = []
        packer.finish()
        yield _rows(packer.done, number)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(task, SCHEMA)
