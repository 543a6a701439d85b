"""Passages that a document shares with an earlier one, found byte by byte and cut out.

Every string of LENGTH bytes is compared with all others, as in a suffix array built by
bucket-pointer refinement: strings start in buckets of equal first bytes, and a bucket is
split by sorting its members on the buckets of later offsets, whose own splits it so
makes use of.  To spread the work, equal strings have to meet in one task:

1. The texts are dealt into blocks.  The least hash of the GRAM-byte strings within a
   string is its key; neighbours mostly share one, so a key stands for a stretch of text.
2. Blocks send their keys to the tasks that count the documents of each key.  A string
   whose key is in one document only is in no other document.
3. The stretches of the other keys go, once for each block that holds them, to the tasks
   that refine their buckets.  What returns is one bit for each string: whether an earlier
   document has it.

A key in very many documents is followed by the hash of the whole string, so that texts
which agree in the key alone do not meet in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stored

LENGTH = 50
GRAM = 16
#: Text in a block; a longer document is a block of its own.
BLOCK_BYTES = 8 << 20
#: Documents from which on the strings of one key are told apart by their own hashes.
CROWD = 100_000
#: Strings whose keys are worked out at a time.
STEP = 1 << 18

BLOCK = "block long, doc_ids binary, sizes binary, text binary"
KEYS = "route long, block long, start long, keys binary, documents binary"
STRETCHES = "route long, block long, start long, owners binary, sizes binary, text binary"
#: Bits about the keys (shared, crowded) or the strings (earlier) of a block, from place `start` on.
ANSWERS = "block long, about string, start long, count long, bits binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [part.split() for part in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) or [()] * len(fields)
    return pa.table([pa.array(column, kinds[kind]) for column, (_, kind) in zip(columns, fields, strict=True)],
                    names=[name for name, _ in fields])


def _mixed(numbers: np.ndarray) -> np.ndarray:
    numbers = numbers * np.uint64(0x9E3779B97F4A7C15)
    numbers ^= numbers >> np.uint64(32)
    return numbers * np.uint64(0xD6E8FEB86659FD93)


def _eights(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number, with zeros behind the end."""
    padded = np.zeros(len(text) + 8, np.uint8)
    padded[: len(text)] = text
    return np.ndarray(len(text), "<u8", padded, strides=(1,))


class Texts(NamedTuple):
    """The documents of a block in ascending order of id, with their texts end to end."""

    doc_ids: np.ndarray
    ends: np.ndarray
    text: np.ndarray

    @classmethod
    def of(cls, row: dict) -> Texts:
        ends = np.cumsum(np.frombuffer(row["sizes"], "<i8"))
        text = pa.decompress(row["text"], int(ends[-1]), "zstd")
        return cls(np.frombuffer(row["doc_ids"], "<i8"), ends, np.frombuffer(text, np.uint8))


class Stretches(NamedTuple):
    """Neighbouring strings of LENGTH bytes that share a key: the first one's position, how many, and the key."""

    begin: np.ndarray
    count: np.ndarray
    key: np.ndarray


def stretches(texts: Texts) -> Stretches:
    """All strings of LENGTH bytes within a document, in order of position."""
    text, grams = texts.text, LENGTH - GRAM + 1
    whole = np.ones(max(0, len(text) - LENGTH + 1), bool)
    for end in texts.ends.tolist():
        whole[max(0, end - LENGTH + 1) : end] = False
    found = [Stretches(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for at in range(0, len(whole), STEP):
        fits = whole[at : at + STEP]
        eights = _eights(text[at : at + len(fits) + LENGTH - 1])
        least = _mixed(_mixed(eights[:-8]) ^ eights[8:])[: len(fits) + grams - 1]
        size = 1
        while 2 * size <= grams:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        least = np.minimum(least[: len(fits)], least[grams - size :][: len(fits)])
        same = fits[1:] & fits[:-1] & (least[1:] == least[:-1])
        begin = np.flatnonzero(fits & ~np.append(False, same))
        last = np.flatnonzero(fits & ~np.append(same, False))
        found.append(Stretches(begin + at, last - begin + 1, _mixed(least[begin])))
    return Stretches(*map(np.concatenate, zip(*found, strict=True)))


def _groups(ordered: np.ndarray) -> np.ndarray:
    """Where runs of equal numbers start."""
    return np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])[: len(ordered)])


def distinct_keys(texts: Texts, parts: Stretches) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The keys in ascending order, the documents that have each (at most 255 count), and the place of each stretch's key."""
    order = np.argsort(parts.key, kind="stable")
    keys = parts.key[order]
    starts = _groups(keys)
    doc = np.searchsorted(texts.ends, parts.begin[order], side="right")
    new = np.append(True, doc[1:] != doc[:-1])[: len(doc)]
    new[starts] = True
    documents = np.minimum(np.add.reduceat(new, starts, dtype=np.int64), 255) if len(keys) else starts
    place = np.empty(len(keys), np.int64)
    place[order] = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(keys))))
    return keys[starts], documents.astype(np.uint8), place


def _routes(keys: np.ndarray, bits: int) -> Iterator[tuple[int, int, int]]:
    """(route, from, to) of the ascending keys that agree in their upper bits."""
    routes = (keys >> np.uint64(63 - bits) >> np.uint64(1)).astype(np.int64)
    starts = _groups(routes)
    return zip(routes[starts].tolist(), starts.tolist(), np.append(starts[1:], len(keys)).tolist(), strict=True)


def _answers(block: int, about: str, start: int, marks: np.ndarray) -> list[tuple]:
    return [(block, about, start, len(marks), np.packbits(marks).tobytes())] if marks.any() else []


def _marks(answers: pa.Table, about: str, size: int) -> np.ndarray:
    marks = np.zeros(size, bool)
    for row in answers.to_pylist():
        if row["about"] == about:
            marks[row["start"] : row["start"] + row["count"]] = np.unpackbits(np.frombuffer(row["bits"], np.uint8), count=row["count"])
    return marks


class Shared(NamedTuple):
    """Stretches of a block that may be in other documents, and their distinct contents in order of key."""

    begin: np.ndarray
    count: np.ndarray
    content: np.ndarray
    keys: np.ndarray
    contents: list[bytes]
    owners: np.ndarray
    starts: np.ndarray


def shared_stretches(texts: Texts, answers: pa.Table) -> Shared:
    """What :data:`ANSWERS` about its keys leave of a block.

    `content` is the place of a stretch's bytes in `contents`; `owners` are the smallest
    documents of the block that hold them; `starts` count the strings before them.
    """
    parts = stretches(texts)
    keys, _, place = distinct_keys(texts, parts)
    shared, crowded = (_marks(answers, about, len(keys))[place] for about in ("shared", "crowded"))
    begin, count, key = (column[shared & ~crowded] for column in parts)
    apart = parts.count[crowded]
    single = np.repeat(parts.begin[crowded], apart) + np.arange(apart.sum()) - np.repeat(np.cumsum(apart) - apart, apart)
    eights, own = _eights(texts.text), np.zeros(len(single), np.uint64)
    for at in [*range(0, LENGTH - 8, 8), LENGTH - 8]:
        own = _mixed(own ^ eights[single + at])
    begin, count, key = np.append(begin, single), np.append(count, np.ones_like(single)), np.append(key, own)

    text, places = texts.text.tobytes(), {}
    content = [places.setdefault(text[start:end], len(places))
               for start, end in zip(begin.tolist(), (begin + count + LENGTH - 1).tolist(), strict=True)]
    content, contents = np.array(content, np.int64), list(places)
    _, first = np.unique(content, return_index=True)
    order = np.argsort(key[first], kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    first = first[order]
    owners = texts.doc_ids[np.searchsorted(texts.ends, begin[first], side="right")]
    starts = np.append(0, np.cumsum(count[first]))
    return Shared(begin, count, rank[content], key[first], [contents[n] for n in order.tolist()], owners, starts)


def equal_strings(text: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of strings of LENGTH bytes that occur more than once, bucket by bucket, and where buckets start.

    The strings lie within parts of `text` of the given sizes.
    """
    room = np.repeat(np.cumsum(sizes, dtype=np.int32), sizes) - np.arange(len(text), dtype=np.int32)
    pointer = np.zeros(len(text), np.uint32)  # of a position: where its bucket starts
    members = np.flatnonzero(room >= 8)
    value, depth = _eights(text)[members].byteswap(), 8
    while True:
        order = np.argsort(value)
        members, value = members[order], value[order]
        starts = _groups(value)
        sizes = np.diff(np.append(starts, len(members)))
        if depth == 8:
            pointer[members] = np.repeat(starts, sizes)
        else:  # a part of a bucket starts as far behind it as there are members before
            old = pointer[members]
            outer = _groups(old)
            before = np.repeat(outer, np.diff(np.append(outer, len(members))))
            pointer[members] = old + np.repeat(starts, sizes) - before
        members = members[np.repeat(sizes > 1, sizes)]
        if depth == LENGTH:
            return members, _groups(pointer[members])
        offset = min(depth, LENGTH - depth)
        depth += offset
        members = members[room[members] >= depth]
        value = pointer[members].astype(np.uint64) << np.uint64(32) | pointer[members + offset]


def _deal(block_bytes: int) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, docs, size = TaskContext.get().partitionId() << 32, [], 0

        def block() -> Iterator[pa.RecordBatch]:
            docs.sort(key=lambda doc: doc[0])
            ids, texts = zip(*docs, strict=True)
            sizes = np.array([len(text) for text in texts], "<i8")
            row = (number, np.array(ids, "<i8").tobytes(), sizes.tobytes(), pa.compress(b"".join(texts), "zstd", asbytes=True))
            return iter(_table([row], BLOCK).to_batches())

        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                part = whole.slice(at, 500)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    if docs and size + len(text) > block_bytes:
                        yield from block()
                        number, docs, size = number + 1, [], 0
                    docs.append((doc_id, text))
                    size += len(text)
        if docs:
            yield from block()

    return task


def _send_keys(bits: int) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(whole.num_rows):
                (row,) = whole.slice(at, 1).to_pylist()
                texts = Texts.of(row)
                keys, documents, _ = distinct_keys(texts, stretches(texts))
                rows = [(route, row["block"], low, keys[low:high].tobytes(), documents[low:high].tobytes())
                        for route, low, high in _routes(keys, bits)]
                yield from _table(rows, KEYS).to_batches()

    return task


def _count_documents(crowd: int) -> Callable:
    def task(sent: pa.Table) -> pa.Table:
        rows = sent.select(["block", "start"]).to_pylist()
        pieces = [np.frombuffer(piece, np.uint64) for piece in sent["keys"].to_pylist()]
        keys, documents = np.concatenate(pieces), np.frombuffer(b"".join(sent["documents"].to_pylist()), np.uint8)
        order = np.argsort(keys)
        starts = _groups(keys[order])
        total = np.empty(len(keys), np.int64)
        total[order] = np.repeat(np.add.reduceat(documents[order], starts, dtype=np.int64), np.diff(np.append(starts, len(keys))))
        found, at = [], 0
        for row, piece in zip(rows, pieces, strict=True):
            own = total[at : at + len(piece)]
            found += _answers(row["block"], "shared", row["start"], own > 1)
            found += _answers(row["block"], "crowded", row["start"], own > crowd)
            at += len(piece)
        return _table(found, ANSWERS)

    return task


def _send_stretches(bits: int) -> Callable:
    def task(block: pa.Table, answers: pa.Table) -> pa.Table:
        rows = []
        for row in block.to_pylist():
            shared = shared_stretches(Texts.of(row), answers)
            for route, low, high in _routes(shared.keys, bits):
                own = shared.contents[low:high]
                sizes = np.array([len(content) for content in own], "<i8").tobytes()
                text = pa.compress(b"".join(own), "zstd", asbytes=True)
                rows.append((route, row["block"], int(shared.starts[low]), shared.owners[low:high].tobytes(), sizes, text))
        return _table(rows, STRETCHES)

    return task


def _find_earlier(sent: pa.Table) -> pa.Table:
    rows = sent.to_pylist()
    parts = [np.frombuffer(row["sizes"], "<i8") for row in rows]
    text = b"".join(pa.decompress(row["text"], int(own.sum()), "zstd", asbytes=True) for row, own in zip(rows, parts, strict=True))
    sizes = np.concatenate(parts)
    members, starts = equal_strings(np.frombuffer(text, np.uint8), sizes)
    ends = np.cumsum(sizes)
    part = np.searchsorted(ends, members, side="right")
    owner = np.frombuffer(b"".join(row["owners"] for row in rows), "<i8")[part]
    earlier = np.zeros(len(text) - (LENGTH - 1) * len(sizes), bool)
    if len(members):
        least = np.repeat(np.minimum.reduceat(owner, starts), np.diff(np.append(starts, len(members))))
        earlier[members - (LENGTH - 1) * part] = least < owner  # no string starts in a part's last bytes
    found, at = [], 0
    for row, own in zip(rows, parts, strict=True):
        count = int(own.sum()) - (LENGTH - 1) * len(own)
        found += _answers(row["block"], "earlier", row["start"], earlier[at : at + count])
        at += count
    return _table(found, ANSWERS)


def _cut(block: pa.Table, answers: pa.Table) -> pa.Table:
    found = [_table([], RESULT)]
    for row in block.to_pylist():
        texts = Texts.of(row)
        shared = shared_stretches(texts, answers)
        earlier = _marks(answers, "earlier", int(shared.starts[-1]))
        within = np.arange(shared.count.sum()) - np.repeat(np.cumsum(shared.count) - shared.count, shared.count)
        doc = texts.doc_ids[np.searchsorted(texts.ends, shared.begin, side="right")]
        again = np.repeat(doc > shared.owners[shared.content], shared.count)
        again |= earlier[np.repeat(shared.starts[shared.content], shared.count) + within]
        removed = np.zeros(len(texts.text), bool)
        removed[(np.repeat(shared.begin, shared.count) + within)[again]] = True
        size = 1
        while size < LENGTH:  # from the first byte of each string to all of them
            step = min(size, LENGTH - size)
            removed[step:] |= removed[:-step].copy()
            size += step

        begins = np.append(0, texts.ends[:-1])
        opens = removed & ~np.append(False, removed[:-1])[: len(removed)]
        first = begins[begins < texts.ends]
        opens[first] = removed[first]
        n_removed, n_spans = (np.diff(np.append(0, np.cumsum(marks))[np.append(0, texts.ends)]) for marks in (removed, opens))
        n_bytes = texts.ends - begins
        offsets = np.append(0, np.cumsum(n_bytes - n_removed)).astype(np.int32)
        kept = pa.Array.from_buffers(pa.binary(), len(n_bytes), [None, pa.py_buffer(offsets), pa.py_buffer(texts.text[~removed].tobytes())])
        numbers = [pa.array(column.astype(np.int64)) for column in (texts.doc_ids, n_bytes, n_removed, n_spans)]
        found.append(pa.table([*numbers, kept], names=found[0].column_names))
    return pa.concat_tables(found)


def cut_repeats(docs: DataFrame, block_bytes: int = BLOCK_BYTES, crowd: int = CROWD) -> DataFrame:
    """Each document without the bytes that repeat an earlier document.

    A byte goes if it lies in a string of LENGTH bytes that also starts in a document with
    a smaller doc_id, before anything was removed.  Returned are doc_id, n_bytes (of the
    UTF-8 text), n_removed, n_spans (stretches removed) and kept, the bytes that stay; a
    cut may split a character.

    A null text counts as empty.  Rows without doc_id are left out; rows that repeat one
    are all returned and are not earlier than each other.  Other columns are left out, and
    an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    plain = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), text.alias("text"))
    blocks = stored(plain.mapInArrow(_deal(block_bytes), BLOCK), "text-blocks")
    # Twice as many groups of stretches as there are blocks, since sorting takes memory, and fewer of the shorter keys.
    bits = (2 * max(1, blocks.count()) - 1).bit_length()
    sent = blocks.mapInArrow(_send_keys(max(0, bits - 3)), KEYS)
    about_keys = stored(sent.groupBy("route").applyInArrow(_count_documents(crowd), ANSWERS), "shared-keys")

    by_block = blocks.groupBy("block")
    parts = by_block.cogroup(about_keys.groupBy("block")).applyInArrow(_send_stretches(bits), STRETCHES)
    about_strings = parts.groupBy("route").applyInArrow(_find_earlier, ANSWERS)
    answers = about_keys.unionAll(about_strings)
    return by_block.cogroup(answers.groupBy("block")).applyInArrow(_cut, RESULT)
