"""Training examples in which a middle part of the text has to be filled in.

A text is cut between units: a run of letters A to Z in either case is one, and so
is every other character.  The cuts are found without decoding the text.  Its UTF-8
bytes are read eight at a time as 64-bit words, whose arithmetic marks the last byte
of every unit.  Counting the marks of each word gives the number of units; to find
the end of a given unit, its word is searched in the running counts, and then the
mark in that word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Of 100 texts, how many stay plain, and how many of the others start with the suffix.
PLAIN_PERCENT = 10
SUFFIX_FIRST_PERCENT = 20
#: Bytes of text that are marked at a time (a longer text is marked in one go).
CHUNK_BYTES = 4 << 20

ONES = np.uint64(0x0101010101010101)
HIGH = np.uint64(0x8080808080808080)
CUTS = "n long, prefix_chars long, middle_chars long"


class Marks(NamedTuple):
    """Bytes marked in 64-bit words: their high bits, and the marks up to the end of each word."""

    words: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray) -> Marks:
        return cls(words, np.cumsum(np.bitwise_count(words), dtype=np.int64))

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many marks lie before each byte position."""
        word = at >> 3
        below = (np.uint64(1) << (at & 7).astype(np.uint64) * np.uint64(8)) - np.uint64(1)
        inside = np.bitwise_count(self.words[word])
        return self.counts[word] - inside + np.bitwise_count(self.words[word] & below)

    def position(self, number: np.ndarray) -> np.ndarray:
        """Byte position of each mark, given its number from 0."""
        word = np.searchsorted(self.counts, number, side="right")
        marked = self.words[word]
        rest = (number - self.counts[word] + np.bitwise_count(marked)).astype(np.uint64)
        up_to = (marked >> np.uint64(7)) * ONES  # each byte: the marks up to it
        passed = (rest * ONES | HIGH) - up_to & HIGH  # bytes whose marks do not reach beyond `rest`
        return (word << 3) + np.bitwise_count(passed)


def mark_texts(data: np.ndarray, ends: np.ndarray) -> tuple[Marks, Marks]:
    """The last byte of every unit and the first byte of every character, in texts that lie end to end.

    `ends` are the positions behind each text that is not empty.
    """
    words = np.zeros(len(data) // 8 + 2, "<u8")
    words.view(np.uint8)[: len(data)] = data
    folded = (words | ONES * np.uint64(0x20)) & ~HIGH
    letter = (folded + ONES * np.uint64(0x80 - ord("a"))) & ~(folded + ONES * np.uint64(0x7F - ord("z"))) & ~words & HIGH
    inner = words & ~(words << np.uint64(1)) & HIGH  # continues a character

    def following(marks: np.ndarray) -> np.ndarray:
        return marks >> np.uint64(8) | np.append(marks[1:], np.uint64(0)) << np.uint64(56)

    last = HIGH & ~following(inner) & ~(letter & following(letter))
    closing = ends - 1
    np.bitwise_or.at(last, closing >> 3, np.uint64(0x80) << (closing & 7).astype(np.uint64) * np.uint64(8))
    return Marks.of(last), Marks.of(HIGH & ~inner)


def cut_texts(data: np.ndarray, offsets: np.ndarray, first: np.ndarray, second: np.ndarray) -> list[np.ndarray]:
    """Units of each text, and the characters before its middle and in it.

    Text k is `data[offsets[k]:offsets[k + 1]]`.  Its cuts lie behind as many units as
    the numbers `first` and `second` leave when divided by the units plus one.
    """
    begin, end = offsets[:-1], offsets[1:]
    units, chars = mark_texts(data, end[end > begin])
    before = units.before(begin)
    n = units.before(end) - before
    cuts = np.sort([first % (n + 1), second % (n + 1)], axis=0)
    places = np.where(cuts > 0, units.position(np.maximum(before + cuts - 1, 0)) + 1, begin)
    low, high = (chars.before(place) for place in places)
    return [n, low - chars.before(begin), high - low]


def _cuts(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    numbers = [first.to_numpy(), second.to_numpy()]
    found, at = [], 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + CHUNK_BYTES, side="right")) - 1)
        own = offsets[at : stop + 1]
        found.append(cut_texts(data[own[0] : own[-1]], own - own[0], *(number[at:stop] for number in numbers)))
        at = stop
    columns = [np.concatenate(column) for column in zip(*found, strict=True)] or [np.zeros(0, np.int64)] * 3
    return pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns],
                                      [part.split()[0] for part in CUTS.split(", ")])


def fill_in_middle(docs: DataFrame, seed: int = 1) -> DataFrame:
    """Each document as an example: doc_id, n (its units), form, prefix_chars, middle_chars and output.

    The form is `psm` (prefix, suffix, middle), `spm` (suffix first) or `plain` (the
    text itself).  Form and cuts follow from the seed and doc_id alone.  A text that is
    empty or holds one of the three markers stays plain; so do PLAIN_PERCENT of all.

    A null text counts as empty, and a null doc_id as one of no digits.  Repeated rows
    give equal examples, an empty table gives none, and other columns are left out.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * k, 8), 16, 10).cast("long") for k in range(4)]
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    cut = texts.select("*", F.arrow_udf(_cuts, CUTS)("text", *draws[:2]).alias("cut")).select("doc_id", "text", "cut.*")

    text, prefix, middle = F.col("text"), F.col("prefix_chars"), F.col("middle_chars")
    marked = text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (
        F.when((text == "") | marked | (draws[2] % 100 >= 100 - PLAIN_PERCENT), "plain")
        .when(draws[3] % 100 < SUFFIX_FIRST_PERCENT, "spm")
        .otherwise("psm")
    )
    parts = {
        PREFIX: text.substr(F.lit(1), prefix.cast("int")),
        MIDDLE: text.substr((prefix + 1).cast("int"), middle.cast("int")),
        SUFFIX: text.substr((prefix + middle + 1).cast("int"), F.length(text)),
    }

    def joined(*order: str) -> Column:
        return F.concat(*[column for marker in order for column in (F.lit(marker), parts[marker])])

    output = (
        F.when(F.col("form") == "plain", text)
        .when(F.col("form") == "spm", joined(SUFFIX, PREFIX, MIDDLE))
        .otherwise(joined(PREFIX, SUFFIX, MIDDLE))
    )
    cut_only = lambda column: F.when(F.col("form") != "plain", column)
    return cut.withColumn("form", form).select(
        "doc_id", "n", "form", cut_only(prefix).alias("prefix_chars"), cut_only(middle).alias("middle_chars"),
        output.alias("output"),
    )


def restored(output: Column, form: Column) -> Column:
    """The text that an example was made from."""
    part = lambda after, before: F.substring_index(F.substring_index(output, after, -1), before, 1)
    return (
        F.when(form == "plain", output)
        .when(form == "spm", F.concat(part(PREFIX, MIDDLE), part(MIDDLE, PREFIX), part(SUFFIX, PREFIX)))
        .otherwise(F.concat(part(PREFIX, SUFFIX), part(MIDDLE, PREFIX), part(SUFFIX, MIDDLE)))
    )
