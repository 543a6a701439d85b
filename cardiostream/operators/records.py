"""From topic envelope to typed rows.

``decode_envelope`` turns messages into text lines; ``parse_log`` and
``parse_keyed`` turn lines into the exam-log and keyed-record layouts.  The
line is split once in its own projection and each field is read with the
lenient casts of :mod:`cardiostream.functions.parsing`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (age_years, decode_utf8, field, split_fields, to_exam_date,
                                 to_exam_time, to_float, to_int)
from ..schema import CODE_FIELDS, WIRE_FIELDS

_FIELDS = "_fields"


def decode_envelope(envelope: DataFrame, keep: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """``value`` as UTF-8 text (invalid bytes become U+FFFD) and ``etl_time``.

    ``keep`` lists envelope columns carried along, by default ``partition``
    and ``offset`` for tie-breaks between messages with the same time.
    """
    return envelope.select(decode_utf8("value").alias("value"),
                           F.col("timestamp").alias("etl_time"), *keep)


def _split(df: DataFrame, keep: Sequence[str], value: str, ts: str | None, sep: str) -> DataFrame:
    """Rows with the decoded line split once into ``_fields``.

    The split line comes out of a one-element ``explode``: Catalyst pushes a
    filter on parsed columns below projections by inlining them, but never
    below a generator whose output it reads, so a later filter re-reads one
    field at most and never re-splits the line.
    """
    cols = [*keep]
    if ts is not None:
        cols.append(F.col(ts).alias("etl_time"))
    line = F.array(split_fields(decode_utf8(value), sep))
    return df.select(*cols, F.explode(line).alias(_FIELDS))


def _measures(age_rounding: str) -> list[Column]:
    f = F.col(_FIELDS)
    out = [age_years(to_int(field(f, 1)), age_rounding).alias("age")]
    for name in CODE_FIELDS:
        i = WIRE_FIELDS.index(name)
        conv = to_float if name == "weight" else to_int
        out.append(conv(field(f, i)).alias(name))
    return out


def parse_log(envelope: DataFrame, keep: Sequence[str] = (), sep: str = ",",
              value: str = "value", ts: str = "timestamp", date_format: str | None = None,
              with_id: bool = False) -> DataFrame:
    """Exam-log layout: ``etl_time``, age in years (floor) ... ``time`` as DATE.

    One row per input row; the subject id is output only ``with_id``.  ``keep`` columns of
    the input come first (for example ``topic, partition, offset``).
    ``date_format`` replaces the exact ``yyyy-MM-dd`` rule for the exam date.
    """
    split = _split(envelope, keep, value, ts, sep)
    f = F.col(_FIELDS)
    subject = [to_int(field(f, 0)).alias("id")] if with_id else []
    return split.select(*keep, "etl_time", *subject, *_measures("floor"),
                        to_exam_date(field(f, 13), date_format).alias("time"))


def parse_keyed(envelope: DataFrame, keep: Sequence[str] = (), sep: str = ",",
                value: str = "value", ts: str = "timestamp") -> DataFrame:
    """Keyed layout: ``etl_time``, ``id``, age in years (toward zero) ... ``time`` as TIMESTAMP."""
    split = _split(envelope, keep, value, ts, sep)
    f = F.col(_FIELDS)
    return split.select(*keep, "etl_time", to_int(field(f, 0)).alias("id"),
                        *_measures("trunc"), to_exam_time(field(f, 13)).alias("time"))


def subject_id(value: Column | str, sep: str = ",") -> Column:
    """Subject id of a message: field 0 of the decoded line by the integer rule."""
    return to_int(field(split_fields(decode_utf8(value), sep), 0))


def distinct_messages(envelope: DataFrame) -> DataFrame:
    """One row per message identity (topic, partition, offset).

    Rows landed twice are identical, so keeping any one of them is exact.
    """
    return envelope.dropDuplicates(["topic", "partition", "offset"])
