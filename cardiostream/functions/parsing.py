"""Column expressions that read wire lines leniently.

Every function maps a ``Column`` to a ``Column`` and runs inside Spark's
generated code, on batch and streaming plans alike.  Malformed input gives
NULL, never an error, so one bad message cannot fail a micro-batch.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space dropped around numeric fields: space, tab, LF, VT, FF, CR.
ASCII_SPACE = " \t\n\x0b\x0c\r"

#: Integer text: optional sign, ASCII digits, optionally a dot and digits that
#: are dropped ("168.9" reads as 168).  Group 1 is the kept integer part.
INT_PATTERN = r"^([+-]?[0-9]+)(?:\.[0-9]+)?\z"

#: Float text: decimal with optional exponent, or NaN / Inf / Infinity in any case.
FLOAT_PATTERN = (r"^(?:[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
                 r"|[+-]?(?i:inf|infinity)|(?i:nan))\z")

#: Exam date exactly as ``yyyy-MM-dd``.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

#: ISO date or date-time: ``yyyy-[M]M-[d]d``, optionally ``T`` or a space and
#: a time of day ``H[H]:mm[:ss[.fraction]]``.
DATETIME_PATTERN = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
                    r"(?:[T ][0-9]{1,2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]{1,6})?)?)?\z")

DAYS_PER_YEAR = 365


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(value: Column | str) -> Column:
    """Binary payload as text; each invalid UTF-8 sequence becomes U+FFFD."""
    return F.make_valid_utf8(_col(value).cast("string"))


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line at every ``sep`` (taken literally), keeping empty fields."""
    return F.split(_col(line), re.escape(sep), -1)


def field(fields: Column | str, i: int) -> Column:
    """Zero-based field ``i`` of a split line; NULL when the line is shorter."""
    return F.get(_col(fields), i)


def field_count(line: Column | str, sep: str = ",") -> Column:
    """Number of fields of a line (an empty line has one); NULL for NULL."""
    line = _col(line)
    return F.when(line.isNotNull(), F.size(split_fields(line, sep)))


def first_field(line: Column | str, sep: str = ",") -> Column:
    """Text before the first ``sep``, or the whole line when there is none."""
    return F.substring_index(_col(line), sep, 1)


def trim_ascii(s: Column | str) -> Column:
    """Drop surrounding ASCII white space (not the no-break space)."""
    return F.trim(_col(s), F.lit(ASCII_SPACE))


def to_int(s: Column | str) -> Column:
    """Lenient integer: trimmed, signed digits, a dropped fraction, in int range."""
    return F.regexp_extract(trim_ascii(s), INT_PATTERN, 1).try_cast("int")


def to_float(s: Column | str) -> Column:
    """Lenient 32-bit float: decimal, exponent, NaN or infinity; else NULL."""
    t = trim_ascii(s)
    return F.when(t.rlike(FLOAT_PATTERN), t.try_cast("float"))


def to_exam_date(s: Column | str, fmt: str | None = None) -> Column:
    """Exam date written exactly ``yyyy-MM-dd`` and a real calendar date.

    With ``fmt`` the text is parsed by that datetime pattern instead (NULL when
    it does not match); ``fmt="yyyy-mm-dd"`` reproduces readers that took the
    middle field for minutes, which keeps the year and loses the month.
    """
    s = _col(s)
    if fmt is not None:
        return F.try_to_date(s, fmt)
    return F.when(s.rlike(DATE_PATTERN), s.try_cast("date"))


def to_exam_time(s: Column | str) -> Column:
    """ISO date or date-time as a timestamp; a bare date is midnight (session zone)."""
    s = _col(s)
    return F.when(s.rlike(DATETIME_PATTERN), s.try_cast("timestamp"))


def age_years(days: Column | str, rounding: str = "floor") -> Column:
    """Whole 365-day years.

    ``rounding="floor"`` rounds toward minus infinity (-1 day is -1 year), as
    the exam log stores it; ``"trunc"`` rounds toward zero (-1 day is 0), as the
    latest table stores it.  NULL stays NULL.
    """
    days = _col(days)
    if rounding == "floor":
        return F.floor(days / F.lit(DAYS_PER_YEAR)).cast("int")
    if rounding == "trunc":
        return (days.cast("long") / F.lit(DAYS_PER_YEAR)).cast("long").cast("int")
    raise ValueError(f"rounding must be 'floor' or 'trunc', not {rounding!r}")
