"""Quarantined messages whose content is intact but oddly written, made readable again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schema import EXAM_LOG_COLUMNS, WIRE_FIELDS
from .quality import split_quarantine
from .records import parse_log

#: Reasons for which the content itself is lost.
BEYOND_REPAIR = ["no_value", "bad_encoding"]

#: White space around a field as Unicode defines it, no-break spaces included.
SURROUNDING_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"
FULL_WIDTH_DIGITS = "０１２３４５６７８９"

#: Dates that can be rewritten, with the groups that hold year, month and day.
DATE_FORMS = [
    (r"\A([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z", (1, 2, 3)),
    (r"\A([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z", (1, 2, 3)),
    (r"\A([0-9]{1,2})-([0-9]{1,2})-([0-9]{4})\z", (3, 2, 1)),
]


def repaired_date(text: Column) -> Column:
    """A date as ``yyyy-MM-dd`` without a time of day; other text unchanged."""
    day = F.substring_index(text, "T", 1)
    found = day
    for pattern, order in reversed(DATE_FORMS):
        year, month, date = (F.regexp_extract(day, pattern, group) for group in order)
        found = F.when(day.rlike(pattern), F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(date, 2, "0"))).otherwise(found)
    return found


def repaired_line(value: Column) -> Column:
    """A wire line with commas between at most 14 trimmed fields, ASCII digits and a plain date."""
    sep = F.when(value.contains(","), ",").otherwise(";")
    fields = F.slice(F.split(value, sep, -1), 1, len(WIRE_FIELDS))
    digits = "0123456789"
    clean = F.transform(fields, lambda field: F.translate(F.regexp_replace(field, SURROUNDING_SPACE, ""), FULL_WIDTH_DIGITS, digits))
    last = len(WIRE_FIELDS) - 1
    return F.array_join(F.transform(clean, lambda field, n: F.when(n == last, repaired_date(field)).otherwise(field)), ",")


def repair_quarantined(quarantine: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages that pass after the repair, parsed and with their reason; messages that stay in quarantine).

    ``quarantine`` has the columns that :func:`~cardiostream.operators.quality.split_quarantine`
    gives failing messages, each message once.
    """
    message = ["topic", "partition", "offset"]
    tried = quarantine.where(~F.col("reason").isin(BEYOND_REPAIR))
    mended = tried.withColumns({"value": repaired_line(F.col("value")).cast("binary"), "was": F.col("reason")}).drop("reason")
    passing, _ = split_quarantine(mended)
    repaired = parse_log(passing, keep=[*message, "was"], with_id=True)
    left = quarantine.join(passing.select(*message), message, "left_anti")
    return repaired.select(*message, F.col("was").alias("reason"), "id", *EXAM_LOG_COLUMNS), left.select(*quarantine.columns)
