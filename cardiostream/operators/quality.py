"""Data-quality checks over the topic, the exam log, the latest table and the record file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import (decode_utf8, field, split_fields, to_exam_date, to_float,
                                 to_int)
from ..schema import WIRE_FIELDS

#: Quarantine reasons, in the order the checks run; the first failure is reported.
QUARANTINE_REASONS = ["no_value", "bad_encoding", "field_count", "bad_id", "bad_number", "bad_date"]


def _first_failure(value: str, f: Column) -> Column:
    raw = F.col(value).cast("string")
    numbers = [(to_float if name == "weight" else to_int)(field(f, i)).isNull()
               for i, name in enumerate(WIRE_FIELDS) if 1 <= i <= 12]
    any_bad_number = numbers[0]
    for check in numbers[1:]:
        any_bad_number = any_bad_number | check
    return (F.when(F.col(value).isNull(), "no_value")
            .when(~F.is_valid_utf8(raw), "bad_encoding")
            .when(F.size(f) != len(WIRE_FIELDS), "field_count")
            .when(to_int(field(f, 0)).isNull(), "bad_id")
            .when(any_bad_number, "bad_number")
            .when(to_exam_date(field(f, 13)).isNull(), "bad_date"))


def quarantine_reason(value: str = "value", sep: str = ",") -> Column:
    """First failing layout check of a message, or NULL when it passes.

    The decoded line is split once and bound to a lambda variable, so every
    check reads the same split fields wherever the optimizer places the
    expression (a filter on the reason is pushed below projections).
    """
    line = F.array(split_fields(decode_utf8(value), sep))
    return F.get(F.transform(line, lambda f: _first_failure(value, f)), 0)


def split_quarantine(envelope: DataFrame, sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """(passing messages, quarantined messages with ``reason``) of one frame.

    The line is split once, by a one-element ``explode`` that a filter on the
    reason cannot be pushed below, and the checks run in generated code.
    Validation never raises.
    """
    split = envelope.select("*", F.explode(F.array(split_fields(decode_utf8("value"), sep))).alias("_fields"))
    checked = split.withColumn("reason", _first_failure("value", F.col("_fields"))).drop("_fields")
    passing = checked.where(F.col("reason").isNull()).drop("reason")
    failing = checked.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "timestamp",
        decode_utf8("value").alias("value"), "reason")
    return passing, failing


def field_count_profile(envelope: DataFrame, sep: str = ",") -> DataFrame:
    """Messages per number of fields of the decoded line (NULL for a NULL value)."""
    line = decode_utf8("value")
    fields = F.when(line.isNotNull(), F.size(split_fields(line, sep)))
    return envelope.groupBy(fields.alias("fields")).agg(F.count(F.lit(1)).alias("messages"))


def column_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: row count, NULL count and exact number of distinct non-NULL values.

    One aggregation computes every column's statistics; NaN counts as one value.
    """
    columns = list(columns or df.columns)
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(columns):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        aggs.append(F.count_distinct(F.col(c)).alias(f"_d{i}"))
    wide = df.agg(*aggs)
    stack = ", ".join(f"'{c}', _n{i}, _d{i}" for i, c in enumerate(columns))
    return wide.selectExpr("_rows AS rows", f"stack({len(columns)}, {stack}) AS (column, nulls, distinct_values)") \
        .select("column", "rows", "nulls", "distinct_values")


def duplicate_rows(df: DataFrame, name: str = "copies") -> DataFrame:
    """Groups of equal rows (NULL equals NULL, NaN equals NaN) with more than one member."""
    return (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))
            .where(F.col(name) > 1))


def duplicate_keys(df: DataFrame, keys: Sequence[str] = ("window_start", "id"),
                   ts: str = "etl_time") -> DataFrame:
    """Keys held by two or more rows, with the number of distinct ``ts`` among them."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(ts).alias("distinct_etl_times"))
            .where(F.col("copies") > 1))


def resent_messages(envelope: DataFrame) -> DataFrame:
    """Messages whose exact payload already appeared at a smaller offset of their partition.

    The first offset of every payload is found by a partial aggregation, then
    joined back; adaptive execution splits a payload that is very frequent.
    Payloads are compared by their SHA-256 digest, so long ones are not shuffled.
    """
    part = ["topic", "partition"]
    msgs = envelope.where(F.col("value").isNotNull()).select(
        *part, "offset", F.unhex(F.sha2("value", 256)).alias("digest"))
    # Only payloads seen at two or more offsets can have been resent; the
    # joined side shrinks to those.
    first = (msgs.groupBy(*part, "digest")
             .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("_last"))
             .where(F.col("_last") > F.col("first_offset")).drop("_last"))
    return (msgs.join(first, [*part, "digest"])
            .where(F.col("offset") > F.col("first_offset"))
            .select(*part, "offset", "first_offset")
            .dropDuplicates([*part, "offset"]))


#: Code sets the labels expect, per exam-log column.
EXPECTED_CODES = {
    "gender": [1, 2],
    "cholesterol": [1, 2, 3],
    "gluc": [1, 2, 3],
    "smoke": [0, 1],
    "alco": [0, 1],
    "active": [0, 1],
    "cardio": [0, 1],
}


def code_validity(exams: DataFrame, expected: dict[str, list[int]] | None = None) -> DataFrame:
    """Rows per (column, value) for non-NULL values outside the column's code set."""
    expected = expected or EXPECTED_CODES
    long = exams.select(*expected).unpivot([], list(expected), "column", "value")
    bad = None
    for name, codes in expected.items():
        cond = (F.col("column") == name) & ~F.col("value").isin(codes)
        bad = cond if bad is None else bad | cond
    return (long.where(F.col("value").isNotNull() & bad)
            .groupBy("column", "value").agg(F.count(F.lit(1)).alias("rows")))


def repeated_ids(lines: DataFrame) -> DataFrame:
    """Ids on two or more lines, with the number of distinct line texts among them."""
    return (lines.where(F.col("id").isNotNull()).groupBy("id")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_distinct("value").alias("distinct_values"))
            .where(F.col("lines") > 1))
