"""Label, window and age options of the column functions."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiostream.functions import age_years, flag_label, gender_label, level_label
from cardiostream.operators.latest import time_window, window_start, window_start_of


def test_labels_default_and_strict(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (9,), (None,)], "c int")
    got = df.select(gender_label("c").alias("g"), gender_label("c", strict=True).alias("gs"),
                    level_label("c").alias("l"), level_label("c", strict=True).alias("ls"),
                    flag_label("c").alias("f"), flag_label("c", strict=True).alias("fs")).collect()
    assert [tuple(r) for r in got] == [
        ("women", "women", "normal", "normal", "yes", "yes"),
        ("men", "men", "above normal", "above normal", "no", "no"),
        ("men", "men", "well above normal", "well above normal", "no", "no"),
        ("men", "men", "well above normal", "well above normal", "no", "no"),
        ("men", None, "well above normal", None, "no", None),
    ]


def test_windows_align_to_the_epoch(spark):
    ts = [dt.datetime(2024, 1, 3, 23, 59, 59), dt.datetime(2024, 1, 4, 0, 0, 0)]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp")
    rows = df.select(window_start("t").alias("a"), window_start_of("t").alias("b")).collect()
    assert [r["a"] for r in rows] == [dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 4)]
    assert [r["b"] for r in rows] == [r["a"] for r in rows]
    # A sliding window puts each time in size / slide windows.
    sliding = df.select("t", time_window("t", "48 hours", "24 hours").start.alias("c")).collect()
    assert sorted((r["t"], r["c"]) for r in sliding) == [
        (ts[0], dt.datetime(2024, 1, 2)), (ts[0], dt.datetime(2024, 1, 3)),
        (ts[1], dt.datetime(2024, 1, 3)), (ts[1], dt.datetime(2024, 1, 4))]


def test_age_rounding_options(spark):
    df = spark.createDataFrame([(-1,), (364,), (365,), (-366,)], "d int")
    got = df.select(age_years("d").alias("f"), age_years("d", "trunc").alias("t")).collect()
    assert [(r["f"], r["t"]) for r in got] == [(-1, 0), (0, 0), (1, 1), (-2, -1)]
    with pytest.raises(ValueError):
        age_years(F.col("d"), "round")
