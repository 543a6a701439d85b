"""Publishing the record file in slices and the cursor that follows it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardiostream.operators import incremental, publisher


def lines_of(spark, ids):
    rows = [(i, f"{x},20000,1,160,60.0,120,80,1,1,0,0,1,0,2020-01-01") for i, x in enumerate(ids)]
    return incremental.with_line_id(spark.createDataFrame(rows, "line_no long, value string"))


class Collector:
    def __init__(self):
        self.sent = []

    def __call__(self, df):
        self.sent.append(sorted(r["id"] for r in df.collect()))


def test_gap_free_and_literal_slices(spark, scratch_dir):
    lines = lines_of(spark, range(120))
    send = Collector()
    for _ in range(3):
        publisher.publish_next(spark, lines, f"{scratch_dir}/next", send)
    assert send.sent == [list(range(50)), list(range(50, 100)), list(range(100, 120))]
    literal = Collector()
    for _ in range(3):
        publisher.publish_literal(spark, lines, f"{scratch_dir}/literal", literal)
    assert literal.sent == [list(range(31, 50)), list(range(81, 100)), []]
    cursors = spark.read.parquet(f"{scratch_dir}/next").orderBy("run_id").collect()
    assert [(r.run_id, r.cursor) for r in cursors] == [(1, 50), (2, 100), (3, 150)]


def test_literal_cap_counts_repeated_ids(spark, scratch_dir):
    lines = lines_of(spark, [40] * 60)
    send = Collector()
    publisher.publish_literal(spark, lines, f"{scratch_dir}/c", send)
    assert send.sent == [[40] * 50]


def test_failed_write_leaves_cursor(spark, scratch_dir):
    lines = lines_of(spark, range(120))
    ok = Collector()
    publisher.publish_next(spark, lines, f"{scratch_dir}/c", ok)

    def broken(df):
        raise IOError("broker unavailable")

    with pytest.raises(IOError):
        publisher.publish_next(spark, lines, f"{scratch_dir}/c", broken)
    assert publisher.current_position(spark, f"{scratch_dir}/c") == (1, 50)
    publisher.publish_next(spark, lines, f"{scratch_dir}/c", ok)
    assert ok.sent[-1] == list(range(50, 100))


def test_publish_all_covers_every_id_once(spark, scratch_dir):
    ids = [0, 5, 49, 50, 51, 120, 120, 333, -4]
    lines = lines_of(spark, ids)
    got = []
    runs = publisher.publish_all(spark, lines, f"{scratch_dir}/c", lambda df: got.extend(df.collect()))
    assert runs == 7
    assert sorted((r["id"], r["run"]) for r in got) == sorted(
        (i, i // 50 + 1) for i in ids if i >= 0)
    assert publisher.current_position(spark, f"{scratch_dir}/c") == (7, 350)


def test_header_and_junk_lines_have_no_id(spark):
    # Made-up record-file lines: a header, a blank line and junk ids.
    rows = [(0, "id,age,gender"), (1, ""), (2, "12a,1"), (3, "#12,1"), (4, " 12.0 ,1"), (5, "-3")]
    df = incremental.with_line_id(spark.createDataFrame(rows, "line_no long, value string"))
    assert [r["id"] for r in df.orderBy("line_no").collect()] == [None, None, None, None, 12, -3]


def test_unsent_lines_by_brute_force(spark):
    ids = list(range(0, 300)) + [45] * 70
    lines = lines_of(spark, ids)
    cursor_values = [50, 100, 150, 100, 150, 200]
    cursors = spark.createDataFrame(list(enumerate(cursor_values, start=1)), "run_id long, cursor long")
    got = {r["line_no"] for r in incremental.unsent_lines(lines, cursors).collect()}
    sent = set()
    for c in cursor_values:
        chosen = [n for n, x in enumerate(ids) if c - 20 < x < c][:50]
        sent.update(chosen)
    want = {n for n, x in enumerate(ids) if 0 <= x < max(cursor_values) and n not in sent}
    assert got == want


def test_cursor_is_scalar_subquery(spark):
    cursors = spark.createDataFrame([(1, 0), (2, 50), (3, 10)], "run_id long, cursor long")
    lines = lines_of(spark, range(100))
    got = sorted(r["id"] for r in incremental.next_slice(lines, incremental.current_cursor(cursors)).collect())
    assert got == list(range(10, 60))
    assert lines.where(F.col("id") > 0).count() == 99


def test_cursor_stops_at_last_id_for_growing_files(spark, scratch_dir):
    lines = lines_of(spark, range(30))
    send = Collector()
    assert publisher.publish_next(spark, lines, f"{scratch_dir}/c", send, stop_at_last_id=True) == 30
    grown = lines_of(spark, range(80))
    publisher.publish_next(spark, grown, f"{scratch_dir}/c", send, stop_at_last_id=True)
    assert send.sent == [list(range(30)), list(range(30, 80))]
