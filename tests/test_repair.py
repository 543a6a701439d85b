"""Repair of quarantined messages, and the yearly test of the risk model."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cardiostream.operators.models import backtest, roc_areas
from cardiostream.operators.quality import split_quarantine
from cardiostream.operators.repair import repair_quarantined
from cardiostream.plans import topic
from cardiostream.schema import ENVELOPE_SCHEMA

# Made-up messages, deliberately malformed, and the exam date after the repair (None: beyond repair).
MESSAGES = [
    ("7;20000;1;170;70.5;120;80;1;1;0;0;1;0;2019-07-15", dt.date(2019, 7, 15)),
    ("7,20000,1,170,70.5,120,80,1,1,0,0,1,0,2019-07-15,extra,fields", dt.date(2019, 7, 15)),
    ("７,２0000, 1 ,　170,70.5,120,80,1,1,0,0,1,0, 2019/7/5\t", dt.date(2019, 7, 5)),
    ("7,20000,1,170,70.5,120,80,1,1,0,0,1,0,5-7-2019", dt.date(2019, 7, 5)),
    ("7,20000,1,170,70.5,120,80,1,1,0,0,1,0,2019-7-5T10:30:00", dt.date(2019, 7, 5)),
    ("7,20000,1,170,70.5,120,80,1,1,0,0,1,0,2019-02-30", None),
    ("12a,20000,1,170,70.5,120,80,1,1,0,0,1,0,2019-07-15", None),
    ("7,20000,1,170", None),
    ("7;20000,1,170,70.5,120,80,1,1,0,0,1,0,2019-07-15", None),
    ("", None),
    (None, None),
    (b"7,20000,1,170,70.5,120,80,1,1,0,0,1,0,2019-07-1\xff", None),
]


def test_oddly_written_messages_are_repaired_and_the_rest_stays(spark):
    value = lambda text: text.encode() if isinstance(text, str) else text
    rows = [(None, value(text), "t", 0, n, dt.datetime(2025, 1, 1), 0) for n, (text, _) in enumerate(MESSAGES)]
    passing, failing = split_quarantine(spark.createDataFrame(rows, ENVELOPE_SCHEMA))
    assert passing.isEmpty()
    repaired, left = repair_quarantined(failing)
    found = {r.offset: r for r in repaired.collect()}
    assert {n: r.time for n, r in found.items()} == {n: date for n, (_, date) in enumerate(MESSAGES) if date}
    assert all((r.id, r.age, r.gender, r.height, r.weight, r.cardio) == (7, 54, 1, 170, 70.5, 0) for r in found.values())
    assert sorted(r.offset for r in left.collect()) == [n for n, (_, date) in enumerate(MESSAGES) if not date]


@pytest.mark.parametrize("tables", ["sf0001", "odd"])
def test_no_message_is_lost_or_doubled_by_the_repair(spark, request, tables):
    folder = request.getfixturevalue(tables)
    repaired, quarantined = topic.repair_quarantined_messages(spark, folder), topic.quarantine_malformed_messages(spark, folder)
    message = ["topic", "partition", "offset"]
    assert 0 < repaired.count() == repaired.join(quarantined, [*message, "reason"], "left_semi").select(*message).distinct().count()


def test_the_repair_does_not_read_the_topic_again(spark, monkeypatch, sf0001):
    read = []
    monkeypatch.setattr(topic, "repair_quarantined", lambda rows: read.extend(rows.inputFiles()) or repair_quarantined(rows))
    topic.repair_quarantined_messages(spark, sf0001)
    assert read and not [file for file in read if "exam_topic" in file]


def test_risks_come_from_earlier_years_only(spark, scratch_dir, sf0001):
    exams = spark.read.parquet(f"{sf0001}/exam_log.parquet").where("year(time) < 2018")
    flipped = exams.withColumn("cardio", F.when(F.year("time") == 2017, 1 - F.col("cardio")).otherwise(F.col("cardio")))
    scores = [backtest(table, f"{scratch_dir}/{n}") for n, table in enumerate((exams, flipped))]
    risks = [sorted(map(tuple, s.select("year", "etl_time", F.round("risk", 9)).collect())) for s in scores]
    assert risks[0] == risks[1] and {r[0] for r in risks[0]} == {2016, 2017}
    areas = [{r.year: r.roc_area for r in roc_areas(s, "year").collect()} for s in scores]
    assert areas[0][2016] == areas[1][2016] > 0.6 and areas[0][2017] == pytest.approx(1 - areas[1][2017])
    assert backtest(exams.limit(0), f"{scratch_dir}/none").count() == 0
