"""Queries without a SQL restatement, checked against plain-Python computations."""

from __future__ import annotations

import json

from cardiostream.operators.progress import starting_offsets
from cardiostream.plans import progress, topic

from . import wire_rules


def first_failure(value: bytes | None) -> str | None:
    if value is None:
        return "no_value"
    try:
        value.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_encoding"
    fs = wire_rules.fields(value)
    if len(fs) != 14:
        return "field_count"
    if wire_rules.to_int(fs[0]) is None:
        return "bad_id"
    for i in range(1, 13):
        conv = wire_rules.to_float if i == 4 else wire_rules.to_int
        if conv(fs[i]) is None:
            return "bad_number"
    if wire_rules.to_date(fs[13]) is None:
        return "bad_date"
    return None


def messages(spark, tables):
    rows = spark.read.parquet(f"{tables}/exam_topic.parquet").collect()
    return {(r["topic"], r["partition"], r["offset"]): r for r in rows}


def test_quarantine_reasons(spark, odd):
    want = {}
    for key, r in messages(spark, odd).items():
        reason = first_failure(r["value"])
        if reason is not None:
            want[key] = (reason, wire_rules.decode(r["value"]))
    got = {(r["topic"], r["partition"], r["offset"]): (r["reason"], r["value"])
           for r in topic.quarantine_malformed_messages(spark, odd).collect()}
    assert got == want


def committed_ends(spark, tables, reader):
    best = {}
    for r in spark.read.parquet(f"{tables}/reader_progress.parquet").collect():
        if r["query_name"] != reader:
            continue
        key = (r["topic"], r["partition"])
        if key not in best or r["batch_id"] > best[key][0]:
            best[key] = (r["batch_id"], r["end_offset"])
    return {k: v[1] for k, v in best.items()}


def test_peek_first_unread(spark, odd):
    ends = committed_ends(spark, odd, "exam_ingest")
    unread = [r for (t, p, o), r in messages(spark, odd).items() if o >= ends.get((t, p), 0)]
    unread.sort(key=lambda r: (r["timestamp"], r["partition"], r["offset"]))
    want = [(r["partition"], r["offset"], wire_rules.decode(r["value"])) for r in unread[:10]]
    got = sorted((r["partition"], r["offset"], r["value"]) for r in progress.peek_topic(spark, odd).collect())
    assert got == sorted(want)


def test_kafka_starting_offsets_resume_committed_progress(spark, sf001):
    offsets = json.loads(starting_offsets(spark.read.parquet(f"{sf001}/reader_progress.parquet"), "exam_ingest"))
    want = {}
    for (t, p), end in committed_ends(spark, sf001, "exam_ingest").items():
        want.setdefault(t, {})[str(p)] = end
    assert offsets == want


def test_starting_offsets_list_uncommitted_partitions_as_earliest(spark):
    progress = spark.createDataFrame(
        [("exam_ingest", 0, "t", 0, 10, None), ("exam_ingest", 1, "t", 0, 25, None), ("other", 3, "t", 1, 7, None)],
        "query_name string, batch_id long, topic string, partition int, end_offset long, committed_at timestamp")
    partitions = spark.createDataFrame([("t", 0), ("t", 1), ("t", 2)], "topic string, partition int")
    offsets = json.loads(starting_offsets(progress, "exam_ingest", partitions))
    assert offsets == {"t": {"0": 25, "1": -2, "2": -2}}


def test_decode_envelope_on_stored_messages(spark, odd):
    rows = spark.read.parquet(f"{odd}/exam_topic.parquet").collect()
    want = sorted((wire_rules.decode(r["value"]) or "", r["timestamp"], r["partition"], r["offset"]) for r in rows)
    got = sorted((r["value"] or "", r["etl_time"], r["partition"], r["offset"])
                 for r in topic.decode_envelope(spark, odd).collect())
    assert got == want
