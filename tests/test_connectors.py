"""Topic options and message encoding, checked without a broker."""

from __future__ import annotations

import json

from cardiostream.operators.records import decode_envelope
from cardiostream.sinks.writers import append_landed_topic, topic_messages
from cardiostream.sources.topic import kafka_source_options, landed_topic


def test_kafka_source_options():
    start = json.dumps({"exam_records": {"0": 12, "1": -2}})
    opts = kafka_source_options("broker:9092", "exam_records", start, max_offsets_per_trigger=5000,
                                min_partitions=64, **{"kafka.security.protocol": "SSL"})
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "exam_records",
                    "startingOffsets": start, "maxOffsetsPerTrigger": "5000", "minPartitions": "64",
                    "kafka.security.protocol": "SSL"}
    assert "maxOffsetsPerTrigger" not in kafka_source_options("b", "t")


def test_lines_round_trip_through_messages(spark, scratch_dir):
    # Made-up record lines, including non-ASCII text and an empty line.
    lines = ["1,18250,1,160,50.0,110,70,1,1,0,0,1,0,2019-07-15", "", "2,１, 3,ghi ü ✓", "id,age"]
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    msgs = topic_messages(df).collect()
    assert all(m["key"] is None for m in msgs)
    assert sorted(bytes(m["value"]).decode("utf-8") for m in msgs) == sorted(lines)
    append_landed_topic(df, f"{scratch_dir}/topic", "exam_records")
    back = decode_envelope(landed_topic(spark, f"{scratch_dir}/topic"), keep=["topic"]).collect()
    assert sorted(r["value"] for r in back) == sorted(lines)
    assert {r["topic"] for r in back} == {"exam_records"}


def test_jdbc_options():
    from cardiostream.sources.tables import jdbc_options, jdbc_scan_options

    assert jdbc_options("jdbc:postgresql://db/exams", "exam_log", user="u", batchsize=500, numPartitions=None) == {
        "url": "jdbc:postgresql://db/exams", "dbtable": "exam_log", "user": "u", "batchsize": "500"}
    scan = jdbc_scan_options("jdbc:x", "latest", "id", 0, 100000, 32, password="p")
    assert scan == {"url": "jdbc:x", "dbtable": "latest", "password": "p", "partitionColumn": "id",
                    "lowerBound": "0", "upperBound": "100000", "numPartitions": "32"}
