"""Schemas of the record on the wire, the topic envelope and the stored tables."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DateType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

#: The 14 positional fields of a wire line, in order.  ``weight`` is a 32-bit
#: float, ``time`` the exam date; all other fields are integers.
WIRE_FIELDS = ["id", "age", "gender", "height", "weight", "ap_hi", "ap_lo",
               "cholesterol", "gluc", "smoke", "alco", "active", "cardio", "time"]

#: Integer measurement and code fields after ``age`` (positions 2-12).
CODE_FIELDS = ["gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
               "smoke", "alco", "active", "cardio"]

#: Message envelope of the topic, as Spark's Kafka source delivers it.
ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

_MEASURES = [
    StructField("age", IntegerType()),
    StructField("gender", IntegerType()),
    StructField("height", IntegerType()),
    StructField("weight", FloatType()),
    StructField("ap_hi", IntegerType()),
    StructField("ap_lo", IntegerType()),
    StructField("cholesterol", IntegerType()),
    StructField("gluc", IntegerType()),
    StructField("smoke", IntegerType()),
    StructField("alco", IntegerType()),
    StructField("active", IntegerType()),
    StructField("cardio", IntegerType()),
]

#: Typed exam log written by the ingest job: no subject id, exam date as DATE.
EXAM_LOG_SCHEMA = StructType([StructField("etl_time", TimestampType()), *_MEASURES,
                              StructField("time", DateType())])

#: Keyed record used by the latest job: subject id and exam time as TIMESTAMP.
KEYED_SCHEMA = StructType([StructField("etl_time", TimestampType()),
                           StructField("id", IntegerType()), *_MEASURES,
                           StructField("time", TimestampType())])

#: Latest table: newest keyed record per (48-hour window, id).
LATEST_SCHEMA = StructType([StructField("window_start", TimestampType()),
                            StructField("id", IntegerType()),
                            StructField("etl_time", TimestampType()), *_MEASURES,
                            StructField("time", TimestampType())])

EXAM_LOG_COLUMNS = EXAM_LOG_SCHEMA.fieldNames()
KEYED_COLUMNS = KEYED_SCHEMA.fieldNames()
LATEST_COLUMNS = LATEST_SCHEMA.fieldNames()
MEASURE_COLUMNS = [f.name for f in _MEASURES]
