"""Spark-native pipeline for cardiovascular examination records.

Records travel as comma-separated lines: a record file is published in
slices to a message topic, the topic is parsed into a typed exam log and a
latest-record-per-window table, and dashboards read labelled views of those
tables.  Every stage is a Spark DataFrame transform, shared by batch and
Structured Streaming.

Subpackages:

* ``functions``  column expressions: field access, lenient casts, labels, BMI.
* ``sources``    readers for topics (Kafka or landed Parquet), record files, tables.
* ``sinks``      append, replay-safe, upsert and topic writers.
* ``operators``  DataFrame -> DataFrame building blocks (parsing, latest per
                 key, reports, data quality, sketches, sequences, models).
* ``streaming``  streaming jobs and the runner that starts them.
* ``plans``      named queries over a folder of tables, one function each.
"""

__version__ = "0.1.0"
