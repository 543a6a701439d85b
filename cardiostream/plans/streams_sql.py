"""DuckDB SQL stating the final tables of the streaming queries of :mod:`cardiostream.plans.streams`."""

from __future__ import annotations

from .sql_parsing import LOG_COLUMNS, PARSED_LOG, SPLIT_TOPIC, gender, int_of, field, utc_date
from .topic_sql import LATEST_EXAM_ROWS_SQL, WINDOW_RECORD_COUNTS_SQL

INGEST_EXAM_LOG_SQL = f"SELECT {LOG_COLUMNS} FROM ({PARSED_LOG})"

INGEST_EXACTLY_ONCE_SQL = f"""
SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", {LOG_COLUMNS}
FROM ({PARSED_LOG})"""

INGEST_TO_PARQUET_FOLDER_SQL = f"SELECT {utc_date('etl_time')} AS etl_date, {LOG_COLUMNS} FROM ({PARSED_LOG})"

LATEST_EXAM_PER_WINDOW_SQL = LATEST_EXAM_ROWS_SQL

LATEST_CLOSED_WINDOWS_SQL = f"""
SELECT * FROM ({LATEST_EXAM_ROWS_SQL})
WHERE window_start + INTERVAL 48 HOUR <= (SELECT max("timestamp") FROM exam_topic)"""

STREAMING_WINDOW_COUNTS_SQL = WINDOW_RECORD_COUNTS_SQL

STREAMING_GENDER_COUNTS_SQL = f"""
SELECT {gender(int_of(field(2)))} AS gender, count(*) AS count FROM ({SPLIT_TOPIC}) GROUP BY 1"""

STREAMING_DAILY_CASES_SQL = f"""
SELECT {utc_date('"timestamp"')} AS day, count(*) AS exams,
       count(*) FILTER (WHERE {int_of(field(12))} = 1) AS cases
FROM ({SPLIT_TOPIC}) GROUP BY 1"""
