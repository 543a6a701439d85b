"""DuckDB SQL stating what the record-file queries of :mod:`cardiostream.plans.record_file` return."""

from __future__ import annotations

from .sql_parsing import LOG_COLUMNS, PARSED_LOG, line_id
from .topic_sql import _KEYED_MESSAGES

_LINES = f"SELECT line_no, value, {line_id()} AS id FROM exam_file_lines"
_CURSOR = "(SELECT arg_max(cursor, run_id) FROM publish_cursor)"

READ_RECORD_FILE_SQL = _LINES

FILE_ID_RANGE_SQL = f"SELECT line_no, id, value FROM ({_LINES}) WHERE id > 100 AND id < 1000"

REPEATED_FILE_IDS_SQL = f"""
SELECT id, count(*) AS lines, count(DISTINCT value) AS distinct_values
FROM ({_LINES}) WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1"""

PUBLISH_NEXT_SLICE_SQL = f"""
SELECT line_no, id, value FROM ({_LINES}) WHERE id >= {_CURSOR} AND id < {_CURSOR} + 50"""

PUBLISH_LITERAL_SLICE_SQL = f"""
SELECT line_no, id, value FROM ({_LINES})
WHERE id > {_CURSOR} + 50 - 20 AND id < {_CURSOR} + 50 ORDER BY line_no LIMIT 50"""

PUBLISH_ALL_SLICES_SQL = f"""
SELECT line_no, id, CAST(floor((id - {_CURSOR}) / 50.0) AS BIGINT) + 1 AS run
FROM ({_LINES}) WHERE id >= {_CURSOR}"""

_PUBLISHED = f"""(SELECT '' AS topic, 0 AS "partition", line_no AS "offset", now() AS "timestamp",
        encode(value) AS value FROM ({_LINES}) WHERE id >= {_CURSOR})"""

#: The exam log without its arrival times, which are those of publishing.
PUBLISHED_RECORDS = (f"SELECT {LOG_COLUMNS.removeprefix('etl_time, ')} "
                     f"FROM ({PARSED_LOG.replace('FROM exam_topic', 'FROM ' + _PUBLISHED)})")

UNSENT_FILE_IDS_SQL = f"""
WITH l AS ({_LINES}),
sent AS (
  SELECT line_no FROM (
    SELECT l.line_no, row_number() OVER (PARTITION BY c.run_id ORDER BY l.line_no) AS r
    FROM l JOIN publish_cursor c ON l.id > c.cursor - 20 AND l.id < c.cursor)
  WHERE r <= 50)
SELECT line_no, id FROM l
WHERE id >= 0 AND id < (SELECT max(cursor) FROM publish_cursor)
  AND line_no NOT IN (SELECT line_no FROM sent)"""

FILE_TOPIC_RECONCILIATION_SQL = f"""
WITH f AS (SELECT id, count(*) AS file_lines FROM ({_LINES}) WHERE id IS NOT NULL GROUP BY id),
t AS (SELECT id, count(*) AS topic_messages FROM ({_KEYED_MESSAGES}) WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(f.id, t.id) AS id, coalesce(file_lines, 0) AS file_lines,
       coalesce(topic_messages, 0) AS topic_messages
FROM f FULL JOIN t ON f.id = t.id"""
