"""DuckDB SQL stating what the latest-table queries of :mod:`cardiostream.plans.latest_table` return."""

from __future__ import annotations

from .sql_parsing import LATEST_COLUMNS, gender
from .topic_sql import LATEST_EXAM_ROWS_SQL

LATEST_TABLE_HIGH_WATER_MARK_SQL = "SELECT CAST(max(id) AS INTEGER) AS max_id FROM latest_exams"

LATEST_TABLE_DUPLICATE_KEYS_SQL = """
SELECT window_start, id, count(*) AS copies, count(DISTINCT etl_time) AS distinct_etl_times
FROM latest_exams GROUP BY 1, 2 HAVING count(*) > 1"""

DASHBOARD_ON_LATEST_SQL = f"""
SELECT window_start, {gender('gender')} AS gender, count(DISTINCT id) AS subjects
FROM latest_exams WHERE id IS NOT NULL GROUP BY 1, 2"""

LATEST_EXAM_UPSERT_SQL = f"""
WITH n AS ({LATEST_EXAM_ROWS_SQL})
SELECT {LATEST_COLUMNS} FROM latest_exams s
WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.window_start = s.window_start AND n.id IS NOT DISTINCT FROM s.id)
UNION ALL
SELECT {LATEST_COLUMNS} FROM n"""
