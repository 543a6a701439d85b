"""DuckDB SQL stating what the queries of :mod:`cardiostream.plans.deliveries` return."""

from __future__ import annotations

from .sql_parsing import LATEST_COLUMNS, PARSED_KEYED, window_start

#: Every delivered row in the keyed layout, with its delivery.
_KEYED = PARSED_KEYED.replace("FROM exam_topic", "FROM exam_deliveries").replace('topic, "partition"', 'delivery, topic, "partition"')

#: Per delivery, the newest time of all earlier ones and that after it.
_TIMES = """SELECT delivery, max(max("timestamp")) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead,
max(max("timestamp")) OVER (ORDER BY delivery) AS reached FROM exam_deliveries GROUP BY delivery"""

#: Rows in time under each allowed lateness of a table `choices`, with their window.
_IN_TIME = f"""SELECT hours, k.*, {window_start('etl_time')} AS window_start FROM ({_KEYED}) k JOIN ({_TIMES}) USING (delivery)
CROSS JOIN choices WHERE ahead IS NULL OR etl_time >= ahead - to_hours(hours)"""

_NEWEST = f"""SELECT DISTINCT ON (hours, window_start, id) hours, {LATEST_COLUMNS} FROM ({_IN_TIME})
ORDER BY hours, window_start, id, etl_time DESC, "partition" DESC, "offset" DESC, topic DESC, delivery DESC"""

LATEST_EXAM_DELAYED_STREAM_SQL = f"WITH choices AS (SELECT 96 AS hours) SELECT {LATEST_COLUMNS} FROM ({_NEWEST})"

SCHEDULED_INGEST_RUNS_SQL = """
WITH firsts AS (SELECT min(delivery) AS delivery FROM exam_deliveries GROUP BY topic, "partition", "offset"),
written AS (SELECT delivery, count(*) AS written FROM firsts GROUP BY delivery),
received AS (SELECT delivery, count(*) AS received FROM exam_deliveries GROUP BY delivery)
SELECT delivery, received, coalesce(written, 0) AS written, received - coalesce(written, 0) AS repeated,
       CAST(sum(coalesce(written, 0)) OVER (ORDER BY delivery) AS BIGINT) AS log_rows
FROM received LEFT JOIN written USING (delivery)"""

ALLOWED_LATENESS_COST_SQL = f"""
WITH choices AS (SELECT unnest([0, 24, 48, 96, 168, 240, 1000000]) AS hours),
in_time AS ({_IN_TIME}), newest AS ({_NEWEST}),
whole AS (SELECT * FROM newest WHERE hours = 1000000),
messages AS (SELECT hours, count(DISTINCT (topic, "partition", "offset")) AS n FROM in_time GROUP BY hours),
held AS (
    SELECT hours, t.delivery, count(*) AS n
    FROM (SELECT hours, window_start, id, min(delivery) AS delivery FROM in_time GROUP BY ALL) k JOIN ({_TIMES}) t
      ON k.delivery <= t.delivery AND window_start + INTERVAL 48 HOUR > reached - to_hours(hours)
    GROUP BY ALL),
compared AS (
    SELECT c.hours, count(*) FILTER (WHERE n.hours IS NULL) AS lost,
           count(*) FILTER (WHERE n.hours IS NOT NULL AND to_json(n).json_merge_patch('{{"hours": null}}')
                                  <> to_json(w).json_merge_patch('{{"hours": null}}')) AS stale
    FROM choices c CROSS JOIN whole w LEFT JOIN newest n
      ON n.hours = c.hours AND n.window_start = w.window_start AND n.id IS NOT DISTINCT FROM w.id
    GROUP BY c.hours)
SELECT hours AS lateness_hours, (SELECT max(n) FROM messages) - coalesce(n, 0) AS dropped, lost, stale,
       coalesce((SELECT max(n) FROM held WHERE held.hours = c.hours), 0) AS peak_keys
FROM compared c LEFT JOIN messages USING (hours) WHERE hours < 1000000"""
