"""DuckDB SQL stating what the topic queries of :mod:`cardiostream.plans.topic` return."""

from __future__ import annotations

from .sql_parsing import (KEYED_COLUMNS, LATEST_COLUMNS, PARSED_KEYED, PARSED_LOG, SPLIT_TOPIC,
                          TEXT, date_of, field, gender, int_of, window_start)

#: One row per message identity.
_MESSAGES = "SELECT DISTINCT ON (topic, \"partition\", \"offset\") * FROM exam_topic"
_KEYED_MESSAGES = PARSED_KEYED.replace("FROM exam_topic", f"FROM ({_MESSAGES})")

PARSE_KEYED_RECORDS_SQL = f"SELECT {KEYED_COLUMNS} FROM ({PARSED_KEYED})"

WINDOW_RECORD_COUNTS_SQL = f"""
SELECT {window_start('etl_time')} AS window_start, id, count(*) AS records
FROM ({PARSED_KEYED}) GROUP BY 1, 2"""

NEWEST_FIRST_ORDER_SQL = f"""
SELECT row_number() OVER (ORDER BY w, etl_time DESC, "partition" DESC, "offset" DESC) AS position,
       w AS window_start, id, etl_time, "partition", "offset"
FROM (SELECT *, {window_start('etl_time')} AS w FROM ({PARSED_KEYED}))"""

DASHBOARD_FROM_TOPIC_SQL = f"""
SELECT {gender('gender')} AS gender, count(*) AS count FROM ({PARSED_LOG})
GROUP BY 1 ORDER BY count DESC, gender LIMIT 100"""

YEARLY_PREVALENCE_FROM_TOPIC_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, count(*) AS exams,
       count(*) FILTER (WHERE cardio = 1) AS cases,
       CAST(count(*) FILTER (WHERE cardio = 1) AS DOUBLE) / count(*) AS rate
FROM ({PARSED_LOG}) GROUP BY 1"""

FIELD_COUNT_PROFILE_SQL = f"""
SELECT CAST(len(f) AS INTEGER) AS fields, count(*) AS messages FROM ({SPLIT_TOPIC}) GROUP BY 1"""

RESENT_MESSAGE_DETECTION_SQL = f"""
WITH m AS ({_MESSAGES}),
first AS (SELECT topic, "partition", value, min("offset") AS first_offset FROM m
          WHERE value IS NOT NULL GROUP BY ALL)
SELECT m.topic, m."partition", m."offset", first.first_offset
FROM m JOIN first USING (topic, "partition", value)
WHERE m."offset" > first.first_offset"""

HOT_SUBJECT_REPORT_SQL = f"""
WITH k AS ({_KEYED_MESSAGES})
SELECT id, count(*) AS messages, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM k) AS share
FROM k WHERE id IS NOT NULL GROUP BY id ORDER BY messages DESC, id LIMIT 20"""

LATE_ARRIVALS_PER_PARTITION_SQL = f"""
WITH m AS ({_MESSAGES}),
a AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead FROM m)
SELECT "partition", "offset", "timestamp", ahead,
       (epoch_us(ahead) - epoch_us("timestamp")) / 3600000000.0 AS hours_behind
FROM a WHERE {window_start('ahead')} > {window_start('"timestamp"')}"""

INGEST_THROUGHPUT_PER_HOUR_SQL = f"""
SELECT "partition", date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start,
       count(*) AS messages, coalesce(sum(octet_length(value)), 0) AS value_bytes,
       count(*) FILTER (WHERE value IS NULL) AS tombstones
FROM ({_MESSAGES}) GROUP BY 1, 2"""

WINDOW_SUBJECT_COUNTS_SQL = f"""
WITH k AS (SELECT {window_start('etl_time')} AS window_start, id FROM ({_KEYED_MESSAGES})),
s AS (SELECT window_start, id, count(*) AS n FROM k GROUP BY 1, 2)
SELECT window_start, sum(n) AS messages, count(id) AS subjects,
       CAST(max(n) FILTER (WHERE id IS NOT NULL) AS DOUBLE) / sum(n) AS top_share
FROM s GROUP BY 1"""

LATEST_RECORD_PER_SUBJECT_SQL = f"""
SELECT id, etl_time, "partition", "offset", age, gender, height, weight, ap_hi, ap_lo, cholesterol,
       gluc, smoke, alco, active, cardio, time
FROM ({PARSED_KEYED}) WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY etl_time DESC, "partition" DESC, "offset" DESC) = 1"""

SUBJECT_EXAM_TIMELINE_SQL = f"""
SELECT id, "partition", "offset",
       row_number() OVER w AS seq, etl_time AS valid_from, lead(etl_time) OVER w AS valid_to
FROM ({_KEYED_MESSAGES}) WHERE id IS NOT NULL
WINDOW w AS (PARTITION BY id ORDER BY etl_time, "partition", "offset")"""

SUBJECT_EXAM_SUMMARY_SQL = f"""
SELECT id, count(*) AS messages, min(etl_time) AS first_etl_time, max(etl_time) AS last_etl_time,
       count(*) FILTER (WHERE cardio = 1) AS cases, count(DISTINCT time) AS exam_dates
FROM ({_KEYED_MESSAGES}) WHERE id IS NOT NULL GROUP BY id"""

CARDIO_STATUS_CHANGES_SQL = f"""
WITH k AS (SELECT id, "partition", "offset", etl_time, cardio,
                  lag(cardio) OVER (PARTITION BY id ORDER BY etl_time, "partition", "offset") AS previous_cardio
           FROM ({_KEYED_MESSAGES}) WHERE id IS NOT NULL AND cardio IS NOT NULL)
SELECT id, "partition", "offset", etl_time, previous_cardio, cardio FROM k
WHERE previous_cardio IS NOT NULL AND previous_cardio <> cardio"""

#: Newest keyed record per (48-hour window, id) over the whole topic.
LATEST_EXAM_ROWS_SQL = f"""
SELECT {LATEST_COLUMNS} FROM (
  SELECT *, {window_start('etl_time')} AS window_start FROM ({PARSED_KEYED}))
QUALIFY row_number() OVER (PARTITION BY window_start, id
                           ORDER BY etl_time DESC, "partition" DESC, "offset" DESC) = 1"""

#: Messages as text lines (invalid bytes shown as DuckDB escapes, so only valid lines compare).
DECODED_TOPIC_SQL = f"SELECT {TEXT} AS value, \"timestamp\" AS etl_time, \"partition\", \"offset\" FROM exam_topic"

YEARLY_DISEASE_INCIDENCE_SQL = f"""
WITH r AS (SELECT {int_of(field(0))} AS id, {int_of(field(12))} AS cardio, {date_of(field(13))} AS time
           FROM ({SPLIT_TOPIC})),
y AS (SELECT id, CAST(year(time) AS INTEGER) AS year, max(cardio) AS ill
      FROM r WHERE id IS NOT NULL AND time IS NOT NULL AND cardio IN (0, 1) GROUP BY ALL),
before AS (SELECT year, ill, max(ill) OVER (PARTITION BY id ORDER BY year
                                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ill_before FROM y)
SELECT year, count(*) AS at_risk, CAST(sum(ill) AS BIGINT) AS new_cases, avg(ill) AS incidence
FROM before WHERE ill_before = 0 GROUP BY year"""

DISEASE_FREE_SURVIVAL_SQL = f"""
WITH log AS (SELECT {int_of(field(0))} AS id, {int_of(field(2))} AS gender, {int_of(field(12))} AS cardio, {date_of(field(13))} AS time
             FROM ({SPLIT_TOPIC})),
exams AS (SELECT * FROM log WHERE id IS NOT NULL AND time IS NOT NULL AND cardio IN (0, 1)),
subjects AS (SELECT id, min(time) AS start, max(time) AS last, min(time) FILTER (WHERE cardio = 1) AS found FROM exams GROUP BY id),
followed AS (SELECT CASE WHEN EXISTS (SELECT 1 FROM exams e WHERE e.id = s.id AND e.time = s.start AND e.gender = 1)
                         THEN 'women' ELSE 'men' END AS gender,
                    CAST(coalesce(found, last) - start AS INTEGER) AS days, found IS NOT NULL AS new_case
             FROM subjects s WHERE found IS NULL OR found > start),
lengths AS (SELECT gender, days, count(*) AS new_cases FROM followed WHERE new_case GROUP BY ALL),
risk AS (SELECT l.*, (SELECT count(*) FROM followed f WHERE f.gender = l.gender AND f.days >= l.days) AS at_risk FROM lengths l)
SELECT gender, days, at_risk, new_cases, product(1 - new_cases / at_risk) OVER (PARTITION BY gender ORDER BY days) AS disease_free
FROM risk"""
