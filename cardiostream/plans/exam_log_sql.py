"""DuckDB SQL stating what the exam-log queries of :mod:`cardiostream.plans.exam_log` return."""

from __future__ import annotations

from .sql_parsing import LABELLED_VIEW, band, bmi, flag, gender, level

_RATE = "count(*) AS exams, count(*) FILTER (WHERE cardio = 1) AS cases, " \
        "CAST(count(*) FILTER (WHERE cardio = 1) AS DOUBLE) / count(*) AS rate"

DASHBOARD_GENDER_COUNTS_SQL = f"""
SELECT gender, count(*) AS count FROM ({LABELLED_VIEW})
GROUP BY gender ORDER BY count DESC, gender LIMIT 100"""

LABELLED_EXAM_VIEW_SQL = LABELLED_VIEW

BMI_BAND_COUNTS_SQL = f"SELECT bmi, count(*) AS count FROM ({LABELLED_VIEW}) GROUP BY bmi"

PREVALENCE_BY_BMI_BAND_SQL = f"""
SELECT {band(bmi())} AS bmi, {_RATE} FROM exam_log GROUP BY 1"""

RISK_FACTOR_PREVALENCE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS factor, {label} AS level, {_RATE} FROM exam_log GROUP BY 2"
    for name, label in [("gender", gender("gender")), ("cholesterol", level("cholesterol")),
                        ("glucose", level("gluc")), ("smoke", flag("smoke")), ("alco", flag("alco")),
                        ("physical_activity", flag("active"))])

YEARLY_PREVALENCE_BY_GENDER_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, {gender('gender')} AS gender, {_RATE}
FROM exam_log GROUP BY 1, 2"""

PREVALENCE_BY_AGE_YEAR_SQL = f"SELECT age, {_RATE} FROM exam_log GROUP BY age"

CHOLESTEROL_GLUCOSE_CROSSTAB_SQL = f"""
SELECT cholesterol, glucose, count(*) AS count FROM ({LABELLED_VIEW}) GROUP BY 1, 2"""

LABEL_CUBE_COUNTS_SQL = f"""
SELECT gender, cholesterol, bmi, count(*) AS count FROM ({LABELLED_VIEW})
GROUP BY CUBE (gender, cholesterol, bmi)"""

YEARLY_BLOOD_PRESSURE_MEANS_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, {flag('cardio')} AS cardio, count(*) AS exams,
       avg(CAST(ap_hi AS DOUBLE)) AS mean_ap_hi, avg(CAST(ap_lo AS DOUBLE)) AS mean_ap_lo
FROM exam_log GROUP BY 1, 2"""

PREVALENCE_YEAR_OVER_YEAR_SQL = """
WITH y AS (
  SELECT CAST(year(time) AS INTEGER) AS year,
         CAST(count(*) FILTER (WHERE cardio = 1) AS DOUBLE) / count(*) AS rate
  FROM exam_log WHERE time IS NOT NULL GROUP BY 1)
SELECT year, rate, lag(rate) OVER (ORDER BY year) AS previous_rate,
       rate - lag(rate) OVER (ORDER BY year) AS change
FROM y"""

ROLLING_7DAY_PREVALENCE_SQL = """
WITH d AS (
  SELECT CAST(timezone('UTC', etl_time) AS DATE) AS day, count(*) AS n,
         count(*) FILTER (WHERE cardio = 1) AS c
  FROM exam_log GROUP BY 1)
SELECT a.day, sum(b.n) AS exams_7d, sum(b.c) AS cases_7d,
       CAST(sum(b.c) AS DOUBLE) / sum(b.n) AS rate_7d
FROM d a JOIN d b ON b.day BETWEEN a.day - INTERVAL 6 DAY AND a.day
GROUP BY a.day"""

BMI_SUMMARY_BY_GENDER_SQL = f"""
WITH b AS (
  SELECT {gender('gender')} AS gender,
         CASE WHEN isfinite({bmi()}) THEN {bmi()} END AS v
  FROM exam_log)
SELECT gender, count(*) AS exams, count(v) AS bmi_rows, min(v) AS bmi_min, avg(v) AS bmi_mean,
       max(v) AS bmi_max
FROM b GROUP BY gender"""

TOP_LABEL_GROUPS_SQL = f"""
SELECT gender, cholesterol, glucose, bmi, count(*) AS count FROM ({LABELLED_VIEW})
GROUP BY 1, 2, 3, 4
ORDER BY count DESC, gender COLLATE "binary", cholesterol, glucose, bmi LIMIT 10"""

CODED_EXAM_VIEW_SQL = f"""
SELECT age, {gender('gender')} AS gender, height, weight, ap_hi AS systolic_blood_pressure,
       {level('cholesterol')} AS cholesterol, {level('gluc')} AS glucose, smoke, alco,
       active AS physical_activity, cardio, time
FROM exam_log"""

YEARLY_DISEASE_PREVALENCE_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, {_RATE} FROM exam_log GROUP BY 1"""

EXAM_ARRIVAL_DELAY_SQL = """
SELECT CAST(timezone('UTC', etl_time) AS DATE) AS day, count(*) AS exams, count(time) AS dated,
       avg(CAST(CAST(timezone('UTC', etl_time) AS DATE) - time AS DOUBLE)) AS mean_delay_days,
       CAST(max(CAST(timezone('UTC', etl_time) AS DATE) - time) AS INTEGER) AS max_delay_days
FROM exam_log GROUP BY 1"""

EXAM_CODE_VALIDITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {c} AS value, count(*) AS rows FROM exam_log "
    f"WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(map(str, codes))}) GROUP BY {c}"
    for c, codes in [("gender", [1, 2]), ("cholesterol", [1, 2, 3]), ("gluc", [1, 2, 3]),
                     ("smoke", [0, 1]), ("alco", [0, 1]), ("active", [0, 1]), ("cardio", [0, 1])])

_LOG_COLS = ["etl_time", "age", "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc",
             "smoke", "alco", "active", "cardio", "time"]

EXAM_LOG_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) AS rows, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values FROM exam_log" for c in _LOG_COLS)

EXAM_LOG_DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(_LOG_COLS)}, count(*) AS copies FROM exam_log
GROUP BY ALL HAVING count(*) > 1"""

YEARLY_BMI_BAND_PREVALENCE_SQL = f"""
SELECT CAST(year(time) AS INTEGER) AS year, {band(bmi())} AS bmi, {_RATE} FROM exam_log GROUP BY 1, 2"""

EXAM_LOG_INGEST_LAG_SQL = """
WITH t AS (SELECT date_trunc('hour', timezone('UTC', "timestamp")) AS hour_start, count(*) AS topic_messages
           FROM (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM exam_topic) GROUP BY 1),
l AS (SELECT date_trunc('hour', timezone('UTC', etl_time)) AS hour_start, count(*) AS log_rows
      FROM exam_log GROUP BY 1)
SELECT coalesce(t.hour_start, l.hour_start) AS hour_start, coalesce(topic_messages, 0) AS topic_messages,
       coalesce(log_rows, 0) AS log_rows, coalesce(topic_messages, 0) - coalesce(log_rows, 0) AS gap
FROM t FULL JOIN l ON t.hour_start = l.hour_start"""

STANDARDISED_YEARLY_PREVALENCE_SQL = f"""
WITH known AS (SELECT CAST(year(time) AS INTEGER) AS year, {gender('gender')} AS sex, floor(age / 10.0) AS decade, cardio
               FROM exam_log WHERE age IS NOT NULL AND time IS NOT NULL AND cardio IN (0, 1)),
weights AS (SELECT sex, decade, count(*) AS weight FROM known GROUP BY ALL),
strata AS (SELECT year, sex, decade, avg(cardio) AS rate FROM known GROUP BY ALL),
adjusted AS (SELECT year, sum(weight * rate) / sum(weight) AS adjusted_rate
             FROM strata JOIN weights USING (sex, decade) GROUP BY year)
SELECT year, count(*) AS exams, CAST(sum(cardio) AS BIGINT) AS cases, avg(cardio) AS crude_rate,
       any_value(adjusted_rate) AS adjusted_rate
FROM known JOIN adjusted USING (year) GROUP BY year"""
