"""DuckDB SQL fragments restating the wire-line rules, for cross-checking the Spark queries.

Tables are DuckDB views named after the Parquet tables.  The fragments
mirror :mod:`cardiostream.functions.parsing` and
:mod:`cardiostream.functions.labels` rule by rule, written independently in
SQL.
"""

from __future__ import annotations

# Decoded text of a binary value: strict UTF-8 when valid; otherwise DuckDB's
# escaped form with ASCII escapes turned back into characters, so invalid
# bytes stay as '\xNN' text that no numeric or date rule accepts.
TEXT = ("CASE WHEN value IS NULL THEN NULL ELSE coalesce(try(decode(value)), "
        "replace(replace(replace(replace(replace(replace(CAST(value AS VARCHAR), "
        "'\\x09', chr(9)), '\\x0A', chr(10)), '\\x0B', chr(11)), '\\x0C', chr(12)), "
        "'\\x0D', chr(13)), '\\x5C', chr(92))) END")

ASCII_WS = "[ \\t\\n\\x0B\\f\\r]"


def trim_ascii(x: str) -> str:
    return f"regexp_replace({x}, '^{ASCII_WS}+|{ASCII_WS}+$', '', 'g')"


def int_of(x: str) -> str:
    """Optional sign and digits, a dropped fraction, surrounding ASCII space; else NULL."""
    return f"TRY_CAST(regexp_extract({trim_ascii(x)}, '^([+-]?[0-9]+)(\\.[0-9]+)?$', 1) AS INTEGER)"


def float_of(x: str) -> str:
    t = trim_ascii(x)
    pattern = "[+-]?(([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan)"
    return f"CASE WHEN regexp_full_match({t}, '{pattern}') THEN TRY_CAST({t} AS FLOAT) END"


def date_of(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"


def time_of(x: str) -> str:
    pattern = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}([T ][0-9]{1,2}:[0-9]{2}(:[0-9]{2}(\\.[0-9]{1,6})?)?)?"
    y = f"CAST(regexp_extract({x}, '^([0-9]{{4}})', 1) AS BIGINT)"
    m = f"CAST(regexp_extract({x}, '^[0-9]{{4}}-([0-9]{{1,2}})', 1) AS BIGINT)"
    d = f"CAST(regexp_extract({x}, '^[0-9]{{4}}-[0-9]{{1,2}}-([0-9]{{1,2}})', 1) AS BIGINT)"
    h = f"coalesce(TRY_CAST(regexp_extract({x}, '[T ]([0-9]{{1,2}}):', 1) AS BIGINT), 0)"
    mi = f"coalesce(TRY_CAST(regexp_extract({x}, '[T ][0-9]{{1,2}}:([0-9]{{2}})', 1) AS BIGINT), 0)"
    s = f"coalesce(TRY_CAST(regexp_extract({x}, '[T ][0-9]{{1,2}}:[0-9]{{2}}:([0-9]{{2}}(\\.[0-9]+)?)', 1) AS DOUBLE), 0)"
    return (f"CASE WHEN regexp_full_match({x}, '{pattern}') "
            f"THEN timezone('UTC', try(make_timestamp({y}, {m}, {d}, {h}, {mi}, {s}))) END")


def field(i: int) -> str:
    """Zero-based field ``i`` of the split line ``f``."""
    return f"f[{i + 1}]"


def _measures(age: str) -> str:
    parts = [f"{age} AS age", f"{int_of(field(2))} AS gender", f"{int_of(field(3))} AS height",
             f"{float_of(field(4))} AS weight"]
    for i, name in enumerate(["ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco", "active",
                              "cardio"], start=5):
        parts.append(f"{int_of(field(i))} AS {name}")
    return ", ".join(parts)


AGE_FLOOR = f"CAST(floor({int_of(field(1))} / 365.0) AS INTEGER)"
AGE_TRUNC = f"CAST(trunc({int_of(field(1))} / 365.0) AS INTEGER)"

#: Topic rows with their decoded line split at commas (``f``).
SPLIT_TOPIC = ("SELECT topic, \"partition\", \"offset\", \"timestamp\", value, f "
               f"FROM (SELECT *, string_split({TEXT}, ',') AS f FROM exam_topic)")

#: Every topic row parsed into the exam-log layout, message identity first.
PARSED_LOG = ("SELECT topic, \"partition\", \"offset\", \"timestamp\" AS etl_time, "
              f"{_measures(AGE_FLOOR)}, {date_of(field(13))} AS time FROM ({SPLIT_TOPIC})")

#: Every topic row parsed into the keyed layout, message identity first.
PARSED_KEYED = ("SELECT topic, \"partition\", \"offset\", \"timestamp\" AS etl_time, "
                f"{int_of(field(0))} AS id, {_measures(AGE_TRUNC)}, {time_of(field(13))} AS time "
                f"FROM ({SPLIT_TOPIC})")

LOG_COLUMNS = ("etl_time, age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, smoke, "
               "alco, active, cardio, time")
KEYED_COLUMNS = ("etl_time, id, age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc, "
                 "smoke, alco, active, cardio, time")
LATEST_COLUMNS = ("window_start, id, etl_time, age, gender, height, weight, ap_hi, ap_lo, "
                  "cholesterol, gluc, smoke, alco, active, cardio, time")


def window_start(ts: str) -> str:
    """Start of the 48-hour window of ``ts``, aligned to 1970-01-01 UTC."""
    return f"to_timestamp((epoch_us({ts}) // 172800000000) * 172800)"


def utc_date(ts: str) -> str:
    return f"CAST(timezone('UTC', {ts}) AS DATE)"


def gender(c: str) -> str:
    return f"CASE WHEN {c} = 1 THEN 'women' ELSE 'men' END"


def level(c: str) -> str:
    return f"CASE WHEN {c} = 1 THEN 'normal' WHEN {c} = 2 THEN 'above normal' ELSE 'well above normal' END"


def flag(c: str) -> str:
    return f"CASE WHEN {c} = 1 THEN 'yes' ELSE 'no' END"


def bmi(w: str = "weight", h: str = "height") -> str:
    return f"(CAST({w} AS DOUBLE) / NULLIF(pow(CAST({h} AS DOUBLE) / 100.0, 2), 0))"


def band(b: str) -> str:
    return (f"CASE WHEN {b} < 18.5 THEN '1.gầy' WHEN {b} < 23.0 THEN '2.bình thường' "
            f"WHEN {b} < 25.0 THEN '3.tiền béo phì' WHEN {b} < 30.0 THEN '4.béo phì loại 1' "
            "ELSE '5.béo phì loại 2' END")


#: The labelled exam view over ``exam_log``.
LABELLED_VIEW = (f"SELECT age, {gender('gender')} AS gender, height, weight, ap_hi AS \"Systolic blood pressure\", "
                 f"{level('cholesterol')} AS cholesterol, {level('gluc')} AS glucose, {flag('smoke')} AS smoke, "
                 f"{flag('alco')} AS alco, {flag('active')} AS \"Physical activity\", {flag('cardio')} AS cardio, "
                 f"{band(bmi())} AS bmi, time FROM exam_log")


def line_id(x: str = "value") -> str:
    """Id of a record-file line: the text before its first comma by the integer rule."""
    return int_of(f"split_part({x}, ',', 1)")
