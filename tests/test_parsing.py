"""Wire-line parsing: edge lines with known results and generated messy lines."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardiostream.functions import bmi, bmi_band
from cardiostream.functions.udfs import age_years_udf, register_functions
from cardiostream.operators.records import decode_envelope, parse_keyed, parse_log
from cardiostream.schema import ENVELOPE_SCHEMA

from . import wire_rules


def envelope(spark, values: list[bytes | None]):
    rows = [(None, v, "t", 0, i, dt.datetime(2024, 1, 2, 1, 0, 0), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or a == b
    return a == b


def check_rows(spark, values):
    env = envelope(spark, values)
    log = parse_log(env, keep=["offset"]).orderBy("offset").collect()
    keyed = parse_keyed(env, keep=["offset"]).orderBy("offset").collect()
    for v, lrow, krow in zip(values, log, keyed):
        want_log = wire_rules.parse_log(v)
        want_keyed = wire_rules.parse_keyed(v)
        for name, want in want_log.items():
            assert same(lrow[name], want), (v, name, lrow[name], want)
        for name, want in want_keyed.items():
            assert same(krow[name], want), (v, name, krow[name], want)


# Made-up edge lines: exact years, BMI on band bounds, NULL and unknown codes,
# wrong separators, short lines, a header line.
EDGE_LINES = [
    ("1,18250,1,160,50.0,110,70,1,1,0,0,1,0,2019-07-15", 50, "2.bình thường", dt.date(2019, 7, 15)),
    ("2,18249,2,200,74.0,140,90,2,3,1,1,0,1,2020-02-29", 49, "2.bình thường", dt.date(2020, 2, 29)),
    ("3,20000,1,200,73.5,120,80,3,2,0,0,1,0,2021-12-31", 54, "1.gầy", dt.date(2021, 12, 31)),
    ("4,20000,2,200,92.0,120,80,1,1,0,0,1,1,2021-01-01", 54, "3.tiền béo phì", dt.date(2021, 1, 1)),
    ("5,20000,2,200,100.0,120,80,1,1,0,0,1,1,2021-01-01", 54, "4.béo phì loại 1", dt.date(2021, 1, 1)),
    ("6,20000,2,200,120.0,120,80,1,1,0,0,1,1,2021-01-01", 54, "5.béo phì loại 2", dt.date(2021, 1, 1)),
    ("7,20000,1,160,64.0,120,80,1,1,0,0,1,0,2021-01-01", 54, "3.tiền béo phì", dt.date(2021, 1, 1)),
    ("8,20000,,,,,,,,,,,,", 54, "5.béo phì loại 2", None),
    ("9,20000,1,0,70.0,120,80,9,0,2,2,2,2,2019-02-30", 54, "5.béo phì loại 2", None),
    ("10,-1,1,168.9,60.0,120,80,1,1,0,0,1,0,2019-07-15,extra", -1, "2.bình thường", dt.date(2019, 7, 15)),
    ("11,20000,1", 54, "5.béo phì loại 2", None),
    ("12;20000;1;160;50.0", None, "5.béo phì loại 2", None),
    ("id,age,gender,height,weight", None, "5.béo phì loại 2", None),
]


def test_edge_lines(spark):
    env = envelope(spark, [line.encode() for line, *_ in EDGE_LINES])
    rows = (parse_log(env, keep=["offset"])
            .select("offset", "age", "time", bmi_band(bmi("weight", "height")).alias("band"))
            .orderBy("offset").collect())
    for (line, age, band, date), row in zip(EDGE_LINES, rows):
        assert (row["age"], row["band"], row["time"]) == (age, band, date), line


def test_keyed_age_truncates_and_height_drops_fraction(spark):
    env = envelope(spark, [b"10,-1,1,168.9,60.0,120,80,1,1,0,0,1,0,2019-07-15,extra"])
    row = parse_keyed(env).first()
    assert (row["id"], row["age"], row["height"]) == (10, 0, 168)
    assert row["time"] == dt.datetime(2019, 7, 15)


def test_checked_rules_on_messy_lines(spark):
    # Made-up messy lines: padding, no-break and full-width characters, signs,
    # fractions, exponents, special floats, invalid bytes and odd dates.
    values = [
        b" 617 , 20181 ,2,171,80.5,94,62,1,1,0,0,0,0, 2015-12-16\t",
        b"2991,1\xff\xc37106,2,175,84.2,85,66,1,1,0,0,1,0,2018-01-04",
        b"553,13051,\xc2\xa01,165,47.0,119,80,1,1,0,0,1,0,2018-06-03",
        b"295,17692,\xef\xbc\x91,174,74.4,142,80,1,1,1,0,1,1,2018-04-09",
        b"100,22644,2,170,5.350e+01,125,87,1,1,0,0,1,1,2020-09-03",
        b"1584,23633,2,169,Infinity,134,92,2,1,0,0,0,0,2018-05-18",
        b"1300,14724,1,173,NaN,99,76,1,1,0,1,1,1,2023-10-21",
        b"2359,17324,1,167,90.8kg,112,64,1,1,0,0,0,1,2020-05-03",
        b"-2435,17536,1,168,74.5,106,85,1,1,0,0,1,0,2018-11-25",
        b"3059.0,17909,1,157,70.0,119,87,1,1,0,0,1,1,2018-05-18",
        b"2000,15602,1,162,65.0,90,68,1,1,0,0,1,1,2020-12-11T08:30:00",
        b"1584,23876,2,167,46.0,136,85,1,1,0,0,1,1,2016-1-4",
        b"2011,13221,1,155,57.5,116,81,3,1,0,1,0,0,2016/11/19",
        b"3130,17190,1,175,82.0,114,79,1,1,0,0,1,0,03-09-2021",
        b"100,22601,2,167,7,5,120,80,1,1,0,0,1,0,2023-09-10",
        b"99999999999,1,1,1,1,1,1,1,1,1,1,1,1,2020-01-01",
        b"+12,+365,-1,1.5e2,.5,1.,1,1,1,1,1,1,1,2020-01-01",
        b"", b" ", b"null", b"--", None,
    ]
    check_rows(spark, values)


_digits = st.integers(min_value=-99999, max_value=99999).map(str)
_field = st.one_of(
    _digits,
    _digits.map(lambda s: f" {s}\t"),
    _digits.map(lambda s: " " + s),
    _digits.map(lambda s: s + ".0"),
    _digits.map(lambda s: s + ".25"),
    st.sampled_from(["", "NaN", "inf", "-Infinity", "7.25e+01", "72kg", "12a", "#12", "１", "+3",
                     "1e5", "2147483648", "-2147483648", "0x10", "1.5f"]),
    st.from_regex(r"[0-9]{1,3}\.[0-9]{1,2}", fullmatch=True),
)
_date = st.one_of(
    st.dates(min_value=dt.date(1990, 1, 1), max_value=dt.date(2030, 12, 31)).map(str),
    st.sampled_from(["2019-02-30", "2019/07/15", "15-07-2019", "2019-7-5", "2020-12-11T08:30:00",
                     "2020-12-11 08:30", " 2019-07-15", "2019-13-01", ""]),
)
_line = st.tuples(st.lists(_field, min_size=0, max_size=15), _date, st.booleans(), st.booleans()).map(
    lambda t: (",".join(t[0][:13] + [t[1]] + t[0][13:]) if t[2] else ",".join(t[0])).encode()
    + (b"\xff" if t[3] else b""))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.too_slow,
                                                                HealthCheck.function_scoped_fixture])
@given(st.lists(_line, min_size=30, max_size=120))
def test_generated_lines_follow_the_rules(spark, values):
    check_rows(spark, values)


def test_decode_replaces_invalid_bytes(spark):
    values = [b"ok", b"2991,1\xff\xc37106", b"abc\xe2\x82", b"\xed\xa0\x80x", None]
    rows = decode_envelope(envelope(spark, values)).orderBy("offset").collect()
    assert [r["value"] for r in rows] == [wire_rules.decode(v) for v in values]


def test_age_functions_by_name_and_vectorised(spark):
    register_functions(spark)
    df = spark.createDataFrame([(18250,), (-1,), (364,), (None,)], "days int")
    got = df.select(F.expr("age_years(days)").alias("a"), F.expr("age_years_trunc(days)").alias("b"),
                    age_years_udf("days").alias("c")).collect()
    assert [(r.a, r.b, r.c) for r in got] == [(50, 50, 50), (-1, 0, -1), (0, 0, 0), (None, None, None)]


def test_date_format_option_reproduces_minute_pattern(spark):
    env = envelope(spark, [b"1,18250,1,160,50.0,110,70,1,1,0,0,1,0,2019-07-15"])
    assert parse_log(env).first()["time"] == dt.date(2019, 7, 15)
    assert parse_log(env, date_format="yyyy-mm-dd").first()["time"] == dt.date(2019, 1, 15)
