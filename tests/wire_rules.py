"""The wire-line rules restated in plain Python, row by row, as a brute-force check."""

from __future__ import annotations

import datetime as dt
import re

import numpy as np

ASCII_WS = " \t\n\x0b\x0c\r"
INT_RE = re.compile(r"([+-]?[0-9]+)(?:\.[0-9]+)?")
FLOAT_RE = re.compile(r"[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))|(?i:nan)")
DATE_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
DATETIME_RE = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
                         r"(?:[T ]([0-9]{1,2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?)?")


def decode(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", errors="replace")


def fields(value: bytes | None) -> list[str] | None:
    text = decode(value)
    return None if text is None else text.split(",")


def field(fs: list[str] | None, i: int) -> str | None:
    return None if fs is None or i >= len(fs) else fs[i]


def to_int(s: str | None) -> int | None:
    if s is None:
        return None
    m = INT_RE.fullmatch(s.strip(ASCII_WS))
    if not m:
        return None
    v = int(m.group(1))
    return v if -2**31 <= v < 2**31 else None


def to_float(s: str | None) -> float | None:
    if s is None:
        return None
    t = s.strip(ASCII_WS)
    if not FLOAT_RE.fullmatch(t):
        return None
    return float(np.float32(float(t)))


def to_date(s: str | None) -> dt.date | None:
    if s is None or not DATE_RE.fullmatch(s):
        return None
    try:
        return dt.date.fromisoformat(s)
    except ValueError:
        return None


def to_time(s: str | None) -> dt.datetime | None:
    if s is None:
        return None
    m = DATETIME_RE.fullmatch(s)
    if not m:
        return None
    y, mo, d, h, mi, sec, frac = m.groups()
    try:
        return dt.datetime(int(y), int(mo), int(d), int(h or 0), int(mi or 0), int(sec or 0),
                           int((frac or "0").ljust(6, "0")))
    except ValueError:
        return None


def age_floor(days: int | None) -> int | None:
    return None if days is None else days // 365


def age_trunc(days: int | None) -> int | None:
    if days is None:
        return None
    return -((-days) // 365) if days < 0 else days // 365


MEASURES = ["gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco",
            "active", "cardio"]


def _measures(fs, age) -> dict:
    out = {"age": age(to_int(field(fs, 1)))}
    for i, name in enumerate(MEASURES, start=2):
        out[name] = (to_float if name == "weight" else to_int)(field(fs, i))
    return out


def parse_log(value: bytes | None) -> dict:
    fs = fields(value)
    return {**_measures(fs, age_floor), "time": to_date(field(fs, 13))}


def parse_keyed(value: bytes | None) -> dict:
    fs = fields(value)
    return {"id": to_int(field(fs, 0)), **_measures(fs, age_trunc), "time": to_time(field(fs, 13))}
