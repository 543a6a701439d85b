"""Every named query that has a DuckDB restatement returns the same multiset of rows."""

from __future__ import annotations

import pytest

from cardiostream.plans.catalog import ORACLE_SQL, QUERIES

from .oracle_compare import compare, duckdb_connection

NAMES = sorted(ORACLE_SQL)


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duckdb_connection(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duckdb_connection(odd)


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_at_sf001(spark, sf001, duck_sf001, name):
    assert compare(QUERIES[name](spark, sf001), duck_sf001, ORACLE_SQL[name]) == []


@pytest.mark.parametrize("name", NAMES)
def test_matches_duckdb_on_odd_rows(spark, odd, duck_odd, name):
    assert compare(QUERIES[name](spark, odd), duck_odd, ORACLE_SQL[name]) == []
