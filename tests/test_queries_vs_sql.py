"""Every job whose rules are also written as SQL returns the same rows as that SQL."""

from __future__ import annotations

import os

import pytest
from oracle import assert_same_rows, duck, spark_rows, sql_rows
from registry import CLEANING, QUALITY, REPORTS, SOURCES, STEPS, WRITERS

FAST = {**CLEANING, **REPORTS, **QUALITY, **SOURCES, **STEPS}


@pytest.fixture(scope="module")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck(odd)


@pytest.mark.parametrize("name", sorted(FAST))
def test_matches_sql_sf001(spark, sf001, duck_sf001, name):
    job, sql = FAST[name]
    assert_same_rows(spark_rows(job(spark, sf001)), sql_rows(duck_sf001, sql), name)


@pytest.mark.parametrize("name", sorted({**CLEANING, **SOURCES}))
def test_matches_sql_odd(spark, odd, duck_odd, name):
    """The odd tables carry NULLs, repeated rows and repeated keys."""
    job, sql = {**CLEANING, **SOURCES}[name]
    assert_same_rows(spark_rows(job(spark, odd)), sql_rows(duck_odd, sql), name)


@pytest.mark.parametrize("name", sorted(WRITERS))
def test_writers_match_sql(spark, odd, duck_odd, name):
    """Jobs that write, stream or run incrementally end where the SQL does."""
    job, sql = WRITERS[name]
    assert_same_rows(spark_rows(job(spark, odd)), sql_rows(duck_odd, sql), name)
