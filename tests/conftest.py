"""Shared Spark session for the tests (local mode, 8 shuffle partitions)."""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(__file__))
sys.path.insert(0, os.path.dirname(os.path.dirname(__file__)))


@pytest.fixture(scope="session")
def spark():
    from panelspark.session import build_session

    extra = {}
    from pyspark import SparkConf

    if not SparkConf().get("spark.checkpoint.dir", None):
        extra["spark.checkpoint.dir"] = tempfile.mkdtemp(prefix="panelspark-test-")
    session = build_session("local[*]", app_name="panelspark-tests", shuffle_partitions=8, extra=extra)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    from oracle import data_root as root

    return root()
