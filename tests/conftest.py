"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from crease.session import ensure_checkpoint_dir


@pytest.fixture(scope="session")
def data_root() -> str:
    """The folder holding the sf0.001, sf0.01, sf0.1 and odd table folders."""
    return os.environ["TEST_DATA_DIR"].rstrip("/")


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[8]")
        .appName("crease-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="crease-tests-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def handmade_root(spark) -> str:
    """A source folder holding the small hand-built tables of ``tests/fixtures.py``."""
    from . import fixtures

    return fixtures.write_source(spark, tempfile.mkdtemp(prefix="crease-handmade-"))
