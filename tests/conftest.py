"""Shared fixtures for the Spark session and test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from hemalake.session import build_session
from tests.tables import connect_duckdb, write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        # On tiny tables the optimizing JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # As on a cluster, tasks cannot import the package from the working directory.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Use a non-UTC zone to check that results do not depend on the session time zone.
        "spark.sql.session.timeZone": "America/Lima",
    }
    session = build_session("hemalake tests", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session options for the duration of one test."""
    original_conf = {}

    def set_option(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield set_option
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset with enough positive samples (anemic children) to measure model quality."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def large_dir() -> str:
    """Dataset whose positive samples (anemic children) span many cells of the nearest-neighbor search."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(small_dir, tmp_path_factory) -> str:
    """The small dataset plus edge-case rows, with each table stored as a multi-file directory."""
    return write_edge_case_tables(small_dir, tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def awkward_sql(awkward_dir):
    return connect_duckdb(awkward_dir).sql
