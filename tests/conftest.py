from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import build_edge_case_tables, write_tables
from tidecast.operators.skew import BROADCAST_LIMIT_SETTING, GROUP_LIMIT_SETTING
from tidecast.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.maxMetadataStringLength": "2000",
        # Use a time zone with DST transitions; results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session(4, settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), build_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in build_edge_case_tables().items()
    }
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def hot_groups(spark: SparkSession) -> Iterator[None]:
    """Force large-table plans: a 50-row skew threshold, no broadcast joins and no partition coalescing."""
    settings = {
        GROUP_LIMIT_SETTING: "50",
        BROADCAST_LIMIT_SETTING: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the smallest provided dataset and the synthetic edge-case dataset."""
    return request.getfixturevalue(request.param)
