"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from changelake.session import HOT_KEY_ROWS_SETTING, build_session
from changelake.sources.exports import ExportReader
from changelake.storage.warehouse import Warehouse
from tests.builders import FileTopic
from tests.odd_exports import generate_edge_case_tables, write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session in a time zone with daylight saving time. Results must not depend on the time zone."""
    return build_session(
        "changelake-tests",
        {
            "spark.master": "local[*]",
            "spark.log.level": "OFF",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
            # Low enough to trigger hot key splitting on small inputs.
            HOT_KEY_ROWS_SETTING: "40",
        },
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


class DataDirs(dict[str, str]):
    """Export directories by dataset name. Only datasets that the tests don't generate need ``TEST_DATA_DIR``."""

    def __missing__(self, name: str) -> str:
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def data_dirs(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return the export directories for the regular (three sizes), edge-case and empty datasets."""
    return DataDirs(
        odd=write_exports(
            tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
        ),
        empty=write_exports(tmp_path_factory.mktemp("empty"), {}),
    )


@pytest.fixture(scope="session")
def odd(spark: SparkSession, data_dirs: dict[str, str]) -> ExportReader:
    return ExportReader(spark, data_dirs["odd"])


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "lake"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def inbox(tmp_path: Path) -> FileTopic:
    return FileTopic(tmp_path / "inbox")
