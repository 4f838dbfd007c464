"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.odd_rows import add_edge_case_rows
from tests.samples import SourceFolder
from tillhouse.session import start_session
from tillhouse.storage.lakehouse import Lakehouse

# Test jobs are too short to benefit from the JVM's optimising JIT compiler.
JVM_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a local session with task retries and a non-UTC time zone to catch time zone bugs."""
    session = start_session(
        "tillhouse tests",
        {
            "spark.master": "local[*,2]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_JIT_OPTIONS,
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a session config setter and restore the original config after the test."""
    original_conf = spark.conf.getAll
    yield lambda key, value: spark.conf.set(key, str(value))
    for key, value in spark.conf.getAll.items():
        if key not in original_conf:
            spark.conf.unset(key)
        elif value != original_conf[key]:
            spark.conf.set(key, original_conf[key])


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample data at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def lake(spark: SparkSession, tmp_path: Path) -> Lakehouse:
    """Create an empty lakehouse."""
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def sources(tmp_path: Path) -> SourceFolder:
    """Create empty source tables for the test to populate."""
    return SourceFolder(tmp_path / "sources")


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of empty source tables."""
    return SourceFolder(tmp_path_factory.mktemp("empty")).folder


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory: pytest.TempPathFactory, data_dir: Path) -> str:
    """Return a directory with the smallest sample dataset plus edge-case rows in every table."""
    tables = SourceFolder(tmp_path_factory.mktemp("odd"))
    tables.copy_from(data_dir / "sf0.001")
    add_edge_case_rows(tables)
    return tables.folder
