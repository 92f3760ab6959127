"""Shared fixtures for the Spark session and test data."""

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from kerbside.plans.extract import Extract
from kerbside.session import build_session
from kerbside.sources.files import Files
from kerbside.sources.lakehouse import Lakehouse, Table
from tests.odd_extract import write_edge_case_extract

pytest.register_assert_rewrite("tests.comparison")

# The tests run a lot of code on small inputs, so using only the C1 JIT compiler is fastest.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a half-hour offset with DST to catch results that depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 extracts."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    extract_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_extract(extract_dir)
    return str(extract_dir)


@pytest.fixture
def odd(spark, odd_folder) -> Extract:
    return Extract(spark, odd_folder)


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def set_conf(key: str, value: str) -> None:
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def crash_once(monkeypatch) -> Callable[[Table], None]:
    """Fail the next write to a table after its files are staged but before they are published."""

    def inject_failure(table: Table) -> None:
        original_publish = Files.publish

        def publish_or_fail(files: Files, staging_path: str, target: str) -> None:
            if re.search(rf"/{table.name}/\w+=", target):
                monkeypatch.setattr(Files, "publish", original_publish)
                raise OSError("made-up crash")
            original_publish(files, staging_path, target)

        monkeypatch.setattr(Files, "publish", publish_or_fail)

    return inject_failure
