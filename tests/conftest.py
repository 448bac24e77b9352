from __future__ import annotations

import os
import shutil
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from riskloom.session import build_session
from tests.compare import TABLES
from tests.logs import write_edge_case_logs
from tests.settings import LARGE_SCALE_CONF, settings

_QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "riskloom-tests",
        master="local[*]",
        settings={
            "spark.sql.shuffle.partitions": "4",
            # Use a zone with daylight saving time to expose any reliance on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # The test tables are tiny, so these settings reduce job startup overhead.
            "spark.driver.extraJavaOptions": _QUICK_START_JVM,
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_logs() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_logs() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_logs(tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("odd-logs")
    write_edge_case_logs(folder)
    return str(folder)


@pytest.fixture(scope="session")
def mixed_logs(
    tmp_path_factory: pytest.TempPathFactory, small_logs: str, odd_logs: str
) -> str:
    """Combine the small sample logs and edge-case logs into one two-file directory per table."""
    folder = tmp_path_factory.mktemp("mixed-logs")
    for table in TABLES:
        (folder / f"{table}.parquet").mkdir()
        for name, source in (("sample", small_logs), ("odd", odd_logs)):
            shutil.copyfile(
                f"{source}/{table}.parquet", f"{folder}/{table}.parquet/{name}.parquet"
            )
    return str(folder)


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Force small test tables through the large-scale code paths."""
    with settings(spark, LARGE_SCALE_CONF):
        yield


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)
