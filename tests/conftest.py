from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_data import awkward_tables
from tests.support import write_tables
from tiffin.session import build_session
from tiffin.storage.location import Location

# The tests plan many queries over tiny datasets, so the optimising JIT compiler (C2) is not worth its overhead.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    """Create a Spark session in a time zone with DST, since results must not depend on the session time zone."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tiffin-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{FAST_STARTUP_JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir / 'derby.log'}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="module")
def run_ahead(request, spark) -> Iterator[Callable]:
    """Submit the Spark jobs for all selected cases of a parametrized test to a thread pool.

    Jobs on tiny tables spend most of their time waiting, so running them concurrently speeds up the suite.
    ``run_ahead(test_func, job)`` calls ``job(session, **parameters)`` for each case in a separate session
    and returns the futures keyed by test name.
    """
    pool = ThreadPoolExecutor(max_workers=4)

    def submit_cases(test_func: Callable, job: Callable) -> dict[str, Future]:
        cases = [item for item in request.session.items if item.function is test_func]
        return {
            case.name: pool.submit(job, spark.newSession(), **case.callspec.params)
            for case in cases
        }

    yield submit_cases
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables(seed=1))


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


def _sample_tables(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
