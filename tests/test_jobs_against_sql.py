"""Verify that every job with a reference SQL query returns exactly the same result as that query."""

from __future__ import annotations

from importlib.resources import files

import pytest

from tests.support import assert_same_rows, run_sql
from tiffin.jobs import all_jobs
from tiffin.plain_sql import load_sql
from tiffin.session import temporary_settings

JOBS = all_jobs()
JOB_PATHS = {
    name: f"{job.__module__.split('.')[1]}/{name}" for name, job in JOBS.items()
}
JOBS_WITH_SQL = [
    name
    for name, path in JOB_PATHS.items()
    if files("tiffin").joinpath(f"{path}.sql").is_file()
]

# Disable partition coalescing and automatic broadcast joins so small tables use the same plans as large ones.
LARGE_DATA_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def folders(small_data, awkward_data, empty_data) -> dict[str, str]:
    return {"small": small_data, "awkward": awkward_data, "empty": empty_data}


@pytest.fixture(scope="module")
def results(run_ahead, folders):
    def run_job(spark, name, data="empty"):
        with temporary_settings(spark, LARGE_DATA_CONF if data == "awkward" else {}):
            return JOBS[name](spark, folders[data]).toArrow()

    return run_ahead(test_job_matches_its_statement, run_job) | run_ahead(
        test_other_job_copes_with_empty_tables, run_job
    )


@pytest.mark.parametrize("data", ["small", "awkward", "empty"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_statement(request, results, folders, name, data):
    expected = run_sql(folders[data], load_sql(JOB_PATHS[name]))
    actual = results[request.node.name].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert (
        expected.num_rows or data != "awkward"
    ), "the awkward tables must exercise every job"


@pytest.mark.parametrize("name", [name for name in JOBS if name not in JOBS_WITH_SQL])
def test_other_job_copes_with_empty_tables(request, results, name):
    assert results[request.node.name].result().num_rows == 0
