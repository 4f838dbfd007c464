"""Check that each job with a reference SQL query returns the same rows as that query in DuckDB."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, connect_duckdb
from tillhouse.cli import available_jobs
from tillhouse.statements import build_statement, statement_files

JOBS = available_jobs()
JOBS_WITH_SQL = [name for name in JOBS if name in statement_files()]
MAX_CONCURRENT_JOBS = 4


@pytest.fixture(scope="module")
def results(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected jobs concurrently, since a single job leaves most cores idle."""

    def run_job(job, data_dir):
        return JOBS[job](spark, data_dir).toArrow()

    selected_cases = [
        (item.callspec.params["job"], item.callspec.params["folder"])
        for item in request.session.items
        if item.function is test_job_gives_the_rows_of_its_statement
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        (job, folder): pool.submit(run_job, job, request.getfixturevalue(folder))
        for job, folder in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
@pytest.mark.parametrize("folder", ["odd_folder", "empty_folder"])
def test_job_gives_the_rows_of_its_statement(request, results, folder, job):
    with connect_duckdb(request.getfixturevalue(folder)) as conn:
        assert_same_rows(results[job, folder].result(), conn.sql(build_statement(job)))
