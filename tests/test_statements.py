"""Test that jobs without a reference SQL statement return no rows for empty input tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from roadtally.jobs import all_jobs
from roadtally.statements import build_statement, statement_files
from tests.sessions import LARGE_DATA_SETTINGS, session_with

SETTINGS = {"sample_dir": {}, "awkward_dir": LARGE_DATA_SETTINGS, "empty_dir": {}}
JOBS_WITH_SQL = [name for name in all_jobs() if name in statement_files()]
JOBS_WITHOUT_SQL = [name for name in all_jobs() if name not in statement_files()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently and yield their futures; one job on small tables leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(job_name: str, tables_dir: str, settings: dict[str, str]):
        return all_jobs()[job_name](session_with(spark, settings), tables_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (case["job"], case["tables"]): pool.submit(
            run_job,
            case["job"],
            request.getfixturevalue(case["tables"]),
            SETTINGS[case["tables"]],
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("job", JOBS_WITHOUT_SQL)
def test_job_without_sql_returns_no_rows_for_empty_tables(results, job, tables):
    assert results[job, tables].result().num_rows == 0
