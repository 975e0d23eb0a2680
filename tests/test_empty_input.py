"""Tests that every job handles empty input tables."""

import pytest

from starloom import catalog
from tests.support import submit_checks_concurrently

JOBS = catalog.jobs()
# These jobs return rows even without reviews: they describe dates, quality checks or tables.
EMPTY_INPUT_ROW_COUNTS = {
    "build_calendar": 11_322,
    "quality_report": 48,
    "warehouse_resume_after_stop": 8,
    "warehouse_run_ledger": 8,
}


@pytest.fixture(scope="module")
def results(request, spark, empty_dir):
    def run_job(name):
        return JOBS[name](spark, empty_dir).collect()

    return submit_checks_concurrently(request, "test_job_on_empty_tables", run_job)


@pytest.mark.parametrize("name", JOBS)
def test_job_on_empty_tables(results, name):
    assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
