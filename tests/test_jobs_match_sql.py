"""Tests that every job with a reference SQL statement returns the same rows as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from pagesift.plans import catalog
from tests.comparison import assert_matches_sql

JOBS = {
    name: (job, statement)
    for name, job in catalog.JOBS.items()
    if find_spec(f"{job.__module__}_sql")
    if (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "odd": ("spark", "odd_dir"),
    "odd_as_if_huge": ("cramped_spark", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


@pytest.fixture(scope="module")
def comparisons(request):
    """Run all selected comparisons concurrently, since query planning dominates the runtime on such small inputs."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:

        def submit_comparison(name: str, setup: str):
            (job, statement), (session, data_dir) = JOBS[name], map(
                request.getfixturevalue, SETUPS[setup]
            )
            return pool.submit(
                lambda: assert_matches_sql(job(session, data_dir), data_dir, statement)
            )

        yield {
            (case["name"], case["setup"]): submit_comparison(**case) for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("setup", SETUPS)
def test_job_matches_sql(comparisons, name, setup):
    comparisons[name, setup].result()
