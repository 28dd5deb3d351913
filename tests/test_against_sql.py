"""Compare every job expressible in SQL with its reference query on typical, edge-case and empty sources."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.compare import assert_same_rows, run_sql

MODULES = [
    "ratewright.plans.warehouse",
    "ratewright.plans.ingest",
    "ratewright.plans.preparation",
    "ratewright.plans.rating",
    "ratewright.plans.exploration",
    "ratewright.plans.claim_models",
    "ratewright.plans.fraud",
    "ratewright.plans.pricing",
    "ratewright.plans.dashboards",
    "ratewright.streaming.claims",
]


def iter_jobs_with_sql():
    for module in MODULES:
        statements = vars(importlib.import_module(f"{module}_sql"))
        for name, job in vars(importlib.import_module(module)).items():
            if (
                name.upper() in statements
                and callable(job)
                and not name.startswith("_")
            ):
                yield pytest.param(job, statements[name.upper()], id=name)


@pytest.fixture(scope="module", params=["small_book", "odd_book", "empty_book"])
def runs(spark, request):
    """Run the selected jobs concurrently, since a single job on so few rows would leave most cores idle."""
    source_dir = request.getfixturevalue(request.param)
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    with ThreadPoolExecutor(6) as pool:
        yield source_dir, {
            job: pool.submit(lambda job: job(spark, source_dir).toArrow(), job)
            for job in selected_jobs
        }


@pytest.mark.parametrize(("job", "statement"), list(iter_jobs_with_sql()))
def test_job_matches_reference_sql(runs, job, statement):
    source_dir, futures = runs
    actual = futures[job].result()
    expected = run_sql(source_dir, statement)
    if {"level", "position"} <= set(expected.column_names):
        # Levels with tied means can rank in any order, so compare the mean at each position instead of the level.
        dimension, *_, mean, position = expected.column_names
        assert_same_rows(
            actual.select([dimension, position, mean]),
            expected.select([dimension, position, mean]),
        )
        actual = actual.drop_columns(position)
        expected = expected.drop_columns(position)
    assert_same_rows(actual, expected)
