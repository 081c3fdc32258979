"""Compare each deterministic job with its reference SQL on sample and edge-case data."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pytest

from tastemap.__main__ import available_jobs
from tests.support import assert_same_rows, run_sql, sample_data


def _find_jobs_with_sql():
    for name, job in available_jobs().items():
        if importlib.util.find_spec(f"{job.__module__}_sql"):
            sql_module = importlib.import_module(f"{job.__module__}_sql")
            if hasattr(sql_module, name.upper()):
                yield name, (job, getattr(sql_module, name.upper()))


JOBS_WITH_SQL = dict(_find_jobs_with_sql())


@pytest.fixture(scope="module")
def outcomes(request, spark, odd_dir):
    """Run the selected cases concurrently, since each is too small to use most of the cores."""
    data_dirs = {"odd_rows": odd_dir, "sample_data": sample_data("sf0.001")}

    def run_case(name, data):
        job, sql = JOBS_WITH_SQL[name]
        return job(spark, data_dirs[data]).toArrow(), run_sql(data_dirs[data], sql)

    cases = [item for item in request.session.items if item.module is request.module]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_case, **case.callspec.params) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["odd_rows", "sample_data"])
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(request, outcomes, name, data):
    actual, expected = outcomes[request.node].result()
    assert len(expected)
    assert_same_rows(actual, expected)
