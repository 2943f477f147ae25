"""Run every registered job on full tables and validate its output against its reference SQL or check function."""

import sys
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from requited.plans.index import JOBS
from tests import expectations
from tests.helpers import assert_equals_sql

load_tables = cache(expectations.InputTables)


@pytest.fixture(scope="module")
def results(request, spark, tables_dir):
    """Yield a future per selected job. Small jobs are mostly idle, so several run concurrently in separate sessions."""
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_job
    }

    def run_job(name):
        return JOBS[name](spark.newSession(), tables_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_job, name) for name in JOBS if name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job(results, tables_dir, name):
    result = results[name].result()
    if reference_sql := getattr(
        sys.modules[JOBS[name].__module__], f"{name.upper()}_SQL", None
    ):
        assert_equals_sql(result, reference_sql, tables_dir)
    else:
        getattr(expectations, f"check_{name}")(
            result.to_pylist(), load_tables(tables_dir)
        )
