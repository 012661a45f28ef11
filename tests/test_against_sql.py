"""Check each job against its reference SQL, where one exists, on dirty, empty and skewed tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from greenledger.catalog import JOBS
from tests.support import assert_matches_sql, get_physical_plan, get_reference_sql

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

# The SQL computes latitudes iteratively while the library uses a series expansion; they differ by a micrometre.
TOLERANCES = {"facility_coordinate_check": 1e-5, "tree_nearest_municipality": 1e-5}


@pytest.fixture(scope="module")
def outcomes(request, spark, cluster, dirty_dir, empty_dir, scrambled_dir):
    """Yield a row count future for each selected comparison. Small jobs are mostly idle, so they run concurrently."""
    setups = {
        "dirty": (spark, dirty_dir),
        "empty": (spark, empty_dir),
        "unbroadcast": (cluster, dirty_dir),
        "scrambled": (cluster, scrambled_dir),
    }

    def compare_with_sql(name: str, setup: str) -> int:
        session, input_dir = setups[setup]
        result_df = JOBS[name](session, input_dir)
        row_count = assert_matches_sql(
            result_df, get_reference_sql(name), input_dir, TOLERANCES.get(name, 1e-7)
        )
        plan = get_physical_plan(result_df)
        assert not any(
            node in plan
            for node in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        )
        return row_count

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["setup"]): pool.submit(compare_with_sql, **case)
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("setup", ["dirty", "empty", "unbroadcast", "scrambled"])
def test_job_matches_reference_sql(outcomes, name, setup):
    row_count = outcomes[name, setup].result()
    assert row_count > 0 or setup == "empty"
